"""Reference SQL definitions of the queries, in DuckDB's dialect.

A definition specifies a query's result as simply as possible and is not optimized for scale. It is
named after the query function and stored in the ``sql`` folder next to the query's module. Tests
check that both return the same result. ``{{name}}`` inlines another definition as a subquery. For
models and estimates, definitions compute the exact values that their results are evaluated against.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether SQL defines the query's full result; false for models and estimates."""
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Load a definition's fully expanded SQL, which reads views named after the stored tables."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
