"""Registry of the library's queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "orderlens.plans",
    "orderlens.jobs",
    "orderlens.streaming",
    "orderlens.models",
)


@cache
def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover all public functions that take ``(spark, store)`` and any keyword-only options."""
    queries = {}
    for package in map(importlib.import_module, QUERY_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if not name.startswith("_") and _is_query(member, module_info.name):
                    queries[name] = member
    return queries


def _is_query(member: object, module_name: str) -> bool:
    if not inspect.isfunction(member) or member.__module__ != module_name:
        return False
    return inspect.getfullargspec(member).args == ["spark", "store"]
