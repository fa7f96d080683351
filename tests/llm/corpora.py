"""Small test corpora and reference implementations of operators. All text is synthetic."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlens.definitions import load_sql_definition

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
SYLLABLES = {
    "en": "th he in er an re on at nd st ing ly wh ou".split(),
    "de": "sch ein ung ch ge be ver keit lich tz pf ü ö ie".split(),
    "fr": "eau ou é le ment que ai oi tre ç eux elle è pa".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents, filling omitted trailing columns with nulls."""
    records = [dict(zip(DOCUMENT_TYPES, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(DOCUMENT_TYPES))


def corpus(spark: SparkSession, rows: Iterable[Sequence], parts: int = 3) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).coalesce(parts)


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long text, and duplicate rows/IDs."""
    rng = random.Random(0)
    duplicate_row = (1, generate_text(rng, 60), "en", "a", 0)
    return [
        duplicate_row,
        duplicate_row,
        (1, generate_text(rng, 50, "de"), "de", "a", 0),
        (None, generate_text(rng, 50), "en", "b", 0),
        (None, None, None, None, None),
        (2, None, "en", "b", 0),
        (3, "", "", "", 0),
        (4, " \n\t\r\n", "en", None, 0),
        (-5, generate_text(rng, 40), None, None, None),
        (2**63 - 1, "😀 \0  \x85 İ", "en", "c", 0),
        (6, generate_text(rng, 40_000), "en", "c", 0),
        (7, "x" * 100_000, "en", "c", 0),
    ]


def brute_force_components(
    items: Sequence, is_similar: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component, checking all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and is_similar(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def run_reference_sql(name: str, **tables: pa.Table) -> list[tuple]:
    """Run the named SQL definition against the given tables in DuckDB and return its rows."""
    connection = duckdb.connect(config={"threads": 2})
    for table_name, table in tables.items():
        connection.register(table_name, table)
    return connection.execute(load_sql_definition(name)).fetchall()
