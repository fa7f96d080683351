"""Test every document operator with edge-case rows, empty input and column name collisions."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlens import llm
from orderlens.llm.credentials import find_secrets
from orderlens.llm.exact_duplicates import mark_exact_duplicates
from orderlens.llm.extraction import extract_main_text, fit_block_labeller
from orderlens.llm.languages import fit_text_model, identify_languages
from orderlens.llm.lines import remove_repeated_lines
from orderlens.llm.mixing import MixConfig, mix_allocation
from orderlens.llm.near_duplicates import mark_near_duplicates
from orderlens.llm.passages import remove_repeated_passages
from orderlens.llm.tokenization import encode_documents, load_vocabulary
from tests.llm.corpora import DOCUMENT_TYPES, corpus, make_edge_case_documents
from tests.support import assert_same_rows

# Maps each name to its operator and the columns that the operator adds.
OPERATORS = {
    "tokens": (lambda docs: encode_documents(docs, load_vocabulary()), "token_ids"),
    "secrets": (find_secrets, "spans"),
    "passages": (remove_repeated_passages, "n_words n_removed"),
    "languages": (
        lambda docs: identify_languages(
            docs, fit_text_model(docs), address=F.col("source")
        ),
        "language confidence accepted",
    ),
    "pages": (
        lambda docs: extract_main_text(docs, fit_block_labeller(docs, steps=5)),
        "n_chars",
    ),
    "copies": (mark_exact_duplicates, "keep_id group_size kept text_sha256"),
    "near copies": (mark_near_duplicates, "class_id class_size kept"),
    "lines": (remove_repeated_lines, "n_lines n_removed"),
    "line arrays": (
        lambda docs: remove_repeated_lines(docs, native=False),
        "n_lines n_removed",
    ),
    "mix": (
        lambda docs: mix_allocation(docs, MixConfig([2, 1])),
        "size source_size target taken",
    ),
}
# Use every name quoted in the package source, plus names that exercise escaping and case handling.
SOURCE = "".join(path.read_text() for path in Path(llm.__file__).parent.glob("*.py"))
CONFLICTING_COLUMN_NAMES = {
    *re.findall(r'"([a-z][a-z_0-9]*)"', SOURCE),
    "a.b",
    "with space",
    "back`tick",
    "KEPT",
}
CONFLICTING_COLUMN_NAMES -= {*DOCUMENT_TYPES, "html", "kept"}


@pytest.fixture(scope="module")
def outcomes(spark):
    def run_operator(name: str, rows: list) -> tuple:
        extra_columns = [
            F.lit(f"my {column}").alias(column)
            for column in sorted(CONFLICTING_COLUMN_NAMES)
        ]
        result_df = OPERATORS[name][0](
            corpus(spark, rows).select("*", F.expr("text AS html"), *extra_columns)
        )
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: [
                pool.submit(run_operator, name, rows)
                for rows in (make_edge_case_documents(), [])
            ]
            for name in OPERATORS
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns(outcomes, name):
    dtypes, rows = outcomes[name][0].result()
    added_columns = OPERATORS[name][1].split()
    passthrough_columns = {
        column
        for column in CONFLICTING_COLUMN_NAMES
        if column.lower() not in added_columns
    }
    assert sorted(dict(dtypes)) == sorted(
        {*DOCUMENT_TYPES, "html", *passthrough_columns, *added_columns}
    )
    assert len(dict(dtypes)) == len(dtypes)
    assert all(
        row[column] == f"my {column}" for row in rows for column in passthrough_columns
    )
    assert all(
        row[column] != f"my {column}" for row in rows for column in added_columns
    )
    assert_same_rows(
        [(row.doc_id, row.lang, row.source) for row in rows],
        [
            (doc_id, lang, source)
            for doc_id, _, lang, source, _ in make_edge_case_documents()
        ],
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output_with_same_schema(outcomes, name):
    (dtypes, _), empty_result = (future.result() for future in outcomes[name])
    assert empty_result == (dtypes, [])
