"""Test the five-stage corpus pipeline end to end."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderlens.llm.staging import stage
from orderlens.llm.tokenization import load_vocabulary
from tests.llm.corpora import (
    DOCUMENT_TYPES,
    make_document_table,
    make_edge_case_documents,
    generate_text,
)

FOOTER_NOTICE = "A notice that the site prints under all of its pages, as of day"
EXTRA_COLUMNS = ["row", "kept", "n_lines", "size", "language", "extras", "digest"]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    rng = random.Random(9)
    texts = {n: generate_text(rng, 60) for n in range(100, 130)}
    # Use different line breaks so that this duplicate survives line deduplication.
    texts[200] = texts[105].replace(" ", "\n", 30).replace("\n", " ", 29)
    rows = [
        (n, f"{text}\n{FOOTER_NOTICE} {n}", "en", "abc"[n % 3], 0)
        for n, text in texts.items()
    ]
    rows += [
        (201, rows[1][1], "en", "a", 0),
        (202, "12 + 34 = 46", "en", "a", 0),
        *make_edge_case_documents(),
    ]
    table = make_document_table(rows)
    for name in EXTRA_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table)))
    store = tmp_path_factory.mktemp("planted")
    pq.write_table(table, store / "documents.parquet")
    docs = spark.read.parquet(f"{store}/documents.parquet")
    results = {}
    for name, run_stage in corpus_pipeline.STAGES:
        docs = stage(run_stage(spark, docs, str(store)))
        results[name] = docs.collect()
    return results


def planted(rows) -> set[int]:
    return {row.doc_id for row in rows} & {*range(100, 300)}


def test_each_filter_drops_expected_documents_and_keeps_clean_ones(results):
    clean_ids = {*range(100, 130)}
    assert planted(results["language_id"]) == clean_ids | {200, 201}
    assert planted(results["line_dedup"]) == clean_ids | {200}
    assert planted(results["near_dedup"]) == clean_ids
    assert all(row.text.strip() for row in results["language_id"])


def test_line_dedup_keeps_one_footer_and_updates_n_chars(results):
    assert [
        row.doc_id for row in results["line_dedup"] if FOOTER_NOTICE in row.text
    ] == [100]
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])


def test_all_stages_except_last_preserve_columns(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        for row in results[name]:
            assert list(row.asDict()) == [*DOCUMENT_TYPES, *EXTRA_COLUMNS]
            assert list(row[len(DOCUMENT_TYPES) :]) == EXTRA_COLUMNS


def test_tokens_decode_to_mixed_documents_including_repeats(results):
    mix_counts = Counter((row.doc_id, row.text) for row in results["source_mix"])
    assert max(mix_counts.values()) == 2
    assert mix_counts.keys() <= {
        (row.doc_id, row.text) for row in results["near_dedup"]
    }
    tokens = load_vocabulary().tokens
    encoded = results["bpe_encoding"]
    decoded = [
        (row.doc_id, b"".join(tokens[n] for n in row.token_ids).decode())
        for row in encoded
    ]
    assert Counter(decoded) == mix_counts
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in encoded
    )


def test_empty_store_returns_empty_output(spark, corpus_stores):
    result_df = corpus_pipeline.run(spark, corpus_stores["empty"])
    assert result_df.isEmpty() and "token_ids" in result_df.columns
