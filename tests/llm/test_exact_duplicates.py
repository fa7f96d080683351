"""Tests for exact deduplication, covering both the frequent-text and rare-text code paths."""

import pyarrow.parquet as pq
import pytest

from orderlens.llm import queries
from orderlens.llm.exact_duplicates import (
    drop_exact_duplicates,
    frequent_digests,
    mark_exact_duplicates,
)
from tests.llm.corpora import (
    corpus,
    run_reference_sql,
    make_document_table,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, collect_rows, settings, work_done


@pytest.mark.parametrize("store", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(spark, corpus_stores, store):
    documents = pq.read_table(f"{corpus_stores[store]}/documents.parquet")
    result = queries.exact_dedup(spark, corpus_stores[store])
    assert_same_rows(
        collect_rows(result), run_reference_sql("exact_dedup", documents=documents)
    )


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_result_is_independent_of_sketch_size(spark, counters):
    rows = make_edge_case_documents() + [
        (n // 2, ["Hot É", "hOT É", "hot é"][n % 3]) for n in range(90)
    ]
    result = mark_exact_duplicates(
        corpus(spark, rows), counters=counters, keep=["doc_id"]
    )
    assert_same_rows(
        collect_rows(result),
        run_reference_sql("exact_dedup", documents=make_document_table(rows)),
    )


def test_sketch_is_bounded_and_contains_all_frequent_digests(spark):
    digest_sql = "CASE WHEN id % 9 = 0 THEN 'spread' WHEN id < 1200 THEN 'early' ELSE string(id) END"
    digests = spark.range(9000, numPartitions=4).selectExpr(
        f"{digest_sql} AS text_sha256"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        heavy_hitters = {row[0] for row in frequent_digests(digests, 9).collect()}
    assert {"spread", "early"} <= heavy_hitters and len(heavy_hitters) <= 9


def test_duplicates_of_frequent_text_are_not_shuffled(spark):
    docs = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS doc_id", "if(id < 10, string(id), 'copy') AS text"
    )
    deduplicated = drop_exact_duplicates(docs)
    assert sorted(row.doc_id for row in deduplicated.collect()) == [*range(10), 19_999]
    assert (
        work_done(spark, lambda: mark_exact_duplicates(docs, counters=4)).shuffled < 100
    )
