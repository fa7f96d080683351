"""Test passage deduplication by window doubling against brute-force window counts."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from orderlens.llm import queries
from orderlens.llm.passages import level_lengths, remove_repeated_passages
from tests.llm.corpora import corpus, run_reference_sql, generate_text, split_words
from tests.support import assert_same_rows, collect_rows, settings, work_done


def test_level_lengths_double_up_to_window_size():
    assert [level_lengths(window) for window in (3, 35, 64)] == [
        [3],
        [9, 18, 35],
        [8, 16, 32, 64],
    ]


@pytest.mark.parametrize("store", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(spark, corpus_stores, store):
    documents = pq.read_table(f"{corpus_stores[store]}/documents.parquet")
    result_df = queries.substring_dedup(spark, corpus_stores[store])
    assert_same_rows(
        collect_rows(result_df),
        run_reference_sql("substring_dedup", documents=documents),
    )


@pytest.mark.parametrize("window", [1, 17, 35])
def test_removes_repeated_phrases_across_blocks(spark, window):
    rng = random.Random(window)
    phrases = [generate_text(rng, length) for length in (1, 2, 9, 9, 17, 18)] + [
        "Rare\tword\xa0s\r\n"
    ]
    texts = [
        " ".join([*rng.choices(phrases, k=rng.randrange(12)), f"own{n}"])
        for n in range(60)
    ]
    words_by_doc = [split_words(text) for text in texts]
    starts = [range(len(words) - window + 1) for words in words_by_doc]
    window_counts = Counter(
        tuple(w[i : i + window])
        for w, offsets in zip(words_by_doc, starts)
        for i in offsets
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        docs = corpus(spark, enumerate(texts))
        actual = remove_repeated_passages(
            docs, window=window, block_bytes=1500
        ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        words = words_by_doc[row.doc_id]
        duplicate_starts = (
            i
            for i in starts[row.doc_id]
            if window_counts[tuple(words[i : i + window])] > 1
        )
        removed_positions = {
            position for i in duplicate_starts for position in range(i, i + window)
        }
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))


def test_removes_only_full_windows_within_a_document_and_preserves_whitespace(spark):
    texts = ["x\na  b c\n\ny", "a b\tc", "A b c", "p q", "r", "p q r", "z z z z", None]
    result_df = remove_repeated_passages(
        corpus(spark, enumerate(texts), parts=1), window=3
    )
    expected = ["x\n\n\ny", "", "A b c", "p q", "r", "p q r", "", None]
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "text")), enumerate(expected)
    )


def test_later_levels_shuffle_only_candidate_duplicates(spark):
    texts = [" ".join(f"w{n}.{i}" for i in range(40)) for n in range(1000)]
    docs = corpus(spark, enumerate([*texts, texts[0]]))
    metrics = work_done(
        spark, lambda: remove_repeated_passages(docs).select("doc_id", "n_removed")
    )
    assert sorted(row for row in metrics.rows if row[1]) == [(0, 40), (len(texts), 40)]
    assert metrics.shuffled < 2.5 * len(texts)


def test_overlapping_spans_are_evaluated_independently(spark):
    words = [f"wörd{n}" for n in range(150)]
    spans = [(0, 150), (0, 40), (35, 69), (64, 110), (100, 134), (0, 0)]
    texts = [" ".join(words[start:stop]) for start, stop in spans]
    result_df = remove_repeated_passages(
        corpus(spark, enumerate([None, *texts]), parts=1)
    )
    remaining_words = [*words[40:64], *words[110:]]
    expected = [[], remaining_words, [], words[35:69], [], words[100:134], []]
    assert [
        (row.text or "").split() for row in result_df.orderBy("doc_id").collect()
    ] == expected
