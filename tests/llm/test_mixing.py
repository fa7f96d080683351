"""Test source mixing against hand-computed targets and weighted fair queuing order."""

import random
from collections import Counter

import pytest

from orderlens.llm import queries
from orderlens.llm.mixing import MixConfig, mix_allocation, mix_sources
from tests.llm.corpora import corpus
from tests.support import assert_same_rows, collect_rows, settings, work_done


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # B, a, é and null have weights 5, 2, 1 and 5. With a budget of 1.5 * 400 words, null and B exceed
    # their caps immediately, and a only after the first redistribution. The remainder goes to é.
    sizes = {"a": 100, "é": 250, None: 10, "B": 40}
    rows = [
        (n, "w", None, source) for source, size in sizes.items() for n in range(size)
    ]
    rows += [(None, None, None, "a"), (0, " \n", None, "a")]
    result_df = mix_allocation(corpus(spark, rows), queries.TRAINING_MIX)
    assert_same_rows(
        collect_rows(result_df.groupBy("source", "source_size", "target").sum("taken")),
        [
            ("B", 40, 80.0, 80),
            ("a", 100, 200.0, 200),
            ("é", 250, 300.0, 300),
            (None, 10, 20.0, 20),
        ],
    )


def test_oversized_budget_uses_all_passes_of_configured_sources(spark):
    rows = [(1, "a b", None, "in")] * 2 + [(2, "c", None, "out"), (3, "", None, "no")]
    result_df = mix_allocation(
        corpus(spark, rows), MixConfig({"in": 1, "no": 9}, 10, 3), keep=["doc_id"]
    )
    expected = [
        (1, 2, 4, 12.0, 6),
        (1, 2, 4, 12.0, 6),
        (2, 1, 1, 0.0, 0),
        (3, 0, 0, 0.0, 0),
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_mix_is_ordered_by_finish_time_regardless_of_partitioning(spark):
    rng = random.Random(8)
    config = MixConfig({"big": 1, "small": 1, None: 2}, budget=0.8, passes=5)
    sizes = [rng.randint(1, 9) for _ in range(600)]
    sources = rng.choices(list(config.weights), [6, 1, 1], k=len(sizes))
    rows = [(n, "w " * size, None, sources[n], size) for n, size in enumerate(sizes)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed = (
            mix_sources(corpus(spark, rows), config).orderBy("mix_position").collect()
        )
    assert (
        mixed
        == mix_sources(corpus(spark, rows[::-1], 1), config)
        .orderBy("mix_position")
        .collect()
    )
    assert [row.mix_position for row in mixed] == list(range(len(mixed)))
    words_by_source = Counter()
    sample_counts = Counter()
    finish_times = []
    for row in mixed:
        words_by_source[row.source] += row.n_chars
        sample_counts[row.doc_id] += 1
        finish_times.append(words_by_source[row.source] / config.weights[row.source])
    assert finish_times == sorted(finish_times)
    assert 0 <= config.budget * sum(sizes) - words_by_source.total() < max(sizes)
    for source in config.weights:
        passes = [sample_counts[n] for n in range(len(sizes)) if sources[n] == source]
        assert max(passes) - min(passes) == 1
    first_big_source_ids = [row.doc_id for row in mixed if row.source == "big"][:20]
    assert first_big_source_ids != sorted(first_big_source_ids)


def test_query_meets_targets_without_python_udfs(spark, corpus_stores):
    metrics = work_done(
        spark, lambda: queries.source_mix(spark, corpus_stores["sample"])
    )
    allocations = Counter()
    max_doc_size = max(size for _, size, *_ in metrics.rows)
    for _, size, source_size, target, n_words in metrics.rows:
        assert n_words in (0, size, 2 * size)
        allocations[source_size, target] += n_words
    assert sum(target for _, target in allocations) == pytest.approx(
        1.5 * sum(size for size, _ in allocations)
    )
    assert all(
        abs(n_words - target) <= max_doc_size
        for (_, target), n_words in allocations.items()
    )
    assert not metrics.ran_python
