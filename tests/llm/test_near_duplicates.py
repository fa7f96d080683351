"""Test near-duplicate detection against brute-force pairwise edit distance."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm.alignment import banded_distance, within_edit_distance
from orderlens.llm.batches import mix
from orderlens.llm.near_duplicates import EditSimilarity, mark_near_duplicates
from tests.llm.corpora import (
    corpus,
    brute_force_components,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, work_done

SEQUENCES = st.lists(st.integers(1, 3), max_size=25)


def edit_distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (left != right))
            )
    return row[-1]


def alike(a: list, b: list) -> bool:
    return 5 * edit_distance(a, b) <= max(len(a), len(b))


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(SEQUENCES, SEQUENCES, st.integers(0, 15), st.integers(1, 30))
def test_banded_distance_is_exact_within_band_and_upper_bound_otherwise(
    a, b, band, strip_rows
):
    exact = edit_distance(a, b)
    actual = banded_distance(a, b, band, strip_rows)
    assert actual == exact if exact <= band else actual >= exact
    assert within_edit_distance(
        *(mix(np.array(x, np.uint64)) for x in (a, b)), band
    ) == (exact <= band)


def test_band_widens_for_long_shifted_text():
    words = mix(np.arange(6000, dtype=np.uint64))
    assert within_edit_distance(words, np.roll(words, 1400), 2800)
    assert not within_edit_distance(words, np.roll(words, 1400), 2799)


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = random.Random(1)
    parts = [generate_text(rng, 100) for _ in range(10)]
    texts = [
        parts,
        [*parts[:9], parts[9][:300]],
        parts[::-1],
        [*parts, *[parts[0]] * 30],
    ]
    _, buckets = EditSimilarity(bands=200).sketch(
        pa.array([" ".join(text) for text in texts])
    )
    original, *variants = np.array(buckets.to_pylist())
    shortened, reordered, padded = (
        (original == variant).mean() for variant in variants
    )
    assert shortened > 0.7 and reordered < 0.1 and padded < 0.1


def test_clusters_match_brute_force(spark):
    rng, texts = random.Random(2), []
    for _ in range(5):
        words, new_words = generate_text(rng, 50).split(), [
            f"new{rng.random()}" for _ in range(50)
        ]
        texts += [
            words,
            [word.upper() for word in words],
            words[:20] + words[21:],
            words[:40] + new_words[:10],
            new_words[10:20] + words[10:40] + new_words[:10],
            words[:39] + new_words[20:31],
            words[25:] + words[:25],
            words[:25] + new_words[25:],
        ]
    rng.shuffle(texts)
    class_ids = brute_force_components(
        [[word.lower() for word in words] for words in texts], alike
    )
    assert len(set(class_ids)) == 20
    docs = corpus(spark, enumerate(map(" ".join, texts)))
    assert_same_rows(
        collect_rows(mark_near_duplicates(docs, keep=["doc_id"])),
        [
            (n, root, class_ids.count(root), n == root)
            for n, root in enumerate(class_ids)
        ],
    )


def test_keeps_one_row_per_cluster_for_duplicate_rows_and_blank_texts(spark):
    rows = make_edge_case_documents()
    long_doc_words = split_words(rows[-2][1])
    rows.append(
        (8, " ".join(["a", *long_doc_words[:20_000], *long_doc_words[20_005:], "b"]))
    )
    result_df = mark_near_duplicates(corpus(spark, rows), keep=["doc_id"]).filter(
        "class_size > 1"
    )
    blank_rows = [
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 2, 4, False),
        (None, 2, 4, False),
    ]
    duplicate_rows = [
        (1, 1, 2, True),
        (1, 1, 2, False),
        (6, 6, 2, True),
        (8, 6, 2, False),
    ]
    assert_same_rows(collect_rows(result_df), blank_rows + duplicate_rows)


def test_large_near_duplicate_cluster_scales_linearly(spark):
    words = generate_text(random.Random(3), 100).split()
    size = 2000
    texts = [
        " ".join([*words[: n % 100], f"own{n}", *words[n % 100 :]]) for n in range(size)
    ]
    metrics = work_done(
        spark, lambda: mark_near_duplicates(corpus(spark, enumerate(texts)), keep=[])
    )
    assert set(metrics.rows) == {(0, size, True), (0, size, False)}
    assert metrics.joined < 5 * EditSimilarity().bands * size


def replace_random_words(
    rng: random.Random, words: list[str], evenly: bool
) -> list[str]:
    """Return a copy of ``words`` with 20% replaced at evenly spaced or random positions."""
    count = len(words) // 5
    positions = (
        range(2, 5 * count, 5) if evenly else rng.sample(range(len(words)), count)
    )
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("evenly", [False, True])
@pytest.mark.parametrize("length", [5, 7, 14, 15, 30, 100, 1000])
def test_texts_with_scattered_edits_share_a_bucket(length, evenly):
    rng = random.Random(4)
    originals = [generate_text(rng, length).split() for _ in range(200)]
    sides = originals, [replace_random_words(rng, words, evenly) for words in originals]
    a, b = (
        EditSimilarity().sketch(pa.array(map(" ".join, side)))[1].to_pylist()
        for side in sides
    )
    recall = np.mean(
        [not set(buckets_a).isdisjoint(buckets_b) for buckets_a, buckets_b in zip(a, b)]
    )
    assert recall >= (1 if length <= 14 else 0.96)


def test_clusters_with_scattered_edits_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for length in (4, 5, 6, 7, 10, 14, 15, 20, 40, 70):
        for evenly in (False, True):
            words = generate_text(rng, length).split()
            texts += [words, replace_random_words(rng, words, evenly)]
        words = generate_text(rng, length).split()
        texts += [words, [word for i, word in enumerate(words) if i % 5 != 2]]
    class_ids = brute_force_components(texts, alike)
    result_df = mark_near_duplicates(
        corpus(spark, enumerate(map(" ".join, texts))), keep=["doc_id"]
    )
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "class_id")), list(enumerate(class_ids))
    )
