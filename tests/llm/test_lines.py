"""Test fuzzy line deduplication against brute-force pairwise Jaccard similarity."""

import random
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm import line_expressions
from orderlens.llm.line_arrays import jaccard
from orderlens.llm.line_expressions import signatures
from orderlens.llm.line_similarity import LineSimilarity
from orderlens.llm.lines import remove_repeated_lines
from orderlens.llm.queries import line_dedup
from tests.llm.corpora import (
    corpus,
    make_document_table,
    brute_force_components,
    generate_text,
)
from tests.support import ExecutionMetrics, assert_same_rows, collect_rows, work_done


@cache
def shingles(line: str) -> set[str]:
    line = line.strip(" \t\r").lower()
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


def alike(a: str, b: str) -> bool:
    return 5 * len(shingles(a) & shingles(b)) >= 4 * len(shingles(a) | shingles(b))


@pytest.fixture(params=[False, True], ids=["arrays", "native"])
def native(request) -> bool:
    return request.param


@pytest.fixture
def remove(native):
    return partial(remove_repeated_lines, keep=["doc_id"], native=native)


LINES = st.text("ab é\0\U0001f600", min_size=1, max_size=60)


@settings(deadline=None)
@given(
    st.lists(st.tuples(LINES, LINES), min_size=1, max_size=5),
    st.sampled_from([1, 2, 5, 30]),
)
def test_batch_jaccard_similarity_is_exact(pairs, length):
    def get_ngrams(line: str) -> set[str]:
        return {line[i : i + length] for i in range(max(len(line) - length + 1, 1))}

    pairs = [*pairs, *((a + b, a + b + a) for a, b in pairs)]
    expected = [
        len(get_ngrams(a) & get_ngrams(b)) / len(get_ngrams(a) | get_ngrams(b))
        for a, b in pairs
    ]
    assert list(jaccard(*map(pa.array, zip(*pairs)), length)) == expected


def test_native_verification_returns_exactly_the_similar_pairs(spark):
    line = generate_text(random.Random(13), 30)
    lines = [
        line[start:stop] for start in (0, 3, 11) for stop in (12, 14, 83, 84, 104, 120)
    ]
    lines += [
        line[:60] * 2,
        line[:60] * 9,
        "ha " * 200,
        "é\U0001f600" * 4,
        "é\U0001f600" * 9,
    ]
    # Verification expects trimmed, lowercase, non-blank lines.
    lines = [text.strip().lower() for text in lines if text.strip()]
    pairs = [
        (a, b, line_a, line_b)
        for a, line_a in enumerate(lines)
        for b, line_b in enumerate(lines)
    ]
    pairs_df = spark.createDataFrame(
        pairs, "a long, b long, line_a string, line_b string"
    )
    assert_same_rows(
        collect_rows(line_expressions.alike(pairs_df, LineSimilarity())),
        [(a, b) for a, b, line_a, line_b in pairs if alike(line_a, line_b)],
    )


def test_keeps_first_line_of_each_connected_component(spark, remove):
    rng, lines = random.Random(5), []
    for _ in range(40):
        words = generate_text(rng, 90, rng.choice(["en", "de", "fr"])).split()
        # Adjacent windows are similar, so offsets 0 and 10 match only transitively; 25 matches none.
        lines += [
            " ".join(words[start : start + 60]) for start in (0, 2, 4, 6, 8, 10, 25)
        ]
        lines.append(f"  {lines[-2].upper()}\r")
    rng.shuffle(lines)
    is_kept = [root == i for i, root in enumerate(brute_force_components(lines, alike))]
    assert sum(is_kept) == 80
    docs = {start: range(start, start + 5) for start in range(0, len(lines), 5)}
    rows = [
        (doc_id, "\n".join(lines[i] for i in indices))
        for doc_id, indices in docs.items()
    ]
    kept_by_doc = {
        doc_id: [lines[i] for i in indices if is_kept[i]]
        for doc_id, indices in docs.items()
    }
    assert_same_rows(
        collect_rows(remove(corpus(spark, rows[::-1]))),
        [
            (doc_id, "\n".join(doc_lines), 5, 5 - len(doc_lines))
            for doc_id, doc_lines in kept_by_doc.items()
        ],
    )


def test_high_recall_at_threshold_and_no_matches_below_it(spark, remove):
    rng, rows = random.Random(6), []
    for overlap in (16, 40, 400) * 100:
        for meets_threshold in (True, False):
            text = "".join(
                map(chr, rng.sample(range(0x20000, 0x2A000), overlap * 5 // 4 + 4))
            )
            pair = [text, text[: overlap + 3 + meets_threshold]]
            assert alike(*pair) == meets_threshold
            rows.append((int(meets_threshold), "\n".join(pair)))
    removal_rates_df = remove(corpus(spark, rows)).groupBy("doc_id").avg("n_removed")
    removal_rates = dict(removal_rates_df.collect())
    assert removal_rates[0] == 0 and removal_rates[1] >= 0.97


def test_handles_blank_short_and_repeated_lines(spark, remove):
    rows = [
        (None, "one\nunnumbered"),
        (2, "one\n\nOne \n \ntwo\none"),
        (3, "again"),
        (3, "again"),
        (4, None),
        (5, ""),
        (6, "on\nones"),
        (7, "\n".join(["ha " * 100, "ho " * 9000, "ha " * 5000])),
    ]
    expected = [
        (None, "unnumbered", 2, 1),
        (2, "one\n\n \ntwo", 6, 2),
        (3, "again", 1, 0),
        (3, "", 1, 1),
        (4, None, 0, 0),
        (5, "", 1, 0),
        (6, "on\nones", 2, 0),
        (7, "\n".join(["ha " * 100, "ho " * 9000]), 3, 1),
    ]
    assert_same_rows(collect_rows(remove(corpus(spark, rows))), expected)


def test_large_near_duplicate_cluster_scales_linearly(spark, remove, native):
    line = generate_text(random.Random(7), 40)

    def measure_dedup(size: int) -> ExecutionMetrics:
        docs = corpus(spark, [(n, f"{line} {n}") for n in range(size)])
        return work_done(spark, lambda: remove(docs).filter("n_removed = 0"))

    with ThreadPoolExecutor() as pool:
        small, large = pool.map(measure_dedup, (1500, 3000))
    assert small.rows == large.rows == [(0, f"{line} 0", 1, 0)]
    assert large.joined <= 2.1 * small.joined and large.ran_python != native


def test_lines_colliding_in_every_band_are_linked_once(spark):
    rng = random.Random(11)
    phrases = [f"{generate_text(rng, 12)} " for _ in range(100)]
    docs = corpus(
        spark, [(n, f"{phrase * 2}\n{phrase * 3}") for n, phrase in enumerate(phrases)]
    )
    metrics = work_done(spark, lambda: remove_repeated_lines(docs).select("n_removed"))
    assert metrics.rows == [(1,)] * len(phrases)
    assert metrics.joined < 2 * len(phrases) * LineSimilarity().bands


def test_recomputed_bands_produce_the_same_signature(spark):
    rng = random.Random(12)
    phrases = [f"{generate_text(rng, n_words)} " for n_words in (3, 10, 40, 300)]
    rows = [
        (phrase * repeats, n, repeats)
        for n, phrase in enumerate(phrases)
        for repeats in (2, 3, 50)
    ]
    lines = spark.createDataFrame(rows, "line string, key long, check long").selectExpr(
        "*", "struct(key AS row, check AS number) AS place"
    )
    signature_rows = signatures(lines, LineSimilarity()).collect()
    assert len(signature_rows) == len(rows) and all(
        None not in line.buckets for line in signature_rows
    )
    assert len({(line.row, *line.buckets) for line in signature_rows}) == len(phrases)


def test_unique_line_is_joined_only_to_its_signature(spark):
    rng = random.Random(14)
    # Use random letters so that only the last document contains a near-duplicate line.
    lines = ["".join(rng.choices(ascii_lowercase, k=80)) for _ in range(600)]
    rows = [(n, "\n".join(lines[n::6])) for n in range(6)]
    docs = corpus(spark, [*rows, (6, f"{lines[0]}!")])
    metrics = work_done(
        spark, lambda: remove_repeated_lines(docs).select("n_lines", "n_removed")
    )
    assert sorted(metrics.rows) == [(1, 1), *[(100, 0)] * 6]
    assert metrics.joined < 1.1 * len(lines)


def test_bitmap_hamming_distance_is_bounded_by_shingle_difference(spark):
    line = generate_text(random.Random(15), 200)
    lines = [line, line[:700], line[:60] * 2, line[:60] * 9, "on", "é\U0001f600" * 4]
    lines = [text.strip().lower() for text in lines]
    nodes = spark.createDataFrame(enumerate(lines), "node long, line string")
    actual = sorted(line_expressions.bitmaps(nodes, LineSimilarity()).collect())
    assert [row.size for row in actual] == [len(shingles(text)) for text in lines]
    bitmaps = [
        sum(word % 2**64 << 64 * n for n, word in enumerate(row.bitmap))
        for row in actual
    ]
    for line_a, bitmap_a in zip(lines, bitmaps):
        assert (
            0.8 * len(shingles(line_a)) <= bitmap_a.bit_count() <= len(shingles(line_a))
        )
        for line_b, bitmap_b in zip(lines, bitmaps):
            assert (bitmap_a ^ bitmap_b).bit_count() <= len(
                shingles(line_a) ^ shingles(line_b)
            )


@pytest.mark.parametrize("length", [20_000, 60_000])
def test_detects_near_duplicates_of_very_long_lines(spark, remove, length):
    rng, rows = random.Random(8), []
    for doc_id in range(6):
        vocabulary = ["".join(rng.choices(ascii_lowercase, k=4)) for _ in range(60)]
        line = " ".join(rng.choices(vocabulary, k=length))
        pair = [f"{line} {line[:40]}", f"{line} with an ending of its own"]
        assert alike(*pair)
        rows.append((doc_id, "\n".join(pair)))
    assert [row.n_removed for row in remove(corpus(spark, rows)).collect()] == [
        1
    ] * len(rows)


def test_signature_is_independent_of_shingle_frequency(spark, remove):
    rng = random.Random(9)
    phrases = [generate_text(rng, 6) for _ in range(30)]
    rows = [
        (n, f"{phrase} " * 2 + "\n" + f"{phrase} " * 30)
        for n, phrase in enumerate(phrases)
    ]
    assert [row.n_removed for row in remove(corpus(spark, rows)).collect()] == [
        1
    ] * len(rows)


def test_line_dedup_query_runs_without_python_udfs(spark, tmp_path):
    line = generate_text(random.Random(10), 40)
    rows = [(1, line), (2, f"{line}!\nown")]
    pq.write_table(make_document_table(rows), tmp_path / "documents.parquet")
    metrics = work_done(spark, lambda: line_dedup(spark, str(tmp_path)))
    assert (
        sorted(metrics.rows) == [(1, line, 1, 0), (2, "own", 2, 1)]
        and not metrics.ran_python
    )
