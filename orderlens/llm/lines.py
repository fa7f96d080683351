"""Remove near-duplicate lines using MinHash over character shingles.

Exact duplicates are collapsed first, so a very frequent line is processed once. Each distinct line
gets a banded signature, lines that share a band are verified by exact Jaccard similarity, and a
distributed union-find groups them so that one line per component is kept. The shingling steps are
implemented in ``line_arrays`` or, using only Spark built-ins, in ``line_expressions``.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import line_arrays, line_expressions
from orderlens.llm.line_similarity import LineSimilarity
from orderlens.llm.linking import (
    BITMAP_WORDS,
    join_pair_details,
    link_buckets,
    find_candidate_members,
    drop_singleton_buckets,
)
from orderlens.llm.staging import PassthroughColumns, stage, stage_with_row_ids
from orderlens.operators.joins import join_aggregate
from orderlens.operators.skew import get_shuffle_partitions
from orderlens.session import defaults
from orderlens.sources.scratch import release

_PADDING = " \t\r\f\v"
# Use a shuffled hash join when one side is small at runtime, to avoid sorting the text side.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}
# A longer line would set nearly every bit of a bitmap.
_BITMAP_CHARACTERS = 2 * 64 * BITMAP_WORDS
_LOW_BITS = 0x1111111111111111


def remove_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    *,
    keep: Sequence[str] | None = None,
    native: bool = True,
) -> DataFrame:
    """Return every row with its deduplicated ``text``, original ``n_lines``, and ``n_removed``.

    Text is split on line feeds, and lines are trimmed and lowercased for comparison. Within each
    group of directly or transitively similar lines, the first is kept, ordered by ``doc_id`` (nulls
    last), then input row order, then line number. Among duplicate rows, only one therefore keeps
    any lines.

    Blank lines are always kept. A line shorter than a shingle only matches exact duplicates. Null
    text stays null and counts as zero lines, and empty input gives an empty result.

    With ``native``, tasks run no Python. Otherwise shingles are processed in NumPy, which is faster.
    The two use different hash functions, so the rare pairs that MinHash misses may differ.
    """
    passthrough = PassthroughColumns(docs, keep, beside=["doc_id", "text"])
    lines = F.split("text", "\n").alias("lines")
    staged_docs = stage_with_row_ids(docs.select("doc_id", lines, passthrough.packed))
    with defaults(docs.sparkSession, _HASH_JOIN_CONF):
        retained_lines = _find_retained_lines(staged_docs, similarity, native)
    return passthrough.restore(
        _remove_lines(staged_docs.join(retained_lines, "row", "left")),
        "text",
        "n_lines",
        "n_removed",
    )


def _find_retained_lines(
    staged_docs: DataFrame, similarity: LineSimilarity, native: bool
) -> DataFrame:
    """Return the line numbers to keep, as ``staying``, for each ``row`` with a first occurrence."""
    backend = line_expressions if native else line_arrays
    with defaults(
        staged_docs.sparkSession,
        _high_cardinality_agg_conf(staged_docs.sparkSession) if native else {},
    ):
        signatures = backend.signatures(_normalize_lines(staged_docs), similarity)
    sketch_filter = partial(_sketches_match, similarity=similarity)
    nodes = signatures if native else drop_singleton_buckets(signatures)
    members = find_candidate_members(
        nodes, _with_sketch(signatures, similarity), sketch_filter
    )
    candidates = stage(_with_text(members, staged_docs))
    short_candidates = candidates.filter(F.length("line") <= _BITMAP_CHARACTERS)
    components = link_buckets(
        members.drop("row", "number"),
        verify=lambda pairs: backend.alike(
            join_pair_details(pairs, candidates), similarity
        ),
        summarize=lambda nodes: backend.bitmaps(
            short_candidates.join(nodes, "node"), similarity
        ),
        least_overlap=lambda a, b: (a + b)
        * similarity.threshold
        / (1 + similarity.threshold),
        resemble=sketch_filter,
    )
    duplicate_lines = _find_duplicate_lines(components.join(candidates, "node"))
    line_numbers = signatures.select("row", "number").unionByName(
        duplicate_lines, allowMissingColumns=True
    )
    # A row's lines are scattered across partitions, so map-side aggregation would not help.
    retained_lines = stage(
        line_numbers.repartition("row")
        .groupBy("row")
        .agg(
            F.expr("array_except(collect_list(number), collect_list(later)) AS staying")
        )
    )
    release(signatures, members, candidates)
    return retained_lines


def _high_cardinality_agg_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings for a larger fast hash map and smaller tasks, to fit a dozen groups per line."""
    num_partitions = 4 * get_shuffle_partitions(spark)
    return {
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }


def _trim_line(line: Column) -> Column:
    """Trim whitespace, applying ``btrim`` only to padded lines because it scans the whole line."""
    is_padded = reduce(or_, [line < "!", *map(line.endswith, _PADDING)])
    return F.when(is_padded, F.btrim(line, F.lit(_PADDING))).otherwise(line)


def _place() -> Column:
    """Return the sort key that orders lines across the corpus."""
    return F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row", "number")


def _normalize_lines(docs: DataFrame) -> DataFrame:
    """Return each normalized ``line`` with its ``place`` and a 128-bit hash (``key``, ``check``)."""
    return (
        docs.select("doc_id", "row", F.posexplode("lines").alias("number", "line"))
        .filter(_trim_line(F.col("line")) != "")
        .select(
            _place().alias("place"), F.lower(_trim_line(F.col("line"))).alias("line")
        )
        .selectExpr("*", "xxhash64(line) AS key", "xxhash64(1, line) AS check")
    )


def _with_sketch(signatures: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Replace ``buckets`` with a ``sketch`` of their low bits, one nibble per MinHash value.

    Each group of 64 nibbles is stored as four bit planes, so the group can be compared at once.
    """
    band_bits = 4 * similarity.rows
    band_nibbles = [
        f"coalesce(buckets[{n}], 0) & {(1 << band_bits) - 1}"
        for n in range(similarity.bands)
    ]
    words = _pack_bits(band_nibbles, 64 // band_bits, band_bits)
    bit_planes = (
        _pack_bits(
            [f"shiftright(words[{n}], {bit}) & {_LOW_BITS}" for n in range(len(words))],
            4,
            1,
        )
        for bit in range(4)
    )
    return (
        signatures.withColumn("words", F.array(*map(F.expr, words)))
        .withColumn(
            "sketch",
            F.array(*(F.expr(plane) for group in zip(*bit_planes) for plane in group)),
        )
        .drop("buckets", "words")
    )


def _pack_bits(values: list[str], group_size: int, stride: int) -> list[str]:
    """Build SQL expressions that each pack ``group_size`` of the ``values``, ``stride`` bits apart."""
    groups = (
        values[start : start + group_size]
        for start in range(0, len(values), group_size)
    )
    return [
        " | ".join(f"shiftleft({v}, {n * stride})" for n, v in enumerate(g))
        for g in groups
    ]


def _sketches_match(a: Column, b: Column, similarity: LineSimilarity) -> Column:
    """Check whether two sketches mostly agree. The false negative rate is below 1 in 100,000."""
    mismatches = F.lit(0)
    for start in range(0, math.ceil(similarity.bands / (16 // similarity.rows)), 4):
        diff_bits = F.lit(0)
        for plane in range(start, start + 4):
            diff_bits = diff_bits.bitwiseOR(a[plane].bitwiseXOR(b[plane]))
        mismatches += F.bit_count(diff_bits)
    expected_mismatches = similarity.bins * (1 - similarity.threshold)
    return (
        mismatches
        <= expected_mismatches
        + 4.5 * math.sqrt(expected_mismatches * similarity.threshold)
        + 1
    )


def _with_text(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    nodes_by_row = nodes.groupBy("row").agg(
        F.expr("collect_set(struct(node, number)) AS nodes")
    )
    return (
        docs.join(nodes_by_row, "row")
        .select("doc_id", "row", "lines", F.inline("nodes"))
        .withColumn("line", F.lower(_trim_line(F.expr("lines[number]"))))
        .drop("lines")
    )


def _find_duplicate_lines(component_lines: DataFrame) -> DataFrame:
    """Return the ``row`` and line number (``later``) of all but the first line of each component."""
    first_nodes = component_lines.groupBy("component").agg(
        F.min_by("node", _place()).alias("first")
    )
    duplicates = join_aggregate(component_lines, first_nodes, "component").filter(
        "node != first"
    )
    return duplicates.selectExpr("row", "number AS later")


def _remove_lines(docs: DataFrame) -> DataFrame:
    lines = F.col("lines")
    blank_indices = F.array_compact(
        F.transform(lines, lambda line, index: F.when(_trim_line(line) == "", index))
    )
    retained_indices = F.sort_array(
        F.concat(F.coalesce("staying", F.array()), blank_indices)
    )
    all_retained = F.array_size("staying") == F.array_size(lines)
    retained_lines = F.when(all_retained, lines).otherwise(
        F.transform(retained_indices, lambda index: lines[index])
    )
    return docs.withColumn("rest", retained_lines).withColumns(
        {
            "text": F.array_join("rest", "\n"),
            "n_lines": F.expr("coalesce(array_size(lines), 0L)"),
            "n_removed": F.expr("coalesce(array_size(lines) - array_size(rest), 0L)"),
        }
    )
