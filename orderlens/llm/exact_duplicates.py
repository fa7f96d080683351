"""Skew-aware exact deduplication that resolves the most frequent texts before the shuffle.

A Misra-Gries summary finds the heavy-hitter digests that would overload a task. The row to keep for
each is determined by an exact aggregation and broadcast, so their duplicates are flagged without a
shuffle. Only the remaining digests are shuffled, and each of those is guaranteed to be rare.
"""

import string
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.staging import PassthroughColumns, stage, stage_with_row_ids
from orderlens.operators.skew import get_shuffle_partitions

# With this many counters per shuffle partition, no shuffled digest exceeds 1/16 of a partition.
COUNTERS_PER_PARTITION = 16
_DIGEST = "text_sha256"


def mark_exact_duplicates(
    docs: DataFrame, *, counters: int | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Flag duplicates by adding ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared after lowercasing A to Z, and null is treated as empty. Exactly one row is
    kept per duplicate group: the one with the largest ``doc_id``, with null ids sorting lowest and
    ties going to the last row read. An empty input returns an empty result.

    ``counters`` sets the summary size and bounds the broadcast. It does not affect the result.
    """
    passthrough = PassthroughColumns(docs, keep, beside=["doc_id"])
    return passthrough.restore(
        _flag_duplicates(docs, passthrough, counters),
        "keep_id",
        "group_size",
        "kept",
        _DIGEST,
    )


def drop_exact_duplicates(docs: DataFrame, *, counters: int | None = None) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, unchanged."""
    passthrough = PassthroughColumns(docs, None, beside=["doc_id"])
    return passthrough.restore(
        _flag_duplicates(docs, passthrough, counters).filter("kept")
    )


def frequent_digests(digests_df: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` digests, including all with over ``1 / (counters + 1)`` of rows.

    Summaries are merged by adding them and keeping the largest counts (Agarwal et al., 2012).
    """

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = []
        for batch in batches:
            counts = pa.table(
                pc.value_counts(batch[_DIGEST]).flatten(), names=[_DIGEST, "rows"]
            )
            merged = pa.concat_tables([*summary, counts]).group_by(
                _DIGEST, use_threads=False
            )
            merged = merged.aggregate([("rows", "sum")]).sort_by(
                [("rows_sum", "descending")]
            )
            decrement = merged["rows_sum"][counters] if len(merged) > counters else 0
            adjusted_counts = pc.subtract(merged["rows_sum"], decrement)
            decremented = pa.table({_DIGEST: merged[_DIGEST], "rows": adjusted_counts})
            summary = [decremented.filter(pc.greater(adjusted_counts, 0))]
        for table in summary:
            yield from table.to_batches()

    return (
        digests_df.select(_DIGEST)
        .mapInArrow(summarize_partition, f"{_DIGEST} string, rows long")
        .groupBy(_DIGEST)
        .agg(F.sum("rows").alias("rows"))
        .orderBy(F.desc("rows"), _DIGEST)
        .limit(counters)
        .select(_DIGEST)
    )


def _flag_duplicates(
    docs: DataFrame, passthrough: PassthroughColumns, counters: int | None
) -> DataFrame:
    counters = counters or COUNTERS_PER_PARTITION * get_shuffle_partitions(
        docs.sparkSession
    )
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase), 256
    )
    hashed_df = stage_with_row_ids(
        docs.select("doc_id", digest.alias(_DIGEST), passthrough.packed)
    )

    agg_exprs = {"winner": F.max(F.struct("doc_id", "row")), "group_size": F.count("*")}
    heavy_hitters_df = stage(
        hashed_df.join(F.broadcast(frequent_digests(hashed_df, counters)), _DIGEST)
        .groupBy(_DIGEST)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    joined_df = hashed_df.join(F.broadcast(heavy_hitters_df), _DIGEST, "left")
    frequent_df = joined_df.filter("group_size IS NOT NULL")
    rare_df = joined_df.filter("group_size IS NULL").withColumns(
        {
            name: expr.over(Window.partitionBy(_DIGEST))
            for name, expr in agg_exprs.items()
        }
    )
    return frequent_df.unionByName(rare_df).withColumns(
        {"keep_id": F.col("winner.doc_id"), "kept": F.col("row") == F.col("winner.row")}
    )
