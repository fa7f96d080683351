"""Equi-joins for tables with null, duplicate or heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.grouping import known
from orderlens.operators.skew import (
    SALT_COL,
    forget_partitioning,
    find_hot_keys,
    find_keys_to_salt,
    salt_join_inputs,
    get_shuffle_partitions,
)

# A hash join can't spill, so cap the stored size of the key column that each task has to hash.
HASH_JOIN_MAX_KEY_BYTES = 16 << 20


def left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    *,
    hot: Sequence = (),
    match_nulls: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left-join two DataFrames on ``key``, preserving the left side's column order.

    Non-key columns present on both sides get ``suffixes``. Null keys match nothing unless
    ``match_nulls`` is set, which uses null-safe equality to pair every left and right null key.

    Keys in ``hot`` are salted to spread their right-side rows across tasks. Each must exist on the
    right side, as those returned by :func:`orderlens.operators.skew.find_hot_keys` do.
    """
    common_cols = (set(left.columns) & set(right.columns)) - {key}
    if common_cols:
        left = left.withColumnsRenamed(
            {name: name + suffixes[0] for name in common_cols}
        )
        right = right.withColumnsRenamed(
            {name: name + suffixes[1] for name in common_cols}
        )
    right_aliases = {key: "_right_key", SALT_COL: "_right_salt"}
    keys_match = F.expr(f"{key} {'<=>' if match_nulls else '='} _right_key")
    if not hot:
        return left.join(
            right.withColumnsRenamed(right_aliases), keys_match, "left"
        ).drop("_right_key")
    right, left = salt_join_inputs(right, left, key, hot)
    salts_match = F.col(SALT_COL) == F.col("_right_salt")
    # A hot key matches under at least one salt, so its other replicas aren't true unmatched rows.
    is_extra_replica = F.isnull("_right_key") & F.col(key).isin(*hot).eqNullSafe(True)
    joined = left.join(
        right.withColumnsRenamed(right_aliases), keys_match & salts_match, "left"
    )
    return joined.filter(~is_extra_replica).drop(SALT_COL, *right_aliases.values())


def join_stream(
    stream_df: DataFrame, static_df: DataFrame, key: str, history: DataFrame
) -> DataFrame:
    """Inner-join a stream to a static table, salting hot keys on either side.

    A stream can't be sampled in advance, so its hot keys are estimated from past rows, ``history``.
    """
    stream_hot_keys = find_hot_keys(history, key)
    static_hot_keys = [
        value
        for value in find_keys_to_salt(static_df, key)
        if value not in stream_hot_keys
    ]
    salt_cols = []
    if stream_hot_keys:
        stream_df, static_df = salt_join_inputs(
            stream_df, static_df, key, stream_hot_keys, "_stream_salt"
        )
        salt_cols.append("_stream_salt")
    if static_hot_keys:
        static_df, stream_df = salt_join_inputs(
            static_df, stream_df, key, static_hot_keys, "_table_salt"
        )
        salt_cols.append("_table_salt")
    return stream_df.join(static_df, [key, *salt_cols]).drop(*salt_cols)


def can_shuffle_hash_join(detail_df: DataFrame, source_df: DataFrame, key: str) -> bool:
    """Check whether ``source_df``, aggregated by ``key``, suits a hash join to ``detail_df``.

    The aggregate must be too large to broadcast but small enough to hash per partition, and
    ``detail_df`` must have no hot keys. The check scans its key column, so both inputs should be
    stored tables.
    """
    spark = detail_df.sparkSession
    key_bytes = (
        source_df.select(key)
        ._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
    )
    too_large = key_bytes > HASH_JOIN_MAX_KEY_BYTES * get_shuffle_partitions(spark)
    if too_large or key_bytes <= spark._jconf.autoBroadcastJoinThreshold():
        return False
    # Null keys also land in one partition. Hash the key so that skew detection counts them too.
    return not find_keys_to_salt(detail_df.select(F.hash(key).alias(key)), key)


def join_aggregate(
    detail_df: DataFrame,
    agg_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    in_place: bool = False,
) -> DataFrame:
    """Join detail rows to an aggregate by ``key`` while allowing skew join optimization.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. An aggregate is already partitioned by its key, so Spark would reuse that partitioning
    and send all of a hot key's detail rows to one task. Hiding the partitioning avoids this, at the
    cost of reshuffling the aggregate when it is too large to broadcast.

    When :func:`can_shuffle_hash_join` is true, set ``in_place`` to skip that shuffle. Each task
    then builds a hash table from its partition of the aggregate, and the detail rows aren't sorted.
    """
    if in_place:
        return detail_df.join(agg_df.hint("shuffle_hash"), key, how)
    return detail_df.join(forget_partitioning(agg_df, key), key, how)


def matching(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to a batch on ``key``. For a small batch, ``df`` is scanned, not shuffled."""
    batch_keys = batch_df.select(key).distinct()
    return forget_partitioning(join_aggregate(df, batch_keys, key, "left_semi"), key)


def join_weighted(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    columns: Sequence[str],
    measures: Sequence[str],
    how: str = "inner",
    *,
    in_place: bool = False,
) -> DataFrame:
    """Add ``columns`` from ``lookup_df``, giving the same ``measures`` totals as a plain join.

    Lookup rows are deduplicated on the key and those columns, and the measures are multiplied by
    the duplicate count, so duplicates cause no join fan-out.

    If ``df`` is an aggregate by ``key``, ``in_place`` works as in :func:`join_aggregate`. Each
    lookup row then has at most one match, so counting duplicates isn't worth a shuffle.
    """
    if in_place:
        return df.hint("shuffle_hash").join(lookup_df.select(key, *columns), key, how)
    match_counts = (
        known(lookup_df, key).groupBy(key, *columns).agg(F.expr("count(*) AS _matches"))
    )
    weighted_measures = {
        name: F.expr(f"{name} * coalesce(_matches, 1)") for name in measures
    }
    return (
        join_aggregate(df, match_counts, key, how)
        .withColumns(weighted_measures)
        .drop("_matches")
    )
