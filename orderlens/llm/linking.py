"""Cluster similar items from hash buckets without enumerating every pair in a bucket.

Each bucket member is first compared with the bucket's leader, and a distributed union-find merges
the matches. This resolves a cluster of near-duplicates of any size in linear time. Members of a
bucket that remain in different components are then compared with each other, so the result is the
same as verifying all pairs. These comparisons are split into tiles and, where many members look
similar, prefiltered by a bitmap test that only rejects dissimilar pairs.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import as_lists, mix, pack, run_starts, unpack
from orderlens.llm.staging import stage
from orderlens.operators.components import connected_components
from orderlens.operators.joins import join_aggregate
from orderlens.operators.skew import DEFAULT_HOT_KEY_ROWS, find_hot_keys
from orderlens.sources.scratch import release

BITMAP_WORDS = 64
LARGE_BUCKET_SIZE = 16
_TILE_MEMBERS = 256
_ROUNDING_TOLERANCE = 1e-3
_SHARD_NODES = 1 << 15
_TOTAL_BUCKET_SIZE_EXPR = "sum(size) OVER (PARTITION BY node) AS company"

Transform = Callable[[DataFrame], DataFrame]
PairExpression = Callable[[Column, Column], Column]


def drop_singleton_buckets(
    nodes: DataFrame, shard_nodes: int = _SHARD_NODES
) -> DataFrame:
    """Return one (``node``, ``buckets``) row for each non-singleton bucket of a staged node.

    Nearly all buckets are singletons, so they are shuffled as packed arrays rather than rows, into
    shards holding the buckets of about ``shard_nodes`` nodes. A bucket that repeats within a batch
    is already known to be shared: one representative goes to the bucket's shard, and its other
    nodes are distributed across all shards.

    Every other bucket is rekeyed by a hash of its node set. Near-duplicates collide in most of
    their bands, so this merges all those buckets into one.
    """
    num_shards = nodes.count() // shard_nodes + 1

    def pack_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_lists = batch["buckets"]
            node_ids = np.repeat(
                batch["node"].to_numpy(), bucket_lists.value_lengths().to_numpy()
            )
            buckets, node_ids, is_repeated = _sort_by_bucket(
                bucket_lists.flatten().to_numpy(), node_ids
            )
            # Flag nodes of known shared buckets by taking the id's bitwise complement (negative).
            entries = np.stack(
                [buckets, np.where(is_repeated, ~node_ids, node_ids)], axis=1
            )
            shard_keys = np.where(run_starts(buckets), buckets, node_ids)
            shard_ids = (mix(shard_keys.view(np.uint64)) % num_shards).astype(
                np.min_scalar_type(num_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            offsets = np.flatnonzero(run_starts(shard_ids[order]))
            packed = pack(
                entries.take(order, axis=0).ravel(), 2 * np.append(offsets, len(order))
            )
            yield pa.record_batch(
                {"shard": shard_ids[order[offsets]].astype(np.int64), "data": packed}
            )

    def filter_shared_buckets(shard: pa.Table) -> pa.Table:
        buckets, encoded_ids, is_repeated = _sort_by_bucket(
            *unpack(shard["data"], np.int64)[0].reshape(-1, 2).T
        )
        is_shared = is_repeated | (encoded_ids < 0)
        buckets = buckets[is_shared]
        encoded_ids = encoded_ids[is_shared]
        node_ids = np.maximum(encoded_ids, ~encoded_ids)
        is_run_start = run_starts(buckets)
        offsets = np.flatnonzero(is_run_start)
        digests = np.add.reduceat(mix((~node_ids).view(np.uint64)), offsets).view(
            np.int64
        )
        bucket_ids = np.where(
            np.minimum.reduceat(encoded_ids, offsets) < 0, buckets[offsets], digests
        )
        return pa.table(
            {"node": node_ids, "bucket": bucket_ids[np.cumsum(is_run_start) - 1]}
        )

    packed_shards = nodes.select("node", "buckets").mapInArrow(
        pack_by_shard, "shard long, data binary"
    )
    shared_entries = packed_shards.groupBy("shard").applyInArrow(
        filter_shared_buckets, "node long, bucket long"
    )
    return stage(
        shared_entries.distinct().selectExpr("node", "array(bucket) AS buckets")
    )


def _sort_by_bucket(buckets: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted buckets, their nodes, and a mask of buckets that occur more than once."""
    order = np.argsort(buckets)
    buckets = buckets[order]
    is_run_start = run_starts(buckets)
    return buckets, nodes[order], ~(is_run_start & np.roll(is_run_start, -1))


def find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Stage one row per ``node`` and ``bucket`` for the ``buckets`` it shares with another node.

    Hot buckets are known to be shared, so their nodes are spread across partitions, not counted.
    A node's ``company`` is the total size of its shared buckets. It is highest for the original of
    many near-duplicates, which makes the best leader.
    """
    entries = _shared_bucket_entries(nodes)
    return stage(
        entries.selectExpr(
            "coalesce(hot, key) AS bucket", "node", _TOTAL_BUCKET_SIZE_EXPR
        )
    )


def find_candidate_members(
    nodes: DataFrame, details: DataFrame, resemble: PairExpression
) -> DataFrame:
    """Stage the rows of :func:`find_shared_buckets` that can add an edge, with node ``details``.

    Buckets with identical node sets are merged. A member whose ``sketch`` doesn't ``resemble`` any
    other in its bucket would never be verified there, so it is dropped. Buckets larger than a tile
    are not filtered, which bounds the number of comparisons per member.
    """
    bucket_id_sql = (
        "coalesce(hot, bit_xor(xxhash64(node)) OVER (PARTITION BY key)) AS bucket"
    )
    merged = (
        _shared_bucket_entries(nodes)
        .selectExpr(bucket_id_sql, "node", "size")
        .selectExpr("*", _TOTAL_BUCKET_SIZE_EXPR)
    )
    enriched = stage(merged.distinct().join(details, "node"))
    is_small = F.col("size") <= _TILE_MEMBERS
    a, b = (enriched.filter(is_small).alias(side) for side in "ab")
    join_condition = F.expr("a.bucket = b.bucket AND a.node != b.node")
    matched = a.join(
        b, join_condition & resemble(F.col("a.sketch"), F.col("b.sketch")), "left_semi"
    )
    members = stage(matched.union(enriched.filter(~is_small)).drop("size"))
    release(enriched)
    return members


def _shared_bucket_entries(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of a shared bucket with the bucket's ``size`` and id (``hot``, else ``key``)."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket")).filter(
        "bucket IS NOT NULL"
    )
    hot_bucket = F.when(
        F.col("bucket").isin(find_hot_keys(entries, "bucket")), F.col("bucket")
    )
    return (
        entries.withColumn("hot", hot_bucket)
        .selectExpr("node", "hot", "if(hot IS NULL, bucket, xxhash64(node)) AS key")
        .selectExpr(
            "*",
            f"if(hot IS NULL, count(*) OVER (PARTITION BY key), {DEFAULT_HOT_KEY_ROWS}) AS size",
        )
        .filter("size > 1")
    )


def link_buckets(
    members: DataFrame,
    verify: Transform,
    summarize: Transform,
    least_overlap: PairExpression,
    resemble: PairExpression | None = None,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is similar to another node in a shared bucket.

    ``verify`` filters node pairs (``a``, ``b``) to the similar ones. ``summarize`` may return, for
    any input ``node``, the ``size`` of its set and a ``bitmap`` of ``BITMAP_WORDS`` words in which
    each element sets one bit. ``least_overlap`` maps two set sizes to the minimum intersection size
    of similar nodes. If members have a ``sketch``, only pairs that pass ``resemble`` are verified.
    """
    if resemble is None:
        members = members.withColumn("sketch", F.lit(0))
        resemble = lambda a, b: F.lit(True)
    leaders = members.groupBy("bucket").agg(
        F.expr("min(struct(-company, node, sketch)) AS leader")
    )
    followers = stage(
        join_aggregate(members, leaders, "bucket")
        .filter("node != leader.node")
        .withColumn("near_leader", resemble(F.col("sketch"), F.col("leader.sketch")))
        .withColumn("leader", F.col("leader.node"))
        .drop("company")
    )
    leader_pairs = (
        followers.filter("near_leader")
        .selectExpr("node AS a", "leader AS b")
        .distinct()
    )
    components = connected_components(verify(leader_pairs))

    unresolved = _find_unresolved_members(followers, components)
    summaries = stage(summarize(unresolved.filter("crowded").select("node").distinct()))
    candidate_pairs = _generate_candidate_pairs(
        _with_summaries(unresolved, summaries), resemble, least_overlap
    )
    new_edges = stage(verify(candidate_pairs))
    release(followers, unresolved, summaries)
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details`` to both nodes of each pair, suffixing the columns with ``_a`` and ``_b``."""
    for side in ("a", "b"):
        column_mapping = {name: f"{name}_{side}" for name in details.columns} | {
            "node": side
        }
        pairs = pairs.join(details.withColumnsRenamed(column_mapping), side)
    return pairs


def _find_unresolved_members(followers: DataFrame, components: DataFrame) -> DataFrame:
    """Return the followers in multi-component buckets, with each bucket's largest component."""
    labeled_followers = stage(
        followers.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    bucket_stats = (
        labeled_followers.groupBy("bucket", "component")
        .agg(F.expr("count(*) AS count"), F.expr("count_if(near_leader) AS near"))
        .groupBy("bucket")
        .agg(
            F.expr("max_by(component, struct(count, component)) AS largest"),
            F.expr("sum(count) AS members"),
            F.expr("count(*) AS components"),
            F.expr(f"sum(near) > {LARGE_BUCKET_SIZE} AS crowded"),
        )
        .filter("components > 1")
    )
    unresolved = stage(join_aggregate(labeled_followers, bucket_stats, "bucket"))
    release(labeled_followers)
    return unresolved


def _with_summaries(unresolved: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add to each member all of its node's unresolved ``buckets`` and its summary, if any.

    A near-duplicate appears in a bucket for most of its bands, but its summary is joined only once.
    """
    return (
        unresolved.repartition("node")
        .groupBy("node", "component", "sketch")
        .agg(F.expr("collect_list(struct(bucket, largest, members)) AS seats"))
        .join(summaries, "node", "left")
        .select("*", F.col("seats.bucket").alias("buckets"))
        .select("*", F.inline("seats"))
        .drop("seats")
    )


def _generate_candidate_pairs(
    unresolved: DataFrame, resemble: PairExpression, least_overlap: PairExpression
) -> DataFrame:
    """Return the cross-component pairs in each bucket that pass the sketch and bitmap filters.

    A pair that shares several buckets is only emitted for the first of them.
    """
    num_tiles_sql = f"ceil(members / {_TILE_MEMBERS})"
    tiled_members = unresolved.withColumn(
        "tile", F.expr(f"pmod(xxhash64(node), {num_tiles_sql})")
    )
    replicated_members = unresolved.filter("component != largest").withColumn(
        "tile", F.expr(f"explode(sequence(0, {num_tiles_sql} - 1))")
    )
    join_condition = F.expr(
        """a.bucket = b.bucket AND a.tile = b.tile AND a.component != b.component
        AND (b.component = b.largest OR a.node < b.node)"""
    )
    passes_filters = resemble(
        F.col("a.sketch"), F.col("b.sketch")
    ) & _passes_bitmap_filter(least_overlap)
    shares_earlier_bucket = F.expr(
        "exists(a.buckets, x -> x < a.bucket AND array_contains(b.buckets, x))"
    )
    # Tiling already splits hot buckets. AQE skew handling would only replicate the tiles again.
    a, b = (
        side.repartition("bucket", "tile")
        for side in (replicated_members.alias("a"), tiled_members.alias("b"))
    )
    return a.join(
        b, join_condition & passes_filters & ~shares_earlier_bucket
    ).selectExpr("a.node AS a", "b.node AS b")


def _passes_bitmap_filter(least_overlap: PairExpression) -> Column:
    """Check whether a pair's set sizes and bitmaps allow the required overlap.

    Each bit that differs between two bitmaps implies an element found in only one of the sets.
    """
    # A common subexpression is evaluated once, but a bare column would be fetched for every word.
    a, b = (f"coalesce({side}.bitmap, array())" for side in "ab")
    hamming_distance_sql = " + ".join(
        f"bit_count(get({a}, {i}) ^ get({b}, {i}))" for i in range(BITMAP_WORDS)
    )
    required_overlap = (
        least_overlap(F.col("a.size"), F.col("b.size")) - _ROUNDING_TOLERANCE
    )
    passes_size_check = F.least("a.size", "b.size") >= required_overlap
    passes_bitmap_check = (
        F.expr(f"(a.size + b.size - ({hamming_distance_sql})) / 2") >= required_overlap
    )
    return F.expr("a.size IS NULL OR b.size IS NULL") | (
        passes_size_check & passes_bitmap_check
    )
