"""Test bucket linking against brute-force comparison of all pairs in each bucket."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from orderlens.llm.linking import (
    BITMAP_WORDS,
    link_buckets,
    find_candidate_members,
    find_shared_buckets,
    drop_singleton_buckets,
)
from orderlens.operators.skew import HOT_KEY_ROWS_SETTING
from tests.llm.corpora import brute_force_components
from tests.support import collect_rows, settings, work_done


def test_finds_all_links_when_bucket_leaders_rarely_match(spark):
    rng = random.Random(4)
    buckets = [{-1 if node < 600 else -node, rng.randrange(8)} for node in range(700)]
    nodes = spark.createDataFrame(
        enumerate(map(list, buckets)), "node long, buckets array<long>"
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: 1}):
        members = find_shared_buckets(nodes)
    assert members.count() == 2 * 700 - 100
    result_df = link_buckets(
        members,
        verify=lambda pairs: pairs.filter("abs(a - b) = 1 AND greatest(a, b) % 4 != 0"),
        summarize=lambda nodes: nodes.select(
            "node", F.lit(1).alias("size"), F.lit([0] * BITMAP_WORDS).alias("bitmap")
        ),
        least_overlap=F.greatest,
    )
    expected = brute_force_components(
        range(700), lambda a, b: b == a + 1 and b % 4 and buckets[a] & buckets[b]
    )
    components = dict(result_df.collect())
    assert [components.get(node, node) for node in range(700)] == expected


def test_summary_is_joined_once_per_node_across_buckets(spark):
    size, bands = 40, 50
    nodes = spark.range(size).selectExpr(
        "id AS node", f"sequence(1L, {bands}) AS buckets"
    )
    members = find_shared_buckets(nodes)

    def summarize(nodes_df):
        bitmap = F.array_repeat(F.expr("shiftleft(1L, int(node))"), BITMAP_WORDS)
        return nodes_df.select(
            "node", F.lit(BITMAP_WORDS).alias("size"), bitmap.alias("bitmap")
        )

    def verify(pairs):
        return pairs.filter("a + b = 1")

    metrics = work_done(
        spark, lambda: link_buckets(members, verify, summarize, F.greatest)
    )
    assert (
        sorted(metrics.rows) == [(0, 0), (1, 0)] and metrics.joined < 3.5 * size * bands
    )


def test_drops_singleton_buckets_across_batches_and_shards(spark):
    rng = random.Random(8)
    buckets = [
        [rng.randrange(-900, -1), 0 if node % 3 else node + 1] for node in range(600)
    ]
    for paired_node in (0, 599):
        buckets[paired_node] += [1000, 1001, 1002]
    nodes = spark.createDataFrame(enumerate(buckets), "node long, buckets array<long>")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 25}):
        actual = collect_rows(drop_singleton_buckets(nodes, shard_nodes=40))
    expected = {
        members
        for members in get_cluster_members(enumerate(buckets))
        if len(members) > 1
    }
    assert (
        sorted(get_cluster_members(actual)) == sorted(expected) and (0, 599) in expected
    )


def test_merges_identical_buckets_and_prunes_unmatched_members_only_in_small_buckets(
    spark,
):
    small = [
        (0, [1, 2, 3], 7),
        (1, [1, 2], 7),
        (2, [1, 2, 4], 8),
        (3, [3, 4, 5], 8),
        (4, [3], 9),
    ]
    large = [(node, [6], node) for node in range(100, 400)]
    nodes = spark.createDataFrame(
        small + large, "node long, buckets array<long>, sketch long"
    )
    members = find_candidate_members(nodes, nodes.drop("buckets"), lambda a, b: a == b)
    actual = get_cluster_members(
        collect_rows(members.select("node", F.array("bucket")))
    )
    assert sorted(actual) == [(0, 1), (2, 3), tuple(range(100, 400))]


def get_cluster_members(nodes) -> list[tuple]:
    members = defaultdict(list)
    for node, buckets in sorted(nodes):
        for bucket in buckets:
            members[bucket].append(node)
    return list(map(tuple, members.values()))
