"""Tests for the generic operators against plain Python, using skewed data with one hot key."""

import random
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from orderlens.operators import windows
from orderlens.operators.columns import relabel
from orderlens.operators.joins import join_aggregate, join_weighted, left_join
from orderlens.operators.quantiles import (
    LOWER_MEDIAN_RANK,
    nearest_rank,
    get_values_at_ranks,
)
from orderlens.operators.ranking import descending_order, rank_large_table
from orderlens.operators.skew import HOT_KEY_ROWS_SETTING, find_hot_keys
from orderlens.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    register_scratch_dependencies,
    release,
    get_checkpoint_dir,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(3)
    keys = ["hot"] * 8 + ["a", "m", "z"]
    return [
        (rng.choice([*keys, f"lone{n}"]), n, rng.choice([0, 0, rng.randrange(50)]))
        for n in range(900)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    """Yield the skewed rows as a DataFrame, with AQE partition coalescing disabled."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.createDataFrame(skewed_rows, "key string, id bigint, value bigint")


def test_range_partitioned_windows_match_standard_windows(skewed):
    columns = {
        "running": windows.RunningSum("value"),
        "overall": windows.GroupSum("value"),
        "before": windows.Lag("id"),
        "after": windows.Lead("id"),
    }
    partitioned_df = windows.range_partition(skewed, ["key", "id"])
    assert (
        partitioned_df.filter("key = 'hot'")
        .select(windows.SLICE_COL)
        .distinct()
        .count()
        >= 4
    )
    for predicate in ("true", "id < 50 OR id > 800"):
        result = windows.over_slices(partitioned_df.filter(predicate), ["key"], columns)
        expected = windows.over_groups(
            skewed.filter(predicate), ["key"], columns, ["id"]
        )
        assert_same_rows(
            collect_rows(result.select(expected.columns)), collect_rows(expected)
        )


def test_ranks_are_contiguous_across_partitions_with_nulls_last(skewed, skewed_rows):
    ranked_df = rank_large_table(
        skewed.replace(7, None, "value"), descending_order("value", "id")
    )
    expected = sorted(skewed_rows, key=lambda row: (row[2] == 7, -row[2], row[1]))
    assert sorted(collect_rows(ranked_df.select("position", "id"))) == [
        (position, row[1]) for position, row in enumerate(expected)
    ]


def test_weighted_quantiles_are_exact(skewed, skewed_rows):
    values_by_key = defaultdict(list)
    for key, row_id, value in sorted(skewed_rows, key=lambda row: row[2]):
        values_by_key[key] += [value] * (1 + row_id % 3)
    expected = [
        (
            key,
            len(values),
            values[(len(values) - 1) // 2],
            values[(9 * len(values) - 1) // 10],
        )
        for key, values in values_by_key.items()
    ]
    ranks = {"median": LOWER_MEDIAN_RANK, "p90": nearest_rank(9, 10)}
    result = get_values_at_ranks(skewed, ["key"], "value", ranks, weight="1 + id % 3")
    assert_same_rows(collect_rows(result), expected)


def test_find_hot_keys_detects_skew_and_ignores_uniform_or_small_keys(spark, skewed):
    with settings(spark, {HOT_KEY_ROWS_SETTING: 1}):
        assert find_hot_keys(skewed, "key") == ["hot"]
        assert find_hot_keys(skewed, "id") == []
        assert (
            find_hot_keys(
                skewed.replace("hot", None).filter("id < 0 OR key IS NULL"), "key"
            )
            == []
        )
    assert find_hot_keys(skewed, "key") == []


def test_left_join_suffixes_overlapping_columns_and_is_optionally_null_safe(spark):
    left = spark.createDataFrame([(1, "a"), (2, None)], "note int, key string")
    right = spark.createDataFrame([("a", 3), (None, 4)], "key string, note int")
    joined_df = left_join(left, right, "key")
    assert joined_df.columns == ["note_x", "key", "note_y"]
    assert sorted(collect_rows(joined_df)) == [(1, "a", 3), (2, None, None)]
    null_safe_df = left_join(left, right, "key", match_nulls=True)
    assert sorted(collect_rows(null_safe_df)) == [(1, "a", 3), (2, None, 4)]


def test_weighted_join_scales_sums_for_duplicate_keys_without_fan_out(spark):
    duplicates_df = spark.range(100_000).selectExpr("'k' AS key", "1L AS amount")
    tags_df = duplicates_df.selectExpr("key", "'x' AS tag")
    joined_df = join_weighted(duplicates_df, tags_df, "key", ["tag"], ["amount"])
    assert tuple(joined_df.selectExpr("count(*)", "sum(amount)").first()) == (
        10**5,
        10**10,
    )


def test_join_aggregate_uses_aqe_skew_join_for_hot_key(spark):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    df = materialize(
        spark.range(200_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS load"
        )
    )
    with settings(spark, skew_join_conf):
        result = join_aggregate(df, df.groupBy("key").count(), "key")
        result = result.agg(F.max("load"), F.max("count"))
        result.collect()
        assert "skew=true" in get_physical_plan(result)


def test_relabel_returns_null_for_unmapped_values(spark):
    codes = spark.createDataFrame([("a",), ("b",), (None,)], "code string")
    assert collect_rows(relabel(codes, "code", {"a": "Alpha"})) == [
        ("Alpha",),
        (None,),
        (None,),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = urlparse(get_checkpoint_dir(spark)).path
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(file).path.startswith(checkpoint_dir) for file in files
    )


def test_release_deletes_only_registered_scratch_dependencies(spark):
    first, second, unregistered = tables = [
        materialize(spark.range(3)) for _ in range(3)
    ]
    folders = [Path(urlparse(table.inputFiles()[0]).path).parent for table in tables]
    release(
        register_scratch_dependencies(
            first.union(second).union(unregistered), first, second
        )
    )
    assert [folder.exists() for folder in folders] == [False, False, True]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={CHECKPOINT_DIR_SETTING: "hdfs:/shared"}, sparkContext=context
    )
    assert get_checkpoint_dir(session) == "hdfs:/shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
