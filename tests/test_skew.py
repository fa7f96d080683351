"""End-to-end skew tests: one order, customer and product account for a third of each table."""

import pytest
from pyspark.sql import functions as F

from orderlens.catalog import all_queries
from orderlens.operators.joins import join_stream, left_join, matching
from orderlens.operators.skew import HOT_KEY_ROWS_SETTING, SALT_COL, find_hot_keys
from orderlens.plans import facts
from tests.stores import generate_skewed_store
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    settings,
    write_store,
)

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
FORCE_SKEW_HANDLING_CONF = {
    HOT_KEY_ROWS_SETTING: 1,
    "spark.sql.files.maxPartitionBytes": 1500,
}


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory) -> str:
    return write_store(
        tmp_path_factory.mktemp("lopsided"),
        generate_skewed_store(seed=4),
        row_group_size=9,
    )


@pytest.mark.parametrize(
    "name",
    [
        "payment_facts",
        "item_facts",
        "sales_by_state",
        "category_failure_rates",
        "failure_by_shipping_distance",
        "publish_kpis",
        "stream_customer_lifetime_value",
        "stream_purchase_sessions",
    ],
)
def test_salting_hot_keys_preserves_results(spark, lopsided, name):
    with settings(spark, {**NO_BROADCAST_OR_COALESCE_CONF, **FORCE_SKEW_HANDLING_CONF}):
        assert_matches_definition(all_queries()[name](spark, lopsided), name, lopsided)


def test_only_joins_with_a_hot_key_are_salted(spark, stores, lopsided):
    with settings(spark, FORCE_SKEW_HANDLING_CONF):
        assert SALT_COL in get_physical_plan(facts.payment_facts(spark, lopsided))
        assert SALT_COL not in get_physical_plan(
            facts.payment_facts(spark, stores["sample"])
        )


def test_stream_join_handles_hot_keys_on_both_sides(spark):
    def create_skewed_df(hot_key: str, id_col: str):
        keys = [hot_key] * 20 + ["both"] * 20 + ["left", "right", "rare", id_col, None]
        return spark.createDataFrame(enumerate(keys), f"{id_col} int, key string")

    stream_df = create_skewed_df("left", "arrival")
    static_df = create_skewed_df("right", "entry")
    with settings(spark, {HOT_KEY_ROWS_SETTING: 1}):
        joined_df = join_stream(stream_df, static_df, "key", history=stream_df)
    assert get_physical_plan(joined_df).count("SPARK_PARTITION_ID") == 2
    assert_same_rows(
        collect_rows(joined_df), collect_rows(stream_df.join(static_df, "key"))
    )


def test_left_join_distributes_skewed_right_side_across_partitions(spark):
    num_rows = 120_000
    orders_df = spark.range(num_rows).toDF("key")
    items_df = spark.range(num_rows, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    with settings(
        spark, {**NO_BROADCAST_OR_COALESCE_CONF, "spark.sql.shuffle.partitions": 32}
    ):
        joined_df = left_join(
            orders_df, items_df, "key", hot=find_hot_keys(items_df, "key")
        )
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("id").alias("items")
        )
        max_partition_rows, total_rows = partition_counts_df.agg(
            F.max("items"), F.sum("items")
        ).first()
    assert total_rows == num_rows and max_partition_rows < num_rows / 5


def test_matching_uses_broadcast_join_for_small_batch(spark):
    large_df = spark.range(10**9).selectExpr("id AS key", "id * 2 AS load")
    plan = get_physical_plan(matching(large_df, spark.range(3).toDF("key"), "key"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_aqe_splits_skewed_partition_despite_aggregation_on_join_key(spark):
    small_partitions_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "nullif(if(id % 3 = 0, 0, id), 1) AS key",
        "xxhash64(id) AS load",
        "md5(string(id)) AS text",
    )
    with settings(spark, {**NO_BROADCAST_OR_COALESCE_CONF, **small_partitions_conf}):
        matched_df = matching(skewed_df, skewed_df.filter("key < 1000"), "key")
        aggregated_df = matched_df.groupBy("key").agg(F.max("load"), F.max("text"))
        aggregated_df.collect()
        assert "skew=true" in get_physical_plan(aggregated_df)
