"""Tests for large-table shuffle volume with auto-broadcast disabled. The stores are synthetic."""

import pytest

from orderlens import schema
from orderlens.jobs.publishing import publish_kpis
from orderlens.operators.joins import can_shuffle_hash_join
from orderlens.plans.geography import failure_by_shipping_distance
from tests.stores import rows
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    settings,
    work_done,
    write_store,
)


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def test_shipping_distance_shuffles_items_at_most_twice(spark, tmp_path):
    orders, sellers = range(40), range(50)
    table_rows = {
        schema.ORDERS: [(f"o{n}", f"c{n}", "delivered") for n in orders],
        schema.CUSTOMERS: [(f"c{n}", None, 1) for n in orders],
        schema.SELLERS: [(f"s{n}", 1) for n in sellers],
        schema.ITEMS: [
            (f"o{n}", 1, "p", f"s{seller}") for n in orders for seller in sellers
        ],
        schema.GEOLOCATION: [(1, 0.0, 1.0)],
    }
    store = write_store(tmp_path, table_rows)
    num_items = len(table_rows[schema.ITEMS])
    metrics = work_done(spark, lambda: failure_by_shipping_distance(spark, store))
    assert metrics.rows == [(0, num_items, None, 0, num_items, 0.0)]
    assert metrics.shuffled < 2.5 * num_items


def test_shipping_distance_counts_duplicates_and_keeps_unknown_locations(
    spark, tmp_path
):
    items = rows("a,s,10; a,s,10; a,s,-; a,-,4; b,s,1; c,gone,-; -,s,9; lost,s,9")
    table_rows = {
        schema.ORDERS: rows(
            "a,x,delivered; a,x,delivered; a,y,canceled; b,-,unavailable; c,x,-; -,x,delivered"
        ),
        schema.CUSTOMERS: [
            ("x", None, 1),
            ("x", None, 1),
            ("x", None, 2),
            ("y", None, 9),
        ]
        + [(None, None, 1)],
        schema.SELLERS: [("s", 1), ("s", 1), (None, 1)],
        schema.ITEMS: [
            dict(zip(("order_id", "seller_id", "freight_value"), row)) for row in items
        ],
        schema.GEOLOCATION: [
            (1, 0.0, 1.0),
            (2, 0.0, 4.0),
            (9, 0.0, 0.0),
            (None, 0.0, 1.0),
        ],
    }
    result = failure_by_shipping_distance(spark, write_store(tmp_path, table_rows))
    assert_same_rows(
        collect_rows(result),
        [
            (0, 24, 10.0, 0, 24, 0.0),
            (250, 12, 10.0, 0, 12, 0.0),
            (-1, 18, 70 / 13, 9, 6, 150.0),
        ],
    )


def test_publish_kpis_does_not_reshuffle_aggregates(spark, tmp_path):
    num_orders = 1000
    table_rows = {
        schema.ORDERS: [(f"o{n}", f"c{n}", "delivered") for n in range(num_orders)],
        schema.CUSTOMERS: [
            (f"c{n}", f"u{n}", 1, None, "SP") for n in range(num_orders)
        ],
        schema.PAYMENTS: [(f"o{n}", 1, "card", 1, 2) for n in range(num_orders)],
        schema.ITEMS: [(f"o{n}", 1, "p") for n in range(num_orders)],
        schema.PRODUCTS: [("p", "k")],
        schema.TRANSLATION: [("k", "pots")],
    }
    store = write_store(tmp_path, table_rows)
    metrics = work_done(spark, lambda: publish_kpis(spark, store))
    assert ("Sales_by_region", "", "SP", 0, 2.0 * num_orders, None) in metrics.rows
    # Expect seven shuffles: both sides of three joins, plus the per-customer aggregation.
    assert metrics.shuffled < 7.5 * num_orders


@pytest.mark.parametrize("store", ["small", "messy", "empty"])
def test_shuffle_hash_join_preserves_nulls_and_duplicates(spark, stores, store):
    assert_matches_definition(
        publish_kpis(spark, stores[store]), "publish_kpis", stores[store]
    )


@pytest.mark.parametrize(
    ("fifth", "in_place"), [("id", True), ("0", False), ("NULL", False)]
)
def test_shuffle_hash_join_is_skipped_for_hot_or_null_keys(spark, fifth, in_place):
    keys = spark.range(200_000, numPartitions=4).selectExpr(
        f"if(id % 5 = 0, {fifth}, id) AS key"
    )
    assert can_shuffle_hash_join(keys, keys, "key") == in_place


@pytest.mark.parametrize(
    ("size", "in_place"), [(10, False), (10**6, True), (10**12, False)]
)
def test_shuffle_hash_join_is_skipped_for_broadcastable_or_oversized_input(
    spark, size, in_place
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert (
            can_shuffle_hash_join(spark.range(10), spark.range(size), "id") == in_place
        )
