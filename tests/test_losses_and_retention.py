"""Tests for losses, repeat purchases and status transitions against hand-calculated values."""

import pytest

from orderlens import schema
from orderlens.plans import losses, retention, statuses
from tests.stores import items, rows
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    write_store,
)


def test_single_canceled_order_does_not_flag_product_as_failing(spark, tmp_path):
    outcome_counts = {"unlucky": (1, 0), "bad": (30, 10), "good": (30, 270)}
    orders = [
        (f"{product}{i}", product, "canceled" if i < failed else "delivered")
        for product, (failed, delivered) in outcome_counts.items()
        for i in range(failed + delivered)
    ]
    table_rows = {
        schema.ORDERS: [(order, None, status) for order, _, status in orders],
        schema.ITEMS: [
            (order, unit, product) for order, product, _ in orders for unit in range(20)
        ],
    }
    store = write_store(tmp_path, table_rows)
    result = losses.significantly_failing_products(spark, store)
    assert [row[:4] for row in result.collect()] == [("bad", 30, 40, 75)]
    assert_matches_definition(result, "significantly_failing_products", store)


def test_lost_sales_are_counted_once_with_duplicate_orders_and_products(
    spark, tmp_path
):
    order_items = items("o1,p1; o1,ghost; o2,p1; o3,p1")
    table_rows = {
        schema.ORDERS: rows(
            "o1,c1,delivered; o1,c1,canceled; o2,c1,delivered; o3,c1,shipped"
        ),
        schema.ITEMS: [
            {**item, "price": 9, "freight_value": 1} for item in order_items
        ],
        schema.PRODUCTS: rows("p1,k1; p1,k2"),
        schema.TRANSLATION: rows("k1,pots; k2,pans"),
    }
    assert collect_rows(
        losses.lost_sales_by_category(spark, write_store(tmp_path, table_rows))
    ) == [
        (0, "(unknown)", 1, 10, 10, 100),
        (1, "pans", 1, 10, 20, 50),
    ]


def test_recent_customers_are_censored_not_churned(spark, tmp_path):
    purchase_days = {
        "quick": [1, 1, 3],
        "slow": [1, 11, 21],
        "gone": [1],
        "recent": [16],
    }
    table_rows = {
        schema.CUSTOMERS: [(customer, customer) for customer in purchase_days],
        schema.ORDERS: [
            (None, customer, "delivered", f"2024-01-{day:02}")
            for customer, days in purchase_days.items()
            for day in days
        ],
    }
    assert collect_rows(
        retention.repeat_purchase_curve(spark, write_store(tmp_path, table_rows))
    ) == [
        (2, 4, 1, pytest.approx(1 / 4)),
        (10, 2, 1, pytest.approx(1 - 3 / 4 * 1 / 2)),
    ]


def test_status_transitions_collapse_consecutive_duplicate_statuses(spark, tmp_path):
    feed = rows(
        "a,shipped,2024-01-01; a,shipped,2024-01-02; a,delivered,2024-01-03; b,shipped,2024-01-01"
    )
    updates = [
        (update_id, order, None, *change)
        for update_id, (order, *change) in enumerate(feed)
    ]
    result = statuses.status_transitions(
        spark, write_store(tmp_path, {schema.UPDATES: updates})
    )
    expected = [
        ("shipped", "delivered", 1, 0.5, 48.0),
        ("shipped", None, 1, 0.5, None),
        ("delivered", None, 1, 1.0, None),
    ]
    assert_same_rows(collect_rows(result), expected)
