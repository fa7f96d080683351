"""Test KPIs against hand-computed values."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlens import schema
from orderlens.plans import customers, failures, reports, sales
from orderlens.sources.tables import open_store
from tests.stores import SMALL_STORE, items, payments, rows
from tests.support import collect_rows, write_store

EXPECTED_ORDERED = {
    sales.sales_by_state: [("SP", 180), ("RJ", 130), ("MG", 0)],
    customers.customer_value_by_state: [("RJ", 120, 1), ("SP", 90, 2), ("MG", 0, 1)],
    customers.top_customer_records: [
        ("c6", 500),
        ("c3", 120),
        ("c1", 100),
        ("c9", 70),
        ("c2", 50),
    ],
    customers.top_unique_customers: [("u4", 500), ("u1", 270), ("u2", 30), ("u3", 0)],
    failures.category_failure_rates: [
        ("health", 3, 1, 300),
        ("baby", 1, 0, 100),
        ("audio", 0, 0, 0),
        ("auto", 0, 2, 0),
    ],
    failures.top_failing_products: [
        ("p1", 3, 1, 300),
        ("p3", 1, 0, 100),
        ("p5", 1, 1, 100),
        ("p7", 2, 0, 100),
        ("p2", 0, 2, 0),
    ],
    failures.top_never_failed_products: [
        ("p2", 0, 2, 0),
        ("p6", 0, 1, 0),
        ("p4", 0, 0, 0),
    ],
    failures.top_never_delivered_products: [
        ("p7", 2, 0, 100),
        ("p3", 1, 0, 100),
        ("p4", 0, 0, 0),
    ],
}
EXPECTED_UNORDERED = {
    customers.customer_lifetime_value: [
        ("MG", "u3", 0),
        ("RJ", "u1", 120),
        ("SP", "u1", 150),
        ("SP", "u2", 30),
    ],
    customers.state_metrics_scaled: [
        ("MG", 0, 1, 0, 0.5),
        ("RJ", 120, 1, 1, 0.5),
        ("SP", 90, 2, 0.75, 1),
    ],
    failures.average_failure_rate: [(100,)],
    failures.categories_above_average: [("health", 3, 1, 300)],
    failures.products_without_outcome: [("p4", 0, 0, 0)],
}


def write_store_with_overrides(folder, **overrides) -> str:
    return write_store(folder, {**SMALL_STORE, **overrides})


@pytest.mark.parametrize("query", EXPECTED_ORDERED)
def test_ranked_results_are_sorted_and_numbered(spark, stores, query):
    expected = [
        (position, *row) for position, row in enumerate(EXPECTED_ORDERED[query])
    ]
    assert collect_rows(query(spark, stores["small"])) == expected


@pytest.mark.parametrize("query", EXPECTED_UNORDERED)
def test_unranked_results(spark, stores, query):
    assert (
        sorted(collect_rows(query(spark, stores["small"]))) == EXPECTED_UNORDERED[query]
    )


def test_top_k_and_product_ids_are_configurable(spark, stores):
    assert collect_rows(sales.top_states_by_sales(spark, stores["small"], k=1)) == [
        (0, "SP", 180)
    ]
    rates_df = failures.product_failure_lookup(
        spark, stores["small"], product_ids=["p7", "absent"]
    )
    assert collect_rows(rates_df) == [("p7", 2, 0, 100)]


def test_failed_statuses_are_configurable(spark, stores):
    rates_df = failures.category_rates(
        open_store(spark, stores["small"]), failed=["shipped"]
    )
    assert collect_rows(rates_df.filter("is_failed > 0")) == [("audio", 1, 0, 100)]


def test_scaling_returns_null_when_max_is_zero(spark, tmp_path):
    store = write_store_with_overrides(
        tmp_path, order_payments_dataset=payments("o1,0; o3,-5")
    )
    scaled_rows = customers.state_metrics_scaled(spark, store).collect()
    assert [row.avg_customer_value_scaled for row in scaled_rows] == [None] * 3


def test_duplicate_product_row_doubles_counts(spark, tmp_path):
    store = write_store_with_overrides(
        tmp_path, products_dataset=rows("p1,saude; p1,saude")
    )
    assert collect_rows(failures.category_failure_rates(spark, store)) == [
        (0, "health", 6, 2, 300)
    ]


def test_equal_rates_are_not_above_average(spark, tmp_path):
    names = [f"k{index}" for index in range(25)]
    store = write_store_with_overrides(
        tmp_path,
        order_items_dataset=items(
            ";".join(f"{o},{p}" for p in names for o in ["o9"] + ["o1"] * 7)
        ),
        products_dataset=list(zip(names, names)),
        product_category_name_translation=list(zip(names, names)),
    )
    assert failures.categories_above_average(spark, store).isEmpty()


def test_failure_reports_sort_in_opposite_directions_and_round_half_up(spark, tmp_path):
    item_rows = (
        ["o1,p1"] * 500
        + ["o9,p1"]
        + ["o1,p2"] * 1000
        + ["o9,p2"] * 3
        + ["o1,p3", "o1,p4"]
    )
    store = write_store_with_overrides(
        tmp_path, order_items_dataset=items(";".join(item_rows))
    )
    ascending = reports.report_failure_threshold(spark, store).collect()
    descending = reports.report_failure_ranking(spark, store).collect()
    assert [row.category for row in ascending] == ["health", "auto"]
    assert [row.category for row in descending] == ["auto", "health"]
    assert ascending[0].title == "Categories Above Avg Failure Rate (0.13%)"
    assert (
        descending[0].title
        == "Product Categories with Above Average Failure Rate 0.13%"
    )


def test_store_supports_integer_ids_and_float_amounts(spark, tmp_path):
    tables = {
        schema.ORDERS: {
            "order_id": [1],
            "customer_id": [7],
            "order_status": ["delivered"],
        },
        schema.PAYMENTS: {"order_id": [1, 1, 1], "payment_value": [0.1, 0.2, math.nan]},
        schema.CUSTOMERS: {"customer_id": [7], "customer_state": ["SP"]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    assert collect_rows(sales.sales_by_state(spark, str(tmp_path))) == [(0, "SP", 0.3)]
