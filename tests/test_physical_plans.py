"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from orderlens import schema
from orderlens.plans import customers, failures, orders, reports, sales
from orderlens.sources.extracts import ExtractFolder
from orderlens.sources.tables import open_store
from tests.stores import CSV_EXPORT, to_numbered_files
from tests.support import get_physical_plan, settings, write_files


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    options = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 999,
    }
    with settings(spark, options):
        yield


@pytest.mark.parametrize(
    "query",
    [
        sales.sales_by_state,
        reports.report_scaled_metrics,
        reports.report_failure_threshold,
        failures.product_failure_rates,
    ],
)
def test_kpis_avoid_python_udfs_cross_joins_and_forced_broadcasts(spark, stores, query):
    assert not re.search(
        "Python|Cartesian|Broadcast", get_physical_plan(query(spark, stores["small"]))
    )


def test_sales_by_state_uses_predicate_pushdown_and_column_pruning(spark, stores):
    plan = get_physical_plan(sales.sales_by_state(spark, stores["small"]))
    assert "EqualTo(order_status,delivered)" in plan
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "customer_id:string,customer_state:string",
        "order_id:string,customer_id:string,order_status:string",
        "order_id:string,payment_value:decimal(18,2)",
    ]


def test_product_filter_is_pushed_down_to_all_product_and_item_scans(spark, stores):
    plan = get_physical_plan(failures.product_failure_lookup(spark, stores["small"]))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "product_id" in line
    ]
    assert len(scans) >= 2
    assert all(re.search(r"PushedFilters: \[.*In\(product_id", scan) for scan in scans)


def test_top_n_limit_is_applied_before_shuffle(spark, stores):
    global_plan = get_physical_plan(
        customers.top_unique_customers(spark, stores["small"])
    )
    assert (
        "TakeOrderedAndProject" in global_plan
        and "rangepartitioning" not in global_plan
    )
    per_state_plan = get_physical_plan(
        customers.top_customers_per_state(spark, stores["small"])
    )
    assert re.search(r"WindowGroupLimit .*Partial", per_state_plan)


def test_order_summaries_shuffle_each_table_once(spark, stores):
    summaries = orders.build_order_summaries(open_store(spark, stores["small"]))
    assert get_physical_plan(summaries).count("Exchange") == 3


def test_small_csv_files_are_parsed_in_jvm_without_shuffle(spark, tmp_path):
    extracts = ExtractFolder(
        spark, write_files(tmp_path, to_numbered_files(CSV_EXPORT))
    )
    plan = get_physical_plan(
        extracts.read(schema.ORDERS).filter("order_status = 'delivered'")
    )
    assert not re.search("Exchange|Python", plan)
