"""Tests for the order validation, merge and summary jobs."""

import pytest

from orderlens import schema
from orderlens.jobs import marts, validation
from orderlens.jobs.order_merge import OrdersTable
from orderlens.jobs.sales_refresh import IncrementalSales
from orderlens.operators.skew import HOT_KEY_ROWS_SETTING
from orderlens.operators.windows import SLICE_COL
from orderlens.plans.statuses import build_status_history
from orderlens.sources.incremental import BatchTable
from orderlens.sources.tables import open_store
from orderlens.sources.warehouse import Warehouse
from tests.stores import rows
from tests.support import (
    Interrupted,
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
    interrupting,
    get_physical_plan,
    collect_rows,
    settings,
    write_files,
    write_store,
)

MERGED_COLUMNS = ("order_id", "customer_id", "order_status", "updated_at")


def list_data_files(folder) -> set[str]:
    return {str(path.relative_to(folder)) for path in folder.rglob("part-*")}


def test_validation_writes_each_valid_order_once(spark, stores, tmp_path):
    results = validation.validate_orders(
        spark, stores["sample"], str(tmp_path)
    ).collect()
    output = Warehouse(spark, tmp_path)
    valid_rows = [row[:-2] for row in results if row.verdict == "ok"]
    assert 0 < len(valid_rows) < len(results)
    assert_same_rows(collect_rows(output.read("clean_orders")), valid_rows)
    invalid_rows = [tuple(row) for row in results if row.verdict != "ok"]
    assert_same_rows(collect_rows(output.read("quarantined_orders")), invalid_rows)


def test_payment_validation_routes_each_record_to_exactly_one_table(
    spark, stores, tmp_path
):
    # The invalid records in this file are synthetic.
    text = "order_id,payment_value\no1,-5\n\no1,\nNA,3x\no2,3x\nghost,1\no1,1,1\n"
    source = write_files(tmp_path / "in", {"order_payments_dataset-1.csv": text})
    rejected = validation.screen_payment_files(
        spark, source, stores["small"], str(tmp_path)
    )
    assert sorted(
        collect_rows(rejected.select("record_number", "reason", "fields"))
    ) == [
        (3, "missing_order_id", ["NA", "3x"]),
        (4, "bad_number", ["o2", "3x"]),
        (5, "unknown_order", ["ghost", "1"]),
        (6, "malformed", ["o1", "1", "1"]),
    ]
    accepted = Warehouse(spark, tmp_path).read("accepted_payments")
    assert dict(accepted.dtypes) == schema.COLUMNS[schema.PAYMENTS]
    assert {row.payment_value for row in accepted.collect()} == {-5, None}


def test_batched_merge_is_idempotent_and_recovers_from_interruption(
    spark, stores, tmp_path
):
    tables = open_store(spark, stores["messy"])
    orders_table = OrdersTable(spark, str(tmp_path))
    orders_table.create(tables.orders)
    batches = [
        tables.updates.filter(f"update_id % 3 = {remainder}") for remainder in range(3)
    ]
    orders_table.merge(batches[2])
    with interrupting(Warehouse, "replace_partitions"), pytest.raises(Interrupted):
        orders_table.merge(batches[0])
    for batch in (batches[1], batches[2]):
        orders_table.merge(batch)
    merged = orders_table.read()
    statuses = merged.select(*MERGED_COLUMNS)
    assert_matches_definition(statuses, "order_status_upsert", stores["messy"])
    unchanged_cols = [name for name in tables.orders.columns if name != "order_status"]
    assert_same_rows(
        collect_rows(merged.filter("NOT from_feed").select(unchanged_cols)),
        collect_rows(tables.orders.select(unchanged_cols)),
    )


def test_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    table_rows = {
        schema.ORDERS: rows("o1,c1,shipped,2024-01-05; o2,c1,shipped,2024-02-05"),
        schema.UPDATES: [(1, "o2", None, "delivered", "2024-02-09", "2024-02-09")],
    }
    tables = open_store(spark, write_store(tmp_path / "store", table_rows))
    orders_table = OrdersTable(spark, str(tmp_path / "book"))
    table_dir = tmp_path / "book/orders_dataset.parquet"
    orders_table.create(tables.orders)
    files_before = list_data_files(table_dir)
    orders_table.merge(tables.updates)
    files_after = list_data_files(table_dir)
    assert [name.split("/")[0] for name in files_before & files_after] == [
        "purchase_month=2024-01"
    ]
    orders_table.merge(tables.updates)
    assert list_data_files(table_dir) == files_after


def test_incremental_sales_match_full_recomputation(spark, stores, tmp_path):
    updates = open_store(spark, stores["messy"]).updates
    sales = IncrementalSales(spark, stores["messy"], str(tmp_path))
    sales.apply(updates.filter("update_id % 2 = 1"))
    # Interrupt the second write (the totals), so this run writes statuses but commits nothing.
    with interrupting(BatchTable, "write", call=2), pytest.raises(Interrupted):
        sales.apply(updates)
    recomputed = run_sql_definition("incremental_sales_refresh", stores["messy"])
    for _ in range(2):
        sales.apply(updates)
        result = {
            state: float(total) for state, _, total in sales.read().collect() if total
        }
        assert result == {
            state: new_total for state, _, new_total in recomputed if new_total
        }


def test_rebuild_summary_month_overwrites_only_target_partition(spark, tmp_path):
    old_rows = rows(
        "o1,c1,shipped,2024-01-05; o2,c1,shipped,2024-02-05; o3,c1,shipped,2024-03-05"
    )
    new_rows = rows("o1,c1,delivered,2024-01-05; o2,c1,delivered,2024-02-05")
    output = Warehouse(spark, tmp_path / "out")
    old_store = write_store(tmp_path / "a", {schema.ORDERS: old_rows})
    marts.write_order_summary(spark, old_store, output.root)
    new_store = write_store(tmp_path / "b", {schema.ORDERS: new_rows})
    for month in ("2024-02", "2024-03"):
        marts.rebuild_summary_month(spark, new_store, output.root, month)
    result = output.read(marts.SUMMARY_TABLE).select(
        "order_id", "purchase_month", "outcome"
    )
    assert sorted(collect_rows(result)) == [
        ("o1", "2024-01", "other"),
        ("o2", "2024-02", "delivered"),
    ]
    with pytest.raises(ValueError, match="YYYY-MM"):
        marts.rebuild_summary_month(spark, new_store, output.root, "2024-02/..")


def test_status_history_matches_sql_definition_with_hot_key(spark, tmp_path):
    statuses = ["created", "shipped", "shipped", "shipped", "delivered"]
    feed = [
        (
            n,
            "hot" if n % 3 else f"o{n % 20}",
            None,
            statuses[n * n % 5],
            f"2024-01-{n % 28 + 1:02}",
        )
        for n in range(600)
    ]
    store = write_store(tmp_path, {schema.UPDATES: feed + feed[:100]})
    with settings(spark, {HOT_KEY_ROWS_SETTING: 10}):
        history = build_status_history(open_store(spark, store).updates)
    assert SLICE_COL in get_physical_plan(history)
    assert_matches_definition(history, "order_status_history", store)
