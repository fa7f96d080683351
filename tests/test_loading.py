"""Tests for reloading, appending and publishing. The malformed files are synthetic."""

from decimal import Decimal

import pytest

from orderlens import schema
from orderlens.jobs import exploration, loading, publishing
from orderlens.sources.archive import restore_files
from orderlens.sources.extracts import ExtractFolder
from orderlens.sources.warehouse import (
    MissingTableError,
    UnfinishedReloadError,
    Warehouse,
)
from tests.stores import CSV_EXPORT, to_numbered_files
from tests.support import (
    Interrupted,
    assert_same_rows,
    interrupting,
    collect_rows,
    write_files,
    write_store,
)


def create_extract_folder(spark, folder, **overrides) -> ExtractFolder:
    texts = {
        name: text
        for name, text in {**CSV_EXPORT, **overrides}.items()
        if text is not None
    }
    return ExtractFolder(spark, write_files(folder, to_numbered_files(texts)))


def test_reload_casts_columns_and_reports_malformed_records(spark, tmp_path):
    store = Warehouse(spark, tmp_path / "store")
    sellers = "seller_id,shop_id,rating,is.open\n007,01,4.5,true\n8,02,5,FALSE\n9,3,1,true,oops\n"
    loading.reload_store(
        create_extract_folder(spark, tmp_path / "in", sellers_dataset=sellers),
        store.root,
    )
    assert collect_rows(store.read(schema.SELLERS)) == [
        ("007", "01", 4.5, True),
        ("8", "02", 5, False),
    ]
    assert dict(store.read(schema.PAYMENTS).dtypes)["payment_value"] == schema.MONEY
    assert dict(store.read(schema.ORDERS).dtypes)[schema.PURCHASED_AT] == schema.STRING
    assert collect_rows(store.read(loading.MALFORMED_TABLE)) == [
        ("in/sellers_dataset-1.csv", 3, ["9", "3", "1", "true", "oops"])
    ]


def test_refresh_overwrites_existing_tables_and_reports(spark, tmp_path):
    store = Warehouse(spark, tmp_path / "store")
    output = Warehouse(spark, tmp_path / "reports")
    old_source = create_extract_folder(
        spark, tmp_path / "old", order_payments_dataset="order_id,old\no1,1\no1,1,1"
    )
    publishing.refresh(old_source, store.root, output.root)
    store.append(schema.ORDERS, store.read(schema.ORDERS))
    payments = "order_id,payment_value\no1,10.50\no1,1e3\no2,4"
    new_source = create_extract_folder(
        spark, tmp_path / "new", order_payments_dataset=payments
    )
    publishing.refresh(new_source, store.root, output.root)
    assert store.read(schema.ORDERS).count() == 3
    assert store.read(loading.MALFORMED_TABLE).isEmpty()
    assert collect_rows(store.read(schema.PAYMENTS)) == [
        ("o1", "10.50"),
        ("o1", "1e3"),
        ("o2", "4"),
    ]
    assert collect_rows(output.read("Sales_by_region")) == [
        ("Total Sales by State", 0, "SP", "", 10.5, None),
        ("Total Sales by State", 1, "RJ", "", 4.0, None),
    ]
    assert len(list((tmp_path / "reports").iterdir())) == 4


def test_refresh_writes_nothing_when_source_file_is_missing(spark, tmp_path):
    incomplete_source = create_extract_folder(
        spark, tmp_path / "in", products_dataset=None
    )
    with pytest.raises(FileNotFoundError, match="products_dataset"):
        publishing.refresh(
            incomplete_source, str(tmp_path / "store"), str(tmp_path / "reports")
        )
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_columns_differing_only_in_case_are_stored_and_reported(spark, tmp_path):
    store = Warehouse(spark, tmp_path / "store")
    write_files(
        tmp_path / "in",
        {"sellers_dataset-2.csv": "seller_id,note,note_2\ns2,7,c\ns3,8,"},
    )
    source = create_extract_folder(
        spark, tmp_path / "in", sellers_dataset="seller_id,Note\ns1,a\n"
    )
    summary = loading.reload_store(source, store.root).summary()
    assert_same_rows(
        collect_rows(
            summary.filter(summary.table_name == schema.SELLERS).drop("table_name")
        ),
        [("seller_id", 3, 0), ("Note", 3, 2), ("note", 3, 1), ("note_2", 3, 2)],
    )
    write_files(tmp_path, {"more.csv": "note,Note\n9,b"})
    loading.append_csv(spark, str(tmp_path / "more.csv"), store.root, schema.SELLERS)
    sellers = store.read(schema.SELLERS)
    assert sellers.columns == ["seller_id", "Note", "note_3", "note_2"]
    assert_same_rows(
        collect_rows(sellers.drop("note_2")),
        [("s1", "a", None), ("s2", None, 7), ("s3", None, 8), (None, "b", 9)],
    )


def test_reload_preserves_long_numeric_codes(spark, tmp_path):
    store = Warehouse(spark, tmp_path / "store")
    code = "12345678901234567890123"
    serial = "9" * 17
    sellers = f"code,mixed,whole\n{code},{serial},{serial}\n1,0.5,1\n"
    loading.reload_store(
        create_extract_folder(spark, tmp_path / "in", sellers_dataset=sellers),
        store.root,
    )
    assert collect_rows(store.read(schema.SELLERS)) == [
        (code, serial, int(serial)),
        ("1", "0.5", 1),
    ]


def test_csv_round_trip_stores_customers_as_raw_strings(spark, tmp_path, monkeypatch):
    export = {
        **CSV_EXPORT,
        schema.CUSTOMERS: "customer_zip_code_prefix,vip\n01234,TRUE\n",
    }
    files = [
        (f"dataset/{name}", None, text)
        for name, text in to_numbered_files(export).items()
    ]
    monkeypatch.setattr(loading, "scratch_path", lambda *_: str(tmp_path / "copy"))
    loading.csv_table_round_trip(
        spark, write_store(tmp_path / "in", {schema.FILE_ARCHIVE: files})
    )
    stored_df = Warehouse(spark, tmp_path / "copy").read(schema.CUSTOMERS)
    assert collect_rows(stored_df) == [("01234", "TRUE")]


def test_publish_is_blocked_after_interrupted_reload(spark, tmp_path):
    store = str(tmp_path / "store")
    output = str(tmp_path / "reports")
    source = create_extract_folder(spark, tmp_path / "in")
    with interrupting(Warehouse, "replace", after=True), pytest.raises(Interrupted):
        loading.reload_store(source, store)
    with pytest.raises(UnfinishedReloadError):
        publishing.publish_reports(spark, store, output)
    assert not (tmp_path / "reports").exists()
    assert publishing.refresh(source, store, output).count() == 9


def test_missing_table_errors_include_table_names(spark, tmp_path):
    (tmp_path / "half_written.parquet" / "_temporary").mkdir(parents=True)
    for name in ("absent", "half_written"):
        with pytest.raises(ValueError, match=name):
            Warehouse(spark, tmp_path).read(name)
    with pytest.raises(MissingTableError) as exc_info:
        publishing.publish_reports(spark, str(tmp_path), str(tmp_path / "reports"))
    assert exc_info.value.tables == schema.KPI_TABLES


def test_append_creates_table_keeps_duplicates_and_reports_bad_records(spark, tmp_path):
    store = Warehouse(spark, tmp_path / "store")
    write_files(
        tmp_path,
        {"in/late.csv": 'payment_value,order_id\n2.5,o1\n"12,50",o2\n1,o3,x\n'},
    )
    for _ in range(2):
        loading.append_csv(
            spark, str(tmp_path / "in/late.csv"), store.root, schema.PAYMENTS
        )
    expected_rows = [
        ("o1", None, None, None, Decimal("2.50")),
        ("o2", None, None, None, None),
    ]
    expected_problems = [
        (schema.PAYMENTS, "in/late.csv", 2, "invalid_value", "payment_value", "12,50"),
        (schema.PAYMENTS, "in/late.csv", 3, "malformed", None, "1,o3,x"),
    ]
    assert_same_rows(collect_rows(store.read(schema.PAYMENTS)), expected_rows * 2)
    assert_same_rows(
        collect_rows(store.read(loading.PROBLEMS_TABLE)), expected_problems * 2
    )


def test_append_rejects_unknown_columns_and_missing_files(spark, tmp_path):
    store = Warehouse(spark, tmp_path / "store")
    write_files(
        tmp_path, {"one.csv": "code,uses\nA,1\n", "two.csv": "uses,owner\n2,B\n"}
    )
    loading.append_csv(spark, str(tmp_path / "one.csv"), store.root, "coupons")
    with pytest.raises(ValueError, match="owner"):
        loading.append_csv(spark, str(tmp_path / "two.csv"), store.root, "coupons")
    with pytest.raises(FileNotFoundError, match="three.csv"):
        loading.append_csv(spark, str(tmp_path / "three.csv"), store.root, "coupons")
    assert collect_rows(store.read("coupons")) == [("A", 1)]


def test_explore_writes_auxiliary_tables(spark, tmp_path):
    output = Warehouse(spark, tmp_path / "out")
    exploration.explore(create_extract_folder(spark, tmp_path / "in"), output.root)
    previews = output.read("previews")
    assert {row.table_name for row in previews.collect()} == set(schema.EXTRACT_TABLES)
    first_orders = (
        previews.filter("table_name = 'orders_dataset'").orderBy("position").collect()
    )
    assert [row.column_values[0] for row in first_orders] == ["o1", "o2"]
    assert (schema.SELLERS, "seller_id") in collect_rows(output.read("column_names"))
    assert sorted(collect_rows(output.read("order_statuses"))) == [
        ("canceled",),
        ("delivered",),
    ]
    assert output.read("products_without_outcome").isEmpty()


def test_review_kpis_writes_five_reports(spark, tmp_path):
    output = Warehouse(spark, tmp_path / "out")
    exploration.review_kpis(create_extract_folder(spark, tmp_path / "in"), output.root)
    assert [output.read(name).count() for name in exploration.REVIEW_REPORTS] == [
        2,
        2,
        4,
        1,
        1,
    ]


def test_restore_files_preserves_bytes_and_rejects_path_traversal(spark, tmp_path):
    columns = "file_path string, content string"
    text = "\N{BYTE ORDER MARK}é\r\nno end"
    restore_files(
        spark.createDataFrame([("a/b c.csv.gz", text)], columns), str(tmp_path / "t")
    )
    assert (tmp_path / "t/a/b c.csv.gz").read_bytes() == text.encode()
    with pytest.raises(Exception, match="leads out of the landing folder"):
        restore_files(
            spark.createDataFrame([("../x", "")], columns), str(tmp_path / "t")
        )
    assert not (tmp_path / "x").exists()
