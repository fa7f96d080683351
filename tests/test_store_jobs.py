"""Test drift, star schema and erasure jobs against hand-computed results. All PII is synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderlens import schema
from orderlens.cli import main
from orderlens.jobs.drift import column_drift
from orderlens.jobs.erasure import CUT_OFF, erase_inactive
from orderlens.jobs.star_schema import CUSTOMER, publish_star_schema, read_star_schema
from orderlens.sources.extracts import ExtractFolder
from orderlens.sources.tables import open_store
from orderlens.sources.warehouse import UnfinishedRewriteError, Warehouse
from tests.stores import payments, rows
from tests.support import (
    Interrupted,
    assert_same_rows,
    interrupting,
    collect_rows,
    settings,
    work_done,
    write_files,
    write_store,
)


def test_drift_for_numeric_timestamp_and_string_columns(spark, tmp_path):
    stored_tables = {
        schema.PAYMENTS: rows(
            "a,-,card,-,1.00; a,-,card,-,2.00; b,-,cash,-,3.00; -,-,cash,-,4.00"
        ),
        schema.ORDERS: rows("a,-,-,2024-03-10 02:30:00"),
        schema.GEOLOCATION: [(2**53, float("nan"), 0.0), (2**53, 1.5, 0.0)],
    }
    extract_files = {
        f"{schema.PAYMENTS}-1.csv": "payment_type,payment_value\ncard,3\nCash,3x\none,too,many\n",
        f"{schema.PAYMENTS}-2.csv": "payment_value,payment_type\n4.0,card\n,card\n",
        f"{schema.ORDERS}-1.csv": f"{schema.PURCHASED_AT}\n2024-03-10 03:30:00\n2024-03-10\n",
        f"{schema.GEOLOCATION}-1.csv": (
            f"geolocation_zip_code_prefix,geolocation_lat,geolocation_lng\n{2**53 + 1},+15e-1,-0.0"
        ),
    }
    extracts = ExtractFolder(
        spark, write_files(tmp_path / "in", extract_files), list(stored_tables)
    )
    drift_df = column_drift(
        extracts, open_store(spark, write_store(tmp_path / "store", stored_tables))
    )
    drift = {row[:2]: row[2:] for row in collect_rows(drift_df)}
    assert drift[schema.PAYMENTS, "payment_value"] == (4, 4, 0, 2, 0.5)
    assert drift[schema.PAYMENTS, "payment_type"] == (4, 4, 0, 0, 0.5)
    assert drift[schema.PAYMENTS, "order_id"] == (4, 4, 1, 4, None)
    assert drift[schema.ORDERS, schema.PURCHASED_AT] == (1, 2, 0, 1, 1.0)
    assert drift[schema.GEOLOCATION, "geolocation_zip_code_prefix"] == (2, 1, 0, 0, 1.0)
    assert drift[schema.GEOLOCATION, "geolocation_lat"] == (2, 1, 1, 0, 0.0)
    assert drift[schema.GEOLOCATION, "geolocation_lng"] == (2, 1, 0, 0, 0.0)


def compute_payment_drift(spark, base_dir: Path, stored_rows: list, extract_csv: str):
    extract_dir = write_files(
        base_dir / "in", {f"{schema.PAYMENTS}-1.csv": extract_csv}
    )
    store_path = write_store(base_dir / "store", {schema.PAYMENTS: stored_rows})
    return column_drift(
        ExtractFolder(spark, extract_dir, [schema.PAYMENTS]),
        open_store(spark, store_path),
    )


def test_drift_scans_string_value_counts_once(spark, tmp_path):
    num_rows = 500
    stored_rows = [(f"o{i}", 1, "card", 1, i % 2) for i in range(num_rows)]
    execution = work_done(
        spark,
        lambda: compute_payment_drift(spark, tmp_path, stored_rows, "order_id\no1\n"),
    )
    assert execution.rows[0] == (
        schema.PAYMENTS,
        "order_id",
        num_rows,
        1,
        0,
        0,
        pytest.approx(1 - 1 / num_rows),
    )
    assert 2 * num_rows <= execution.scanned < 2.5 * num_rows


def test_drift_distinguishes_nulls_from_equally_frequent_values(spark, tmp_path):
    stored_rows = payments("a,1; a,1; b,2; b,2; -,-; -,-")
    extract_csv = "order_id,payment_value,payment_type\na,1,card\nb,2\nc,2\nd,2\n,\n"
    assert [
        row[1:]
        for row in collect_rows(
            compute_payment_drift(spark, tmp_path, stored_rows, extract_csv)
        )
    ] == [
        ("order_id", 6, 5, 2, 1, 0.5),
        ("payment_sequential", 6, 5, 6, 5, None),
        ("payment_type", 6, 5, 6, 4, None),
        ("payment_installments", 6, 5, 6, 5, None),
        ("payment_value", 6, 5, 2, 1, 0.25),
    ]


def test_drift_handles_empty_inputs(spark, tmp_path):
    drift_rows = collect_rows(compute_payment_drift(spark, tmp_path, [], "order_id\n"))
    assert [row[2:] for row in drift_rows] == [(0, 0, 0, 0, None)] * 5


def test_surrogate_keys_are_stable_and_never_reused(spark, tmp_path):
    output_path = str(tmp_path / "star")

    def publish_and_get_keys(
        run_name: str, customers: str, amount: int
    ) -> dict[str, int]:
        tables = {
            schema.CUSTOMERS: rows(customers),
            schema.ORDERS: rows(
                "o,z,delivered,2024-02-02 10:00; o,-,canceled,2024-02-01 23:59"
            ),
            schema.PAYMENTS: payments(f"o,{amount}"),
        }
        assert (
            main(
                ["publish-star", write_store(tmp_path / run_name, tables), output_path],
                spark,
            )
            == 0
        )
        return {
            row[1]: row[0]
            for row in collect_rows(Warehouse(spark, output_path).read(CUSTOMER.table))
        }

    assert publish_and_get_keys("first", "m; z; z; -", 1) == {None: 0, "m": 1, "z": 2}
    assert publish_and_get_keys("second", "a; m", 2) == {None: 0, "m": 1, "a": 3}
    assert publish_and_get_keys("third", "z; b", 3) == {None: 0, "z": 2, "b": 4}
    unknown_member = (0, None, None)
    assert collect_rows(read_star_schema(spark, output_path)) == [
        (
            "payment",
            "o",
            date(2024, 2, 1),
            "failed",
            2,
            "z",
            None,
            *unknown_member,
            *unknown_member,
            Decimal(3),
        )
    ]


PII_STORE = {
    schema.CUSTOMERS: [
        ("c1", "secret person", 11, "secret town", "SP"),
        ("c2", "returned", 22, "b", "RJ"),
        ("c3", "returned", 33, "c", "RJ"),
        ("c4", "undated", 44, "d", "MG"),
    ],
    schema.ORDERS: rows(
        "shared,c1,delivered,2023-12-31 23:59:59; shared,c2,delivered,2023-01-01;"
        "old,c2,delivered,2023-01-01; new,c3,canceled,2024-01-01; never,c4,delivered,-"
    ),
    schema.REVIEWS: [
        ("r1", "shared", 1, "secret title", "secret text"),
        ("r2", "old", 5, "a", "b"),
    ],
}


@pytest.mark.parametrize(
    ("table", "write"), [(schema.REVIEWS, 2), (schema.CUSTOMERS, 5)]
)
def test_interrupted_erasure_resumes_and_purges_pii_from_disk(
    spark, tmp_path, table, write
):
    store_path = write_store(tmp_path, PII_STORE)
    warehouse = Warehouse(spark, store_path)
    with pytest.raises(Interrupted), interrupting(Warehouse, "replace", write):
        erase_inactive(spark, store_path, CUT_OFF)
    # Simulate a partially written table.
    Path(warehouse.path(table)).write_bytes(b"")
    with pytest.raises(UnfinishedRewriteError):
        warehouse.require(table)

    for _ in range(2):
        assert main(["erase", store_path, "--before", str(CUT_OFF)], spark) == 0
        assert_same_rows(
            collect_rows(warehouse.read(schema.CUSTOMERS)),
            [("c1", None, None, None, "SP"), *PII_STORE[schema.CUSTOMERS][1:]],
        )
        assert_same_rows(
            [row[:5] for row in collect_rows(warehouse.read(schema.REVIEWS))],
            [("r1", "shared", 1, None, None), PII_STORE[schema.REVIEWS][1]],
        )
    parquet_files = [path for path in tmp_path.rglob("*.parquet") if path.is_file()]
    assert not any(
        "secret" in str(pq.read_table(path).to_pylist()) for path in parquet_files
    )


@pytest.mark.parametrize(
    ("table", "row", "shuffles"),
    [
        (schema.ITEMS, ("o", 1, "p", "s"), 6),
        (schema.PAYMENTS, ("o", 1, "card", 1, 5), 2),
    ],
)
def test_facts_are_shuffled_only_on_their_own_join_keys(
    spark, tmp_path, table, row, shuffles
):
    num_rows = 1000
    tables = {
        schema.CUSTOMERS: rows("c"),
        schema.PRODUCTS: rows("p"),
        schema.SELLERS: rows("s"),
        schema.ORDERS: rows("o,c,delivered"),
        table: [row] * num_rows,
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        execution = work_done(
            spark, lambda: publish_star_schema(spark, write_store(tmp_path, tables))
        )
    assert (
        len(execution.rows) == num_rows
        and execution.shuffled < (shuffles + 0.5) * num_rows
    )
