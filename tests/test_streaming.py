"""Test streaming jobs with restarts, replayed batches and late-arriving events."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderlens import schema
from orderlens.sources import filesystem
from orderlens.sources.incremental import UpsertTable
from orderlens.streaming.job import read_table_stream
from orderlens.streaming.outcomes import (
    CategoryFailureRates,
    HourlyOutcomes,
    OverdueShipments,
)
from orderlens.streaming.payments import (
    LifetimeValues,
    PaymentFileIngest,
    read_payment_file_stream,
)
from orderlens.streaming.sessions import PurchaseSessions
from tests.support import (
    build_arrow_table,
    assert_matches_definition,
    interrupting,
    collect_rows,
    write_files,
)

JOBS = {
    "stream_customer_lifetime_value": (LifetimeValues, schema.PAYMENTS, True),
    "stream_category_failure_rates": (CategoryFailureRates, schema.UPDATES, True),
    "stream_hourly_order_outcomes": (HourlyOutcomes, schema.UPDATES, False),
    "stream_overdue_shipments": (OverdueShipments, schema.UPDATES, False),
    "stream_purchase_sessions": (PurchaseSessions, schema.ORDERS, True),
}


class LandingDirectory:
    """A streaming source directory that receives a table's rows one Parquet file at a time."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.folder, self.table = folder, table
        self.stream = read_table_stream(spark, str(folder), table, files_per_batch=1)

    def land(self, rows):
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(build_arrow_table(self.table, rows), self.folder / file_name)
        return self.stream


@pytest.mark.parametrize("name", JOBS)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, stores, tmp_path, name
):
    job_class, table, needs_store = JOBS[name]
    paths = [stores["messy"]] * needs_store + [str(tmp_path / "out")]
    source_rows = pq.read_table(f"{stores['messy']}/{table}.parquet").to_pylist()
    landing_dir = LandingDirectory(spark, tmp_path / "in", table)
    landing_dir.land(source_rows[0::3])
    with interrupting(job_class, "write_batch", call=2, after=True):
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            job_class(spark, *paths).catch_up(landing_dir.land(source_rows[1::3]))
    result_df = job_class(spark, *paths).catch_up(landing_dir.land(source_rows[2::3]))
    assert_matches_definition(result_df, name, stores["messy"])


def test_each_payment_file_is_loaded_exactly_once(spark, tmp_path):
    # The malformed record is synthetic test data.
    csv_text = "payment_value,order_id\n5,o1\n1,o2,extra\n"
    input_dir = write_files(
        tmp_path / "in",
        {"order_payments_dataset-1.csv": csv_text, "notes.csv": csv_text},
    )
    job = PaymentFileIngest(spark, str(tmp_path / "out"))
    with interrupting(PaymentFileIngest, "write_batch", after=True):
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            job.catch_up(read_payment_file_stream(spark, input_dir))
    write_files(tmp_path / "in", {"order_payments_dataset-2.csv": csv_text})
    for _ in range(2):
        loaded_df = job.catch_up(read_payment_file_stream(spark, input_dir))
        assert sorted(
            collect_rows(loaded_df.select("file_path", "order_id", "payment_value"))
        ) == [
            ("in/order_payments_dataset-1.csv", "o1", 5),
            ("in/order_payments_dataset-2.csv", "o1", 5),
        ]
    assert job.malformed.read().count() == 2


def test_overdue_flag_is_set_by_event_time_and_cleared_by_late_delivery_event(
    spark, tmp_path
):
    landing_dir = LandingDirectory(spark, tmp_path / "in", schema.UPDATES)
    job = OverdueShipments(spark, str(tmp_path / "out"))

    def get_overdue_ids_after(*updates):
        stream_df = landing_dir.land(
            [(0, order_id, None, status, ts) for order_id, status, ts in updates]
        )
        return [row.order_id for row in job.catch_up(stream_df).collect()]

    assert (
        get_overdue_ids_after(
            ("a", "shipped", "2024-01-01"), ("b", "created", "2024-01-15")
        )
        == []
    )
    assert get_overdue_ids_after(("b", None, "2024-01-15 00:00:01")) == ["a"]
    assert get_overdue_ids_after(("a", "delivered", "2024-01-15")) == []


def test_late_arriving_order_merges_two_sessions(spark, stores, tmp_path):
    landing_dir = LandingDirectory(spark, tmp_path / "in", schema.ORDERS)
    job = PurchaseSessions(spark, stores["small"], str(tmp_path / "out"))
    start, middle, end = (
        datetime(2024, 3, 10, *hour_minute)
        for hour_minute in ((1, 45), (2, 15), (2, 45))
    )
    separate_df = job.catch_up(
        landing_dir.land([("o1", "c1", None, start), ("o2", "c2", None, end)])
    )
    assert separate_df.count() == 2
    merged_df = job.catch_up(landing_dir.land([("o3", "c3", None, middle)]))
    assert collect_rows(merged_df) == [("u1", start, end, 3)]


def test_upsert_table_matches_reference_dict_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key string, value int", ["key"], snapshot_every=2
    )
    expected = {}
    batches = [{"a": 1, "b": 1}, {"a": None}, {"c": 3}, {"a": 4}, {"b": None}]
    for batch_id, changes in enumerate(batches):
        rows = [(key, value, value is None) for key, value in changes.items()]
        changes_df = spark.createDataFrame(
            rows, "key string, value int, deleted boolean"
        )
        expected_before = dict(expected)
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value
        }
        for _ in range(1 + batch_id % 2):
            table.upsert(batch_id, changes_df)
        assert dict(table.read().collect()) == expected
        assert dict(table.read(before=batch_id).collect()) == expected_before


def test_upsert_table_finds_latest_snapshot_without_listing_files(
    spark, tmp_path, monkeypatch
):
    table = UpsertTable(spark, str(tmp_path), "id bigint", ["id"], snapshot_every=2)
    monkeypatch.delattr(filesystem, "matching")
    for batch_id in range(3):
        table.upsert(batch_id, spark.range(batch_id, batch_id + 1))
    assert sorted(collect_rows(table.read(before=3))) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("chosen", [False, True])
def test_state_store_uses_rocksdb_unless_provider_is_configured(
    spark, tmp_path, chosen
):
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    on_heap_provider = session.conf.get(provider_key)
    if chosen:
        session.conf.set(provider_key, on_heap_provider)
    landing_dir = LandingDirectory(session, tmp_path / "in", schema.UPDATES)
    stream_df = landing_dir.land([(1, "o", None, None, "2024-01-01")])
    query = HourlyOutcomes(session, str(tmp_path / "out")).start(stream_df)
    query.awaitTermination()
    metrics = query.lastProgress.stateOperators[0].customMetrics
    assert any(name.startswith("rocksdb") for name in metrics) != chosen
    assert session.conf.get(provider_key) == on_heap_provider
