"""Streaming sessionization of each customer's orders by inactivity gap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.times import time_bucket_start
from orderlens.operators.grouping import known
from orderlens.operators.joins import join_stream
from orderlens.schema import ORDERS, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from orderlens.sources.incremental import DELETED_COL, UpsertTable
from orderlens.sources.scratch import cached, materialize, scratch_path
from orderlens.sources.tables import open_store
from orderlens.streaming.job import StreamJob, replay


class PurchaseSessions(StreamJob):
    """Sessionizes a stream of orders to distinguish split baskets from repeat purchases.

    A purchase continues a session if it occurs at most ``gap_minutes`` after the previous one.
    Spark's session windows would need a watermark and drop late orders; here a late order extends
    or merges stored sessions. New purchases are pre-aggregated into gap-sized time buckets, so the
    row count per customer is bounded by the time range, regardless of order volume.
    """

    def __init__(
        self, spark: SparkSession, store: str, output: str, gap_minutes: int = 30
    ):
        super().__init__(spark, output)
        self._tables = open_store(spark, store)
        self._gap_minutes = gap_minutes
        self._sessions = UpsertTable(
            spark,
            f"{output}/sessions",
            f"{CUSTOMER_UNIQUE_ID} string, session_start timestamp_ntz, session_end timestamp_ntz, "
            "purchases bigint",
            key=[CUSTOMER_UNIQUE_ID, "session_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Join orders to unique customer IDs and deduplicate the resulting purchases."""
        customers = known(self._tables.customers, "customer_id", CUSTOMER_UNIQUE_ID)
        customer_lookup = materialize(
            customers.select("customer_id", CUSTOMER_UNIQUE_ID).distinct()
        )
        orders = known(stream, "order_id", PURCHASED_AT)
        purchases = join_stream(
            orders, customer_lookup, "customer_id", history=self._tables.orders
        )
        return purchases.select(
            CUSTOMER_UNIQUE_ID, "order_id", PURCHASED_AT
        ).dropDuplicates()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge new purchases into each customer's stored sessions."""
        buckets = batch_df.groupBy(
            CUSTOMER_UNIQUE_ID,
            time_bucket_start(PURCHASED_AT, self._gap_minutes).alias("slot"),
        ).agg(
            F.min(PURCHASED_AT).alias("session_start"),
            F.max(PURCHASED_AT).alias("session_end"),
            F.expr("count(*) AS purchases"),
        )
        with cached(buckets.drop("slot")) as incoming:
            stored = self._sessions.lookup(
                incoming.select(CUSTOMER_UNIQUE_ID), before=batch_id
            )
            intervals = stored.withColumn("stored", F.lit(True)).unionByName(
                incoming.withColumn("stored", F.lit(False))
            )
            self._sessions.upsert(batch_id, self._merge(intervals))

    def read(self) -> DataFrame:
        """Return all sessions, including those still open."""
        return self._sessions.read()

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus tombstones for stored ones merged into others."""
        time_window = Window.partitionBy(CUSTOMER_UNIQUE_ID).orderBy(
            "session_start", F.desc("stored")
        )
        max_prior_end = F.max("session_end").over(
            time_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_gap = f"session_start - reached <= INTERVAL {self._gap_minutes} MINUTES"
        session_window = Window.partitionBy(CUSTOMER_UNIQUE_ID, "session")
        return (
            intervals.withColumn("reached", max_prior_end)
            .withColumn(DELETED_COL, F.expr(f"({within_gap}) IS TRUE"))
            .withColumn("session", F.count_if(~F.col(DELETED_COL)).over(time_window))
            .withColumns(
                {
                    "session_end": F.max("session_end").over(session_window),
                    "purchases": F.sum("purchases").over(session_window),
                    "unchanged": F.bool_and("stored").over(session_window),
                }
            )
            .filter(f"NOT unchanged AND (stored OR NOT {DELETED_COL})")
        )


def stream_purchase_sessions(spark: SparkSession, store: str) -> DataFrame:
    """Backfill each customer's purchase sessions from stored orders."""
    job = PurchaseSessions(spark, store, scratch_path(spark, "sessions"))
    return job.catch_up(replay(open_store(spark, store).orders, ORDERS))
