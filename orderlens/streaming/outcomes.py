"""Streaming jobs over order status updates: failure rates, hourly outcomes and overdue shipments.

Events can arrive weeks late, so none of these jobs uses a watermark: a late event corrects the
stored result instead of being dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.outcomes import SHIPPED, flag, is_delivered, is_failed
from orderlens.functions.times import time_bucket_start
from orderlens.jobs.sales_refresh import StatusLedger
from orderlens.operators.grouping import group_by_non_null, known, sum_by
from orderlens.operators.joins import join_aggregate
from orderlens.operators.skew import forget_partitioning
from orderlens.plans import facts
from orderlens.plans.failures import FAILURE_RATE, with_failure_rate
from orderlens.schema import CATEGORY, PRODUCTS, UPDATES
from orderlens.sources.incremental import DELETED_COL, BatchTable, UpsertTable
from orderlens.sources.scratch import materialize, release, scratch_path
from orderlens.sources.tables import open_store
from orderlens.streaming.job import StreamJob, replay


class CategoryFailureRates(StreamJob):
    """Maintains failure rates per category, counting each order's items under its latest status.

    Only orders changed by a micro-batch are joined to their items. Their counts are subtracted
    from the previous status and added to the new one.
    """

    def __init__(self, spark: SparkSession, store: str, output: str):
        super().__init__(spark, output)
        self._tables = open_store(spark, store)
        self._ledger = StatusLedger(spark, f"{output}/statuses")
        self._rates = BatchTable(
            spark,
            f"{output}/category_rates",
            f"{CATEGORY} string, is_failed bigint, is_delivered bigint, {FAILURE_RATE} double",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the micro-batch's outcome deltas to the previous counts."""
        order_deltas = self._ledger.advance(batch_id, batch_df).select(
            "order_id",
            (flag(is_failed()) - flag(is_failed("previous_status"))).alias("is_failed"),
            (flag(is_delivered()) - flag(is_delivered("previous_status"))).alias(
                "is_delivered"
            ),
        )
        product_deltas = materialize(
            facts.aggregate_by_product(order_deltas, self._tables.items)
        )
        pruned_tables = self._tables.restricted(product_deltas, "product_id", PRODUCTS)
        category_deltas = facts.aggregate_by_category(product_deltas, pruned_tables)
        counts = (
            self._rates.latest(before=batch_id)
            .drop(FAILURE_RATE)
            .unionByName(category_deltas)
        )
        self._rates.write(
            batch_id,
            with_failure_rate(sum_by(counts, [CATEGORY], facts.OUTCOME_COLUMNS)),
        )
        release(product_deltas)

    def read(self) -> DataFrame:
        """Return the outcome counts and failure rate for each category."""
        return self._rates.latest()


class HourlyOutcomes(StreamJob):
    """Maintains hourly counts of updates, failures and deliveries over deduplicated events.

    An event received more than ``late_after_hours`` after its event time counts only as late.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, late_after_hours: int = 24):
        super().__init__(spark, output)
        self._late_after_hours = late_after_hours
        self._hours = UpsertTable(
            spark,
            f"{output}/hourly_outcomes",
            "hour_start timestamp_ntz, updates bigint, is_failed bigint, is_delivered bigint, "
            "late_updates bigint",
            key=["hour_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate events by ``update_id`` and compute running counts per hour."""
        is_late = F.expr(
            f"received_at - updated_at > INTERVAL {self._late_after_hours} HOURS"
        )
        return (
            known(stream, "updated_at")
            .dropDuplicates(["update_id"])
            .groupBy(time_bucket_start("updated_at", minutes=60).alias("hour_start"))
            .agg(
                F.count_if(~is_late).alias("updates"),
                F.count_if(~is_late & is_failed()).alias("is_failed"),
                F.count_if(~is_late & is_delivered()).alias("is_delivered"),
                F.count_if(is_late).alias("late_updates"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the hours whose counts changed."""
        self._hours.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        """Return the counts for every hour with at least one update."""
        return self._hours.read()


class OverdueShipments(StreamJob):
    """Flags orders neither delivered nor failed within ``allowed_days`` of their first shipment.

    Deadlines are compared with the maximum event time seen so far. A late event can move a shipment
    earlier and change which outcome closes it, so ``milestones`` retains all shipment and outcome
    events. The ``watchlist`` table holds shipments without an on-time outcome and flags overdue ones.
    """

    def __init__(self, spark: SparkSession, output: str, allowed_days: int = 14):
        super().__init__(spark, output)
        self._deadline = f"shipped_at + INTERVAL {allowed_days} DAYS"
        self._clock = BatchTable(spark, f"{output}/clock", "updated_at timestamp_ntz")
        self._milestones = UpsertTable(
            spark,
            f"{output}/milestones",
            "order_id string, is_shipment boolean, updated_at timestamp_ntz",
            key=["order_id", "is_shipment", "updated_at"],
        )
        self._watchlist = UpsertTable(
            spark,
            f"{output}/watchlist",
            "order_id string, shipped_at timestamp_ntz, closed_at timestamp_ntz, overdue boolean",
            key=["order_id"],
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the micro-batch's orders and flag any others now past their deadline."""
        updates = known(batch_df, "order_id", "updated_at")
        is_overdue = F.expr(self._deadline) < self._advance_clock(updates, batch_id)
        self._milestones.upsert(batch_id, _milestones(updates))
        changed_ids = self._milestones.changes(batch_id).select("order_id").distinct()
        recomputed = _summarize_shipments(
            self._milestones.lookup(changed_ids, before=batch_id + 1)
        )
        newly_overdue = (
            self._watchlist.read(before=batch_id)
            .filter(~F.col("overdue") & is_overdue)
            .join(changed_ids, "order_id", "left_anti")
            .drop("overdue")
        )
        closed_on_time = F.expr(f"(closed_at <= {self._deadline}) IS TRUE")
        changes = recomputed.unionByName(newly_overdue)
        self._watchlist.upsert(
            batch_id,
            changes.withColumns({"overdue": is_overdue, DELETED_COL: closed_on_time}),
        )

    def read(self) -> DataFrame:
        """Return overdue shipments with the timestamp of their late outcome, if any."""
        return self._watchlist.read().filter("overdue").drop("overdue")

    def _advance_clock(self, updates: DataFrame, batch_id: int) -> Column:
        """Store the maximum event time seen so far and return it as a scalar subquery."""
        event_times = updates.select("updated_at").union(
            self._clock.latest(before=batch_id)
        )
        self._clock.write(
            batch_id, event_times.agg(F.max("updated_at").alias("updated_at"))
        )
        return self._clock.latest(before=batch_id + 1).scalar()


def stream_category_failure_rates(spark: SparkSession, store: str) -> DataFrame:
    """Backfill category failure rates from stored updates, using each order's latest status."""
    job = CategoryFailureRates(spark, store, scratch_path(spark, "rates"))
    return job.catch_up(replay(open_store(spark, store).updates, UPDATES))


def stream_hourly_order_outcomes(spark: SparkSession, store: str) -> DataFrame:
    """Backfill hourly update, failure and delivery counts from stored status updates."""
    job = HourlyOutcomes(spark, scratch_path(spark, "hours"))
    return job.catch_up(replay(open_store(spark, store).updates, UPDATES))


def stream_overdue_shipments(spark: SparkSession, store: str) -> DataFrame:
    """Backfill shipments with no outcome within 14 days from stored status updates."""
    job = OverdueShipments(spark, scratch_path(spark, "shipments"))
    return job.catch_up(replay(open_store(spark, store).updates, UPDATES))


def _milestones(updates: DataFrame) -> DataFrame:
    """Return the distinct shipment and outcome events in ``updates``."""
    is_shipment = F.col("order_status") == SHIPPED
    events = updates.filter(is_shipment | is_delivered() | is_failed())
    return events.select(
        "order_id", is_shipment.alias("is_shipment"), "updated_at"
    ).distinct()


def _summarize_shipments(milestones: DataFrame) -> DataFrame:
    """Return each shipped order's first shipment time and first outcome time at or after it."""
    first_shipments = group_by_non_null(
        milestones.filter("is_shipment"), "order_id"
    ).agg(F.expr("min(updated_at) AS shipped_at"))
    close_condition = "NOT is_shipment AND updated_at >= shipped_at"
    return (
        join_aggregate(milestones, first_shipments, "order_id")
        .transform(forget_partitioning, "order_id")
        .groupBy("order_id", "shipped_at")
        .agg(F.expr(f"min(updated_at) FILTER (WHERE {close_condition}) AS closed_at"))
    )
