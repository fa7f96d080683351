"""Process the order status feed, handling late, duplicate and out-of-order events.

Updates are ordered by event time and then by ``update_id``, never by arrival time.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.times import SECONDS_PER_HOUR, seconds_between
from orderlens.operators.grouping import known
from orderlens.operators.skew import find_hot_keys
from orderlens.operators.windows import (
    Lead,
    Lag,
    RunningSum,
    range_partition,
    over_groups,
    over_slices,
)
from orderlens.sources.tables import open_store


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep updates with a non-null ``order_id``, ``order_status`` and ``updated_at``."""
    return known(updates, "order_id", "order_status", "updated_at")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each order's ``latest`` update as a struct, along with its minimum ``customer_id``.

    Both are min/max aggregates, so batch results can be merged with ``greatest`` and ``least``.
    """
    return (
        filter_valid_updates(updates)
        .groupBy("order_id")
        .agg(
            F.expr("max(struct(updated_at, update_id, order_status)) AS latest"),
            F.expr("min(customer_id) AS customer_id"),
        )
    )


def detect_status_changes(current_state: DataFrame, updates: DataFrame) -> DataFrame:
    """Return orders whose latest update or customer differs from ``current_state`` after a batch.

    Each row includes ``previous_status`` and ``previous_customer_id``, both null for new orders.
    """
    previous_state = current_state.selectExpr(
        "order_id", "latest AS previous", "customer_id AS previous_customer_id"
    )
    return (
        get_latest_updates(updates)
        .join(previous_state, "order_id", "left")
        .withColumns(
            {
                "latest": F.greatest("latest", "previous"),
                "customer_id": F.least("customer_id", "previous_customer_id"),
                "previous_status": F.col("previous.order_status"),
            }
        )
        .filter("NOT (latest <=> previous AND customer_id <=> previous_customer_id)")
        .drop("previous")
    )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one versioned row per order status interval."""
    return _build_status_intervals(updates).drop("next_status")


def _build_status_intervals(updates: DataFrame) -> DataFrame:
    """Build the rows of :func:`build_status_history` with an additional ``next_status`` column.

    This normally takes one shuffle on ``order_id``. If sampling detects a hot key, the same window
    functions run over sorted range partitions instead to avoid skew.
    """
    partition_cols = ["order_id"]
    sort_cols = ["updated_at", "update_id"]
    events = filter_valid_updates(updates).select(
        *partition_cols, *sort_cols, "order_status"
    )
    if find_hot_keys(events, "order_id"):
        events = range_partition(events.distinct(), [*partition_cols, *sort_cols])
        apply_windows = over_slices
    else:
        apply_windows = partial(over_groups, order=sort_cols)
    status_changes = apply_windows(
        events, partition_cols, {"previous": Lag("order_status")}
    ).filter("previous IS DISTINCT FROM order_status")
    interval_cols = {
        "version": RunningSum("1"),
        "valid_to": Lead("updated_at"),
        "next_status": Lead("order_status"),
    }
    return apply_windows(status_changes, partition_cols, interval_cols).selectExpr(
        "order_id",
        "version",
        "order_status",
        "updated_at AS valid_from",
        "valid_to",
        "next_status",
    )


def status_transitions(spark: SparkSession, store: str) -> DataFrame:
    """Compute status transition counts and mean durations to show where orders stall or fail.

    ``share`` is the fraction of all transitions with the same ``from_status``. A null ``to_status``
    represents orders that are still in ``from_status``.
    """
    intervals = _build_status_intervals(open_store(spark, store).updates)
    avg_seconds = F.sum(seconds_between("valid_from", "valid_to")).cast(
        "double"
    ) / F.count("*")
    from_status_total = F.sum(F.count("*")).over(Window.partitionBy("from_status"))
    return (
        intervals.withColumnsRenamed(
            {"order_status": "from_status", "next_status": "to_status"}
        )
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transitions"),
            (F.count("*") / from_status_total).alias("share"),
            (avg_seconds / SECONDS_PER_HOUR).alias("avg_hours"),
        )
    )
