"""Data marts for downstream teams: customer profiles, order summaries and status history."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.grouping import known
from orderlens.operators.joins import join_aggregate
from orderlens.plans import facts
from orderlens.plans.orders import MONTH, build_order_summaries, purchase_month
from orderlens.plans.statuses import build_status_history
from orderlens.schema import (
    ITEMS,
    ORDERS,
    PAYMENTS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    STATE,
)
from orderlens.sources.scratch import materialize, scratch_path
from orderlens.sources.tables import Tables, open_store
from orderlens.sources.warehouse import UNKNOWN_PARTITION, Warehouse

PROFILES_TABLE = "customer_profiles"
SUMMARY_TABLE = "order_summary"
HISTORY_TABLE = "order_status_history"


def customer_profiles(tables: Tables) -> DataFrame:
    """Aggregate customer records and orders of any status into one row per unique customer.

    ``latest_state`` comes from the customer's latest purchase with a non-null state. Distinct
    counts are partitioned by the counted id to avoid skew from resellers with many rows.
    """
    customers = (
        known(tables.customers, CUSTOMER_UNIQUE_ID)
        .select(CUSTOMER_UNIQUE_ID, "customer_id", STATE)
        .distinct()
    )
    purchase_times = (
        known(tables.orders, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.expr(f"min({PURCHASED_AT}) AS first"),
            F.expr(f"max({PURCHASED_AT}) AS last"),
        )
    )
    recency_key = f"struct(TIMESTAMP_NTZ '1970-01-01' - last, {STATE})"
    has_time_and_state = f"last IS NOT NULL AND {STATE} IS NOT NULL"
    purchase_stats = (
        join_aggregate(customers, purchase_times, "customer_id")
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.expr("min(first) AS first_purchase"),
            F.expr("max(last) AS last_purchase"),
            F.expr(
                f"min(if({has_time_and_state}, {recency_key}, NULL)).{STATE} AS latest_state"
            ),
        )
    )
    distinct_counts = customers.groupBy(CUSTOMER_UNIQUE_ID).agg(
        F.expr("count(DISTINCT customer_id) AS record_count"),
        F.expr(f"count(DISTINCT {STATE}) AS state_count"),
    )
    profiles = distinct_counts.join(
        facts.count_orders_per_customer(tables.orders, tables),
        CUSTOMER_UNIQUE_ID,
        "left",
    )
    return profiles.join(purchase_stats, CUSTOMER_UNIQUE_ID, "left").fillna(
        0, ["order_count"]
    )


def write_customer_profiles(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Overwrite ``customer_profiles`` and return it."""
    profiles = customer_profiles(open_store(spark, store))
    return Warehouse(spark, output).replace(PROFILES_TABLE, profiles)


def write_order_summary(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Overwrite ``order_summary``, partitioned by purchase month, and return it."""
    summaries = build_order_summaries(open_store(spark, store))
    stored = Warehouse(spark, output).replace(
        SUMMARY_TABLE, summaries, partition_by=MONTH
    )
    return stored.select(*summaries.columns)


def rebuild_summary_month(
    spark: SparkSession, store: str, output: str, month: str
) -> None:
    """Overwrite only the given month partition (``YYYY-MM`` or ``unknown``) of ``order_summary``."""
    if not re.fullmatch(rf"\d{{4}}-\d\d|{UNKNOWN_PARTITION}", month):
        raise ValueError(f"{month!r} is not a month of the form YYYY-MM")
    tables = open_store(spark, store)
    # An order with a row in this month may have another row that assigns it to an earlier month.
    candidate_ids = materialize(
        tables.orders.filter(purchase_month() == month).select("order_id")
    )
    affected_tables = tables.restricted(
        candidate_ids, "order_id", ORDERS, ITEMS, PAYMENTS
    )
    summaries = build_order_summaries(affected_tables).filter(F.col(MONTH) == month)
    Warehouse(spark, output).replace_partition(SUMMARY_TABLE, summaries, MONTH, month)


def write_status_history(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Overwrite ``order_status_history``, which supports point-in-time order status lookups."""
    history = build_status_history(open_store(spark, store).updates)
    return Warehouse(spark, output).replace(HISTORY_TABLE, history)


WRITERS = {
    PROFILES_TABLE: write_customer_profiles,
    SUMMARY_TABLE: write_order_summary,
    HISTORY_TABLE: write_status_history,
}


def customer_profile_table(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run the profile mart and return one row per unique customer."""
    return write_customer_profiles(spark, store, scratch_path(spark, "marts"))


def order_summary_table(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run the order mart and return one row per order with its item and payment totals."""
    return write_order_summary(spark, store, scratch_path(spark, "marts"))


def order_status_history(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run the history mart and return each order's statuses with their validity intervals."""
    return write_status_history(spark, store, scratch_path(spark, "marts"))
