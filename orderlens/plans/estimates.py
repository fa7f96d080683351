"""Approximate metrics from mergeable sketches, which shuffle fixed-size summaries instead of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.outcomes import is_failed
from orderlens.functions.times import epoch_day
from orderlens.operators.grouping import group_by_non_null
from orderlens.plans import facts
from orderlens.plans.customers import LIFETIME_VALUE, lifetime_values
from orderlens.schema import CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store

# HyperLogLog sketch of unique customers with 2^14 registers (0.8% standard error). IDs are hashed
# first because the sketch ignores empty strings.
CUSTOMER_HLL_EXPR = f"hll_sketch_agg(xxhash64({CUSTOMER_UNIQUE_ID}), 14)"
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def _get_buyers(tables: Tables, *group_cols: str) -> DataFrame:
    orders = facts.get_delivered_orders(tables).withColumn(
        "purchase_date", F.to_date(PURCHASED_AT)
    )
    return facts.with_customers(
        facts.aggregate_by_customer_id(orders, group_cols),
        tables,
        [STATE, CUSTOMER_UNIQUE_ID],
        [],
    )


def approx_customer_count_by_state(spark: SparkSession, store: str) -> DataFrame:
    """Estimate the number of unique customers with a delivered order in each state."""
    return (
        _get_buyers(open_store(spark, store))
        .groupBy(STATE)
        .agg(F.expr(f"hll_sketch_estimate({CUSTOMER_HLL_EXPR}) AS customer_count"))
    )


def approx_rolling_active_customers(
    spark: SparkSession, store: str, *, days: int = 30
) -> DataFrame:
    """Estimate unique buyers over the trailing ``days`` for each state and purchase date.

    Builds one sketch per state and day, then merges the sketches over a rolling window.
    """
    daily_buyers = _get_buyers(open_store(spark, store), "purchase_date")
    daily_sketches = group_by_non_null(daily_buyers, STATE, "purchase_date").agg(
        F.expr(f"{CUSTOMER_HLL_EXPR} AS people")
    )
    rolling_window = (
        Window.partitionBy(STATE)
        .orderBy(epoch_day("purchase_date"))
        .rangeBetween(1 - days, 0)
    )
    active_customers = F.hll_sketch_estimate(
        F.hll_union_agg("people").over(rolling_window)
    )
    return daily_sketches.select(
        STATE, "purchase_date", active_customers.alias("active_customers")
    )


def approx_customer_value_quantiles(
    spark: SparkSession,
    store: str,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate percentiles of the customer lifetime value distribution in each state."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        F.col(LIFETIME_VALUE).cast("double"), probabilities, QUANTILE_ACCURACY
    )
    percentile_array = F.lit(list(percentiles)).cast("array<bigint>")
    return (
        lifetime_values(open_store(spark, store), STATE, CUSTOMER_UNIQUE_ID)
        .groupBy(STATE)
        .agg(
            F.expr("count(*) AS customer_count"),
            percentile_array.alias("percentile"),
            quantiles.alias(LIFETIME_VALUE),
        )
        .select(
            STATE,
            "customer_count",
            F.inline(F.arrays_zip("percentile", LIFETIME_VALUE)),
        )
        .select(STATE, "percentile", "customer_count", LIFETIME_VALUE)
    )


def approx_frequent_failed_products(
    spark: SparkSession, store: str, *, one_in: int = 1000
) -> DataFrame:
    """Return products that account for at least ``1 / one_in`` of all failed items.

    Despite the name, the counts are exact. A sketch would need one row per pair of failed order row
    and item, so each item is instead weighted by its order's failed row count.
    """
    tables = open_store(spark, store)
    orders = facts.order_outcomes(tables.orders.filter(is_failed()))
    failure_counts = materialize(
        facts.aggregate_by_product(orders, tables.items, measures=["is_failed"])
    )
    counts_with_total = failure_counts.withColumn(
        "total_failed", failure_counts.agg(F.sum("is_failed")).scalar()
    )
    return counts_with_total.filter(f"is_failed * {one_in} >= total_failed")
