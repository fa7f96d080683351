"""Intermediate KPI views, one for each step from raw table to report.

Use these to debug a metric by tracing where rows were dropped, duplicated or relabelled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numbers import format_percent, percent_of
from orderlens.operators.columns import (
    filter_above_mean,
    as_double,
    relabel,
    scale_by_max,
    update_where,
)
from orderlens.operators.grouping import sum_by
from orderlens.operators.ranking import (
    DEFAULT_TOP_K,
    descending_order,
    rank_large_table,
    ascending_order,
    top_k,
)
from orderlens.plans import customers, facts, failures
from orderlens.plans.customers import LIFETIME_VALUE
from orderlens.plans.failures import AVERAGE_FAILURE_RATE, FAILURE_RATE
from orderlens.schema import CUSTOMER_UNIQUE_ID, STATE
from orderlens.sources.tables import open_store

ONLY_FAILED = "is_delivered = 0 AND is_failed > 0"
INFINITE_RATE_SENTINEL = -1.0


def delivered_order_rows(spark: SparkSession, store: str) -> DataFrame:
    """Return the orders that count as sales: those whose status is exactly ``delivered``."""
    return facts.get_delivered_orders(open_store(spark, store))


def payment_amounts(spark: SparkSession, store: str) -> DataFrame:
    """Select the ``order_id`` and ``payment_value`` columns used to compute sales."""
    return open_store(spark, store).payments.select("order_id", "payment_value")


def orders_with_payments(
    spark: SparkSession, store: str, *, delivered_only: bool = True
) -> DataFrame:
    """Left join orders to payments, keeping unpaid orders."""
    tables = open_store(spark, store)
    orders = facts.get_delivered_orders(tables) if delivered_only else tables.orders
    return facts.left_join_tables(orders, order_id=tables.payments)


def payments_with_customers(spark: SparkSession, store: str) -> DataFrame:
    """Return delivered orders with all payment and customer columns."""
    return facts.payment_rows(open_store(spark, store))


def _sum_payments_by_order(spark: SparkSession, store: str) -> DataFrame:
    return sum_by(open_store(spark, store).payments, ["order_id"], ["payment_value"])


def order_payment_totals(spark: SparkSession, store: str) -> DataFrame:
    """Sum payments by order ID."""
    return as_double(_sum_payments_by_order(spark, store), "payment_value")


def order_payment_totals_by_type(spark: SparkSession, store: str) -> DataFrame:
    """Sum payments by order ID and non-null payment type."""
    payments = open_store(spark, store).payments
    totals = sum_by(payments, ["order_id", "payment_type"], ["payment_value"])
    return as_double(totals, "payment_value")


def orders_by_payment_total(spark: SparkSession, store: str) -> DataFrame:
    """Rank and sort all paid orders by descending payment total."""
    ranked = rank_large_table(
        _sum_payments_by_order(spark, store),
        descending_order("payment_value", "order_id"),
    )
    return as_double(ranked, "payment_value").orderBy("position")


def largest_orders(
    spark: SparkSession, store: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` orders by payment total."""
    top_orders = top_k(
        _sum_payments_by_order(spark, store),
        descending_order("payment_value", "order_id"),
        k,
    )
    return as_double(top_orders, "payment_value")


def customer_record_values(spark: SparkSession, store: str) -> DataFrame:
    """Return the lifetime value (total sales) of each ``customer_id``."""
    return as_double(
        customers.lifetime_value_by_customer_id(open_store(spark, store)),
        LIFETIME_VALUE,
    )


def customer_record_ranking(spark: SparkSession, store: str) -> DataFrame:
    """Rank each ``customer_id`` by descending lifetime value."""
    lifetime_values = customers.lifetime_value_by_customer_id(open_store(spark, store))
    return as_double(
        rank_large_table(
            lifetime_values, descending_order(LIFETIME_VALUE, "customer_id")
        ),
        LIFETIME_VALUE,
    )


def state_means_and_counts(spark: SparkSession, store: str) -> DataFrame:
    """Return the mean lifetime value and unique customer count per state, before ranking."""
    return customers.state_values(open_store(spark, store))


def state_metric_maxima(spark: SparkSession, store: str) -> DataFrame:
    """Return the maxima used to scale the two state metrics."""
    maxima = (
        F.max(metric).alias(f"max_{metric}") for metric in customers.STATE_METRICS
    )
    return customers.state_values(open_store(spark, store)).agg(*maxima)


def scaled_lifetime_values(spark: SparkSession, store: str) -> DataFrame:
    """Return each unique customer's lifetime value, both raw and scaled by the maximum."""
    lifetime_values = customers.lifetime_values(
        open_store(spark, store), CUSTOMER_UNIQUE_ID
    )
    return scale_by_max(as_double(lifetime_values, LIFETIME_VALUE), LIFETIME_VALUE)


def unlabelled_state_metrics(spark: SparkSession, store: str) -> DataFrame:
    """Unpivot the scaled state metrics, identifying each metric by its column name."""
    scaled = customers.state_metrics_scaled(spark, store)
    return customers.unpivot_metrics(scaled, STATE).drop("raw_value")


def labelled_state_metrics(spark: SparkSession, store: str) -> DataFrame:
    """Unpivot the scaled state metrics, identifying each metric by its legend label."""
    return relabel(
        unlabelled_state_metrics(spark, store), "metric", customers.METRIC_LABELS
    )


def orders_flagged_failed(spark: SparkSession, store: str) -> DataFrame:
    """Flag each order row with ``is_failed``: 1 for any failed status, otherwise 0."""
    flagged = facts.count_order_outcomes(open_store(spark, store).orders)
    return flagged.select("order_id", "order_status", "is_failed")


def orders_flagged_delivered(spark: SparkSession, store: str) -> DataFrame:
    """Flag each order row with ``is_delivered``: 1 if delivered, otherwise 0."""
    flagged = facts.count_order_outcomes(open_store(spark, store).orders)
    return flagged.select("order_id", "order_status", "is_delivered")


def orders_with_items(spark: SparkSession, store: str) -> DataFrame:
    """Left join all orders to items, keeping orders without items."""
    tables = open_store(spark, store)
    return facts.left_join_tables(tables.orders, order_id=tables.items)


def items_with_products(spark: SparkSession, store: str) -> DataFrame:
    """Return all orders with their item and product columns."""
    return facts.item_rows(open_store(spark, store))


def items_with_categories(spark: SparkSession, store: str) -> DataFrame:
    """Return all orders with their item and product columns and the English category name."""
    return facts.get_translated_item_rows(open_store(spark, store))


def product_outcome_counts(spark: SparkSession, store: str) -> DataFrame:
    """Count failed and delivered items per ordered product."""
    return failures.count_product_outcomes(open_store(spark, store))


def products_with_only_failures(spark: SparkSession, store: str) -> DataFrame:
    """Return products with failures but no deliveries, whose failure rate is 100 by convention."""
    return product_outcome_counts(spark, store).filter(ONLY_FAILED)


def product_failure_ratios(spark: SparkSession, store: str) -> DataFrame:
    """Compute the raw ratio of failures per 100 deliveries, or null if there are no deliveries."""
    counts = product_outcome_counts(spark, store)
    return counts.withColumn(FAILURE_RATE, percent_of("is_failed", "is_delivered"))


def marked_failure_ratios(spark: SparkSession, store: str) -> DataFrame:
    """Return the raw failure ratios, marking infinite ratios with the sentinel value -1."""
    ratios = product_failure_ratios(spark, store)
    return update_where(
        ratios, FAILURE_RATE, F.expr(ONLY_FAILED), INFINITE_RATE_SENTINEL
    )


def completed_failure_ratios(spark: SparkSession, store: str) -> DataFrame:
    """Fill null ratios with 100 if there are failures or 0 if not, flagged as ``by_convention``."""
    ratios = product_failure_ratios(spark, store).withColumn(
        "by_convention", F.isnull(FAILURE_RATE)
    )
    ratios = update_where(
        ratios, FAILURE_RATE, F.expr("by_convention AND is_failed > 0"), 100.0
    )
    return update_where(
        ratios, FAILURE_RATE, F.expr("by_convention AND is_failed = 0"), 0.0
    )


def unranked_product_rates(spark: SparkSession, store: str) -> DataFrame:
    """Return outcome counts and the failure rate per ordered product, before ranking."""
    return failures.compute_product_failure_rates(open_store(spark, store))


def product_rate_labels(spark: SparkSession, store: str) -> DataFrame:
    """Return each product's failure rate and the formatted percentage label used in titles."""
    rates = unranked_product_rates(spark, store)
    return rates.select(
        "product_id", FAILURE_RATE, format_percent(FAILURE_RATE).alias("label")
    )


def average_product_rate(spark: SparkSession, store: str) -> DataFrame:
    """Compute the unweighted mean failure rate across products."""
    return unranked_product_rates(spark, store).agg(
        F.avg(FAILURE_RATE).alias(AVERAGE_FAILURE_RATE)
    )


def products_above_average(spark: SparkSession, store: str) -> DataFrame:
    """Return products with an above-average failure rate."""
    return filter_above_mean(
        unranked_product_rates(spark, store), FAILURE_RATE, AVERAGE_FAILURE_RATE
    )


def products_by_rising_rate(spark: SparkSession, store: str) -> DataFrame:
    """Rank and sort all ordered products by ascending failure rate."""
    ranked = rank_large_table(
        unranked_product_rates(spark, store),
        ascending_order(FAILURE_RATE, "product_id"),
    )
    return ranked.orderBy("position")
