"""Statistical significance and financial impact of order failures.

Unlike the published failure rate, these metrics deduplicate finished orders by order ID and report
failures as a share of all finished orders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numbers import (
    exceeds_threshold,
    percent_of,
    total,
    wilson_lower_bound,
)
from orderlens.operators.columns import as_double
from orderlens.operators.grouping import group_by_non_null, sum_by
from orderlens.operators.joins import join_aggregate
from orderlens.operators.ranking import descending_order, rank_small_table
from orderlens.plans import facts
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store


def finished_orders(tables: Tables) -> DataFrame:
    """Return each delivered or failed order ID, flagged ``failed`` if any of its rows failed."""
    outcomes = facts.order_outcomes(tables.orders).filter(
        "is_failed + is_delivered > 0"
    )
    return outcomes.select("order_id", (F.col("is_failed") > 0).alias("failed"))


def significantly_failing_products(
    spark: SparkSession, store: str, *, deviations: float = 3.0
) -> DataFrame:
    """Return products whose share of failed orders is significantly above the overall share.

    Ranking by raw rate favours products that were ordered once and cancelled. Instead, a product is
    included only if ``least_failed_pct``, its Wilson lower bound at a z-score of ``deviations``,
    exceeds the share across all products.
    """
    tables = open_store(spark, store)
    order_products = tables.items.select("order_id", "product_id").distinct()
    product_counts = materialize(
        group_by_non_null(
            join_aggregate(order_products, finished_orders(tables), "order_id"),
            "product_id",
        ).agg(
            F.count_if("failed").alias("failed_orders"),
            F.count("*").alias("finished_orders"),
        )
    )
    overall_rate = product_counts.agg(
        percent_of("sum(failed_orders)", "sum(finished_orders)")
    )
    lower_bound = wilson_lower_bound("failed_orders", "finished_orders", deviations)
    return product_counts.withColumns(
        {
            "failed_pct": percent_of("failed_orders", "finished_orders"),
            "least_failed_pct": 100 * lower_bound,
            "overall_failed_pct": overall_rate.scalar(),
        }
    ).filter(exceeds_threshold("least_failed_pct", "overall_failed_pct"))


def lost_sales_by_category(spark: SparkSession, store: str) -> DataFrame:
    """Rank categories by the total price and freight of their failed items, highest first.

    ``ordered_value`` covers all the category's items in finished orders. Each item is assigned to
    exactly one category or to ``(unknown)``, so the losses sum to the marketplace total.
    """
    tables = open_store(spark, store)
    amount = F.zeroifnull("price") + F.zeroifnull("freight_value")
    measures = {
        "failed_items": F.col("failed").cast("bigint"),
        "lost_value": F.when(F.col("failed"), amount),
        "ordered_value": amount,
    }
    products = (
        join_aggregate(tables.items, finished_orders(tables), "order_id")
        .withColumns(measures)
        .groupBy("product_id")
        .agg(*map(total, measures))
    )
    categories = (
        products.join(facts.get_primary_categories(tables), "product_id", "left")
        .groupBy(facts.category_or_unknown())
        .agg(*map(total, measures))
        .withColumn("lost_pct", percent_of("lost_value", "ordered_value"))
    )
    ranked = rank_small_table(categories, descending_order("lost_value", "category"))
    return as_double(ranked, "lost_value", "ordered_value")


def failure_by_payment_method(spark: SparkSession, store: str) -> DataFrame:
    """Compute the share of failed orders and the amount paid on them per payment method.

    An order with multiple payment methods counts once for each. Payments with a null type are
    excluded.
    """
    tables = open_store(spark, store)
    method_cols = ["payment_type", "in_installments"]
    payments = tables.payments.withColumn(
        "in_installments", F.zeroifnull("payment_installments") > 1
    )
    payment_totals = sum_by(payments, ["order_id", *method_cols], ["payment_value"])
    return (
        join_aggregate(payment_totals, finished_orders(tables), "order_id")
        .groupBy(method_cols)
        .agg(
            F.count_if("failed").alias("failed_orders"),
            F.count("*").alias("finished_orders"),
            percent_of("count_if(failed)", "count(*)").alias("failed_pct"),
            F.expr("double(sum(if(failed, payment_value, 0))) AS paid_on_failed"),
        )
    )
