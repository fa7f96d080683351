"""Order-level summaries and reconciliation of item totals against payments.

Orders, items and payments are each aggregated to one row per order before joining. This prevents
fan-out and lets the joins reuse the partitioning of the aggregates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.outcomes import is_delivered, is_failed
from orderlens.functions.times import format_month
from orderlens.operators.columns import as_double
from orderlens.operators.grouping import group_by_non_null
from orderlens.schema import PURCHASED_AT
from orderlens.sources.tables import Tables, open_store
from orderlens.sources.warehouse import UNKNOWN_PARTITION

MONTH = "purchase_month"
TOTAL_COLUMNS = ("item_count", "items_total", "payment_count", "paid_total")
RECONCILIATION_TOLERANCE = "0.01"


def purchase_month(timestamp_expr: str = PURCHASED_AT) -> Column:
    """Return an order's partition value: ``YYYY-MM``, or ``unknown`` if the timestamp is null."""
    return F.coalesce(format_month(timestamp_expr), F.lit(UNKNOWN_PARTITION))


def aggregate_item_totals(tables: Tables) -> DataFrame:
    """Compute the item count and exact sum of price and freight per order ID."""
    return group_by_non_null(tables.items, "order_id").agg(
        F.expr("count(*) AS item_count"),
        F.expr(
            "coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS items_total"
        ),
    )


def aggregate_payment_totals(tables: Tables) -> DataFrame:
    """Compute the payment count and exact payment total per order ID."""
    return group_by_non_null(tables.payments, "order_id").agg(
        F.expr("count(*) AS payment_count"),
        F.expr("coalesce(sum(payment_value), 0) AS paid_total"),
    )


def build_order_summaries(tables: Tables) -> DataFrame:
    """Return the month, outcome and totals per order ID. A failed status takes precedence."""
    outcome = (
        F.when(F.bool_or(is_failed()), "failed")
        .when(F.bool_or(is_delivered()), "delivered")
        .otherwise("other")
    )
    return (
        group_by_non_null(tables.orders, "order_id")
        .agg(
            purchase_month(f"min({PURCHASED_AT})").alias(MONTH),
            outcome.alias("outcome"),
        )
        .join(aggregate_item_totals(tables), "order_id", "left")
        .join(aggregate_payment_totals(tables), "order_id", "left")
        .fillna(0, TOTAL_COLUMNS)
        .transform(as_double, "items_total", "paid_total")
    )


def payment_reconciliation(spark: SparkSession, store: str) -> DataFrame:
    """Return orders that lack items or payments, or whose totals differ by more than a cent."""
    tables = open_store(spark, store)
    finding_expr = (
        "CASE WHEN payment_count = 0 THEN 'no_payments' WHEN item_count = 0 THEN 'no_items' "
        f"WHEN difference > {RECONCILIATION_TOLERANCE} THEN 'overpaid' "
        f"WHEN difference < -{RECONCILIATION_TOLERANCE} THEN 'underpaid' END AS finding"
    )
    amount_cols = ("items_total", "paid_total", "difference")
    return (
        aggregate_item_totals(tables)
        .join(aggregate_payment_totals(tables), "order_id", "full")
        .fillna(0, TOTAL_COLUMNS)
        .withColumn("difference", F.expr("paid_total - items_total"))
        .selectExpr("order_id", finding_expr, *amount_cols)
        .filter("finding IS NOT NULL")
        .transform(as_double, *amount_cols)
    )
