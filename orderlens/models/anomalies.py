"""Detect outlier orders that can distort sales and lifetime value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.outcomes import is_delivered
from orderlens.operators.columns import as_double
from orderlens.operators.grouping import group_by_non_null
from orderlens.operators.joins import join_aggregate
from orderlens.plans.orders import (
    TOTAL_COLUMNS,
    aggregate_item_totals,
    aggregate_payment_totals,
)
from orderlens.schema import CUSTOMER_UNIQUE_ID, STATE
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store

_PAYMENT_MISMATCH_EXPR = (
    "abs(paid_total - items_total) / greatest(least(paid_total, items_total), 1)"
)
# Maps each flag reason to its metric expression and the minimum factor that counts as one standard
# deviation. This floor matters when nearly all orders have the same value.
SIGNALS = {
    "large_payment": ("abs(paid_total)", 1.5),
    "many_payments": ("payment_count", 1.5),
    "large_basket": ("item_count", 1.5),
    "payment_mismatch": (
        f"if(item_count > 0 AND payment_count > 0, {_PAYMENT_MISMATCH_EXPR}, 0)",
        1.3,
    ),
    "net_refund": ("greatest(-paid_total, 0)", 1.5),
}
# Interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349


def unusual_order_detection(
    spark: SparkSession, store: str, *, threshold: float = 3.5
) -> DataFrame:
    """Flag orders with an outlying amount, payment count, basket size, payment mismatch or refund.

    Each metric gets a robust z-score on a log scale, based on the median and IQR so that outliers
    can't mask one another. ``reasons`` lists the signals that score above ``threshold`` and
    ``score`` is the maximum. ``state_sales_pct`` is the order's share of its state's delivered
    sales, counting each order once, and shows how much it can distort that total.
    """
    orders = materialize(_build_order_features(open_store(spark, store)))
    scores = {
        reason: F.expr(
            f"(log1p({metric}) - typical['{reason}'].median)"
            f" / greatest(typical['{reason}'].spread, ln({min_factor}))"
        )
        for reason, (metric, min_factor) in SIGNALS.items()
    }
    flagged = (
        orders.withColumn("typical", _compute_signal_baselines(orders).scalar())
        .withColumns(scores)
        .withColumn("score", F.greatest(*scores))
        .filter(F.col("score") > threshold)
    )
    state_sales = group_by_non_null(orders.filter("delivered"), STATE).agg(
        F.expr("sum(paid_total) AS sales")
    )
    reasons = F.concat_ws(
        ",", *(F.when(F.col(name) > threshold, name) for name in SIGNALS)
    )
    return join_aggregate(flagged, state_sales, STATE, "left").select(
        "order_id",
        CUSTOMER_UNIQUE_ID,
        STATE,
        *TOTAL_COLUMNS,
        reasons.alias("reasons"),
        "score",
        F.expr(
            "try_divide(100D * if(delivered, paid_total, 0), sales) AS state_sales_pct"
        ),
    )


def _compute_signal_baselines(orders: DataFrame) -> DataFrame:
    """Compute a map from each reason to its metric's log-scale ``median`` and ``spread``.

    Values are counted in 1% bins, so there are at most a few thousand bins.
    """
    bin_exprs = (
        f"rint(100 * log1p({metric})) / 100 AS {name}"
        for name, (metric, _) in SIGNALS.items()
    )
    spread_expr = f"(quartiles[2] - quartiles[0]) / {NORMAL_IQR}"
    baseline_expr = f"struct(quartiles[1] AS median, {spread_expr} AS spread)"
    return (
        orders.selectExpr(*bin_exprs)
        .unpivot([], list(SIGNALS), "reason", "step")
        .groupBy("reason", "step")
        .count()
        .groupBy("reason")
        .agg(F.expr("percentile(step, array(0.25, 0.5, 0.75), count) AS quartiles"))
        .selectExpr(f"map_from_entries(collect_list(struct(reason, {baseline_expr})))")
    )


def _build_order_features(tables: Tables) -> DataFrame:
    """Return one row per order id with its totals and a single customer."""
    customers = group_by_non_null(tables.customers, "customer_id").agg(
        F.min(CUSTOMER_UNIQUE_ID).alias(CUSTOMER_UNIQUE_ID), F.min(STATE).alias(STATE)
    )
    orders = (
        group_by_non_null(tables.orders, "order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.bool_or(is_delivered()).alias("delivered"),
        )
        .join(aggregate_item_totals(tables), "order_id", "left")
        .join(aggregate_payment_totals(tables), "order_id", "left")
        .fillna(0, TOTAL_COLUMNS)
        .transform(as_double, "items_total", "paid_total")
    )
    return join_aggregate(orders, customers, "customer_id", "left")
