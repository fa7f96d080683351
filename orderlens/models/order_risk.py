"""Predict an order's failure risk at the time of purchase."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.outcomes import is_delivered, is_failed
from orderlens.models import fitting
from orderlens.operators.grouping import group_by_non_null, known
from orderlens.operators.joins import join_aggregate
from orderlens.schema import PURCHASED_AT
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store

ITEM_KEYS = ("product_id", "category", "seller_id")
SMOOTHING_ROWS = 40
FEATURES = (
    *(f"{key}_effect" for key in (*ITEM_KEYS, "payment_type")),
    "item_count IS NULL",
    "payment_count IS NULL",
    "ln(item_count)",
    "ln(payment_count)",
    "log1p(abs(paid_total))",
)


def order_failure_model(
    spark: SparkSession, store: str, *, cutoff: date = fitting.DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the failure probability of each order placed on or after ``cutoff``.

    Failed means cancelled or unavailable. A logistic regression is trained on earlier finished
    orders, using order size and target encodings of sellers, products, categories and payment
    types. ``is_failed``, null while the order is open, is returned for evaluation only.
    """
    tables = open_store(spark, store)
    outcome = (
        F.when(F.bool_or(is_failed()), 1)
        .when(F.bool_or(is_delivered()), 0)
        .cast("bigint")
    )
    orders = group_by_non_null(tables.orders, "order_id").agg(
        F.expr(f"date(min({PURCHASED_AT})) >= DATE '{cutoff}' AS is_new"),
        outcome.alias("is_failed"),
    )
    dated_orders = known(orders, "is_new")
    orders = materialize(
        dated_orders.withColumn("label", F.expr("if(is_new, NULL, is_failed)"))
    )
    labelled_orders = fitting.add_folds_and_deviations(orders)
    order_features = materialize(
        orders.join(
            _build_item_features(tables, labelled_orders), "order_id", "left"
        ).join(_build_payment_features(tables, labelled_orders), "order_id", "left")
    )
    dataset = fitting.assemble_features(order_features, FEATURES)
    return fitting.predict_probability(dataset, dataset.filter("is_new")).selectExpr(
        "order_id", "is_failed", "probability AS failure_probability"
    )


def _build_item_features(tables: Tables, labelled_orders: DataFrame) -> DataFrame:
    """Compute the item count and mean product, category and seller target encodings per order."""
    categories = group_by_non_null(tables.products, "product_id").agg(
        F.expr("min(product_category_name) AS category")
    )
    labelled_items = tables.items.join(labelled_orders, "order_id")
    product_seller_stats = fitting.aggregate_fold_stats(
        labelled_items, "product_id", "seller_id"
    )
    fold_stats = materialize(
        join_aggregate(product_seller_stats, categories, "product_id", "left")
    )
    # Combine all product-level encodings first so that items are joined on product_id only once.
    product_encodings = join_aggregate(
        categories,
        fitting.compute_target_encodings(fold_stats, "category", SMOOTHING_ROWS),
        "category",
        "left",
    ).join(
        fitting.compute_target_encodings(fold_stats, "product_id", SMOOTHING_ROWS),
        "product_id",
        "full",
    )
    items = join_aggregate(
        tables.items, product_encodings, "product_id", "left"
    ).select(
        "order_id",
        "seller_id",
        fitting.select_fold_encoding("product_id"),
        fitting.select_fold_encoding("category"),
    )
    return group_by_non_null(
        fitting.add_target_encoding(items, fold_stats, "seller_id", SMOOTHING_ROWS),
        "order_id",
    ).agg(
        F.expr("count(*) AS item_count"),
        *(F.expr(f"avg({key}_effect) AS {key}_effect") for key in ITEM_KEYS),
    )


def _build_payment_features(tables: Tables, labelled_orders: DataFrame) -> DataFrame:
    """Compute the payment count, total paid and mean payment type target encoding per order."""
    labelled_payments = tables.payments.join(labelled_orders, "order_id")
    fold_stats = materialize(
        fitting.aggregate_fold_stats(labelled_payments, "payment_type")
    )
    payments = fitting.add_target_encoding(
        tables.payments, fold_stats, "payment_type", SMOOTHING_ROWS
    )
    return group_by_non_null(payments, "order_id").agg(
        F.expr("count(*) AS payment_count"),
        F.expr("sum(double(payment_value)) AS paid_total"),
        F.expr("avg(payment_type_effect) AS payment_type_effect"),
    )
