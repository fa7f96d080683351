"""Substitute recommendations for products with failed orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.grouping import group_by_non_null
from orderlens.operators.joins import join_aggregate
from orderlens.operators.proximity import find_nearest_neighbours
from orderlens.plans import facts
from orderlens.schema import CATEGORY
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store

MEASUREMENT_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
FEATURE_COLUMNS = ("price", *MEASUREMENT_COLUMNS)


def build_product_features(tables: Tables) -> DataFrame:
    """Return the category, ``has_failed`` and ``FEATURE_COLUMNS`` of failed or delivered products.

    Each feature is the log of the product's maximum finite positive value, so distances compare
    ratios. Products missing a feature or an English category are dropped.
    """
    items = join_aggregate(
        tables.items, facts.order_outcomes(tables.orders), "order_id", "left"
    )
    order_stats = group_by_non_null(items, "product_id").agg(
        _log_max_finite("price"),
        F.expr("max(is_failed) > 0 AS has_failed"),
        F.expr("max(is_delivered) > 0 AS was_delivered"),
    )
    translated = tables.products.join(
        tables.translation, "product_category_name", "left"
    )
    attributes = group_by_non_null(translated, "product_id").agg(
        F.min(CATEGORY).alias(CATEGORY), *map(_log_max_finite, MEASUREMENT_COLUMNS)
    )
    return (
        order_stats.filter("has_failed OR was_delivered")
        .join(attributes, "product_id")
        .dropna()
    )


def substitute_products(spark: SparkSession, store: str, *, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest substitutes in the same category for each product with a failed order.

    Candidates have at least one delivery and no failures. Distance is based on price, weight and
    dimensions. The search is exact, and ties are broken by ascending product ID.
    """
    features = materialize(build_product_features(open_store(spark, store)))
    points = features.withColumnsRenamed({"product_id": "id", CATEGORY: "group"})
    neighbours = find_nearest_neighbours(
        points.filter("has_failed"), points.filter("NOT has_failed"), FEATURE_COLUMNS, k
    )
    return neighbours.toDF(
        "product_id", "position", "category", "substitute_id", "distance"
    )


def _log_max_finite(name: str) -> Column:
    """Return the log of the column's maximum finite positive value.

    Spark sorts NaN above infinity, so one comparison excludes both.
    """
    value = F.col(name)
    return F.log(F.max(F.when((value > 0) & (value < float("inf")), value))).alias(name)
