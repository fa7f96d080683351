"""Failure rates: cancelled or unavailable items per 100 delivered items.

Counts are at item grain, not order grain: a cancelled order of three units is three failures.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import exceeds_threshold
from orderlens.functions.outcomes import FAILED_STATUSES, failure_rate
from orderlens.functions.times import epoch_day
from orderlens.operators.columns import filter_above_mean
from orderlens.operators.grouping import group_by_non_null, sum_by
from orderlens.operators.joins import can_shuffle_hash_join, join_aggregate
from orderlens.operators.ranking import (
    DEFAULT_TOP_K,
    descending_order,
    rank_large_table,
    rank_small_table,
    top_k,
)
from orderlens.plans import facts
from orderlens.schema import CATEGORY, ORDERS, PURCHASED_AT, STATE
from orderlens.sources.tables import Tables, open_store

FAILURE_RATE = "failed_rate_pct"
AVERAGE_FAILURE_RATE = "average_failure_rate"
WATCHED_PRODUCTS = (
    "eb960b2bbc54ea8460c058a857d97099",
    "44c1046c91f56fef3660b1de603c11bb",
)


def with_failure_rate(counts: DataFrame) -> DataFrame:
    """Add the failure rate, computed from the ``is_failed`` and ``is_delivered`` counts."""
    return counts.withColumn(FAILURE_RATE, failure_rate())


def category_rates(
    tables: Tables, failed: Sequence[str] = FAILED_STATUSES, *, probe_keys: bool = False
) -> DataFrame:
    """Compute outcome counts and failure rate per English category, dropping items without one.

    For stored tables, ``probe_keys`` first checks for skewed order IDs and reduces shuffling if
    there are none.
    """
    in_place = probe_keys and can_shuffle_hash_join(
        tables.items, tables.orders, "order_id"
    )
    orders = facts.order_outcomes(tables.orders, failed)
    products = facts.aggregate_by_product(orders, tables.items, in_place=in_place)
    return with_failure_rate(facts.aggregate_by_category(products, tables))


def count_product_outcomes(
    tables: Tables, failed: Sequence[str] = FAILED_STATUSES
) -> DataFrame:
    """Count failed and delivered items per ordered product.

    Counts are multiplied by the product's number of catalogue rows, or by one if it has none.
    """
    product_counts = facts.aggregate_by_product(
        facts.order_outcomes(tables.orders, failed), tables.items
    )
    listing_counts = group_by_non_null(tables.products, "product_id").agg(
        F.expr("count(*) AS listings")
    )
    return product_counts.join(listing_counts, "product_id", "left").selectExpr(
        "product_id",
        *(
            f"{column} * coalesce(listings, 1) AS {column}"
            for column in facts.OUTCOME_COLUMNS
        ),
    )


def compute_product_failure_rates(
    tables: Tables, failed: Sequence[str] = FAILED_STATUSES
) -> DataFrame:
    """Compute outcome counts and failure rate per ordered product."""
    return with_failure_rate(count_product_outcomes(tables, failed))


def filter_without_outcome(product_counts: DataFrame) -> DataFrame:
    """Keep products whose failed and delivered counts are both zero."""
    return product_counts.filter("is_failed = 0 AND is_delivered = 0")


def category_failure_rates(spark: SparkSession, store: str) -> DataFrame:
    """Return failed and delivered item counts per category, ranked by descending failure rate."""
    return rank_small_table(
        category_rates(open_store(spark, store)),
        descending_order(FAILURE_RATE, CATEGORY),
    )


def top_failing_categories(
    spark: SparkSession, store: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` categories with the highest failure rate."""
    return top_k(
        category_rates(open_store(spark, store)),
        descending_order(FAILURE_RATE, CATEGORY),
        k,
    )


def average_failure_rate(spark: SparkSession, store: str) -> DataFrame:
    """Compute the unweighted mean of the category failure rates."""
    return category_rates(open_store(spark, store)).agg(
        F.avg(FAILURE_RATE).alias(AVERAGE_FAILURE_RATE)
    )


def categories_above_average(spark: SparkSession, store: str) -> DataFrame:
    """Return categories whose failure rate exceeds the mean across categories."""
    rates = category_rates(open_store(spark, store))
    return filter_above_mean(rates, FAILURE_RATE, AVERAGE_FAILURE_RATE).drop(
        AVERAGE_FAILURE_RATE
    )


def product_failure_rates(spark: SparkSession, store: str) -> DataFrame:
    """Return failed and delivered item counts per ordered product, ranked by failure rate."""
    return rank_large_table(
        compute_product_failure_rates(open_store(spark, store)),
        descending_order(FAILURE_RATE, "product_id"),
    )


def top_failing_products(
    spark: SparkSession, store: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` products with the highest failure rate, regardless of sales volume."""
    return top_k(
        compute_product_failure_rates(open_store(spark, store)),
        descending_order(FAILURE_RATE, "product_id"),
        k,
    )


def top_never_failed_products(
    spark: SparkSession, store: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` products by delivery count among those with no failures."""
    products = compute_product_failure_rates(open_store(spark, store)).filter(
        "is_failed = 0"
    )
    return top_k(products, descending_order("is_delivered", "product_id"), k)


def top_never_delivered_products(
    spark: SparkSession, store: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` products by failure count among those with no deliveries."""
    products = compute_product_failure_rates(open_store(spark, store)).filter(
        "is_delivered = 0"
    )
    return top_k(products, descending_order("is_failed", "product_id"), k)


def products_without_outcome(spark: SparkSession, store: str) -> DataFrame:
    """Return ordered products that have no failed or delivered items yet."""
    tables = open_store(spark, store)
    # Skip the catalogue join, since duplicate listings cannot change a zero count.
    product_counts = facts.aggregate_by_product(
        facts.order_outcomes(tables.orders), tables.items
    )
    return with_failure_rate(filter_without_outcome(product_counts))


def product_failure_lookup(
    spark: SparkSession, store: str, *, product_ids: Sequence[str] = WATCHED_PRODUCTS
) -> DataFrame:
    """Return counts and failure rates for ``product_ids``, aggregating only orders containing them."""
    tables = open_store(spark, store)
    product_filter = F.col("product_id").isin(*product_ids)
    filtered_tables = tables.restricted(
        tables.items.filter(product_filter), "order_id", ORDERS
    )
    return compute_product_failure_rates(filtered_tables).filter(product_filter)


def failure_hotspots_by_state(spark: SparkSession, store: str) -> DataFrame:
    """For each customer state, return categories whose failure rate exceeds their overall rate."""
    tables = open_store(spark, store)
    orders_with_state = facts.with_customers(
        facts.count_order_outcomes(tables.orders),
        tables,
        [STATE],
        facts.OUTCOME_COLUMNS,
    )
    orders = sum_by(orders_with_state, ["order_id", STATE], facts.OUTCOME_COLUMNS)
    counts = facts.aggregate_by_category(
        facts.aggregate_by_product(orders, tables.items, [STATE]), tables, [STATE]
    )
    category_total_exprs = [
        f"sum({column}) OVER (PARTITION BY {CATEGORY})"
        for column in facts.OUTCOME_COLUMNS
    ]
    return (
        with_failure_rate(counts.select(STATE, CATEGORY, *facts.OUTCOME_COLUMNS))
        .withColumn("category_rate_pct", failure_rate(*category_total_exprs))
        .filter(exceeds_threshold(FAILURE_RATE, "category_rate_pct"))
    )


def products_above_category_average(spark: SparkSession, store: str) -> DataFrame:
    """Return products whose failure rate exceeds the mean product rate in their category.

    A product listed in multiple categories is evaluated in each of them.
    """
    tables = open_store(spark, store)
    product_counts = facts.aggregate_by_product(
        facts.order_outcomes(tables.orders), tables.items
    )
    rates = with_failure_rate(
        facts.aggregate_by_category(product_counts, tables, ["product_id"])
    )
    # Use a join instead of a window to avoid skew: one category may hold much of the catalogue.
    averages = rates.groupBy(CATEGORY).agg(
        F.avg(FAILURE_RATE).alias("category_average_pct")
    )
    rates_with_average = join_aggregate(rates, averages, CATEGORY)
    return rates_with_average.filter(
        exceeds_threshold(FAILURE_RATE, "category_average_pct")
    )


def rolling_category_failure_rate(
    spark: SparkSession, store: str, *, days: int = 28
) -> DataFrame:
    """Compute rolling counts and failure rate over calendar ``days`` per category and purchase date."""
    tables = open_store(spark, store)
    date_cols = ["purchase_date"]
    orders_with_date = tables.orders.withColumn(
        "purchase_date", F.to_date(PURCHASED_AT)
    )
    orders = sum_by(
        facts.count_order_outcomes(orders_with_date),
        ["order_id", *date_cols],
        facts.OUTCOME_COLUMNS,
    )
    daily_counts = facts.aggregate_by_category(
        facts.aggregate_by_product(orders, tables.items, date_cols), tables, date_cols
    )
    rolling_window = (
        Window.partitionBy(CATEGORY)
        .orderBy(epoch_day("purchase_date"))
        .rangeBetween(1 - days, 0)
    )
    return with_failure_rate(
        daily_counts.withColumns(
            {
                column: F.sum(column).over(rolling_window)
                for column in facts.OUTCOME_COLUMNS
            }
        )
    )
