"""Fact joins used by every KPI: orders to payments, and orders to items.

Payments and items are never joined to each other, to avoid many-to-many fan-out. Inputs are not
deduplicated, so every occurrence of a duplicate row is counted.

``payment_facts`` and ``item_facts`` return the row-level joins. Aggregations use the
pre-aggregation helpers below, which produce the same sums without building those rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numbers import total
from orderlens.functions.outcomes import FAILED_STATUSES, flag, is_delivered, is_failed
from orderlens.operators.grouping import group_by_non_null, known, sum_by
from orderlens.operators.joins import join_aggregate, join_weighted, left_join
from orderlens.operators.sets import compute_union_sizes
from orderlens.operators.skew import forget_partitioning, find_keys_to_salt
from orderlens.schema import CATEGORY, CUSTOMER_UNIQUE_ID, STATE
from orderlens.session import run_concurrently
from orderlens.sources.tables import Tables, open_store

OUTCOME_COLUMNS = ("is_failed", "is_delivered")
UNKNOWN_CATEGORY = "(unknown)"


def get_delivered_orders(tables: Tables) -> DataFrame:
    """Return the delivered order rows, which count as sales."""
    return tables.orders.filter(is_delivered())


def with_payment_totals(
    orders: DataFrame, tables: Tables, *, in_place: bool = False
) -> DataFrame:
    """Add ``payment_value``, the sum of each order's payments; null for an unpaid order."""
    totals = sum_by(tables.payments, ["order_id"], ["payment_value"])
    return join_aggregate(orders, totals, "order_id", "left", in_place=in_place)


def with_customers(
    orders: DataFrame, tables: Tables, columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add customer ``columns``, keeping only orders where all of them are non-null."""
    customers = known(tables.customers, *columns)
    return join_weighted(orders, customers, "customer_id", columns, measures)


def aggregate_by_customer_id(
    orders: DataFrame,
    group_cols: Sequence[str] = (),
    measures: Sequence[str] = (),
    *,
    in_place: bool = False,
) -> DataFrame:
    """Aggregate orders to one row per ``customer_id`` and ``group_cols``, summing ``measures``.

    One ID can map to many unique customers, so pre-aggregating avoids duplicating every order for
    each of them. Unless ``in_place`` is set, the next join reshuffles the result so that it can
    split skewed keys.
    """
    valid_orders = known(orders, "customer_id")
    keys = ["customer_id", *group_cols]
    aggregated = (
        valid_orders.groupBy(keys).agg(*map(total, measures))
        if measures
        else valid_orders[keys].distinct()
    )
    return aggregated if in_place else forget_partitioning(aggregated, "customer_id")


def get_customer_sales(
    tables: Tables, *customer_columns: str, **period_columns: Column
) -> DataFrame:
    """Return partial ``payment_value`` sums for delivered orders with non-null ``customer_columns``.

    ``period_columns`` are additional columns derived from each order, such as the month.
    """
    sales = with_payment_totals(get_delivered_orders(tables), tables).withColumns(
        period_columns
    )
    if CUSTOMER_UNIQUE_ID in customer_columns:
        sales = aggregate_by_customer_id(sales, list(period_columns), ["payment_value"])
    return with_customers(sales, tables, customer_columns, ["payment_value"])


def count_orders_per_customer(orders: DataFrame, tables: Tables) -> DataFrame:
    """Count distinct order IDs per unique customer, omitting customers with no ``orders``."""
    customer_ids = tables.customers.select(CUSTOMER_UNIQUE_ID, "customer_id")
    order_counts = compute_union_sizes(
        customer_ids, orders.select("customer_id", "order_id")
    )
    return order_counts.toDF(CUSTOMER_UNIQUE_ID, "order_count")


def count_order_outcomes(orders: DataFrame) -> DataFrame:
    """Add ``is_failed`` and ``is_delivered`` as 0/1 flags."""
    flags = {"is_failed": flag(is_failed()), "is_delivered": flag(is_delivered())}
    return orders.withColumns(flags)


def order_outcomes(
    orders: DataFrame, failed_statuses: Sequence[str] = FAILED_STATUSES
) -> DataFrame:
    """Count the failed and delivered rows for each order ID."""
    return group_by_non_null(orders, "order_id").agg(
        F.count_if(is_failed(failed=failed_statuses)).alias("is_failed"),
        F.count_if(is_delivered()).alias("is_delivered"),
    )


def aggregate_by_product(
    orders: DataFrame,
    items: DataFrame,
    group_cols: Sequence[str] = (),
    measures: Sequence[str] = OUTCOME_COLUMNS,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Join items to aggregated ``orders`` and sum ``measures`` by product and ``group_cols``.

    Partial aggregation reduces a skewed product to one row per task before the shuffle by product.
    """
    order_items = join_aggregate(items, orders, "order_id", in_place=in_place)
    return sum_by(order_items, ["product_id", *group_cols], measures)


def get_product_categories(tables: Tables) -> DataFrame:
    """Join products to their English category, dropping rows without a translation."""
    return tables.products.join(tables.translation, "product_category_name")


def get_primary_categories(tables: Tables) -> DataFrame:
    """Return one category per product, choosing the first by name if there are several."""
    return group_by_non_null(get_product_categories(tables), "product_id").agg(
        F.min(CATEGORY).alias(CATEGORY)
    )


def category_or_unknown() -> Column:
    """Return the English ``category``, with a placeholder for nulls to keep them in the totals."""
    return F.coalesce(CATEGORY, F.lit(UNKNOWN_CATEGORY)).alias("category")


def aggregate_by_category(
    products: DataFrame,
    tables: Tables,
    group_cols: Sequence[str] = (),
    measures: Sequence[str] = OUTCOME_COLUMNS,
) -> DataFrame:
    """Roll up :func:`aggregate_by_product` output by English category and ``group_cols``."""
    categorized = join_weighted(
        products, get_product_categories(tables), "product_id", [CATEGORY], measures
    )
    return sum_by(categorized, [CATEGORY, *group_cols], measures)


def left_join_tables(orders: DataFrame, **tables_by_key: DataFrame) -> DataFrame:
    """Left-join each table in order, using its keyword as the join key and salting hot keys."""
    hot_keys_per_table = run_concurrently(
        orders.sparkSession,
        lambda key: find_keys_to_salt(tables_by_key[key], key),
        tables_by_key,
    )
    for (key, table), hot_keys in zip(
        tables_by_key.items(), hot_keys_per_table, strict=True
    ):
        orders = left_join(orders, table, key, hot=hot_keys)
    return orders


def payment_rows(tables: Tables) -> DataFrame:
    """Left-join delivered orders to payments and customers, keeping all columns."""
    return left_join_tables(
        get_delivered_orders(tables),
        order_id=tables.payments,
        customer_id=tables.customers,
    )


def item_rows(tables: Tables) -> DataFrame:
    """Left-join all orders to items and products, keeping all columns."""
    return left_join_tables(
        tables.orders, order_id=tables.items, product_id=tables.products
    )


def get_translated_item_rows(tables: Tables) -> DataFrame:
    """Return :func:`item_rows` with the English category name, where available."""
    return left_join(item_rows(tables), tables.translation, "product_category_name")


def payment_facts(spark: SparkSession, store: str) -> DataFrame:
    """Return delivered orders joined to their payments and customers.

    Orders without a matching payment or customer are kept, with nulls in the missing columns.
    """
    return payment_rows(open_store(spark, store)).select(
        "order_id",
        "customer_id",
        "payment_sequential",
        "payment_value",
        CUSTOMER_UNIQUE_ID,
        STATE,
    )


def item_facts(spark: SparkSession, store: str) -> DataFrame:
    """Return all orders joined to their items, with item categories and order outcome flags.

    Rows without a matching item, product or translation are kept, with nulls in the missing columns.
    """
    facts = get_translated_item_rows(open_store(spark, store)).select(
        "order_id",
        "order_status",
        "order_item_id",
        "product_id",
        "product_category_name",
        CATEGORY,
    )
    return count_order_outcomes(facts)
