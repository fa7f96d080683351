"""Data profiling and quality checks for the raw tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.functions.numbers import total
from orderlens.operators.columns import as_double, deduplicate_rows, nan_to_null
from orderlens.operators.grouping import group_by_non_null
from orderlens.operators.joins import join_aggregate
from orderlens.operators.ranking import DEFAULT_TOP_K, preview
from orderlens.sources.tables import open_store
from orderlens.sources.warehouse import Warehouse

# Joins used by the KPIs: name -> (left table, right table, join key).
KPI_JOINS = {
    "orders_payments": (schema.ORDERS, schema.PAYMENTS, "order_id"),
    "orders_items": (schema.ORDERS, schema.ITEMS, "order_id"),
    "orders_customers": (schema.ORDERS, schema.CUSTOMERS, "customer_id"),
    "items_products": (schema.ITEMS, schema.PRODUCTS, "product_id"),
    "products_translation": (
        schema.PRODUCTS,
        schema.TRANSLATION,
        "product_category_name",
    ),
}


def table_scan(
    spark: SparkSession, store: str, *, table: str = schema.ORDERS
) -> DataFrame:
    """Read a full table by name, without any transformations."""
    return Warehouse(spark, store).read(table)


def preview_rows(
    spark: SparkSession,
    store: str,
    *,
    table: str = schema.CUSTOMERS,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the first ``count`` rows of a table, ordered by all columns for determinism."""
    return preview(Warehouse(spark, store).read(table), count)


def distinct_values(
    spark: SparkSession,
    store: str,
    *,
    table: str = schema.ORDERS,
    column: str = "order_status",
) -> DataFrame:
    """Return the distinct values of a column, including null and misspellings."""
    return Warehouse(spark, store).read(table).select(column).distinct()


def table_without_nan(
    spark: SparkSession, store: str, *, table: str = schema.PRODUCTS
) -> DataFrame:
    """Read a table and replace NaN with null."""
    return nan_to_null(Warehouse(spark, store).read(table))


def drop_duplicate_rows(
    spark: SparkSession, store: str, *, table: str = schema.GEOLOCATION
) -> DataFrame:
    """Read a table, replace NaN with null and deduplicate its rows."""
    return deduplicate_rows(Warehouse(spark, store).read(table))


def payments_by_order_status(spark: SparkSession, store: str) -> DataFrame:
    """Count order and payment rows and sum payments per raw order status, including null."""
    tables = open_store(spark, store)
    payments = group_by_non_null(tables.payments, "order_id").agg(
        F.expr("count(*) AS payment_rows"), total("payment_value")
    )
    return (
        join_aggregate(tables.orders, payments, "order_id", "left")
        .groupBy("order_status")
        .agg(
            F.expr("count(*) AS order_rows"),
            total("payment_rows"),
            total("payment_value"),
        )
        .transform(as_double, "payment_value")
    )


def audit_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Return a one-row summary of a left join's unmatched rows and fan-out, without running it."""
    key_counts = (
        left.selectExpr(f"{join_key} AS key", "true AS is_left")
        .union(right.selectExpr(join_key, "false"))
        .groupBy("key")
        .agg(
            F.expr("count_if(is_left) AS lefts"),
            F.expr("count_if(NOT is_left) AS rights"),
        )
    )
    metric_exprs = {
        "left_rows": "lefts",
        "left_null_keys": "if(key IS NULL, lefts, 0)",
        "left_unmatched": "if(key IS NOT NULL AND rights = 0, lefts, 0)",
        "right_unmatched": "if(key IS NULL OR lefts = 0, rights, 0)",
        "right_repeated_keys": "if(key IS NOT NULL AND rights > 1, 1, 0)",
        "joined_rows": "if(key IS NULL OR rights = 0, lefts, lefts * rights)",
    }
    return key_counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items())
    )


def join_key_audit(spark: SparkSession, store: str) -> DataFrame:
    """Report unmatched rows and fan-out for each join in ``KPI_JOINS``."""
    tables = open_store(spark, store)
    audits = (
        audit_join(tables[left], tables[right], join_key).select(
            F.lit(name).alias("join_name"), "*"
        )
        for name, (left, right, join_key) in KPI_JOINS.items()
    )
    return reduce(DataFrame.union, audits)
