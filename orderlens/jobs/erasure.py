"""Erase the PII and review text of inactive customers.

Rows, customer IDs and states are preserved, so sales per state don't change. Only the stored
customers and reviews tables are rewritten: the CSV extracts, their archive and previously derived
tables need their own retention policies.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.parsing import named
from orderlens.operators.grouping import group_by_non_null, known, sum_by
from orderlens.operators.joins import join_aggregate, matching
from orderlens.schema import (
    COLUMNS,
    CUSTOMERS,
    ORDERS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
    REVIEWS,
)
from orderlens.session import run_concurrently
from orderlens.sources.scratch import materialize, release, scratch_path
from orderlens.sources.tables import Tables, open_store
from orderlens.sources.warehouse import Warehouse

CUT_OFF = date(2024, 1, 1)
PII_COLUMNS = (CUSTOMER_UNIQUE_ID, "customer_zip_code_prefix", "customer_city")
REVIEW_TEXT_COLUMNS = ("review_comment_title", "review_comment_message")


def find_inactive_customers(
    customers: DataFrame, orders: DataFrame, cut_off: date
) -> DataFrame:
    """Return the unique IDs of customers whose latest purchase is before ``cut_off``.

    Orders of any status count, across all of a customer's ``customer_id`` values. Customers
    without a dated purchase are not considered inactive.
    """
    latest_purchases = group_by_non_null(orders, "customer_id").agg(
        F.max(PURCHASED_AT).alias("latest")
    )
    return (
        join_aggregate(
            known(customers, CUSTOMER_UNIQUE_ID).select(
                CUSTOMER_UNIQUE_ID, "customer_id"
            ),
            latest_purchases,
            "customer_id",
        )
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(F.max("latest").cast("date").alias("latest"))
        .filter(F.col("latest") < cut_off)
        .select(CUSTOMER_UNIQUE_ID)
    )


def erase_inactive(
    spark: SparkSession, store: str, cut_off: date, orders: DataFrame | None = None
) -> None:
    """Rewrite the customers and reviews tables, nulling inactive customers' PII and review text.

    ``orders`` defaults to the store's orders table. An order's review text is erased even if the
    order is shared with an active customer. Reviews are rewritten first, because erasing customer
    PII removes the only link to them. This lets the next run complete an interrupted one, and the
    job is idempotent.
    """
    warehouse = Warehouse(spark, store)
    for table in (REVIEWS, CUSTOMERS):
        warehouse.finish_rewrite(table)
    warehouse.require(REVIEWS, CUSTOMERS)
    tables = open_store(spark, store)
    orders = tables[ORDERS] if orders is None else orders
    inactive_customers = materialize(
        find_inactive_customers(tables.customers, orders, cut_off)
    )
    if not inactive_customers.isEmpty():
        affected_orders = matching(
            orders,
            matching(tables.customers, inactive_customers, CUSTOMER_UNIQUE_ID),
            "customer_id",
        )
        order_ids = affected_orders.select("order_id").distinct()
        warehouse.rewrite(
            REVIEWS,
            _nullify_columns(warehouse.read(REVIEWS), order_ids, REVIEW_TEXT_COLUMNS),
        )
        warehouse.rewrite(
            CUSTOMERS,
            _nullify_columns(
                warehouse.read(CUSTOMERS), inactive_customers, PII_COLUMNS
            ),
        )
    release(inactive_customers)


def inactive_customer_erasure(
    spark: SparkSession, store: str, *, cut_off: date = CUT_OFF
) -> DataFrame:
    """Dry-run the erasure on copies and return all customers with remaining review text counts."""
    source = Warehouse(spark, store)
    scratch = Warehouse(spark, scratch_path(spark, "store"))
    run_concurrently(
        spark,
        lambda table: scratch.replace(table, source.read(table)),
        [CUSTOMERS, REVIEWS],
    )
    orders = open_store(spark, store).orders
    erase_inactive(spark, scratch.root, cut_off, orders)
    return _with_review_text_counts(open_store(spark, scratch.root), orders)


def _nullify_columns(
    df: DataFrame, keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Set ``columns`` to null in rows matching ``keys``, a single column of distinct join keys."""
    (join_key,) = keys.columns
    flagged = join_aggregate(
        df, keys.withColumn("_erased", F.lit(True)), join_key, "left"
    )
    masked_columns = {
        name: F.when(F.isnull("_erased"), named(name)).alias(name) for name in columns
    }
    return flagged.select(
        *(masked_columns.get(name, named(name)) for name in df.columns)
    )


def _with_review_text_counts(tables: Tables, orders: DataFrame) -> DataFrame:
    reviews_with_text = tables.reviews.filter(
        F.coalesce(*REVIEW_TEXT_COLUMNS).isNotNull()
    )
    counts_by_order = group_by_non_null(reviews_with_text, "order_id").agg(
        F.expr("count(*) AS review_texts")
    )
    reviewed_orders = join_aggregate(
        orders[["customer_id", "order_id"]].distinct(), counts_by_order, "order_id"
    )
    counts_by_customer_id = sum_by(reviewed_orders, ["customer_id"], ["review_texts"])
    customers = tables.customers.select(*COLUMNS[CUSTOMERS])
    return join_aggregate(
        customers, counts_by_customer_id, "customer_id", "left"
    ).fillna(0, ["review_texts"])
