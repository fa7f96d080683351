"""Sales (payments on delivered orders) aggregated by state, period and category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import percent_of, total
from orderlens.functions.times import month_start
from orderlens.operators.columns import as_double
from orderlens.operators.grouping import known, sum_by
from orderlens.operators.joins import join_aggregate, join_weighted
from orderlens.operators.ranking import (
    DEFAULT_TOP_K,
    descending_order,
    rank_small_table,
    top_k,
)
from orderlens.plans import facts
from orderlens.schema import CATEGORY, CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from orderlens.sources.tables import Tables, open_store


def state_sales(tables: Tables) -> DataFrame:
    """Return the exact ``payment_value`` total for each state with a delivered order."""
    return sum_by(facts.get_customer_sales(tables, STATE), [STATE], ["payment_value"])


def sales_by_state(spark: SparkSession, store: str) -> DataFrame:
    """Rank customer states by descending sales. States with only unpaid orders have sales of 0."""
    sales = state_sales(open_store(spark, store))
    return as_double(
        rank_small_table(sales, descending_order("payment_value", STATE)),
        "payment_value",
    )


def top_states_by_sales(
    spark: SparkSession, store: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` states by sales."""
    sales = state_sales(open_store(spark, store))
    return as_double(
        top_k(sales, descending_order("payment_value", STATE), k), "payment_value"
    )


def monthly_sales_by_state(spark: SparkSession, store: str) -> DataFrame:
    """Compute sales, running total and month-over-month growth per state and purchase month.

    Growth is null if the previous calendar month had no sales.
    """
    orders = facts.get_customer_sales(
        open_store(spark, store), STATE, purchase_month=month_start(PURCHASED_AT)
    ).withColumnRenamed("payment_value", "sales")
    state_window = Window.partitionBy(STATE).orderBy("purchase_month")
    is_consecutive = F.lag("purchase_month").over(state_window) == F.add_months(
        "purchase_month", -1
    )
    return (
        sum_by(orders, [STATE, "purchase_month"], ["sales"])
        .withColumns(
            {
                "running_sales": F.sum("sales").over(state_window),
                "previous": F.when(is_consecutive, F.lag("sales").over(state_window)),
            }
        )
        .withColumn("growth_pct", percent_of("(sales - previous)", "previous"))
        .drop("previous")
        .transform(as_double, "sales", "running_sales")
    )


def sales_cube(spark: SparkSession, store: str) -> DataFrame:
    """Build a cube of sales and unique customer counts by state, payment type and purchase year.

    ``total_level`` is a grouping ID that distinguishes subtotals from null values. It has a bit
    set for each rolled-up dimension: 4 for state, 2 for payment type and 1 for year.
    """
    tables = open_store(spark, store)
    dimensions = (STATE, "payment_type", "purchase_year")
    payments = (
        known(tables.payments, "order_id")
        .groupBy("order_id", "payment_type")
        .agg(total("payment_value"))
    )
    orders = facts.get_delivered_orders(tables).selectExpr(
        "order_id", "customer_id", f"bigint(year({PURCHASED_AT})) AS purchase_year"
    )
    order_payments = join_aggregate(orders, payments, "order_id", "left")
    sales = join_weighted(
        facts.aggregate_by_customer_id(
            order_payments, dimensions[1:], ["payment_value"]
        ),
        known(tables.customers, STATE),
        "customer_id",
        [STATE, CUSTOMER_UNIQUE_ID],
        ["payment_value"],
    )
    masked_dimensions = {
        name: F.expr(f"if(total_level & {bit} = 0, {name}, NULL)")
        for name, bit in zip(dimensions, (4, 2, 1), strict=True)
    }
    # Pre-aggregate to a few rows per customer and repartition by customer, so the eight grouping
    # sets are built within each partition.
    return (
        sales.groupBy(CUSTOMER_UNIQUE_ID, *dimensions)
        .agg(total("payment_value"))
        .repartition(CUSTOMER_UNIQUE_ID)
        .withColumn("total_level", F.expr("explode(sequence(0L, 7L))"))
        .withColumns(masked_dimensions)
        .groupBy(CUSTOMER_UNIQUE_ID, "total_level", *dimensions)
        .agg(total("payment_value"))
        .groupBy("total_level", *dimensions)
        .agg(
            F.expr("double(sum(payment_value)) AS sales"),
            F.count(CUSTOMER_UNIQUE_ID).alias("customer_count"),
        )
    )


def category_sales_allocation(spark: SparkSession, store: str) -> DataFrame:
    """Compute sales per category, allocating delivered orders' payments pro rata by item price.

    Orders are deduplicated, so category totals sum to the payments received. Payments that can't
    be attributed to a priced item with a translated category are allocated to ``(unknown)``.
    """
    tables = open_store(spark, store)
    orders = (
        known(facts.get_delivered_orders(tables), "order_id")
        .select("order_id")
        .distinct()
    )
    payment_totals = sum_by(tables.payments, ["order_id"], ["payment_value"])
    items = join_aggregate(
        tables.items.filter("price > 0"),
        facts.get_primary_categories(tables),
        "product_id",
        "left",
    )
    # One row per order and category keeps window partitions small regardless of item count.
    shares = (
        known(items, "order_id")
        .groupBy("order_id", CATEGORY)
        .agg(total("price"))
        .withColumn(
            "share", F.expr("double(price) / sum(price) OVER (PARTITION BY order_id)")
        )
    )
    return (
        orders.join(payment_totals, "order_id", "left")
        .join(shares, "order_id", "left")
        .groupBy(facts.category_or_unknown())
        .agg(F.expr("sum(coalesce(payment_value, 0) * coalesce(share, 1D)) AS sales"))
    )
