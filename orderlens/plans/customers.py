"""Customer lifetime value: each customer's total spend on delivered orders.

A *customer record* (``customer_id``) is usually created per order. A *unique customer*
(``customer_unique_id``) may have many records, in more than one state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numbers import money_mean, total
from orderlens.operators.columns import as_double, relabel, scale_by_max
from orderlens.operators.grouping import known, sum_by
from orderlens.operators.joins import can_shuffle_hash_join, join_weighted
from orderlens.operators.ranking import (
    DEFAULT_TOP_K,
    descending_order,
    rank_small_table,
    top_k,
    top_k_per_group,
)
from orderlens.operators.windows import (
    GroupSum,
    RunningSum,
    range_partition,
    over_slices,
)
from orderlens.plans import facts
from orderlens.schema import CUSTOMER_UNIQUE_ID, STATE
from orderlens.sources.tables import Tables, open_store

LIFETIME_VALUE = "customer_lifetime_value"
STATE_METRICS = ("avg_customer_value", "customer_count")
# Legend labels for the two scaled state metrics.
METRIC_LABELS = {
    "avg_customer_value_scaled": "Avg Customer Value (scaled)",
    "customer_count_scaled": "Customer Count (scaled)",
}


def lifetime_values(tables: Tables, *group_cols: str) -> DataFrame:
    """Compute exact lifetime value grouped by customer columns. Unpaid orders contribute 0."""
    sales = sum_by(
        facts.get_customer_sales(tables, *group_cols), group_cols, ["payment_value"]
    )
    return sales.withColumnRenamed("payment_value", LIFETIME_VALUE)


def lifetime_value_by_customer_id(tables: Tables) -> DataFrame:
    """Compute exact lifetime value per ``customer_id``, even for ids not in the customers table."""
    order_payments = facts.with_payment_totals(
        facts.get_delivered_orders(tables), tables
    )
    totals = sum_by(order_payments, ["customer_id"], ["payment_value"])
    return totals.withColumnRenamed("payment_value", LIFETIME_VALUE)


def state_values(tables: Tables) -> DataFrame:
    """Compute mean lifetime value and unique customer count per state."""
    return (
        lifetime_values(tables, STATE, CUSTOMER_UNIQUE_ID)
        .groupBy(STATE)
        .agg(
            money_mean(f"sum({LIFETIME_VALUE})", "count(*)").alias(
                "avg_customer_value"
            ),
            F.expr("count(*) AS customer_count"),
        )
    )


def state_kpis(tables: Tables, *, probe_keys: bool = False) -> DataFrame:
    """Compute each state's sales and :func:`state_values` metrics, running the joins only once.

    Records with a null ``customer_unique_id`` count towards sales only, so ``customer_count`` can
    be 0. For stored tables, ``probe_keys`` checks for hot join keys first and shuffles less where
    there are none.
    """
    orders = facts.get_delivered_orders(tables)
    measures = ["payment_value"]
    hash_join_payments = probe_keys and can_shuffle_hash_join(
        tables.orders, tables.payments, "order_id"
    )
    hash_join_customers = probe_keys and can_shuffle_hash_join(
        tables.customers, tables.orders, "customer_id"
    )
    order_payments = facts.with_payment_totals(
        orders, tables, in_place=hash_join_payments
    )
    record_totals = facts.aggregate_by_customer_id(
        order_payments, measures=measures, in_place=hash_join_customers
    )
    customers_with_state = known(tables.customers, STATE)
    identified_sales_sql = (
        f"sum(payment_value) FILTER (WHERE {CUSTOMER_UNIQUE_ID} IS NOT NULL)"
    )
    return (
        join_weighted(
            record_totals,
            customers_with_state,
            "customer_id",
            [STATE, CUSTOMER_UNIQUE_ID],
            measures,
            in_place=hash_join_customers,
        )
        .groupBy(STATE, CUSTOMER_UNIQUE_ID)
        .agg(total("payment_value"))
        .groupBy(STATE)
        .agg(
            money_mean(identified_sales_sql, f"count({CUSTOMER_UNIQUE_ID})").alias(
                "avg_customer_value"
            ),
            F.count(CUSTOMER_UNIQUE_ID).alias("customer_count"),
            total("payment_value"),
        )
    )


def unpivot_metrics(scaled_df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot state metrics to one row per state and ``metric``, with raw and scaled values."""
    metrics = scaled_df.unpivot(
        [*id_cols, *STATE_METRICS], list(METRIC_LABELS), "metric", "scaled_value"
    )
    raw_value_sql = "if(metric = 'customer_count_scaled', customer_count, avg_customer_value) AS raw_value"
    return metrics.selectExpr(*id_cols, "metric", raw_value_sql, "scaled_value")


def customer_lifetime_value(spark: SparkSession, store: str) -> DataFrame:
    """Return lifetime value per unique customer, with one row for each state they bought in."""
    return as_double(
        lifetime_values(open_store(spark, store), STATE, CUSTOMER_UNIQUE_ID),
        LIFETIME_VALUE,
    )


def customer_value_by_state(spark: SparkSession, store: str) -> DataFrame:
    """Return mean lifetime value and unique customer count per state, highest mean first."""
    states = state_values(open_store(spark, store))
    return rank_small_table(states, descending_order("avg_customer_value", STATE))


def top_states_by_customer_value(
    spark: SparkSession, store: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` states with the highest mean lifetime value."""
    states = state_values(open_store(spark, store))
    return top_k(states, descending_order("avg_customer_value", STATE), k)


def top_customer_records(
    spark: SparkSession, store: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` customer records by spend."""
    records = lifetime_value_by_customer_id(open_store(spark, store))
    return as_double(
        top_k(records, descending_order(LIFETIME_VALUE, "customer_id"), k),
        LIFETIME_VALUE,
    )


def top_unique_customers(
    spark: SparkSession, store: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` unique customers by total spend, including records with no state."""
    customers = lifetime_values(open_store(spark, store), CUSTOMER_UNIQUE_ID)
    return as_double(
        top_k(customers, descending_order(LIFETIME_VALUE, CUSTOMER_UNIQUE_ID), k),
        LIFETIME_VALUE,
    )


def top_customers_per_state(
    spark: SparkSession, store: str, *, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` unique customers by spend in each state."""
    customers = lifetime_values(open_store(spark, store), STATE, CUSTOMER_UNIQUE_ID)
    top_customers = top_k_per_group(
        customers, [STATE], descending_order(LIFETIME_VALUE, CUSTOMER_UNIQUE_ID), k
    )
    return as_double(
        top_customers.select(STATE, "position", CUSTOMER_UNIQUE_ID, LIFETIME_VALUE),
        LIFETIME_VALUE,
    )


def state_metrics_scaled(spark: SparkSession, store: str) -> DataFrame:
    """Return mean lifetime value and customer count per state, each also scaled by its maximum."""
    return scale_by_max(state_values(open_store(spark, store)), *STATE_METRICS)


def state_metrics_long(spark: SparkSession, store: str) -> DataFrame:
    """Return two labelled rows per state to compare customer value and market size on one scale."""
    metrics = unpivot_metrics(state_metrics_scaled(spark, store), STATE)
    return relabel(metrics, "metric", METRIC_LABELS)


def customer_value_ranking(spark: SparkSession, store: str) -> DataFrame:
    """Rank all unique customers by lifetime value, with the cumulative share of sales."""
    customers = lifetime_values(open_store(spark, store), CUSTOMER_UNIQUE_ID)
    ranked = over_slices(
        range_partition(
            customers, descending_order(LIFETIME_VALUE, CUSTOMER_UNIQUE_ID)
        ),
        [],
        {
            "place": RunningSum("1"),
            "reached": RunningSum(LIFETIME_VALUE),
            "overall": GroupSum(LIFETIME_VALUE),
        },
    )
    return ranked.selectExpr(
        "place - 1 AS position",
        CUSTOMER_UNIQUE_ID,
        f"double({LIFETIME_VALUE}) AS {LIFETIME_VALUE}",
        "try_divide(double(reached), double(overall)) AS cumulative_share",
    )
