"""Order fulfilment metrics: delivery times, backlog, review scores and seller performance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import total
from orderlens.functions.outcomes import (
    failure_rate,
    flag,
    is_delivered,
    is_failed,
    is_late,
)
from orderlens.functions.times import SECONDS_PER_DAY, seconds_between
from orderlens.operators.grouping import group_by_non_null, sum_by
from orderlens.operators.joins import join_aggregate
from orderlens.operators.quantiles import nearest_rank, get_values_at_ranks
from orderlens.plans import facts
from orderlens.plans.failures import FAILURE_RATE
from orderlens.schema import DELIVERED_AT, PURCHASED_AT, STATE
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store

REVIEW_SCORES = (1, 2, 3, 4, 5)


def get_valid_reviews(tables: Tables) -> DataFrame:
    """Return reviews whose score is in ``REVIEW_SCORES``."""
    return tables.reviews.filter(F.col("review_score").isin(*REVIEW_SCORES))


def delivery_time_by_state(spark: SparkSession, store: str) -> DataFrame:
    """Summarize days from purchase to delivery and count late deliveries per state.

    The median and 90th percentile are exact. Deliveries dated before their purchase are ignored.
    """
    tables = open_store(spark, store)
    orders = (
        facts.get_delivered_orders(tables)
        .filter(f"{DELIVERED_AT} >= {PURCHASED_AT}")
        .select(
            "customer_id",
            seconds_between(PURCHASED_AT, DELIVERED_AT).alias("seconds"),
            flag(is_late()).alias("late"),
            F.expr("1L AS copies"),
        )
    )
    deliveries = materialize(
        facts.with_customers(orders, tables, [STATE], ["copies"]).drop("customer_id")
    )
    totals = deliveries.groupBy(STATE).agg(
        F.expr("sum(copies) AS deliveries"),
        F.expr("double(sum(seconds * copies)) / sum(copies) AS avg"),
        F.expr("sum(late * copies) AS late_deliveries"),
    )
    ranks = {"median": nearest_rank(1, 2), "p90": nearest_rank(9, 10)}
    quantiles = get_values_at_ranks(
        deliveries, [STATE], "seconds", ranks, weight="copies"
    )
    duration_exprs = (
        f"double({name}) / {SECONDS_PER_DAY} AS {name}_days" for name in ("avg", *ranks)
    )
    return totals.join(quantiles, STATE).selectExpr(
        STATE, "deliveries", *duration_exprs, "late_deliveries"
    )


def open_order_backlog(spark: SparkSession, store: str) -> DataFrame:
    """Compute each state's end-of-day open order count for days with a purchase or delivery.

    Failed orders and those delivered before their purchase are ignored. Each order emits one open
    event and at most one close event, so the cost does not depend on how long it stays open.
    """
    tables = open_store(spark, store)
    orders = (
        tables.orders.filter(flag(is_failed()) == 0)
        .filter(f"coalesce({DELIVERED_AT}, {PURCHASED_AT}) >= {PURCHASED_AT}")
        .withColumn("copies", F.lit(1))
    )
    events = facts.with_customers(orders, tables, [STATE], ["copies"]).selectExpr(
        STATE,
        f"stack(2, date({PURCHASED_AT}), copies, 0L, date({DELIVERED_AT}), 0L, copies)"
        " AS (backlog_date, opened, closed)",
    )
    cumulative_window = Window.partitionBy(STATE).orderBy("backlog_date")
    daily_counts = sum_by(events, [STATE, "backlog_date"], ["opened", "closed"])
    return daily_counts.withColumn(
        "backlog", F.expr("sum(opened - closed)").over(cumulative_window)
    )


def review_scores_by_outcome(spark: SparkSession, store: str) -> DataFrame:
    """Compute the review score distribution and mean for failed, late, delivered and other orders.

    Uses each order's latest review, breaking timestamp ties by the lowest score.
    """
    tables = open_store(spark, store)
    latest_scores = group_by_non_null(get_valid_reviews(tables), "order_id").agg(
        F.expr(
            "max_by(review_score, struct(review_answer_timestamp, -review_score)) AS score"
        )
    )
    outcome = (
        F.when(is_failed(), "failed")
        .when(is_delivered() & is_late(), "late")
        .when(is_delivered(), "delivered")
        .otherwise("other")
    )
    return (
        join_aggregate(
            tables.orders.select("order_id", outcome.alias("outcome")),
            latest_scores,
            "order_id",
        )
        .groupBy("outcome")
        .agg(
            *(
                F.expr(f"count_if(score = {score}) AS score_{score}")
                for score in REVIEW_SCORES
            ),
            F.expr("avg(score) AS avg_score"),
        )
    )


def seller_scorecard(spark: SparkSession, store: str) -> DataFrame:
    """Compute failure rate, delivered revenue and mean review score for each seller with an order.

    A review counts once for each seller in its order, regardless of the number of units sold.
    """
    tables = open_store(spark, store)
    review_totals = group_by_non_null(get_valid_reviews(tables), "order_id").agg(
        F.expr("sum(review_score) AS points"), F.expr("count(*) AS reviews")
    )
    orders = facts.order_outcomes(tables.orders).join(review_totals, "order_id", "left")
    order_seller_totals = group_by_non_null(tables.items, "order_id", "seller_id").agg(
        F.expr("count(*) AS units"), total("price")
    )
    seller_states = group_by_non_null(tables.sellers, "seller_id").agg(
        F.expr("min(seller_state) AS seller_state")
    )
    return (
        join_aggregate(order_seller_totals, orders, "order_id")
        .groupBy("seller_id")
        .agg(
            *(
                F.expr(f"sum({column} * units) AS {column}")
                for column in facts.OUTCOME_COLUMNS
            ),
            F.expr("double(sum(is_delivered * price)) AS delivered_revenue"),
            F.expr("sum(points) / sum(reviews) AS avg_review_score"),
        )
        .join(seller_states, "seller_id", "left")
        .select(
            "seller_id",
            "seller_state",
            *facts.OUTCOME_COLUMNS,
            failure_rate().alias(FAILURE_RATE),
            "delivered_revenue",
            "avg_review_score",
        )
    )
