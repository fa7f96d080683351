"""Customer retention: cohort analysis, time to second purchase and RFM scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import money_mean, total
from orderlens.functions.times import month_start
from orderlens.operators.columns import as_double
from orderlens.operators.grouping import group_by_non_null, known, sum_by
from orderlens.operators.quantiles import nearest_rank, get_values_at_ranks
from orderlens.operators.skew import forget_partitioning
from orderlens.plans import facts
from orderlens.plans.customers import LIFETIME_VALUE
from orderlens.schema import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store

SCORE_LEVELS = 5


def compute_rfm_metrics(tables: Tables) -> DataFrame:
    """Compute recency, order count and exact lifetime value for each unique customer.

    Recency is the number of days from the customer's last purchase to the latest in the dataset.
    """
    orders = known(facts.get_delivered_orders(tables), PURCHASED_AT)
    by_customer_id = group_by_non_null(
        facts.with_payment_totals(orders, tables), "customer_id"
    ).agg(total("payment_value"), F.expr(f"max(date({PURCHASED_AT})) AS last_day"))
    by_customer_id = forget_partitioning(by_customer_id, "customer_id")
    customers = materialize(
        facts.with_customers(
            by_customer_id, tables, [CUSTOMER_UNIQUE_ID], ["payment_value"]
        )
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(
            F.expr("max(last_day) AS last_day"),
            F.expr(f"sum(payment_value) AS {LIFETIME_VALUE}"),
        )
        .join(
            facts.count_orders_per_customer(orders, tables), CUSTOMER_UNIQUE_ID, "left"
        )
        .fillna(0, ["order_count"])
    )
    latest_purchase_date = customers.agg(F.max("last_day")).scalar()
    recency = F.datediff(latest_purchase_date, "last_day").cast("bigint")
    return customers.select(
        CUSTOMER_UNIQUE_ID, recency.alias("recency_days"), "order_count", LIFETIME_VALUE
    )


def cohort_lifetime_value(spark: SparkSession, store: str) -> DataFrame:
    """Compute monthly active customers and sales for each cohort, by month of first purchase.

    ``value_per_customer`` is the cohort's cumulative sales divided by its size.
    """
    sales = facts.get_customer_sales(
        open_store(spark, store), CUSTOMER_UNIQUE_ID, month=month_start(PURCHASED_AT)
    ).withColumnRenamed("payment_value", "sales")
    # One row per customer and month keeps window partitions small, even for high-volume customers.
    monthly_sales = sum_by(sales, [CUSTOMER_UNIQUE_ID, "month"], ["sales"]).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER_UNIQUE_ID))
    )
    month_offset = F.expr("bigint(months_between(month, cohort_month)) AS month_offset")
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return (
        monthly_sales.groupBy("cohort_month", month_offset)
        .agg(F.expr("count(*) AS active_customers"), total("sales"))
        .withColumns(
            {
                "cohort_size": F.first("active_customers").over(cohort_window),
                "sales_so_far": F.sum("sales").over(cohort_window),
            }
        )
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            F.expr("double(sales) AS sales"),
            money_mean("sales_so_far", "cohort_size").alias("value_per_customer"),
        )
    )


def repeat_purchase_curve(spark: SparkSession, store: str) -> DataFrame:
    """Estimate the cumulative repeat purchase rate by days since first purchase (Kaplan-Meier).

    Returns one row per duration with ``returned > 0``. Same-day orders count as one purchase.
    Customers without a second purchase are right-censored at the latest purchase in the dataset,
    so they count as at risk (``waiting``) only for as long as they were observed.
    """
    durations = _compute_days_to_second_purchase(open_store(spark, store))
    # One row per duration in days, so the date range bounds these unpartitioned windows.
    asc_window = Window.orderBy("days_since_first")
    desc_window = Window.orderBy(F.desc("days_since_first"))
    survival_probability = F.product(1 - F.col("returned") / F.col("waiting")).over(
        asc_window
    )
    return (
        durations.groupBy("days_since_first")
        .agg(F.count("*").alias("people"), F.count("second_day").alias("returned"))
        .select(
            "days_since_first",
            F.sum("people").over(desc_window).alias("waiting"),
            "returned",
        )
        .filter("returned > 0")
        .withColumn("returned_share", 1 - survival_probability)
    )


def customer_rfm_scores(spark: SparkSession, store: str) -> DataFrame:
    """Score each unique customer from 1 to 5 on recency, frequency and monetary value.

    A score increases by one for each full 20% of customers with a strictly worse value, so ties
    get the same score. This is equivalent to counting the exact quintile boundaries that the
    value exceeds, which needs only twelve boundaries instead of three global rankings.
    """
    customers = compute_rfm_metrics(open_store(spark, store))
    metric_exprs = {
        "r_score": "-recency_days",
        "f_score": "order_count",
        "m_score": LIFETIME_VALUE,
    }
    metric_values = customers.selectExpr(
        *(
            f"cast({metric} AS decimal(38, 2)) AS {score}"
            for score, metric in metric_exprs.items()
        )
    ).unpivot([], list(metric_exprs), "score", "merit")
    ranks = {
        f"border_{n}": nearest_rank(n, SCORE_LEVELS) for n in range(1, SCORE_LEVELS)
    }
    boundaries = get_values_at_ranks(metric_values, ["score"], "merit", ranks).agg(
        F.map_from_entries(F.collect_list(F.struct("score", F.array(*ranks))))
    )
    scores = {
        score: F.expr(
            f"1L + size(filter(borders['{score}'], border -> {metric} > border))"
        )
        for score, metric in metric_exprs.items()
    }
    scored = (
        customers.withColumn("borders", boundaries.scalar())
        .withColumns(scores)
        .drop("borders")
    )
    return as_double(scored, LIFETIME_VALUE)


def _compute_days_to_second_purchase(tables: Tables) -> DataFrame:
    """Compute the days between each unique customer's first and second purchase dates.

    If ``second_day`` is null, the duration runs to the latest purchase date in the dataset.
    """
    orders = known(facts.get_delivered_orders(tables), PURCHASED_AT)
    daily_purchases = facts.aggregate_by_customer_id(
        orders.withColumn("day", F.to_date(PURCHASED_AT)), ["day"]
    )
    # Collect distinct dates so the date range bounds the array, even for high-volume customers.
    purchase_dates = F.sort_array(F.collect_set("day"))
    customers = materialize(
        facts.with_customers(daily_purchases, tables, [CUSTOMER_UNIQUE_ID], [])
        .groupBy(CUSTOMER_UNIQUE_ID)
        .agg(purchase_dates.alias("days"))
        .select(
            F.get("days", 0).alias("first_day"),
            F.get("days", 1).alias("second_day"),
            F.array_max("days").alias("last_day"),
        )
    )
    end_date = F.coalesce("second_day", customers.agg(F.max("last_day")).scalar())
    return customers.withColumn(
        "days_since_first", F.datediff(end_date, "first_day").cast("bigint")
    )
