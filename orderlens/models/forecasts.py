"""Forecast customer spend and daily sales by state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.models.fitting import DEFAULT_CUTOFF, predict_value, assemble_features
from orderlens.operators.grouping import sum_by
from orderlens.plans import facts
from orderlens.schema import CUSTOMER_UNIQUE_ID, PURCHASED_AT, STATE
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store

HALF_LIVES_DAYS = (60, 240)
TRAINING_PERIODS = 2

SALES_CUTOFF = date(2024, 11, 1)
PATTERN_DAYS = 364
SHARE_DAYS = 182
LEVEL_DAYS = 56
# Cap daily sales at this multiple of the weekday median so promotions don't inflate the level.
SPIKE_CAP_FACTOR = 1.6


def aggregate_daily_sales(tables: Tables, key: str, cutoff: date) -> DataFrame:
    """Sum exact ``sales`` by customer column ``key`` and ``day``, where ``cutoff`` is day 0."""
    day = F.datediff(F.to_date(PURCHASED_AT), F.lit(cutoff))
    sales = facts.get_customer_sales(tables, key, day=day).withColumnRenamed(
        "payment_value", "sales"
    )
    return materialize(sum_by(sales, [key, "day"], ["sales"]))


def customer_value_forecast(
    spark: SparkSession, store: str, *, cutoff: date = DEFAULT_CUTOFF, days: int = 92
) -> DataFrame:
    """Forecast spend over the next ``days`` for each customer who purchased before ``cutoff``.

    The model is trained on earlier forecast origins to predict the next period's spend from
    exponentially decayed visits and spend. ``actual_value`` is returned for evaluation only.
    """
    visits = aggregate_daily_sales(
        open_store(spark, store), CUSTOMER_UNIQUE_ID, cutoff
    ).selectExpr(
        "*", f"explode(sequence(0, {-TRAINING_PERIODS * days}, {-days})) AS origin"
    )
    decayed_features = {
        f"{name}_{half_life}": f"{amount} * pow(0.5, (origin - day) / {half_life})"
        for half_life in HALF_LIVES_DAYS
        for name, amount in (("visits", "1"), ("spend", "greatest(double(sales), 0)"))
    }
    history_filter = "FILTER (WHERE day < origin)"
    customer_features = materialize(
        visits.filter(f"day < origin + {days}")
        .groupBy(CUSTOMER_UNIQUE_ID, "origin")
        .agg(
            F.expr(f"count(*) {history_filter} AS visits"),
            F.expr(f"double(sum(sales) {history_filter}) AS past_value"),
            F.expr("double(sum(if(day >= origin, sales, 0))) AS actual_value"),
            *(
                F.expr(f"sum({amount}) {history_filter} AS {name}")
                for name, amount in decayed_features.items()
            ),
        )
        .filter("visits > 0")
        .withColumn("label", F.expr("if(origin < 0, actual_value, NULL)"))
    )
    # Repeat visits are more predictive than a first visit, so they get separate features.
    repeat_features = [f"{name} * (1 - 1 / visits)" for name in decayed_features]
    dataset = assemble_features(
        customer_features, [*decayed_features, *repeat_features]
    )
    return predict_value(
        dataset, dataset.filter("origin = 0"), weight="1 / visits"
    ).selectExpr(
        CUSTOMER_UNIQUE_ID,
        "past_value",
        "actual_value",
        "greatest(prediction, 0D) AS predicted_value",
    )


def state_sales_forecast(
    spark: SparkSession,
    store: str,
    *,
    cutoff: date = SALES_CUTOFF,
    days: int = 28,
    pattern_days: int = PATTERN_DAYS,
    share_days: int = SHARE_DAYS,
    level_days: int = LEVEL_DAYS,
) -> DataFrame:
    """Return predicted and actual daily sales per state for the ``days`` starting at ``cutoff``.

    Individual states are too noisy to model, so level, trend and weekly seasonality are estimated
    for the whole market and allocated by each state's recent share. The lookback windows are
    ``pattern_days`` for trend and seasonality, ``share_days`` for shares, ``level_days`` for level.
    """
    daily_sales = aggregate_daily_sales(open_store(spark, store), STATE, cutoff)
    history = daily_sales.filter("day < 0")
    shares = (
        history.groupBy(STATE)
        .agg(
            F.expr(
                f"greatest(double(sum(if(day >= -{share_days}, sales, 0))), 0) AS recent"
            )
        )
        .selectExpr(STATE, "try_divide(recent, sum(recent) OVER ()) AS share")
    )
    market_forecast = "(market.level + market.trend * (day - market.centre)) * market.rhythm[pmod(day, 7)]"
    return (
        shares.withColumn(
            "market",
            _fit_trend_and_seasonality(history, pattern_days, level_days).scalar(),
        )
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS day")
        .join(daily_sales, [STATE, "day"], "left")
        .selectExpr(
            STATE,
            f"date_add(DATE '{cutoff}', day) AS forecast_date",
            "double(coalesce(sales, 0)) AS actual_sales",
            f"greatest(share * {market_forecast}, 0D) AS predicted_sales",
        )
    )


def _fit_trend_and_seasonality(
    history: DataFrame, pattern_days: int, level_days: int
) -> DataFrame:
    """Fit the market ``level`` at day ``centre``, daily ``trend`` and weekday factors ``rhythm``.

    Returns one struct. All windows run over just one row for each of the last ``pattern_days``.
    """
    first_day = f"least(greatest(min(day), -{pattern_days}), -7)"
    calendar = history.selectExpr(f"explode(sequence({first_day}, -1)) AS day")
    sales_cap = (
        f"nullif({SPIKE_CAP_FACTOR} * median(sales) OVER (PARTITION BY weekday), 0)"
    )
    seasonal_factor = (
        "try_divide(avg(sales) OVER (PARTITION BY weekday), avg(sales) OVER ())"
    )
    weekday_factors = "collect_list(if(day >= -7, struct(weekday, rhythm), NULL))"
    return (
        calendar.join(sum_by(history, ["day"], ["sales"]), "day", "left")
        .selectExpr(
            "day", "pmod(day, 7) AS weekday", "greatest(double(sales), 0) AS sales"
        )
        .withColumn("sales", F.expr(f"least(sales, {sales_cap})"))
        .withColumn("rhythm", F.expr(seasonal_factor))
        .withColumn("adjusted", F.expr("try_divide(sales, rhythm)"))
        .selectExpr(
            f"avg(adjusted) FILTER (WHERE day >= -{level_days}) AS level",
            f"avg(day) FILTER (WHERE day >= -{level_days}) AS centre",
            f"if(count(adjusted) > {level_days}, regr_slope(adjusted, day), 0) AS trend",
            f"sort_array({weekday_factors}).rhythm AS rhythm",
        )
        .selectExpr("struct(*)")
    )
