"""Chart-ready report tables.

Every report has one row per bar, with the columns ``title, position, category, series, value,
reference_value``. ``series`` is empty for single-series charts, and ``reference_value`` is the
value of the chart's reference line, if it has one.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import exceeds_threshold, format_percent
from orderlens.operators.columns import relabel, scale_by_max
from orderlens.operators.ranking import (
    descending_order,
    rank_small_table,
    ascending_order,
)
from orderlens.plans import customers, failures, sales
from orderlens.plans.failures import AVERAGE_FAILURE_RATE, FAILURE_RATE
from orderlens.schema import CATEGORY, STATE
from orderlens.sources.tables import open_store

# Chart titles; %s is a placeholder for the average failure rate, such as 8.25%.
SALES_TITLE = "Total Sales by State"
CUSTOMER_VALUE_TITLE = "Average Customer Lifetime Value by State"
SCALED_METRICS_TITLE = "Avg Customer Value and Customer Count by State (Scaled)"
FAILURE_THRESHOLD_TITLE = "Categories Above Avg Failure Rate (%s)"
FAILURE_RANKING_TITLE = "Product Categories with Above Average Failure Rate %s"


def build_sales_bars(state_sales: DataFrame) -> DataFrame:
    """Build one bar per state, ranked by descending sales."""
    ranked = rank_small_table(state_sales, descending_order("payment_value", STATE))
    return _build_bars(ranked, F.lit(SALES_TITLE), STATE, "payment_value")


def build_customer_value_bars(state_values: DataFrame) -> DataFrame:
    """Build one bar per state, ranked by descending mean lifetime value."""
    ranked = rank_small_table(
        state_values, descending_order("avg_customer_value", STATE)
    )
    return _build_bars(ranked, F.lit(CUSTOMER_VALUE_TITLE), STATE, "avg_customer_value")


def build_scaled_metric_bars(state_values: DataFrame) -> DataFrame:
    """Build two bars per state, scaled by each series' maximum and ranked by descending mean value."""
    scaled = scale_by_max(state_values, *customers.STATE_METRICS)
    ranked = rank_small_table(scaled, descending_order("avg_customer_value", STATE))
    metrics = customers.unpivot_metrics(ranked, "position", STATE)
    labelled = relabel(metrics, "metric", customers.METRIC_LABELS)
    return _build_bars(
        labelled, F.lit(SCALED_METRICS_TITLE), STATE, "scaled_value", series="metric"
    )


def build_failure_threshold_bars(category_rates: DataFrame) -> DataFrame:
    """Build one bar per category with an above-average failure rate, lowest first."""
    return _build_failure_bars(
        category_rates, FAILURE_THRESHOLD_TITLE, ascending_order(FAILURE_RATE, CATEGORY)
    )


def build_failure_ranking_bars(category_rates: DataFrame) -> DataFrame:
    """Build one bar per category with an above-average failure rate, highest first."""
    return _build_failure_bars(
        category_rates, FAILURE_RANKING_TITLE, descending_order(FAILURE_RATE, CATEGORY)
    )


def report_sales_by_state(spark: SparkSession, store: str) -> DataFrame:
    """Return chart data for sales per state, highest first."""
    return build_sales_bars(sales.state_sales(open_store(spark, store)))


def report_customer_value(spark: SparkSession, store: str) -> DataFrame:
    """Return chart data for mean lifetime value per state, highest first."""
    return build_customer_value_bars(customers.state_values(open_store(spark, store)))


def report_scaled_metrics(spark: SparkSession, store: str) -> DataFrame:
    """Return chart data for scaled mean value and customer count per state, ranked by mean value."""
    return build_scaled_metric_bars(customers.state_values(open_store(spark, store)))


def report_failure_threshold(spark: SparkSession, store: str) -> DataFrame:
    """Return chart data for categories above the average failure rate line, lowest first."""
    return build_failure_threshold_bars(
        failures.category_rates(open_store(spark, store))
    )


def report_failure_ranking(spark: SparkSession, store: str) -> DataFrame:
    """Return chart data for categories above the average failure rate, highest first."""
    return build_failure_ranking_bars(
        failures.category_rates(open_store(spark, store))
    ).drop("series")


def _build_failure_bars(
    category_rates: DataFrame, title_template: str, order: list[Column]
) -> DataFrame:
    # Ranking already needs a single partition, so a global window gives the mean without another pass.
    rates_with_average = category_rates.withColumn(
        AVERAGE_FAILURE_RATE, F.avg(FAILURE_RATE).over(Window.partitionBy())
    )
    ranked = rank_small_table(
        rates_with_average.filter(
            exceeds_threshold(FAILURE_RATE, AVERAGE_FAILURE_RATE)
        ),
        order,
    )
    title = F.format_string(title_template, format_percent(AVERAGE_FAILURE_RATE))
    return _build_bars(ranked, title, CATEGORY, FAILURE_RATE, line=AVERAGE_FAILURE_RATE)


def _build_bars(
    ranked: DataFrame,
    title: Column,
    category_col: str,
    value_col: str,
    series: str = "''",
    line: str = "NULL",
) -> DataFrame:
    return ranked.withColumn("title", title).selectExpr(
        "title",
        "position",
        f"{category_col} AS category",
        f"{series} AS series",
        f"double({value_col}) AS value",
        f"double({line}) AS reference_value",
    )
