"""Compute the three KPIs and publish their report tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs.loading import reload_store
from orderlens.plans import customers, failures, reports
from orderlens.schema import KPI_TABLES, STATE
from orderlens.session import run_concurrently
from orderlens.sources.archive import restore_export
from orderlens.sources.extracts import ExtractFolder
from orderlens.sources.scratch import materialize, scratch_path
from orderlens.sources.tables import Tables, open_store
from orderlens.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Kpis:
    """The three small KPI aggregates, computed once and shared by all reports."""

    state_sales: DataFrame
    state_values: DataFrame
    category_rates: DataFrame

    @classmethod
    def compute(
        cls, spark: SparkSession, tables: Tables, *, probe_keys: bool = False
    ) -> "Kpis":
        """Run the payment and item joins concurrently and materialize their aggregates.

        ``probe_keys`` adds key column scans to reduce shuffling. This helps with Parquet, not CSV.
        """
        plans = (customers.state_kpis, failures.category_rates)
        state_kpis, category_rates = run_concurrently(
            spark, lambda plan: materialize(plan(tables, probe_keys=probe_keys)), plans
        )
        return cls(
            state_sales=state_kpis.select(STATE, "payment_value"),
            state_values=state_kpis.filter("customer_count > 0").drop("payment_value"),
            category_rates=category_rates,
        )


Reports = Mapping[str, Callable[[Kpis], DataFrame]]

# Report builders, keyed by the table names that downstream consumers use.
PUBLISHED_REPORTS: Reports = {
    "Sales_by_region": lambda kpis: reports.build_sales_bars(kpis.state_sales),
    "Avg_Customer_Lifetime_Value_by_State": (
        lambda kpis: reports.build_customer_value_bars(kpis.state_values)
    ),
    "Avg_Customer_Value_and_Customer_Count_by_State_Scaled": (
        lambda kpis: reports.build_scaled_metric_bars(kpis.state_values)
    ),
    "Above_Avg_Failure_Rate_Categories": (
        lambda kpis: reports.build_failure_threshold_bars(kpis.category_rates)
    ),
}


def write_reports(
    kpis: Kpis, warehouse: Warehouse, builders: Reports = PUBLISHED_REPORTS
) -> DataFrame:
    """Overwrite one table per report and return their union, labeled by ``report`` name."""

    def write_report(name: str) -> DataFrame:
        return warehouse.replace(name, builders[name](kpis)).withColumn(
            "report", F.lit(name)
        )

    return reduce(
        DataFrame.union, run_concurrently(warehouse.spark, write_report, builders)
    )


def publish_reports(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Publish the four reports from a store's current tables and return their bar chart data."""
    Warehouse(spark, store).require(*KPI_TABLES)
    kpis = Kpis.compute(spark, open_store(spark, store), probe_keys=True)
    return write_reports(kpis, Warehouse(spark, output)).select(
        "report", "series", "category", "position", "value", "reference_value"
    )


def refresh(extracts: ExtractFolder, store: str, output: str) -> DataFrame:
    """Reload the store, then publish the reports. A failed load leaves the reports unchanged."""
    reload_store(extracts, store)
    return publish_reports(extracts.spark, store, output)


def publish_kpis(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run publishing and return the bar chart data written for the four reports."""
    return publish_reports(spark, store, scratch_path(spark, "reports"))


def refresh_and_publish(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run the full pipeline on the archived export and return the reports' bar chart data."""
    extracts = restore_export(spark, store)
    return refresh(
        extracts, scratch_path(spark, "store"), scratch_path(spark, "reports")
    )
