"""Exploratory analysis of new CSV extracts without loading them into a store."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.jobs.publishing import PUBLISHED_REPORTS, Kpis, Reports, write_reports
from orderlens.operators.grouping import sum_by
from orderlens.operators.ranking import (
    DEFAULT_TOP_K,
    descending_order,
    ascending_order,
    top_k_per_group,
)
from orderlens.plans import customers, facts, failures, reports
from orderlens.plans.customers import LIFETIME_VALUE
from orderlens.plans.failures import FAILURE_RATE
from orderlens.schema import CATEGORY, KPI_TABLES, CUSTOMER_UNIQUE_ID, REVIEWS, STATE
from orderlens.session import run_concurrently
from orderlens.sources.archive import FULL_EXPORT_FOLDER, restore_export, restore_folder
from orderlens.sources.csv_records import IS_MALFORMED, IS_DATA_ROW, field_value_expr
from orderlens.sources.csv_types import profile_columns
from orderlens.sources.extracts import ExtractFolder, list_headers
from orderlens.sources.scratch import materialize, scratch_path
from orderlens.sources.tables import Tables
from orderlens.sources.warehouse import Warehouse

PREVIEW_ROWS = 2
REVIEW_REPORTS: Reports = {
    **PUBLISHED_REPORTS,
    "Above_Avg_Failure_Rate_Ranking": (
        lambda kpis: reports.build_failure_ranking_bars(kpis.category_rates)
    ),
}


def review_kpis(
    extracts: ExtractFolder, output: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Write all five reports directly from the extracts and return the top ``k`` entries per KPI.

    ``support`` is the unique customer count for a mean value, or the failure count for a rate.
    """
    kpis = Kpis.compute(extracts.spark, Tables(extracts.read))
    write_reports(kpis, Warehouse(extracts.spark, output), REVIEW_REPORTS)
    metric_dfs = {
        "sales": kpis.state_sales.selectExpr(
            STATE, "double(payment_value)", "bigint(NULL)"
        ),
        "customer_value": kpis.state_values,
        "failure": kpis.category_rates.select(CATEGORY, FAILURE_RATE, "is_failed"),
    }
    return _top_k_per_list(metric_dfs, ["name", "value", "support"], k)


def explore(extracts: ExtractFolder, output: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` customers, states and products in a set of extracts.

    Also writes four tables: ``previews`` with the first rows of each table,
    ``column_names``, ``order_statuses`` and ``products_without_outcome``.
    """
    spark = extracts.spark
    tables = Tables(extracts.read)
    # Materialize shared intermediate results to avoid re-parsing the CSV files on every use.
    shared_dfs = [
        failures.compute_product_failure_rates(tables),
        customers.lifetime_value_by_customer_id(tables),
        _read_file_heads(extracts),
    ]
    product_rates, lifetime_values, file_heads = run_concurrently(
        spark, materialize, shared_dfs
    )
    column_names = file_heads.selectExpr("table_name", "explode(header) AS column_name")
    output_tables = {
        "previews": _build_previews(file_heads),
        "column_names": column_names.distinct(),
        "order_statuses": tables.orders.select("order_status").distinct(),
        "products_without_outcome": failures.filter_without_outcome(product_rates),
    }
    warehouse = Warehouse(spark, output)
    run_concurrently(
        spark, lambda name: warehouse.replace(name, output_tables[name]), output_tables
    )

    def sum_sales_by(column: str) -> DataFrame:
        return sum_by(
            facts.with_customers(lifetime_values, tables, [column], [LIFETIME_VALUE]),
            [column],
            [LIFETIME_VALUE],
        )

    metric_dfs = {
        "customer_records": lifetime_values,
        "states": sum_sales_by(STATE),
        "people": sum_sales_by(CUSTOMER_UNIQUE_ID),
        "failing": product_rates.select("product_id", FAILURE_RATE),
        "never_failed": product_rates.filter("is_failed = 0").select(
            "product_id", "is_delivered"
        ),
        "never_delivered": product_rates.filter("is_delivered = 0").select(
            "product_id", "is_failed"
        ),
    }
    return _top_k_per_list(metric_dfs, ["name", "value"], k)


def csv_scan(spark: SparkSession, store: str, *, table: str = REVIEWS) -> DataFrame:
    """Read one table from the archived export's CSV files, leaving free text intact."""
    return restore_export(spark, store, [table]).read(table)


def csv_type_inference(spark: SparkSession, store: str) -> DataFrame:
    """Profile each column of the archived export: inferred type, value count and numeric range."""
    profile = profile_columns(restore_export(spark, store).records)
    return profile.select(
        "table_name",
        "column_name",
        "inferred_type",
        "value_count",
        "min_value",
        "max_value",
    )


def csv_schema_discovery(spark: SparkSession, store: str) -> DataFrame:
    """List the column names of every CSV file in the archived export, in header order."""
    top_level_csv_pattern = rf"\A{FULL_EXPORT_FOLDER}/[^/]*\.csv\z"
    return list_headers(
        spark, restore_folder(spark, store, FULL_EXPORT_FOLDER, top_level_csv_pattern)
    )


def kpi_review_from_csv(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run the KPI review on the archived export and return three top-five lists."""
    return review_kpis(
        restore_export(spark, store, KPI_TABLES), scratch_path(spark, "reports")
    )


def explore_extracts(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run the exploration on the archived export and return six top-five lists."""
    return explore(restore_export(spark, store), scratch_path(spark, "findings"))


def _top_k_per_list(
    metric_dfs: Mapping[str, DataFrame], columns: list[str], k: int
) -> DataFrame:
    """Return each DataFrame's top ``k`` rows by value, with its columns renamed to ``columns``."""
    combined = reduce(
        DataFrame.union,
        (
            df.toDF(*columns).withColumn("list_name", F.lit(name))
            for name, df in metric_dfs.items()
        ),
    )
    top_rows = top_k_per_group(
        combined, ["list_name"], descending_order("value", "name"), k
    )
    return top_rows.select("list_name", "position", *columns)


def _read_file_heads(extracts: ExtractFolder) -> DataFrame:
    """Return the first few header records and data rows per table and distinct header."""
    well_formed = extracts.records.filter(f"NOT {IS_MALFORMED}").withColumn(
        "is_row", F.expr(IS_DATA_ROW)
    )
    return _first_records_per_group(well_formed, ["table_name", "header", "is_row"])


def _build_previews(file_heads: DataFrame) -> DataFrame:
    values_expr = (
        f"transform(header, (name, place) -> {field_value_expr('get(fields, place)')})"
    )
    return _first_records_per_group(
        file_heads.filter("is_row"), ["table_name"]
    ).selectExpr(
        "table_name",
        "position",
        "header AS column_names",
        f"{values_expr} AS column_values",
    )


def _first_records_per_group(records: DataFrame, group_columns: list[str]) -> DataFrame:
    file_order = ascending_order("file_path", "record_number")
    return top_k_per_group(records, group_columns, file_order, PREVIEW_ROWS)
