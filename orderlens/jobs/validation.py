"""Validate orders and payments, and quarantine invalid records for manual review."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.functions.outcomes import KNOWN_STATUSES, flag, is_delivered
from orderlens.functions.parsing import is_valid, named
from orderlens.operators.grouping import group_by_non_null, known
from orderlens.operators.joins import join_aggregate
from orderlens.schema import DELIVERED_AT, PURCHASED_AT
from orderlens.sources import csv_records
from orderlens.sources.archive import INCOMING_FOLDER, restore_folder
from orderlens.sources.csv_records import IS_HEADER, IS_MALFORMED
from orderlens.sources.extracts import ExtractFolder
from orderlens.sources.scratch import materialize, scratch_path
from orderlens.sources.tables import Tables, open_store
from orderlens.sources.warehouse import Warehouse

# Order lifecycle timestamp columns, in their required chronological order.
MILESTONES = (
    PURCHASED_AT,
    "order_approved_at",
    "order_delivered_carrier_date",
    DELIVERED_AT,
)


def classify_orders(tables: Tables) -> DataFrame:
    """Return each distinct order row with its count (``copies``) and first failed check, if any."""
    orders = tables.orders
    versions = orders.groupBy(*map(named, orders.columns)).agg(
        F.expr("count(*) AS copies")
    )
    conflicts = group_by_non_null(versions, "order_id").agg(
        F.expr("count(*) > 1 AS _conflict")
    )
    flagged = join_aggregate(
        versions, conflicts.filter("_conflict"), "order_id", "left"
    )
    flagged = _flag_known_keys(flagged, tables.customers, "customer_id")
    is_out_of_order = " OR ".join(
        f"{later} < {earlier}" for earlier, later in combinations(MILESTONES, 2)
    )
    verdict = (
        F.when(F.expr("order_id IS NULL OR customer_id IS NULL"), "missing_key")
        .when(F.col("_conflict"), "conflicting_versions")
        .when(flag(F.col("order_status").isin(*KNOWN_STATUSES)) == 0, "unknown_status")
        .when(F.isnull("_known"), "unknown_customer")
        .when(
            F.isnull(PURCHASED_AT) | (is_delivered() & F.isnull(DELIVERED_AT)),
            "missing_time",
        )
        .when(F.expr(is_out_of_order), "time_order")
        .otherwise("ok")
    )
    return flagged.select(
        *map(named, orders.columns), verdict.alias("verdict"), "copies"
    )


def validate_orders(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write deduplicated ``clean_orders`` and ``quarantined_orders``, and return the rows of both."""
    results = materialize(classify_orders(open_store(spark, store)))
    warehouse = Warehouse(spark, output)
    warehouse.replace(
        "clean_orders", results.filter("verdict = 'ok'").drop("verdict", "copies")
    )
    warehouse.replace("quarantined_orders", results.filter("verdict != 'ok'"))
    return results


def screen_payment_files(
    spark: SparkSession, source: str, store: str, output: str
) -> DataFrame:
    """Validate a folder's payment files and split the records into accepted and quarantined.

    ``accepted_payments`` uses the payments table schema. ``quarantined_payments``, which is
    returned, holds each rejected record's file path, record number, fields and first failed check.
    """
    types = schema.COLUMNS[schema.PAYMENTS]
    records = ExtractFolder(spark, source, [schema.PAYMENTS]).records.filter(
        f"NOT {IS_HEADER}"
    )
    location_columns = ["file_path", "record_number"]
    raw_df = csv_records.extract_string_columns(
        records, list(types), keep=[*location_columns, "header", "fields"]
    )
    checks = [
        is_valid(F.col(name), dtype)
        for name, dtype in types.items()
        if dtype != schema.STRING
    ]
    reason = (
        F.when(F.expr(IS_MALFORMED), "malformed")
        .when(F.isnull("order_id"), "missing_order_id")
        .when(F.array_contains(F.array(*checks), False), "bad_number")
        .when(F.isnull("_known"), "unknown_order")
    )
    flagged = _flag_known_keys(raw_df, open_store(spark, store).orders, "order_id")
    results = materialize(flagged.withColumn("reason", reason))
    accepted = csv_records.cast_columns(
        results.filter("reason IS NULL").select(*types), types
    )
    rejected = known(results, "reason").select(
        *location_columns, "reason", "header", csv_records.unescape_fields()
    )
    warehouse = Warehouse(spark, output)
    warehouse.replace("accepted_payments", accepted)
    return warehouse.replace("quarantined_payments", rejected)


def order_validation(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run order validation and return the result for each distinct order row."""
    results = validate_orders(spark, store, scratch_path(spark, "validated"))
    return results.select(
        "order_id", "customer_id", "order_status", "verdict", "copies"
    )


def payment_file_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run validation of the archived incoming payment files and return rejects with reasons."""
    source = restore_folder(spark, store, INCOMING_FOLDER)
    rejected = screen_payment_files(
        spark, source, store, scratch_path(spark, "screened")
    )
    return rejected.select("file_path", "record_number", "reason")


def _flag_known_keys(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Add a ``_known`` column: true if the row's key exists in ``reference_df``, otherwise null."""
    keys = (
        known(reference_df, key)
        .select(key)
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    return join_aggregate(df, keys, key, "left")
