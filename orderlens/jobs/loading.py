"""Load CSV extracts into a store, as a full reload or an append to a single table."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.functions.parsing import named, parse
from orderlens.session import run_concurrently
from orderlens.sources import csv_records, filesystem
from orderlens.sources.archive import INCOMING_FOLDER, restore_export, restore_folder
from orderlens.sources.csv_records import (
    IS_HEADER,
    IS_MALFORMED,
    CsvFiles,
    to_typed_rows,
)
from orderlens.sources.csv_types import (
    get_export_types,
    collect_storage_profile,
    infer_storage_types,
)
from orderlens.sources.extracts import ExtractFolder
from orderlens.sources.scratch import scratch_path
from orderlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MALFORMED_TABLE = "malformed_records"
PROBLEMS_TABLE = "append_problems"


@dataclass(frozen=True)
class LoadResult:
    """Result of a full reload: the stored tables and the column names from their CSV headers."""

    tables: Mapping[str, DataFrame]
    columns: Mapping[str, Sequence[str]]

    def summary(self) -> DataFrame:
        """Return the row count and null count for each column of each stored table."""
        null_counts = (
            _count_nulls(name, df, self.columns[name])
            for name, df in self.tables.items()
        )
        return reduce(DataFrame.union, null_counts)


def reload_store(
    extracts: ExtractFolder, store: str, infer_types: bool = True
) -> LoadResult:
    """Overwrite the store's tables with the contents of the extracts.

    Nothing is written unless every table has a file and all files are readable. Each table is
    fully overwritten, so rerunning recovers from an interrupted load; until then, publishing from
    the store is blocked. Records with more fields than their header are quarantined in
    ``malformed_records``; all other values are loaded. If ``infer_types`` is false, values are
    stored as raw strings, preserving details such as the leading zeros of a zip code.
    """
    missing = extracts.missing_tables()
    if missing:
        raise FileNotFoundError(
            f"{extracts.path} has no CSV file for {', '.join(missing)}"
        )
    profile = collect_storage_profile(extracts.records)
    types = {table: infer_storage_types(table, profile) for table in extracts.tables}
    if not infer_types:
        types = {
            table: dict.fromkeys(columns, schema.STRING)
            for table, columns in types.items()
        }
    malformed_tables = sorted(
        {column.table_name for column in profile if column.malformed_count}
    )
    if malformed_tables:
        log.warning(
            "Malformed records of %s go to %s",
            ", ".join(malformed_tables),
            MALFORMED_TABLE,
        )
    warehouse = Warehouse(extracts.spark, store)

    def write_table(table: str) -> DataFrame:
        if table == MALFORMED_TABLE:
            df = csv_records.malformed_records(extracts.records_of(*malformed_tables))
        else:
            df = to_typed_rows(
                extracts.records_of(table), types[table] or get_export_types(table)
            )
        return warehouse.replace(table, df)

    with warehouse.reloading():
        *stored, _ = run_concurrently(
            extracts.spark, write_table, [*extracts.tables, MALFORMED_TABLE]
        )
    log.info("Loaded %d tables from %s into %s", len(stored), extracts.path, store)
    columns = {table: list(types[table]) for table in extracts.tables}
    return LoadResult(dict(zip(extracts.tables, stored, strict=True)), columns)


def append_csv(spark: SparkSession, source: str, store: str, table: str) -> None:
    """Append a CSV file, or a folder's numbered files for ``table``, to a stored table.

    The table is created if it doesn't exist. A file with columns missing from the table is rejected
    before any write. Malformed records are dropped and invalid values become null; both are logged
    in ``append_problems``. Rows are not deduplicated, so appending a file twice duplicates them.
    """
    records = _read_source_records(spark, source, table)
    warehouse = Warehouse(spark, store)
    existing_df = warehouse.find(table)
    if existing_df is None:
        types = get_export_types(table)
        for name, dtype in infer_storage_types(
            table, collect_storage_profile(records)
        ).items():
            types.setdefault(name, dtype)
        if not types:
            raise ValueError(f"{source} has no header to create {table} from")
    else:
        types = csv_records.get_types_by_header(existing_df)
        _reject_unknown_columns(records, table, list(types))
    warehouse.append(PROBLEMS_TABLE, _find_parse_errors(records, types))
    warehouse.append(table, to_typed_rows(records, types))


def warehouse_reload(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run a full reload from the archived export and return its row and null counts."""
    return reload_store(
        restore_export(spark, store), scratch_path(spark, "store")
    ).summary()


def csv_table_round_trip(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run loading the archived customers and orders and reading both back by table name.

    Both tables keep every value as the raw CSV string. Returns the orders.
    """
    tables = (schema.CUSTOMERS, schema.ORDERS)
    warehouse = Warehouse(spark, scratch_path(spark, "store"))
    reload_store(
        restore_export(spark, store, tables), warehouse.root, infer_types=False
    )
    _, orders = map(warehouse.read, tables)
    return orders.selectExpr(
        *(
            name if name in orders.columns else f"string(NULL) AS {name}"
            for name in schema.COLUMNS[schema.ORDERS]
        )
    )


def csv_ingest_append(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run appending the archived incoming payment files to a copy of the payments table."""
    scratch = Warehouse(spark, scratch_path(spark, "store"))
    scratch.replace(schema.PAYMENTS, Warehouse(spark, store).read(schema.PAYMENTS))
    append_csv(
        spark,
        restore_folder(spark, store, INCOMING_FOLDER),
        scratch.root,
        schema.PAYMENTS,
    )
    return scratch.read(schema.PAYMENTS)


def _count_nulls(table: str, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    stored_names = csv_records.deduplicate_column_names(columns).values()
    non_null_counts = F.map_from_arrays(
        F.lit(list(columns)).cast("array<string>"),
        F.array(*(F.count(named(name)) for name in stored_names)).cast("array<bigint>"),
    )
    return (
        rows.agg(F.expr("count(*) AS row_count"), non_null_counts.alias("filled"))
        .select(F.lit(table).alias("table_name"), F.explode("filled"), "row_count")
        .selectExpr(
            "table_name",
            "key AS column_name",
            "row_count",
            "row_count - value AS null_count",
        )
    )


def _read_source_records(spark: SparkSession, source: str, table: str) -> DataFrame:
    if not filesystem.exists(spark, source):
        raise FileNotFoundError(f"There is no file or folder {source}")
    if filesystem.get_file_fingerprint(spark, source) is None:
        return ExtractFolder(spark, source, [table]).records
    return CsvFiles(spark, [source], F.lit(table)).records([table])


def _reject_unknown_columns(records: DataFrame, table: str, columns: list[str]) -> None:
    unknown_columns = F.array_except("header", F.lit(columns)).alias("unknown")
    headers = records.filter(IS_HEADER).select("file_path", unknown_columns)
    for row in headers.filter("size(unknown) > 0").orderBy("file_path").head(1):
        raise ValueError(
            f"{row.file_path} has columns that {table} lacks: {row.unknown}"
        )


def _find_parse_errors(records: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return one row per malformed record and per value that is invalid for its column's type."""
    cast_types = {
        name: dtype for name, dtype in types.items() if dtype != schema.STRING
    }
    location = F.expr("struct(table_name, file_path, record_number)")
    flagged = records.filter(f"NOT {IS_HEADER}").withColumns(
        {
            "_place": location,
            "_overlong": F.expr(f"if({IS_MALFORMED}, array_join(fields, ','), NULL)"),
        }
    )
    raw_df = csv_records.extract_string_columns(
        flagged, list(cast_types), keep=["_place", "_overlong"]
    )
    error_exprs = [F.expr("array('malformed', NULL, _overlong)")]
    for header, name in csv_records.deduplicate_column_names(cast_types).items():
        is_invalid = (
            F.isnull("_overlong") & parse(named(name), cast_types[header]).isNull()
        )
        invalid_value = F.when(is_invalid, named(name))
        error_exprs.append(
            F.array(F.lit("invalid_value"), F.lit(header), invalid_value)
        )
    return (
        raw_df.select("_place", F.explode(F.array(*error_exprs)).alias("finding"))
        .selectExpr(
            "_place.*",
            "finding[0] AS problem",
            "finding[1] AS column_name",
            "finding[2] AS text",
        )
        .filter("text IS NOT NULL")
    )
