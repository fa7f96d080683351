"""Type inference for CSV columns, based on a full scan rather than a sample."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.functions.parsing import is_valid
from orderlens.sources.csv_records import IS_MALFORMED, IS_DATA_ROW, field_value_expr

# IDs, names and timestamps are stored as strings, regardless of their values.
STRING_COLUMNS = frozenset(
    name
    for columns in schema.COLUMNS.values()
    for name, declared_type in columns.items()
    if declared_type in (schema.STRING, schema.TIMESTAMP)
)
# A double represents integers of up to this many digits exactly. Longer ones are identifiers rather
# than quantities.
_DOUBLE_DIGITS = 15
_LONG_INTEGER_PATTERN = rf"\A[+-]?[0-9]{{{_DOUBLE_DIGITS + 1},}}\z"


def profile_columns(records_df: DataFrame, unread: Collection[str] = ()) -> DataFrame:
    """Return one row of statistics per ``table_name`` and ``column_name`` found in any header.

    ``inferred_type`` is the narrowest of bigint, double, boolean and string that fits all the
    column's values; an all-null column is double. ``position`` is its lowest index in any header.
    Columns in ``unread`` are reported as if they had no values.
    """
    value = F.col("value")
    is_double = F.col("is_real")
    fits_boolean_length = F.octet_length(value) <= len("false")
    is_long_integer = (F.octet_length(value) > _DOUBLE_DIGITS) & value.rlike(
        _LONG_INTEGER_PATTERN
    )
    values_df = (
        records_df.selectExpr(
            "table_name",
            f"{IS_MALFORMED} AS malformed",
            f"if({IS_DATA_ROW}, fields, NULL) AS fields",
            "posexplode(header) AS (position, column_name)",
        )
        .filter(F.isnull("fields") | ~F.col("column_name").isin(sorted(unread)))
        .withColumn("value", F.expr(field_value_expr("get(fields, position)")))
        .withColumn("is_real", is_valid(value, schema.DOUBLE))
        .withColumn("number", F.expr("if(is_real, double(value), NULL)"))
    )
    profile_df = values_df.groupBy("table_name", "column_name").agg(
        F.expr("min(position) AS position"),
        F.expr("count(value) AS value_count"),
        F.expr("count_if(malformed) AS malformed_count"),
        _all_rows_match(is_double).alias("all_real"),
        _all_rows_match(is_double & is_valid(value, schema.BIGINT)).alias("all_whole"),
        _all_rows_match(is_double & is_valid(value, schema.MONEY)).alias("all_money"),
        _all_rows_match(
            ~is_double & fits_boolean_length & is_valid(value, schema.BOOLEAN)
        ).alias("all_boolean"),
        _all_rows_match(~is_long_integer).alias("fit_double"),
        F.expr("if(bool_and(is_real), min(number), NULL) AS min_value"),
        F.expr("if(bool_and(is_real), max(number), NULL) AS max_value"),
    )
    inferred_type_expr = (
        f"CASE WHEN all_whole AND value_count > 0 THEN '{schema.BIGINT}' "
        f"WHEN all_real THEN '{schema.DOUBLE}' WHEN all_boolean THEN '{schema.BOOLEAN}' "
        f"ELSE '{schema.STRING}' END"
    )
    return profile_df.withColumn("inferred_type", F.expr(inferred_type_expr))


def collect_storage_profile(records_df: DataFrame) -> list[Row]:
    """Collect the :func:`profile_columns` rows that a load needs before writing, one per column."""
    return profile_columns(records_df, unread=STRING_COLUMNS).collect()


def infer_storage_types(table: str, profile: list[Row]) -> dict[str, str]:
    """Infer a lossless storage type for each of a table's profiled columns.

    IDs, timestamps and integers that fit no numeric type remain strings. Money is an exact decimal
    unless one of its values isn't a valid amount. Declared columns come first, in schema order.
    """
    declared_types = schema.COLUMNS.get(table, {})
    column_profiles = {
        row.column_name: row for row in profile if row.table_name == table
    }
    extra_columns = sorted(
        column_profiles.keys() - declared_types,
        key=lambda name: (column_profiles[name].position, name),
    )
    return {
        name: _resolve_storage_type(column_profiles[name], declared_types.get(name))
        for name in (*declared_types, *extra_columns)
        if name in column_profiles
    }


def get_export_types(table: str) -> dict[str, str]:
    """Return a table's declared types, with timestamps as strings, for loads without a profile."""
    return {
        name: schema.STRING if declared_type == schema.TIMESTAMP else declared_type
        for name, declared_type in schema.COLUMNS.get(table, {}).items()
    }


def _resolve_storage_type(column_profile: Row, declared_type: str | None) -> str:
    looks_like_id = declared_type is None and column_profile.column_name.endswith("_id")
    if column_profile.column_name in STRING_COLUMNS or looks_like_id:
        return schema.STRING
    if declared_type == schema.MONEY:
        return schema.MONEY if column_profile.all_money else schema.STRING
    if column_profile.inferred_type == schema.DOUBLE and not column_profile.fit_double:
        return schema.STRING
    return column_profile.inferred_type


def _all_rows_match(condition: Column) -> Column:
    return F.count_if(~condition) == 0
