"""Per-column data drift between a new export and the store it is about to replace."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.functions.numbers import total
from orderlens.functions.parsing import named, parse
from orderlens.operators.columns import nan_to_null
from orderlens.operators.windows import (
    GroupSum,
    RunningSum,
    range_partition,
    over_slices,
)
from orderlens.sources.archive import restore_export
from orderlens.sources.csv_records import to_typed_rows, get_types_by_header
from orderlens.sources.extracts import ExtractFolder
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store

# A change in the export's timestamp format shows up as nulls, even if Spark could parse it.
_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_IS_ORDERED = "(units IS NOT NULL OR real IS NOT NULL)"
_SIDES = ("stored", "extract")


def column_drift(extracts: ExtractFolder, tables: Tables) -> DataFrame:
    """Return both sides' row and null counts and the drift ``distance`` per table and column.

    Fields are parsed as the stored column's type. Missing, invalid and NaN values become null, and
    malformed records are skipped. The distance ranges from 0 to 1 and compares non-null values,
    using the Kolmogorov-Smirnov statistic for numbers and timestamps and total variation distance
    for strings. It is null if either side has no values. Both metrics are exact, and each table
    and file is scanned once.
    """
    columns, unpivoted_dfs = [], []
    for table in extracts.tables:
        stored_df = nan_to_null(tables[table])
        types = get_types_by_header(tables[table])
        raw_df = to_typed_rows(
            extracts.records_of(table), dict.fromkeys(types, schema.STRING)
        )
        extract_df = raw_df.select(*map(_parse_column, raw_df.columns, types.values()))
        unpivoted_dfs += [
            _unpivot_values(df, side, len(columns))
            for df, side in zip((stored_df, extract_df), _SIDES)
        ]
        columns += [
            (index, table, name) for index, name in enumerate(types, len(columns))
        ]
    # String values aren't needed after aggregation. Each distance metric reads only its own counts.
    counts = materialize(
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("number", "text", "units", "real")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in _SIDES))
        .withColumn("is_ordered", F.expr(_IS_ORDERED))
        .withColumn("is_null", F.expr("text IS NULL AND NOT is_ordered"))
        .drop("text"),
        split_by="is_ordered",
    )
    distances = _ks_distances(counts.filter("is_ordered")).unionByName(
        _categorical_distances(counts.filter("NOT is_ordered")),
        allowMissingColumns=True,
    )
    count_exprs = {f"{side}_rows": f"sum({side})" for side in _SIDES}
    count_exprs |= {
        f"{side}_nulls": f"sum({side}) FILTER (WHERE is_null)" for side in _SIDES
    }
    column_stats = distances.groupBy("number").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
        F.expr("coalesce(max(running_gap), sum(text_gap) / 2) AS distance"),
    )
    return (
        extracts.spark.createDataFrame(
            columns, "number int, table_name string, column_name string"
        )
        .join(column_stats, "number", "left")
        .fillna(0, list(count_exprs))
        .coalesce(1)
        .sortWithinPartitions("number")
        .drop("number")
    )


def extract_drift_check(spark: SparkSession, store: str) -> DataFrame:
    """Measure per-column drift between the archived export and the stored tables."""
    return column_drift(restore_export(spark, store), open_store(spark, store))


def _parse_column(name: str, data_type: str) -> Column:
    text = named(name)
    if data_type == schema.TIMESTAMP:
        text = F.when(text.rlike(_TIMESTAMP_PATTERN), text)
    return parse(text, data_type).alias(name)


def _unpivot_values(df: DataFrame, side: str, column_offset: int) -> DataFrame:
    """Unpivot to one row per value with its column ``number``, so columns share one aggregation."""
    values = F.array(
        *(_to_comparable(named(name), data_type) for name, data_type in df.dtypes)
    )
    return df.select(F.posexplode(values)).select(
        F.lit(side).alias("side"),
        (F.col("pos") + column_offset).alias("number"),
        "col.*",
    )


def _to_comparable(value: Column, data_type: str) -> Column:
    """Encode a value as integer ``units`` (e.g. cents or microseconds), ``real`` or ``text``."""
    text = units = real = F.lit(None)
    if data_type == schema.BIGINT:
        units = value
    elif data_type == schema.MONEY:
        units = value * 100
    elif data_type == schema.TIMESTAMP:
        units = (value - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
            "decimal(18,6)"
        ) * 1_000_000
    elif data_type == schema.DOUBLE:
        real = value
    else:
        text = value
    return F.struct(
        text.cast(schema.STRING).alias("text"),
        units.cast(schema.BIGINT).alias("units"),
        real.cast(schema.DOUBLE).alias("real"),
    )


def _ks_distances(counts: DataFrame) -> DataFrame:
    """Return counts and the KS statistic (``running_gap``) per numeric or timestamp column.

    Cumulative counts are computed over range partitions, so no column has to fit in one task.
    """
    sort_columns = ["number", "units", "real"]
    partitioned = range_partition(counts.select(*sort_columns, *_SIDES), sort_columns)
    cumulative_counts = {f"{side}_so_far": RunningSum(side) for side in _SIDES}
    sample_sizes = {f"{side}_size": GroupSum(side) for side in _SIDES}
    return (
        over_slices(partitioned, ["number"], cumulative_counts | sample_sizes)
        .groupBy("number")
        .agg(
            *map(total, _SIDES),
            F.max(_proportion_diff(*cumulative_counts)).alias("running_gap"),
        )
    )


def _categorical_distances(counts: DataFrame) -> DataFrame:
    """Return string value counts with their proportion differences (``text_gap``), and null counts.

    Values with the same pair of counts have the same difference, so they are aggregated into one
    row. This keeps the data small for the second pass, once each side's sample size is known.
    """
    grouped_counts = materialize(
        counts.groupBy("number", "is_null", *_SIDES)
        .agg(F.expr("count(*) AS alike"))
        .selectExpr(
            "number", "is_null", *(f"{side} * alike AS {side}" for side in _SIDES)
        )
    )
    sample_sizes = grouped_counts.groupBy("number").agg(
        *(
            F.expr(f"sum({side}) FILTER (WHERE NOT is_null) AS {side}_size")
            for side in _SIDES
        )
    )
    diff = F.when(~F.col("is_null"), _proportion_diff(*_SIDES))
    return grouped_counts.join(sample_sizes, "number", "left").select(
        *grouped_counts.columns, diff.alias("text_gap")
    )


def _proportion_diff(stored_count: str, extract_count: str) -> Column:
    """Return the absolute difference in proportions, or null if either side has no values."""
    return F.abs(
        F.try_divide(stored_count, "stored_size")
        - F.try_divide(extract_count, "extract_size")
    )
