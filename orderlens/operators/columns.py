"""Column transformations: cleaning, recoding, and comparing values with a column statistic."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import exceeds_threshold
from orderlens.functions.parsing import named


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so that aggregates skip it."""
    float_cols = [
        name for name, data_type in rows.dtypes if data_type in ("float", "double")
    ]
    return rows.withColumns(
        {name: F.when(~F.isnan(named(name)), named(name)) for name in float_cols}
    )


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows after converting NaN to null."""
    return nan_to_null(rows).distinct()


def update_where(
    rows: DataFrame, column: str, condition: Column, value: object
) -> DataFrame:
    """Set ``column`` to ``value`` in the rows that match ``condition``."""
    return rows.withColumn(column, F.when(condition, value).otherwise(named(column)))


def relabel(rows: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Recode a column using ``mapping``. Unmapped values become null."""
    lookup = F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair))
    return rows.withColumn(column, F.try_element_at(lookup, named(column)))


def scale_by_max(rows: DataFrame, *columns: str) -> DataFrame:
    """Add ``<column>_scaled``: each value divided by the column maximum, or null if that is 0.

    The maxima come from a scalar subquery, which avoids shuffling the rows but scans them twice.
    """
    maxima = rows.agg(F.struct(*(F.max(name).alias(name) for name in columns))).scalar()
    scaled_cols = {
        f"{name}_scaled": F.try_divide(name, f"_maxima.{name}") for name in columns
    }
    return rows.withColumn("_maxima", maxima).withColumns(scaled_cols).drop("_maxima")


def filter_above_mean(rows: DataFrame, column: str, mean_col: str) -> DataFrame:
    """Keep rows where ``column`` is strictly above its mean, and add the mean as ``mean_col``.

    The mean comes from a scalar subquery, which avoids shuffling the rows but scans them twice.
    """
    return rows.withColumn(mean_col, rows.agg(F.avg(column)).scalar()).filter(
        exceeds_threshold(column, mean_col)
    )


def as_double(rows: DataFrame, *columns: str) -> DataFrame:
    """Cast exact amounts to double for output. Apply only after all sums and comparisons."""
    return rows.withColumns({name: F.expr(f"double({name})") for name in columns})
