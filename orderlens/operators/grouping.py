"""Grouping and aggregation helpers that exclude null keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from orderlens.functions.numbers import total


def known(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def group_by_non_null(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys``, excluding rows with a null in any key."""
    return known(df, *keys).groupBy(*keys)


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure per non-null key. A group with only null values sums to 0."""
    return group_by_non_null(df, *keys).agg(*map(total, measures))
