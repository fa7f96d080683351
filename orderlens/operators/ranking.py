"""Ranking and top-k operators that add a zero-based ``position`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.parsing import named
from orderlens.operators.windows import ROW_INDEX_COL, SLICE_COL, range_partition

DEFAULT_TOP_K = 5


def descending_order(value_col: str, *tiebreakers: str) -> list[Column]:
    """Build a sort order of ``value_col`` descending, then ``tiebreakers`` ascending, nulls last."""
    return [named(value_col).desc_nulls_last(), *ascending_order(*tiebreakers)]


def ascending_order(*columns: str) -> list[Column]:
    """Build an ascending sort order over ``columns``, nulls last."""
    return [named(column).asc_nulls_last() for column in columns]


def rank_small_table(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rank a table of bounded size, such as one row per state or category, in one partition."""
    position = (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint")
    return df.select(position.alias("position"), "*").orderBy("position")


def rank_large_table(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rank a table of any size without gaps, using a range sort and per-partition offsets."""
    sliced = range_partition(df, order)
    offsets = (
        sliced.groupBy(SLICE_COL)
        .agg(F.expr("count(*) AS size"), F.expr(f"min({ROW_INDEX_COL}) AS first_row"))
        .selectExpr(
            SLICE_COL,
            f"sum(size) OVER (ORDER BY {SLICE_COL}) - size - first_row AS _offset",
        )
    )
    position = F.expr(f"{ROW_INDEX_COL} + _offset AS position")
    return sliced.join(offsets, SLICE_COL).select(position, *map(named, df.columns))


def top_k(df: DataFrame, order: Sequence[Column], k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps its local top ``k``, avoiding a full sort."""
    return rank_small_table(df.orderBy(*order).limit(k), order)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` rows of each group.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), each task keeps only
    ``k`` rows per group before the shuffle, so large groups don't become a bottleneck.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        df.withColumn("position", F.row_number().over(window))
        .filter(f"position <= {k}")
        .withColumn("position", F.expr("position - 1L"))
    )


def preview(df: DataFrame, num_rows: int = DEFAULT_TOP_K) -> DataFrame:
    """Return a deterministic preview: the first rows when sorted by all columns, left to right."""
    return top_k(df, ascending_order(*df.columns), num_rows)
