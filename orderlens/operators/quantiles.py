"""Exact order statistics without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.grouping import group_by_non_null
from orderlens.operators.windows import (
    GroupSum,
    RunningSum,
    range_partition,
    over_slices,
)

SIZE_COL = "size"
LOWER_MEDIAN_RANK = f"({SIZE_COL} + 1) div 2"
UPPER_MEDIAN_RANK = f"{SIZE_COL} div 2 + 1"


def nearest_rank(numerator: int, denominator: int) -> str:
    """Return SQL for the rank ``ceil(size * numerator / denominator)`` in integer arithmetic."""
    return f"({SIZE_COL} * {numerator} + {denominator - 1}) div {denominator}"


def get_values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, str],
    weight: str = "1",
) -> DataFrame:
    """Return one row per group with its ``size`` and the value at each named rank.

    Ranks are 1-based, ascending, and given as SQL expressions over ``size``. Each row counts
    ``weight`` times, and null values are ignored. Equal values are aggregated before the sort,
    so neither large groups nor heavily repeated values cause skew.
    """
    histogram = group_by_non_null(df, *group_cols, value_col).agg(
        F.expr(f"sum({weight}) AS _rows")
    )
    cumulative_counts = over_slices(
        range_partition(histogram, [*group_cols, value_col]),
        group_cols,
        {"_through": RunningSum("_rows"), SIZE_COL: GroupSum("_rows")},
    )
    return cumulative_counts.groupBy(*group_cols, SIZE_COL).agg(
        *(
            F.expr(f"min({value_col}) FILTER (WHERE _through >= {rank}) AS {name}")
            for name, rank in ranks.items()
        )
    )
