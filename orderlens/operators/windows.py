"""Window functions for groups that are too large for one task.

Rows are range-partitioned into *slices*: contiguous ranges of the sort order, each about the size
of a shuffle partition. Windows are evaluated within each slice. A second window over one summary
row per slice then computes the carry-over from the other slices of the same group.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlens.sources.scratch import materialize

SLICE_COL = "_slice"
ROW_INDEX_COL = "_row"


def range_partition(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows, adding ``SLICE_COL`` and ``ROW_INDEX_COL``.

    The row index is consecutive within a slice. Range boundaries are sampled and can differ between
    evaluations, so the result is materialized.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {
                SLICE_COL: F.spark_partition_id(),
                ROW_INDEX_COL: F.monotonically_increasing_id(),
            }
        )
    )


class WindowColumn(ABC):
    """A window function that can be computed by merging partial results from consecutive slices."""

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Apply the function over a standard ordered window."""

    @abstractmethod
    def slice_summary(self) -> Column:
        """Return the partial aggregate that other slices need from this slice."""

    @abstractmethod
    def from_other_slices(self, summary_col: str, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over from the summaries of the group's other slices."""

    @abstractmethod
    def combine(self, local_col: str, carry_col: str) -> Column:
        """Combine the slice-local result and the carry-over into the final value."""


@dataclass(frozen=True)
class RunningSum(WindowColumn):
    """Cumulative sum of a non-null SQL expression within a group, including the current row."""

    value: str

    def over(self, window: WindowSpec) -> Column:
        return F.expr(f"sum({self.value})").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def slice_summary(self) -> Column:
        return F.expr(f"sum({self.value})")

    def from_other_slices(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return type(self)(summary_col).over(slice_window) - F.col(summary_col)

    def combine(self, local_col: str, carry_col: str) -> Column:
        return F.expr(f"{local_col} + coalesce({carry_col}, 0)")


class GroupSum(RunningSum):
    """Sum of a non-null SQL expression over the whole group."""

    def over(self, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.expr(f"sum({self.value})").over(unbounded_window)


@dataclass(frozen=True)
class Lag(WindowColumn):
    """Value of a non-null column in the previous row, or null for the group's first row."""

    column: str

    def over(self, window: WindowSpec) -> Column:
        return F.lag(self.column).over(window)

    def slice_summary(self) -> Column:
        return F.max_by(self.column, ROW_INDEX_COL)

    def from_other_slices(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return type(self)(summary_col).over(slice_window)

    def combine(self, local_col: str, carry_col: str) -> Column:
        return F.coalesce(local_col, carry_col)


class Lead(Lag):
    """Value of a non-null column in the next row, or null for the group's last row."""

    def over(self, window: WindowSpec) -> Column:
        return F.lead(self.column).over(window)

    def slice_summary(self) -> Column:
        return F.min_by(self.column, ROW_INDEX_COL)


WindowColumns = Mapping[str, WindowColumn]


def over_groups(
    rows: DataFrame,
    group: Sequence[str],
    columns: WindowColumns,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add window columns using a standard window, for groups known to fit in one task."""
    window = Window.partitionBy(*group).orderBy(*order)
    return rows.withColumns(
        {name: column.over(window) for name, column in columns.items()}
    )


def over_slices(
    sliced: DataFrame, group: Sequence[str], columns: WindowColumns
) -> DataFrame:
    """Add window columns to the output of :func:`range_partition`, or any subset of its rows.

    The sort order must start with ``group``, and group keys must not be null.
    """
    partition_cols = [SLICE_COL, *group]
    slice_window = Window.partitionBy(*group).orderBy(SLICE_COL)
    carry_cols = {f"_carried_{name}": column for name, column in columns.items()}
    summaries = (
        sliced.groupBy(*partition_cols)
        .agg(
            *(column.slice_summary().alias(name) for name, column in carry_cols.items())
        )
        .withColumns(
            {
                name: column.from_other_slices(name, slice_window)
                for name, column in carry_cols.items()
            }
        )
    )
    return (
        over_groups(sliced, partition_cols, columns, [ROW_INDEX_COL])
        .join(summaries, partition_cols, "left")
        .withColumns(
            {
                name: column.combine(name, f"_carried_{name}")
                for name, column in columns.items()
            }
        )
        .drop(*carry_cols)
    )
