"""Helpers for corpus operators: staging of intermediate results, row ids and passthrough columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.parsing import named
from orderlens.session import defaults
from orderlens.sources.scratch import materialize

PASSTHROUGH_STRUCT = "extras"
# Texts and hashes gain nothing from dictionary encoding, and little from higher compression levels.
_STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage, where it survives executor loss.

    The staged table replaces the step's shuffle files, so they are cleaned up immediately.
    Otherwise an operator's disk usage would be the sum of its steps rather than the largest one.
    """
    with defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, **_STAGING_WRITE_OPTIONS)


def stage_with_row_ids(rows: DataFrame, name: str = "row") -> DataFrame:
    """Stage rows with a surrogate key that is unique even for rows with null or duplicate ids."""
    return stage(rows.withColumn(name, F.monotonically_increasing_id()))


class PassthroughColumns:
    """Input columns that an operator passes through to its output without reading them.

    They are packed into one struct, so their names can't collide with the operator's working
    columns. ``keep`` lists the columns to return, or is None for all. Columns listed in ``beside``
    are left out of the struct because the operator handles them itself.
    """

    def __init__(
        self, rows: DataFrame, keep: Sequence[str] | None, beside: Sequence[str] = ()
    ):
        self._kept = list(rows.columns if keep is None else keep)
        packed_cols = [name for name in self._kept if name.lower() not in beside]
        self._fields = {
            name: f"field_{index}" for index, name in enumerate(packed_cols)
        }

    def __contains__(self, name: str) -> bool:
        return name in self._fields

    @property
    def packed(self) -> Column:
        """The passthrough struct, with a placeholder field as Parquet can't store an empty struct."""
        fields = [named(name).alias(field) for name, field in self._fields.items()]
        return F.struct(F.lit(True).alias("spare"), *fields).alias(PASSTHROUGH_STRUCT)

    def restore(self, rows: DataFrame, *result_cols: str) -> DataFrame:
        """Select the ``keep`` columns in order, followed by ``result_cols``.

        A result column replaces the input column of the same name.
        """
        columns = {}
        for name in self._kept:
            if name.lower() in result_cols:
                columns[name.lower()] = named(name.lower())
            elif name in self._fields:
                columns[name] = F.col(PASSTHROUGH_STRUCT)[self._fields[name]].alias(
                    name
                )
            else:
                columns[name] = named(name)
        return rows.select(
            *(columns | {name: named(name) for name in result_cols}).values()
        )
