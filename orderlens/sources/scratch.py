"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import defaults
from orderlens.sources import filesystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# A task falls back to sorting by partition only once it has this many files open. A boolean
# partition column never reaches that limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

_materialized_paths: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _get_application_folder(application_id: str, parent: str) -> str:
    return filesystem.create_temporary_folder(SparkSession.active(), parent)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder."""
    folder = _get_application_folder(
        spark.sparkContext.applicationId, get_checkpoint_dir(spark)
    )
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, *, split_by: str | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to a scratch table with the given Parquet ``options`` and read it back.

    This truncates lineage like a reliable checkpoint, but the result is compressed, supports column
    pruning, and gives the planner accurate size statistics for choosing join strategies.

    ``split_by`` names a boolean column to partition the table by, so that filters on it benefit
    from partition pruning. That column then comes last.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    if split_by:
        with defaults(spark, _CONCURRENT_WRITER_SETTINGS):
            rows.write.options(**options).parquet(path, partitionBy=split_by)
    else:
        rows.write.options(**options).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = [path]
    return materialized_df


def register_scratch_dependencies(
    derived_df: DataFrame, *scratch_dfs: DataFrame
) -> DataFrame:
    """Make ``derived_df`` the owner of the scratch tables it reads, so releasing it deletes them."""
    _materialized_paths[derived_df] = [
        path for df in scratch_dfs for path in _materialized_paths.pop(df)
    ]
    return derived_df


def release(*scratch_dfs: DataFrame) -> None:
    """Delete scratch tables created by :func:`materialize`. They must not be read afterwards."""
    for df in scratch_dfs:
        for path in _materialized_paths.pop(df):
            filesystem.remove_temporary_subfolder(df.sparkSession, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block, preserving their partitioning.

    Lineage is retained, so partitions on a lost executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
