"""Parquet tables that are written incrementally, one numbered batch at a time.

Each batch has its own partition folder, which is visible only once committed. Writes are idempotent:
rewriting a batch overwrites its folder, so a job that derives batch ``n`` from the batches before
``n`` can be interrupted and retried at any point without losing or duplicating rows.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.operators.joins import matching
from orderlens.sources import filesystem

BATCH_COL = "batch"
DELETED_COL = "deleted"


class BatchTable:
    """A table partitioned by ``batch``, with the schema given by ``schema_ddl``."""

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str):
        self.spark = spark
        self.path = path
        self.columns = schema_ddl

    def batches(self) -> list[int]:
        """Return all committed batch IDs, ascending. This lists the table's whole history."""
        markers = filesystem.matching(
            self.spark, f"{self.path}/{BATCH_COL}=*/{filesystem.COMMIT_MARKER}"
        )
        return sorted(int(re.search(r"=(\d+)/[^/]+$", marker)[1]) for marker in markers)

    def newest_first(self, before: int | None = None) -> Iterator[int]:
        """Iterate over committed batch IDs in descending order.

        If ``before`` is given, each lower ID is checked directly, which avoids a directory listing.
        """
        if before is None:
            return reversed(self.batches())
        return filter(self.has, reversed(range(before)))

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return filesystem.exists(
            self.spark, f"{self._folder(batch_id)}/{filesystem.COMMIT_MARKER}"
        )

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, overwriting the output of any earlier attempt with the same ID."""
        writer = df.to(StructType.fromDDL(self.columns)).write.mode("overwrite")
        writer.options(**filesystem.COMMIT_MARKER_OPTIONS).parquet(
            self._folder(batch_id)
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches, including the ``batch`` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        schema_ddl = f"{self.columns}, {BATCH_COL} bigint"
        if not batch_ids:
            # The limit tells the optimizer that there are no rows, so it can eliminate joins.
            return self.spark.createDataFrame([], schema_ddl).limit(0)
        reader = self.spark.read.schema(schema_ddl).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, for small tables that are fully rewritten in each batch."""
        return self.read(list(islice(self.newest_first(before), 1))).drop(BATCH_COL)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COL}={batch_id}"


class UpsertTable:
    """A merge-on-read table: batches store only changed rows; reads return the latest row per key.

    Write cost scales with the changes, not with the table. Every ``snapshot_every`` batches a
    merged snapshot is also written, which bounds the read cost. Folders from before the last
    two snapshots are never read again and can be left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        key: Sequence[str],
        snapshot_every: int = 20,
    ):
        storage_ddl = f"{schema_ddl}, {DELETED_COL} boolean"
        self._changes = BatchTable(spark, f"{path}/changes", storage_ddl)
        self._snapshots = BatchTable(spark, f"{path}/snapshots", storage_ddl)
        self._key = key
        self._snapshot_every = snapshot_every

    def upsert(self, batch_id: int, changes_df: DataFrame) -> None:
        """Write one row per changed key. A row with ``deleted`` set to true is a tombstone."""
        if DELETED_COL not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COL, F.lit(False))
        self._changes.write(batch_id, changes_df)
        if (batch_id + 1) % self._snapshot_every == 0:
            self._snapshots.write(batch_id, self._merged(batch_id, batch_id + 1))

    def changes(self, batch_id: int) -> DataFrame:
        """Return the changes written by one batch."""
        return self._changes.read([batch_id]).drop(BATCH_COL)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state just before the given batch."""
        return self._merged(before, before).drop(DELETED_COL)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but return only rows that match the single key column in ``keys_df``.

        Other keys are filtered out before deduplication, so a small batch doesn't shuffle or
        sort the whole table.
        """
        return self._merged(before, before, keys_df).drop(DELETED_COL)

    def _merged(
        self,
        snapshot_before: int | None,
        changes_before: int | None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        snapshot_batch_ids, change_batch_ids = [], []
        for batch_id in self._changes.newest_first(changes_before):
            if batch_id != snapshot_before and self._snapshots.has(batch_id):
                snapshot_batch_ids = [batch_id]
                break
            change_batch_ids.append(batch_id)
        df = self._changes.read(change_batch_ids)
        if snapshot_batch_ids:
            df = df.union(self._snapshots.read(snapshot_batch_ids))
        if keys_df is not None:
            df = matching(df, keys_df, *keys_df.columns)
        if len(snapshot_batch_ids) + len(change_batch_ids) > 1:
            version_rank = F.row_number().over(
                Window.partitionBy(*self._key).orderBy(F.desc(BATCH_COL))
            )
            df = df.withColumn("_age", version_rank).filter("_age = 1")
        return df.filter(f"NOT {DELETED_COL}").drop(BATCH_COL, "_age")
