"""Read and write a store: a folder of named Parquet tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from orderlens.sources import filesystem

UNKNOWN_PARTITION = "unknown"
RELOADING_FLAG = "_reload_flag"
REWRITE_FOLDER = "_rewrite"


class MissingTableError(ValueError):
    """A table is missing from a store, or has only uncommitted output from an interrupted write."""

    def __init__(self, store: str, *tables: str):
        super().__init__(f"The store {store} has no table named {', '.join(tables)}")
        self.tables = tables


class UnfinishedReloadError(ValueError):
    """A reload is running or was interrupted, so tables may come from different exports."""

    def __init__(self, store: str):
        super().__init__(f"The last reload of {store} has not finished")


class UnfinishedRewriteError(ValueError):
    """A rewrite is running or was interrupted, so the table may be incomplete."""

    def __init__(self, store: str, table: str):
        super().__init__(f"The last rewrite of {table} in {store} has not finished")


class Warehouse:
    """Reads and writes the tables stored at ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, name: str) -> str:
        """Return a table's path, whether or not it exists."""
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table as stored. Raises :class:`MissingTableError` if it doesn't exist."""
        path = self.path(name)
        fingerprint = filesystem.get_file_fingerprint(self.spark, path)
        reader = self.spark.read
        if fingerprint:
            reader = reader.schema(_read_file_schema(self.spark, path, fingerprint))
        try:
            return reader.parquet(path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise MissingTableError(self.root, name) from None
            raise

    def find(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it doesn't exist."""
        if not filesystem.exists(self.spark, self.path(name)):
            return None
        try:
            return self.read(name)
        except MissingTableError:
            return None

    def require(self, *names: str) -> None:
        """Raise on an unfinished reload or rewrite, or with one error listing all missing tables."""
        if filesystem.is_flag_set(self.spark, f"{self.root}/{RELOADING_FLAG}"):
            raise UnfinishedReloadError(self.root)
        for name in filter(self._is_being_rewritten, names):
            raise UnfinishedRewriteError(self.root, name)
        missing = [
            name for name in names if not filesystem.exists(self.spark, self.path(name))
        ]
        if missing:
            raise MissingTableError(self.root, *missing)

    @contextmanager
    def reloading(self) -> Iterator[None]:
        """Flag a reload as in progress, so :meth:`require` fails until a reload block succeeds."""
        filesystem.set_flag(self.spark, f"{self.root}/{RELOADING_FLAG}", True)
        yield
        filesystem.set_flag(self.spark, f"{self.root}/{RELOADING_FLAG}", False)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the whole table with ``df``, and return the table as read back."""
        path = self.path(name)
        _build_writer(df, partition_by).option(
            "partitionOverwriteMode", "static"
        ).parquet(path)
        if partition_by and not filesystem.matching(
            self.spark, f"{path}/{partition_by}=*"
        ):
            # An empty table needs at least one file to preserve its schema.
            self.replace_partition(name, df.limit(0), partition_by, UNKNOWN_PARTITION)
        if self._is_being_rewritten(name):
            filesystem.set_flag(self.spark, self._rewrite_flag(name), False)
        return self.spark.read.schema(df.schema).parquet(path)

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with a DataFrame derived from it, without data loss if interrupted.

        The rows are first written to a staging table. To recover, call :meth:`finish_rewrite`.
        """
        self._drafts().replace(name, df)
        filesystem.set_flag(self.spark, self._rewrite_flag(name), True)
        self.finish_rewrite(name)

    def finish_rewrite(self, name: str) -> None:
        """Complete a table's pending rewrite, if any, and truncate its staging table."""
        staging = self._drafts()
        if self._is_being_rewritten(name):
            self.replace(name, staging.read(name))
        if filesystem.exists(self.spark, staging.path(name)):
            staging.replace(name, self.read(name).limit(0))

    def replace_partition(
        self, name: str, df: DataFrame, partition_col: str, value: str
    ) -> None:
        """Overwrite one partition with ``df``, even if ``df`` is empty."""
        _build_writer(df.drop(partition_col)).parquet(
            f"{self.path(name)}/{partition_col}={value}"
        )

    def replace_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Overwrite the partitions present in ``df`` and leave the others untouched."""
        _build_writer(df, partition_col).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows that already match the table's schema, creating the table if needed."""
        df.write.mode("append").parquet(self.path(name))

    def _drafts(self) -> "Warehouse":
        return Warehouse(self.spark, f"{self.root}/{REWRITE_FOLDER}")

    def _rewrite_flag(self, name: str) -> str:
        return f"{self.root}/{REWRITE_FOLDER}/{name}.flag"

    def _is_being_rewritten(self, name: str) -> bool:
        return filesystem.is_flag_set(self.spark, self._rewrite_flag(name))


def _build_writer(df: DataFrame, partition_by: str | None = None) -> DataFrameWriter:
    if partition_by:
        # Rebalancing gives small partitions one file and splits large ones over many tasks.
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = df.write
    return writer.mode("overwrite").options(**filesystem.COMMIT_MARKER_OPTIONS)


@lru_cache(maxsize=256)
def _read_file_schema(
    spark: SparkSession, path: str, stamp: filesystem.FileFingerprint
) -> StructType:
    """Return the schema of a Parquet file.

    Reading the footer triggers a Spark job, so the result is cached per file version (``stamp``).
    """
    return spark.read.parquet(path).schema
