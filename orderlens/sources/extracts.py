"""Discover the CSV extracts in a folder, map them to tables and read their records."""

import logging
import re
from collections.abc import Sequence
from functools import cached_property
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_files
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import EXTRACT_TABLES
from orderlens.sources import filesystem
from orderlens.sources.csv_records import CsvFiles, to_typed_rows, read_headers
from orderlens.sources.csv_types import get_export_types

log = logging.getLogger(__name__)

_SCHEME_AND_HOST_PATTERN = r"\A[^/]*:(?://[^/]*)?+"


def file_name_pattern(tables: Sequence[str], numbered: bool = True) -> str:
    """Return a regex that matches extract file paths and captures the table name."""
    table_pattern = "|".join(map(re.escape, tables))
    return rf"/({table_pattern}){'-[0-9]+' if numbered else ''}\.csv$"


def child_pattern(spark: SparkSession, folder: str) -> str:
    """Return a regex that distinguishes a folder's direct children from nested files by depth."""
    depth = (
        re.sub(_SCHEME_AND_HOST_PATTERN, "", filesystem.qualify_path(spark, folder))
        .rstrip("/")
        .count("/")
    )
    return rf"{_SCHEME_AND_HOST_PATTERN}(?:/[^/]+){{{depth + 1}}}$"


class ExtractFolder:
    """Reads the given tables' extracts from the top level of a folder. Other files are ignored.

    A table is split into files named ``<table>-<digits>.csv``, or, if ``numbered`` is false, is the
    single file ``<table>.csv``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Sequence[str] = EXTRACT_TABLES,
        numbered: bool = True,
    ):
        if not filesystem.exists(spark, path):
            raise FileNotFoundError(f"There is no extract folder {path}")
        self.spark = spark
        self.path = path
        self.tables = tuple(tables)
        self._names = file_name_pattern(tables, numbered)
        uri = F.col("uri")
        self._files = CsvFiles(
            spark,
            [path],
            table=F.regexp_extract(uri, self._names, 1),
            condition=uri.rlike(self._names) & uri.rlike(child_pattern(spark, path)),
        )

    def missing_tables(self) -> list[str]:
        """Return the tables that have no extract files."""
        # Spark's listing omits zero-byte files, so check the file system before reporting a table
        # as missing.
        return [
            table
            for table in self.tables
            if table not in self._files.tables
            and not any(
                re.search(self._names, path)
                for path in filesystem.matching(self.spark, f"{self.path}/{table}*.csv")
            )
        ]

    @cached_property
    def records(self) -> DataFrame:
        """The records of all the files, with their ``table_name``."""
        return self.records_of(*self.tables)

    def records_of(self, *tables: str) -> DataFrame:
        """Return the records of the given tables, opening only their files."""
        return self._files.records(tables)

    def read(self, table: str) -> DataFrame:
        """Read a table's declared columns, dropping malformed records. Invalid numbers are null."""
        if table not in self._files.tables:
            log.warning("%s holds no data for %s", self.path, table)
        return to_typed_rows(self.records_of(table), get_export_types(table))


def list_headers(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name``, ``position`` and ``column_name`` for a folder's top-level CSV files.

    Tasks read each file only up to the end of its header, so file size doesn't matter.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"There is no extract folder {folder}")
    folder_uri = filesystem.to_arrow_uri(spark, folder)
    # Spark's own listing would skip file names that begin with a dot or an underscore.
    fs, root = arrow_files.FileSystem.from_uri(folder_uri)
    file_uris = [
        f"{folder_uri}/{quote(file_info.base_name)}"
        for file_info in fs.get_file_info(arrow_files.FileSelector(root))
        if file_info.is_file and file_info.path.endswith(".csv")
    ]
    return (
        read_headers(
            spark.createDataFrame(pa.table({"uri": pa.array(file_uris, pa.string())}))
        )
        .selectExpr(
            "url_decode(substring_index(uri, '/', -1)) AS file_name",
            "posexplode(header) AS (position, column_name)",
        )
        .withColumn("position", F.col("position").cast("bigint"))
    )
