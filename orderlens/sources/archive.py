"""Restore the landing folder from the archive table, which has one row per raw file.

The archive allows any load to be replayed with the files exactly as they were delivered.
"""

import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs as arrow_files
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import EXTRACT_TABLES
from orderlens.sources import filesystem
from orderlens.sources.extracts import ExtractFolder, file_name_pattern
from orderlens.sources.scratch import scratch_path
from orderlens.sources.tables import open_store

FULL_EXPORT_FOLDER = "dataset"
INCOMING_FOLDER = "incoming"


def restore_files(archive: DataFrame, target_dir: str) -> None:
    """Write each row's ``content`` to its ``file_path`` under ``target_dir``, from the executors.

    Each file is written to a temporary path and then moved into place, so task retries are safe.
    """
    uri = filesystem.to_arrow_uri(archive.sparkSession, target_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_files.FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                if ".." in path.split("/"):
                    raise ValueError(
                        f"The archived path {path} leads out of the landing folder"
                    )
                folder = posixpath.dirname(f"{root}/{path}")
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                fs.create_dir(folder)
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_py().encode())
                fs.move(temp_path, f"{root}/{path}")
            yield batch.select(["file_path"])

    written_paths = archive.select("file_path", "content").mapInArrow(
        write_files, "file_path string"
    )
    written_paths.write.format("noop").mode("append").save()


def restore_folder(
    spark: SparkSession, store: str, folder_name: str, file_pattern: str | None = None
) -> str:
    """Restore one folder of a store's file archive to scratch space, and return its path.

    If ``file_pattern`` is given, only files whose path matches that regex are restored.
    """
    landing_dir = scratch_path(spark, "landing")
    filesystem.make_folder(spark, f"{landing_dir}/{folder_name}")
    path = F.col("file_path")
    files = open_store(spark, store).file_archive.filter(
        path.startswith(f"{folder_name}/")
    )
    restore_files(
        files.filter(path.rlike(file_pattern)) if file_pattern else files, landing_dir
    )
    return f"{landing_dir}/{folder_name}"


def restore_export(
    spark: SparkSession, store: str, tables: Sequence[str] = EXTRACT_TABLES
) -> ExtractFolder:
    """Restore all files for ``tables`` from the archived full export as an ``ExtractFolder``."""
    folder = restore_folder(spark, store, FULL_EXPORT_FOLDER, file_name_pattern(tables))
    return ExtractFolder(spark, folder, tables)
