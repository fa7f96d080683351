"""Path operations on any Hadoop-compatible file system configured for Spark."""

import uuid
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"
# Writer options that produce the commit marker even if the cluster has disabled it.
COMMIT_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_temporary_folders: set[str] = set()


class FileFingerprint(NamedTuple):
    """Identifies a file version by size in bytes and modification time in epoch milliseconds."""

    size: int
    modified: int


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path``. PySpark has no public API for either."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_fingerprint(spark: SparkSession, path: str) -> FileFingerprint | None:
    """Return a file's size and modification time, or None for a folder or a missing path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return FileFingerprint(status.getLen(), status.getModificationTime())


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def set_flag(spark: SparkSession, path: str, value: bool) -> None:
    """Write a flag file that tracks job progress. An empty file means the flag is unset."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(b"on" if value else b"")


def is_flag_set(spark: SparkSession, path: str) -> bool:
    """Return whether a flag is set. A missing flag file counts as unset."""
    fingerprint = get_file_fingerprint(spark, path)
    return fingerprint is not None and fingerprint.size > 0


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, unless they exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent}/orderlens-{uuid.uuid4().hex}"
    )
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not make a new folder in {parent}")
    fs.deleteOnExit(hadoop_path)
    folder = fs.makeQualified(hadoop_path).toString()
    _temporary_folders.add(folder)
    return folder


def remove_temporary_subfolder(spark: SparkSession, path: str) -> None:
    """Delete a direct subfolder of a folder created by :func:`create_temporary_folder`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if hadoop_path.getParent().toString() not in _temporary_folders:
        raise ValueError(f"{path} is not in a temporary folder of this application")
    fs.delete(hadoop_path, True)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI for ``pyarrow.fs.FileSystem.from_uri``, for byte access in tasks."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    scheme, rest = fs.makeQualified(hadoop_path).toUri().toASCIIString().split(":", 1)
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"
