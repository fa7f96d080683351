"""Helpers for building test stores, comparing results and collecting execution metrics."""

import io
import itertools
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from orderlens import schema
from orderlens.definitions import load_sql_definition

ARROW_TYPES = {
    schema.STRING: pa.string(),
    schema.BIGINT: pa.int64(),
    schema.DOUBLE: pa.float64(),
    schema.MONEY: pa.decimal128(18, 2),
    schema.TIMESTAMP: pa.timestamp("us"),
}
SPARK_TYPE_NAMES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def get_sample_store_path(scale: str) -> str:
    """Return the path of the generated store for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def build_arrow_table(table: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build a typed Arrow table from dicts or positional rows. Omitted columns are null."""
    columns = schema.COLUMNS[table]
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.table(
        {
            name: pa.array(
                [_cast_value(row.get(name), dtype) for row in records],
                ARROW_TYPES[dtype],
            )
            for name, dtype in columns.items()
        }
    )


def write_store(
    folder: Path, tables: Mapping[str, Iterable[Sequence | Mapping]], **options
) -> str:
    """Write a Parquet store and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in schema.COLUMNS:
        arrow_table = build_arrow_table(table, tables.get(table, ()))
        pq.write_table(arrow_table, folder / f"{table}.parquet", **options)
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def run_sql(store: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB over a store's tables and return the connection to fetch from."""
    connection = duckdb.connect(config={"threads": 2})
    for table in schema.COLUMNS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{store}/{table}.parquet'")
    return connection.execute(sql)


def run_sql_definition(name: str, store: str) -> list[tuple]:
    """Run the named SQL definition against a store and return its rows."""
    return run_sql(store, load_sql_definition(name)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance=1e-9
) -> None:
    """Assert rows match in any order, including duplicates. Floats use a relative tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right), f"{left} != {right}"
        assert all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_definition(df: DataFrame, name: str, store: str) -> None:
    """Assert that column names, types and rows match the SQL definition ``name``."""
    expected = run_sql(store, load_sql_definition(name))
    expected_dtypes = [
        (column, SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()))
        for column, dtype, *_ in expected.description
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(collect_rows(df), expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Interrupted(Exception):
    """Raised to simulate a job failing mid-run."""


@contextmanager
def interrupting(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a method to raise :class:`Interrupted` before, or ``after``, its nth call."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def wrapper(*args, **options):
        if next(call_counter) != call:
            return original(*args, **options)
        if after:
            original(*args, **options)
        raise Interrupted

    with mock.patch.object(owner, method, wrapper):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


class ExecutionMetrics(NamedTuple):
    """Result rows and metrics aggregated over all the plans that produced them."""

    rows: list[tuple]
    joined: int
    shuffled: int
    ran_python: bool
    shuffled_bytes: int
    scanned: int


_MEASUREMENT = "tests.measurement"
_write_metrics: dict[str, list[ExecutionMetrics]] = {}
_write_parquet = DataFrameWriter.parquet


def measure_and_write(writer: DataFrameWriter, *args, **options) -> None:
    """Wrap ``DataFrameWriter.parquet`` so :func:`work_done` includes intermediate writes."""
    measurement_id = writer._spark.sparkContext.getLocalProperty(_MEASUREMENT)
    if measurement_id:
        _write_metrics[measurement_id].append(_collect_with_metrics(writer._df))
    _write_parquet(writer, *args, **options)


def work_done(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> ExecutionMetrics:
    """Collect execution metrics for a computation, including its Parquet writes. Thread-safe."""
    measurement_id = uuid.uuid4().hex
    _write_metrics[measurement_id] = []
    spark.sparkContext.setLocalProperty(_MEASUREMENT, measurement_id)
    try:
        result = _collect_with_metrics(compute())
    finally:
        spark.sparkContext.setLocalProperty(_MEASUREMENT, None)
    _, joined, shuffled, ran_python, shuffled_bytes, scanned = zip(
        result, *_write_metrics.pop(measurement_id)
    )
    return ExecutionMetrics(
        result.rows,
        sum(joined),
        sum(shuffled),
        any(ran_python),
        sum(shuffled_bytes),
        sum(scanned),
    )


def _collect_with_metrics(df: DataFrame) -> ExecutionMetrics:
    rows = collect_rows(df)
    joined = 0
    shuffled = 0
    ran_python = False
    shuffled_bytes = 0
    scanned = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif "Join" in name or "Cartesian" in name:
            joined += node.longMetric("numOutputRows").value()
        elif name == "Exchange":
            shuffled += node.longMetric("shuffleRecordsWritten").value()
            shuffled_bytes += node.longMetric("dataSize").value()
        elif name.startswith("Scan parquet"):
            scanned += node.longMetric("numOutputRows").value()
        ran_python |= any(keyword in name for keyword in ("Python", "Pandas", "Arrow"))
        children = node.children()
        nodes += map(children.apply, range(children.size()))
    return ExecutionMetrics(rows, joined, shuffled, ran_python, shuffled_bytes, scanned)


def _cast_value(value: object, dtype: str) -> object:
    if dtype == schema.MONEY and value is not None:
        return Decimal(str(value))
    if dtype == schema.TIMESTAMP and isinstance(value, str):
        return datetime.fromisoformat(value)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [
        (index, math.inf if math.isnan(value) else value)
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]
    return exact_values, float_values


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    return actual == expected
