"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings improve performance on large or skewed data and never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sorting long string join keys is costly, so prefer shuffled hash joins for small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# These can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, using ``RECOMMENDED_SETTINGS`` as defaults."""
    session_settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("orderlens").config(map=session_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in session_settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on each item concurrently, so small tables don't queue behind large ones.

    Actions inherit the caller's job group. Exceptions propagate after submitted actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
