from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from orderlens.session import build_session
from tests.stores import SMALL_STORE, generate_messy_store
from tests.support import measure_and_write, get_sample_store_path, write_store


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to catch wall-clock timestamps that are treated as instants.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "8g",
            # Thousands of tiny jobs don't benefit from the C2 JIT compiler or large memory pages.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    with mock.patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def stores(tmp_path_factory) -> dict[str, str]:
    folder = tmp_path_factory.mktemp("stores")
    return {
        "small": write_store(folder / "small", SMALL_STORE),
        "messy": write_store(folder / "messy", generate_messy_store(seed=1)),
        "empty": write_store(folder / "empty", {}),
        "sample": get_sample_store_path("sf0.001"),
    }
