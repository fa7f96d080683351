"""Base class and helpers for starting streaming jobs and replaying historical data through them."""

import math
import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.schema import table_ddl
from orderlens.session import defaults
from orderlens.sources import filesystem
from orderlens.sources.scratch import scratch_path

# By default a file source skips files that are a week older than the newest one it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
# No job drops late data, so state grows with the input. By default Spark would keep it on the heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


class StreamJob(ABC):
    """Base class for jobs that incrementally update the tables under ``output`` from a stream.

    Spark checkpoints to ``<output>/_progress`` and, on restart, passes the uncommitted batch to
    ``write_batch`` again with the same ID. Idempotent writes by batch ID make this exactly-once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, with Spark managing any state."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process new input every ``interval``, or only the currently available input if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.output}/_progress")
            .trigger(**trigger)
        )
        # A query copies the session configuration when it starts.
        with _start_lock, defaults(self.spark, ROCKSDB_STATE_STORE_SETTINGS):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all pending input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the declared schema of ``table``."""
    reader = spark.readStream.schema(table_ddl(table))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, **MAX_FILE_AGE_OPTIONS
    ).parquet(folder)


def replay(df: DataFrame, table: str, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, in no particular order."""
    spark = df.sparkSession
    folder = scratch_path(spark, "replay")
    files_per_batch = max(df.rdd.getNumPartitions(), 1)
    df.repartition(num_batches * files_per_batch).write.parquet(folder)
    return read_table_stream(spark, folder, table, files_per_batch)


def compute_replay_batch_size(
    spark: SparkSession, pattern: str, num_batches: int = REPLAY_BATCHES
) -> int:
    """Return the number of files per micro-batch when replaying the files matching ``pattern``."""
    return min(
        max(math.ceil(filesystem.count(spark, pattern) / num_batches), 1),
        FILES_PER_BATCH,
    )
