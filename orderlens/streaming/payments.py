"""Streaming jobs for payment file ingestion and incremental customer lifetime value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numbers import total
from orderlens.operators.columns import as_double
from orderlens.operators.grouping import sum_by
from orderlens.operators.joins import join_weighted
from orderlens.plans import facts
from orderlens.plans.customers import LIFETIME_VALUE
from orderlens.schema import (
    COLUMNS,
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    CUSTOMER_UNIQUE_ID,
    STATE,
    table_ddl,
)
from orderlens.sources.archive import INCOMING_FOLDER, restore_folder
from orderlens.sources.csv_records import CsvFiles, to_typed_rows, malformed_records
from orderlens.sources.extracts import child_pattern, file_name_pattern
from orderlens.sources.incremental import BatchTable, UpsertTable
from orderlens.sources.scratch import materialize, release, scratch_path
from orderlens.sources.tables import open_store
from orderlens.streaming.job import (
    MAX_FILE_AGE_OPTIONS,
    FILES_PER_BATCH,
    StreamJob,
    replay,
    compute_replay_batch_size,
)


def read_payment_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each payment CSV in a folder, up to ``files_per_batch`` per batch."""
    path = F.col("path")
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            maxFilesPerTrigger=files_per_batch,
            recursiveFileLookup=True,
            **MAX_FILE_AGE_OPTIONS,
        )
        .option("pathGlobFilter", f"{PAYMENTS}-*.csv")
        .load(folder)
        .select("path")
        .filter(
            path.rlike(file_name_pattern([PAYMENTS]))
            & path.rlike(child_pattern(spark, folder))
        )
    )


class PaymentFileIngest(StreamJob):
    """Appends each file from :func:`read_payment_file_stream` to a typed table exactly once.

    The stream contains only file paths. Each micro-batch is parsed by the batch CSV reader, which
    can split large files. Malformed records are quarantined in a separate table.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.payments = BatchTable(
            spark, f"{output}/payments", f"file_path string, {table_ddl(PAYMENTS)}"
        )
        self.malformed = BatchTable(
            spark,
            f"{output}/malformed_records",
            "file_path string, record_number bigint, fields array<string>",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse the micro-batch's files and write the typed rows and malformed records."""
        paths = [row.path for row in batch_df.collect()]
        if paths:
            records = CsvFiles(self.spark, paths, F.lit(PAYMENTS)).records([PAYMENTS])
            self.malformed.write(batch_id, malformed_records(records))
            self.payments.write(
                batch_id, to_typed_rows(records, COLUMNS[PAYMENTS], keep=["file_path"])
            )

    def read(self) -> DataFrame:
        """Return all ingested payments with their source file and batch ID."""
        return self.payments.read()


class LifetimeValues(StreamJob):
    """Maintains payment count and lifetime value per customer and state from a payment stream.

    Uses a snapshot of the store's orders and customers as of the first micro-batch. Each batch is
    aggregated by order and then by ``customer_id`` before being added to each unique customer's
    stored totals. The Spark query is stateless, and late payments are always counted.
    """

    def __init__(self, spark: SparkSession, store: str, output: str):
        super().__init__(spark, output)
        self._tables = open_store(spark, store)
        self._values = UpsertTable(
            spark,
            f"{output}/lifetime_values",
            f"{STATE} string, {CUSTOMER_UNIQUE_ID} string, payment_count bigint, {LIFETIME_VALUE} decimal(38,2)",
            key=[STATE, CUSTOMER_UNIQUE_ID],
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the micro-batch's payments to the stored customer totals."""
        measures = ["payment_count", LIFETIME_VALUE]
        group_keys = [STATE, CUSTOMER_UNIQUE_ID]
        payments = batch_df.selectExpr(
            "order_id", "1 AS payment_count", f"payment_value AS {LIFETIME_VALUE}"
        )
        order_totals = materialize(sum_by(payments, ["order_id"], measures))
        orders = facts.get_delivered_orders(
            self._tables.restricted(order_totals, "order_id", ORDERS)
        )
        paid_orders = join_weighted(
            order_totals, orders, "order_id", ["customer_id"], measures
        )
        customer_totals = materialize(
            facts.aggregate_by_customer_id(paid_orders, measures=measures)
        )
        pruned_tables = self._tables.restricted(
            customer_totals, "customer_id", CUSTOMERS
        )
        deltas = facts.with_customers(
            customer_totals, pruned_tables, group_keys, measures
        )
        deltas = materialize(sum_by(deltas, group_keys, measures))
        stored = self._values.lookup(deltas.select(CUSTOMER_UNIQUE_ID), before=batch_id)
        self._values.upsert(
            batch_id, sum_by(stored.unionByName(deltas), group_keys, measures)
        )
        release(order_totals, customer_totals, deltas)

    def read(self) -> DataFrame:
        """Return the payment count and lifetime value of each paying customer."""
        return as_double(self._values.read(), LIFETIME_VALUE)


def stream_payment_file_ingest(spark: SparkSession, store: str) -> DataFrame:
    """Backfill from archived incoming payment files; return row count and total value per file."""
    folder = restore_folder(spark, store, INCOMING_FOLDER)
    files = read_payment_file_stream(
        spark, folder, compute_replay_batch_size(spark, f"{folder}/*.csv")
    )
    payments = PaymentFileIngest(spark, scratch_path(spark, "ingest")).catch_up(files)
    totals = payments.groupBy("file_path").agg(
        F.expr("count(*) AS row_count"), total("payment_value")
    )
    return as_double(totals, "payment_value")


def stream_customer_lifetime_value(spark: SparkSession, store: str) -> DataFrame:
    """Backfill the lifetime value of each paying customer from stored payments."""
    job = LifetimeValues(spark, store, scratch_path(spark, "values"))
    return job.catch_up(replay(open_store(spark, store).payments, PAYMENTS))
