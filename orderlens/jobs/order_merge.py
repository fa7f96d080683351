"""Upsert the status feed into the stored orders to refresh them without a full reload."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.joins import join_aggregate, matching
from orderlens.plans.orders import MONTH, purchase_month
from orderlens.plans.statuses import get_latest_updates
from orderlens.schema import ORDERS
from orderlens.sources import filesystem
from orderlens.sources.scratch import materialize, scratch_path
from orderlens.sources.tables import open_store
from orderlens.sources.warehouse import UNKNOWN_PARTITION, Warehouse

log = logging.getLogger(__name__)

PENDING_TABLE = "pending_orders"

_IS_NEWER = "(latest.updated_at, latest.update_id) > (updated_at, update_id)"
_MERGED_CUSTOMER = "if(from_feed, least(customer_id, announced_customer), customer_id)"


class OrdersTable:
    """A store's orders table, partitioned by purchase month to limit what a merge rewrites.

    Each row tracks its last applied update and whether it was inserted from the feed. Merges are
    therefore idempotent and independent of how updates are batched or ordered.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, store)
        # Set once the staging table is complete; cleared after it is written to the orders table.
        self._pending_flag = f"{self.warehouse.root}/_merge_flag"

    def create(self, orders: DataFrame) -> None:
        """Initialize the table with a copy of another store's orders."""
        filesystem.set_flag(self.spark, self._pending_flag, False)
        orders_with_metadata = orders.withColumns(
            {
                "updated_at": F.expr("cast(NULL AS timestamp_ntz)"),
                "update_id": F.expr("bigint(NULL)"),
                "from_feed": F.lit(False),
                MONTH: purchase_month(),
            }
        )
        self.warehouse.replace(ORDERS, orders_with_metadata, partition_by=MONTH)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        merge_pending = filesystem.is_flag_set(self.spark, self._pending_flag)
        return merge_pending or self.warehouse.find(ORDERS) is not None

    def read(self) -> DataFrame:
        """Return the orders with all source columns and merge metadata columns."""
        return self.warehouse.read(ORDERS)

    def merge(self, updates: DataFrame) -> None:
        """Update existing orders to their latest status and insert new orders.

        Changed partitions are written to a staging table before they overwrite the originals. If a
        run is interrupted in between, the next run completes the overwrite first.
        """
        self._finish_merge()
        target_df = self.read()
        if "from_feed" not in target_df.columns:
            raise ValueError(f"{self.warehouse.root} wasn't written by an order book")
        latest_updates = get_latest_updates(updates).withColumnRenamed(
            "customer_id", "announced_customer"
        )
        changes = materialize(
            _effective_changes(matching(target_df, updates, "order_id"), latest_updates)
        )
        months = [row[0] for row in changes.select(MONTH).distinct().collect()]
        if not months:
            return
        merged_df = _apply_changes(target_df.filter(F.col(MONTH).isin(months)), changes)
        self.warehouse.replace(PENDING_TABLE, merged_df)
        filesystem.set_flag(self.spark, self._pending_flag, True)
        self._finish_merge()
        log.info(
            "Merged updates into %d months of %s", len(months), self.warehouse.root
        )

    def _finish_merge(self) -> None:
        if filesystem.is_flag_set(self.spark, self._pending_flag):
            self.warehouse.replace_partitions(
                ORDERS, self.warehouse.read(PENDING_TABLE), MONTH
            )
            filesystem.set_flag(self.spark, self._pending_flag, False)


def order_status_upsert(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run upserting the entire status feed into a copy of the orders table."""
    tables = open_store(spark, store)
    orders_table = OrdersTable(spark, scratch_path(spark, "store"))
    orders_table.create(tables.orders)
    orders_table.merge(tables.updates)
    return orders_table.read().select(
        "order_id", "customer_id", "order_status", "updated_at"
    )


def _effective_changes(target_df: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the latest updates that modify or insert a row, with that row's month partition."""
    current_state = target_df.selectExpr(
        "order_id",
        MONTH,
        "updated_at",
        "update_id",
        "from_feed",
        "if(from_feed, customer_id, NULL) AS customer_id",
        "true AS is_stored",
    ).distinct()
    return (
        latest_updates.join(current_state, "order_id", "left")
        .filter(f"{_IS_NEWER} OR {_MERGED_CUSTOMER} IS DISTINCT FROM customer_id")
        .select(*latest_updates.columns, "is_stored", MONTH)
        .fillna(UNKNOWN_PARTITION, [MONTH])
    )


def _apply_changes(target_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of :func:`_effective_changes`, updating rows and inserting new orders."""
    updates = changes.filter("is_stored").drop("is_stored", MONTH).distinct()
    inserts = changes.filter("is_stored IS NULL").withColumn("from_feed", F.lit(True))
    update_exprs = {
        name: F.expr(f"if({_IS_NEWER}, latest.{name}, {name})")
        for name in ("order_status", "updated_at", "update_id")
    }
    return (
        join_aggregate(target_df, updates, "order_id", "left")
        .unionByName(inserts, allowMissingColumns=True)
        .withColumns({**update_exprs, "customer_id": F.expr(_MERGED_CUSTOMER)})
        .to(target_df.schema)
    )
