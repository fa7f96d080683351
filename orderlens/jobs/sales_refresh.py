"""Incrementally refresh published sales per state from the status feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.outcomes import is_delivered
from orderlens.operators.grouping import sum_by
from orderlens.operators.joins import matching
from orderlens.plans import facts
from orderlens.plans.statuses import detect_status_changes
from orderlens.schema import CUSTOMERS, PAYMENTS, STATE
from orderlens.sources.incremental import BatchTable, UpsertTable
from orderlens.sources.scratch import materialize, scratch_path
from orderlens.sources.tables import Tables, open_store

MEASURES = ("deliveries", "sales")


class StatusLedger:
    """A state table that tracks the last status update applied to each order."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark,
            path,
            "order_id string, "
            "latest struct<updated_at: timestamp_ntz, update_id: bigint, order_status: string>, "
            "customer_id string, previous_status string, previous_customer_id string",
            key=["order_id"],
        )

    def advance(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Upsert a batch and return each changed order with its previous and new status."""
        previous_state = self._table.lookup(updates.select("order_id"), before=batch_id)
        self._table.upsert(batch_id, detect_status_changes(previous_state, updates))
        return self._table.changes(batch_id).withColumn(
            "order_status", F.col("latest.order_status")
        )


class IncrementalSales:
    """Sales per state, initialized from a store's orders and updated incrementally.

    The store's tables must not change after ``publish``; after a reload, use a new ``output``.
    """

    def __init__(self, spark: SparkSession, store: str, output: str):
        self._tables = open_store(spark, store)
        self._ledger = StatusLedger(spark, f"{output}/statuses")
        self._totals = BatchTable(
            spark,
            f"{output}/sales",
            f"{STATE} string, deliveries bigint, sales decimal(38,2)",
        )

    def read(self) -> DataFrame:
        """Return current deliveries and sales for each state that has had a delivered order."""
        return self._totals.latest()

    def publish(self) -> None:
        """Write the initial totals from the stored orders if they don't exist yet."""
        if not self._totals.batches():
            orders = facts.get_delivered_orders(self._tables).withColumn(
                "deliveries", F.lit(1)
            )
            self._totals.write(
                0, sum_by(_compute_order_sales(orders, self._tables), [STATE], MEASURES)
            )

    def apply(self, updates: DataFrame) -> None:
        """Retract each changed order's previous contribution to the totals and add its new one.

        Writing the totals commits the batch, so a run interrupted before then is safe to retry.
        """
        self.publish()
        batch_id = self._totals.batches()[-1] + 1
        corrections = materialize(
            self._corrections(self._ledger.advance(batch_id, updates))
        )
        affected_tables = self._tables.restricted(corrections, "order_id", PAYMENTS)
        affected_tables = affected_tables.restricted(
            corrections, "customer_id", CUSTOMERS
        )
        combined_df = self.read().unionByName(
            _compute_order_sales(corrections, affected_tables)
        )
        self._totals.write(batch_id, sum_by(combined_df, [STATE], MEASURES))

    def _corrections(self, changes: DataFrame) -> DataFrame:
        """Return ``deliveries`` deltas: a -1 row if previously delivered, a +1 row if delivered now."""
        orders = self._tables.orders
        stored_orders = orders.selectExpr(
            "order_id", "struct(order_status, customer_id) AS stored"
        )
        updated_orders = stored_orders.join(changes, "order_id").withColumns(
            {
                "previous_status": F.coalesce("previous_status", "stored.order_status"),
                "previous_customer_id": F.col("stored.customer_id"),
                "customer_id": F.col("stored.customer_id"),
            }
        )
        stored_ids = matching(orders, changes, "order_id").select("order_id").distinct()
        new_orders = changes.join(stored_ids, "order_id", "left_anti")
        unpivot_expr = (
            "stack(2, -1, previous_status, previous_customer_id, 1, order_status, customer_id)"
            " AS (deliveries, order_status, customer_id)"
        )
        changed_orders = new_orders.unionByName(updated_orders.drop("stored"))
        return changed_orders.selectExpr("order_id", unpivot_expr).filter(
            is_delivered()
        )


def incremental_sales_refresh(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run the incremental refresh and return sales per state before and after the full feed."""
    sales = IncrementalSales(spark, store, scratch_path(spark, "sales"))
    sales.publish()
    before = sales.read().selectExpr(STATE, "double(sales) AS sales_before")
    sales.apply(open_store(spark, store).updates)
    after = sales.read().selectExpr(STATE, "double(sales) AS sales_after")
    return before.join(after, STATE, "right").fillna(0.0, ["sales_before"])


def _compute_order_sales(orders: DataFrame, tables: Tables) -> DataFrame:
    """Return each order row's customer state and its payment total weighted by ``deliveries``."""
    order_payments = facts.with_payment_totals(orders, tables)
    order_sales = order_payments.withColumn(
        "sales", F.col("deliveries") * F.col("payment_value")
    )
    return facts.with_customers(order_sales, tables, [STATE], MEASURES).select(
        STATE, *MEASURES
    )
