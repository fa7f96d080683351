"""Star schema for reporting tools, with item and payment fact tables and three dimensions.

Reports persist surrogate keys, so a key must always map to the same natural key. Keys are therefore
written to an append-only registry before any table uses them. Rerunning recovers from an
interrupted run, and an id that is removed from the store keeps its surrogate key if it reappears.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.outcomes import is_delivered, is_failed
from orderlens.operators.grouping import group_by_non_null
from orderlens.operators.joins import join_aggregate
from orderlens.operators.ranking import rank_large_table, ascending_order
from orderlens.schema import CATEGORY, KPI_TABLES, PURCHASED_AT, SELLERS, STATE
from orderlens.session import run_concurrently, defaults
from orderlens.sources.incremental import BATCH_COL, BatchTable
from orderlens.sources.scratch import materialize, release, scratch_path
from orderlens.sources.tables import Tables, open_store
from orderlens.sources.warehouse import Warehouse

UNKNOWN_KEY = 0
OTHER_OUTCOME = "other"


class Dimension(NamedTuple):
    """A dimension's table name and its surrogate key, natural key and attribute column names."""

    table: str
    key: str
    id: str
    attribute: str


CUSTOMER = Dimension("dim_customer", "customer_key", "customer_id", STATE)
PRODUCT = Dimension("dim_product", "product_key", "product_id", "category")
SELLER = Dimension("dim_seller", "seller_key", "seller_id", "seller_state")
DIMENSIONS = (CUSTOMER, PRODUCT, SELLER)
FACT_TABLES = {"item": "fact_item", "payment": "fact_payment"}
# Dimensions that apply to each fact type. All other dimensions get the unknown key.
_FACT_DIMENSIONS = {"item": DIMENSIONS, "payment": (CUSTOMER,)}
# The data is mostly random ids, which the default codec can't compress.
_ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def write_star_schema(spark: SparkSession, store: str, output: str) -> None:
    """Overwrite the dimension and fact tables in ``output``, preserving existing surrogate keys.

    Each dimension has one row per non-null id, with its minimum attribute value, plus an all-null
    unknown member (key 0) for null and unmatched ids. Each item or payment row yields one fact row.
    """
    Warehouse(spark, store).require(*KPI_TABLES, SELLERS)
    tables = open_store(spark, store)
    warehouse = Warehouse(spark, output)
    products = tables.products.join(tables.translation, "product_category_name", "left")
    sources = {
        CUSTOMER: tables.customers,
        PRODUCT: products.select(
            "product_id", F.col(CATEGORY).alias(PRODUCT.attribute)
        ),
        SELLER: tables.sellers,
    }

    def write_dimension(dimension: Dimension) -> DataFrame:
        return _with_join_hint(
            dimension, _write_dimension(warehouse, dimension, sources[dimension])
        )

    with defaults(spark, _ZSTD_COMPRESSION_CONF):
        dim_dfs = run_concurrently(spark, write_dimension, sources)
        facts = _build_facts(tables, dict(zip(sources, dim_dfs, strict=True)))
        run_concurrently(
            spark, lambda fact: warehouse.replace(FACT_TABLES[fact], facts[fact]), facts
        )


def read_star_schema(spark: SparkSession, output: str) -> DataFrame:
    """Return the published item and payment facts joined to all three dimensions."""
    warehouse = Warehouse(spark, output)
    dimensions = {
        dim: _with_join_hint(dim, warehouse.read(dim.table)) for dim in DIMENSIONS
    }

    def join_dimensions(fact: str) -> DataFrame:
        fact_df = warehouse.read(FACT_TABLES[fact]).withColumn("fact", F.lit(fact))
        dim_columns = []
        for dimension, dim_df in dimensions.items():
            if dimension not in _FACT_DIMENSIONS[fact]:
                # Broadcast the unknown member: a shuffle would send every fact row to one task.
                dim_df = F.broadcast(dim_df.filter(F.col(dimension.key) == UNKNOWN_KEY))
            fact_df = fact_df.join(dim_df, dimension.key)
            dim_columns += [dimension.key, dimension.id, dimension.attribute]
        return fact_df.select(
            "fact", "order_id", "purchase_date", "outcome", *dim_columns, "amount"
        )

    items, payments = map(join_dimensions, FACT_TABLES)
    return items.unionByName(payments)


def publish_star_schema(spark: SparkSession, store: str) -> DataFrame:
    """Dry-run the star schema build and return all facts joined to their dimensions."""
    output = scratch_path(spark, "star")
    write_star_schema(spark, store, output)
    return read_star_schema(spark, output)


def _with_join_hint(dimension: Dimension, dim_df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to the customer dimension.

    Like orders, it has too many rows to broadcast, even when its files are small.
    """
    return dim_df.hint("merge") if dimension == CUSTOMER else dim_df


def _write_dimension(
    warehouse: Warehouse, dimension: Dimension, source: DataFrame
) -> DataFrame:
    min_attribute = F.min(dimension.attribute).alias(dimension.attribute)
    members = materialize(group_by_non_null(source, dimension.id).agg(min_attribute))
    dim_df = _assign_surrogate_keys(warehouse, dimension, members).select(
        dimension.key, *members.columns
    )
    unknown_member = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(UNKNOWN_KEY).alias(dimension.key)
    )
    stored = warehouse.replace(
        dimension.table, dim_df.unionByName(unknown_member, allowMissingColumns=True)
    )
    release(members)
    return stored


def _assign_surrogate_keys(
    warehouse: Warehouse, dimension: Dimension, members: DataFrame
) -> DataFrame:
    """Return ``members`` with surrogate keys, registering new keys above the current maximum."""
    schema_ddl = (
        f"{dimension.id} {dict(members.dtypes)[dimension.id]}, {dimension.key} bigint"
    )
    registry = BatchTable(
        warehouse.spark, f"{warehouse.root}/keys/{dimension.table}", schema_ddl
    )
    batch_ids = registry.batches()
    existing_keys = registry.read(batch_ids).drop(BATCH_COL)
    max_key = existing_keys.agg(F.max(dimension.key)).first()[0] or UNKNOWN_KEY
    ranked_df = rank_large_table(
        members.join(existing_keys, dimension.id, "left_anti"),
        ascending_order(dimension.id),
    )
    new_members = ranked_df.withColumn(
        dimension.key, F.col("position") + max_key + 1
    ).drop("position")
    registry.write(max(batch_ids, default=-1) + 1, new_members)
    return existing_keys.join(members, dimension.id).unionByName(new_members)


def _build_facts(
    tables: Tables, dimensions: dict[Dimension, DataFrame]
) -> dict[str, DataFrame]:
    """Build the item and payment facts with surrogate keys and attributes aggregated per order.

    Natural keys are replaced with surrogate keys as early as possible to keep rows narrow in later
    shuffles. The customer key is looked up once per order rather than once per fact row.
    """

    def with_surrogate_keys(df: DataFrame, *lookup_dimensions: Dimension) -> DataFrame:
        for dimension in lookup_dimensions:
            keys = dimensions[dimension].select(dimension.id, dimension.key)
            df = df.join(keys, dimension.id, "left").drop(dimension.id)
        return df

    outcome = F.when(F.bool_or(is_failed()), "failed").when(
        F.bool_or(is_delivered()), "delivered"
    )
    summaries = group_by_non_null(tables.orders, "order_id").agg(
        F.min(PURCHASED_AT).cast("date").alias("purchase_date"),
        outcome.alias("outcome"),
        F.min("customer_id").alias("customer_id"),
    )
    orders = materialize(with_surrogate_keys(summaries, CUSTOMER)).hint("merge")
    items = tables.items.selectExpr(
        "order_id", "product_id", "seller_id", "price AS amount"
    )
    fact_sources = {
        "item": with_surrogate_keys(items, SELLER, PRODUCT),
        "payment": tables.payments.selectExpr("order_id", "payment_value AS amount"),
    }
    return {
        fact: _select_fact_columns(join_aggregate(df, orders, "order_id", "left"))
        for fact, df in fact_sources.items()
    }


def _select_fact_columns(fact_df: DataFrame) -> DataFrame:
    """Select the fact table columns, defaulting null or missing keys to the unknown key."""
    unknown_key = F.lit(UNKNOWN_KEY).cast("bigint")
    key_columns = (
        (
            F.coalesce(dim.key, unknown_key)
            if dim.key in fact_df.columns
            else unknown_key
        ).alias(dim.key)
        for dim in DIMENSIONS
    )
    projected_df = fact_df.select(
        "order_id", "amount", "purchase_date", "outcome", *key_columns
    )
    return projected_df.fillna(OTHER_OUTCOME, ["outcome"])
