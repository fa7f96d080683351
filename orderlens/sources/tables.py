"""Access to the marketplace tables, conformed to their declared schemas regardless of source."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schema
from orderlens.functions.parsing import named, parse
from orderlens.operators.joins import matching
from orderlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _table(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The table {name}.")


class Tables:
    """Loads each table lazily on first access, so a query opens only the tables it needs."""

    customers = _table(schema.CUSTOMERS)
    orders = _table(schema.ORDERS)
    reviews = _table(schema.REVIEWS)
    translation = _table(schema.TRANSLATION)
    geolocation = _table(schema.GEOLOCATION)
    payments = _table(schema.PAYMENTS)
    sellers = _table(schema.SELLERS)
    items = _table(schema.ITEMS)
    products = _table(schema.PRODUCTS)
    updates = _table(schema.UPDATES)
    file_archive = _table(schema.FILE_ARCHIVE)

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._read = read_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(self._read(name), name)
        return self._opened[name]

    def restricted(
        self, keys_df: DataFrame, join_key: str, *table_names: str
    ) -> "Tables":
        """Return a view that filters the named tables to the ``join_key`` values in ``keys_df``."""
        return Tables(
            lambda name: (
                matching(self[name], keys_df, join_key)
                if name in table_names
                else self[name]
            )
        )


def open_store(spark: SparkSession, store: str) -> Tables:
    """Return a lazy accessor for the tables in a store."""
    return Tables(Warehouse(spark, store).read)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast a table's known columns to their declared types; other columns pass through.

    Ingestion stores timestamps and potentially invalid numbers as strings to avoid data loss. They
    are parsed here, with invalid values and missing columns becoming null. IDs keep their stored
    type, whether string or integer.
    """
    stored_types = dict(df.dtypes)
    casts = {}
    for name, declared_type in schema.COLUMNS[table].items():
        if name not in stored_types:
            log.warning("%s has no column %s; it is read as null", table, name)
            casts[name] = F.lit(None).cast(declared_type)
        elif declared_type in (stored_types[name], schema.STRING):
            continue
        elif stored_types[name] == schema.STRING:
            casts[name] = parse(named(name), declared_type)
        else:
            casts[name] = named(name).try_cast(declared_type)
    return df.withColumns(casts) if casts else df
