"""Zip code prefix locations and failure rates by shipping distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numbers import money_mean, total
from orderlens.functions.places import distance_km, is_valid_point, normalize_place_name
from orderlens.operators.grouping import group_by_non_null, known, sum_by
from orderlens.operators.joins import join_aggregate, join_weighted
from orderlens.operators.quantiles import (
    LOWER_MEDIAN_RANK,
    SIZE_COL,
    UPPER_MEDIAN_RANK,
    get_values_at_ranks,
)
from orderlens.plans import facts
from orderlens.plans.failures import with_failure_rate
from orderlens.session import RECOMMENDED_SETTINGS, defaults
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store

ZIP_PREFIX = "zip_code_prefix"


def get_geolocation_points(tables: Tables) -> DataFrame:
    """Return geolocation rows with a non-null zip code prefix, using shortened column names."""
    return known(tables.geolocation, "geolocation_zip_code_prefix").selectExpr(
        *(
            f"geolocation_{name} AS {name}"
            for name in (ZIP_PREFIX, "lat", "lng", "city")
        )
    )


def compute_prefix_centroids(tables: Tables) -> DataFrame:
    """Compute the mean ``lat`` and ``lng`` of the valid points in each zip code prefix."""
    return (
        get_geolocation_points(tables)
        .filter(is_valid_point("lat", "lng"))
        .groupBy(ZIP_PREFIX)
        .agg(F.expr("avg(lat) AS lat"), F.expr("avg(lng) AS lng"))
    )


def add_coordinates(
    dimension_df: DataFrame, centroids: DataFrame, role: str
) -> DataFrame:
    """Add ``<role>_lat`` and ``<role>_lng`` to customers or sellers; null where unmatched."""
    role_centroids = centroids.toDF(*(f"{role}_{name}" for name in centroids.columns))
    return join_aggregate(dimension_df, role_centroids, f"{role}_{ZIP_PREFIX}", "left")


def zip_code_locations(spark: SparkSession, store: str) -> DataFrame:
    """Return one location per zip code prefix, so joins to customers and sellers don't fan out.

    The location is the exact median of the prefix's distinct valid points, which is robust to
    outliers. The city is the most frequent name after normalizing accents, case and padding.
    """
    points = get_geolocation_points(open_store(spark, store))
    coordinates = (
        points.filter(is_valid_point("lat", "lng"))
        .select(ZIP_PREFIX, "lat", "lng")
        .distinct()
        .unpivot([ZIP_PREFIX], ["lat", "lng"], "axis", "degrees")
    )
    median_ranks = {"low": LOWER_MEDIAN_RANK, "high": UPPER_MEDIAN_RANK}
    locations = (
        get_values_at_ranks(coordinates, [ZIP_PREFIX, "axis"], "degrees", median_ranks)
        .groupBy(ZIP_PREFIX)
        .agg(
            F.expr(f"max({SIZE_COL}) AS point_count"),
            F.expr("max((low + high) / 2) FILTER (WHERE axis = 'lat') AS lat"),
            F.expr("max((low + high) / 2) FILTER (WHERE axis = 'lng') AS lng"),
        )
    )
    cities = (
        group_by_non_null(points, ZIP_PREFIX, "city")
        .agg(F.expr("count(*) AS mentions"))
        .withColumn("city", normalize_place_name("city"))
        .groupBy(ZIP_PREFIX, "city")
        .agg(total("mentions"))
        .groupBy(ZIP_PREFIX)
        .agg(
            F.expr("min(if(city IS NULL, NULL, struct(-mentions, city))).city AS city")
        )
    )
    return locations.join(cities, ZIP_PREFIX, "left")


def failure_by_shipping_distance(
    spark: SparkSession, store: str, *, band_width_km: int = 250
) -> DataFrame:
    """Compute item count, mean freight and failure rate by seller-to-customer distance band.

    ``band_km`` is the band's lower bound, or -1 if either location is unknown.
    """
    tables = open_store(spark, store)
    centroids = compute_prefix_centroids(tables)
    # Weights track join multiplicity: an item counts once per order, customer and seller row match.
    weight_cols = ["item_rows", *facts.OUTCOME_COLUMNS]

    def join_coordinates(
        df: DataFrame, dimension_df: DataFrame, role: str
    ) -> DataFrame:
        join_key = f"{role}_id"
        coordinate_cols = [f"{role}_lat", f"{role}_lng"]
        return join_weighted(
            df,
            add_coordinates(dimension_df, centroids, role),
            join_key,
            coordinate_cols,
            weight_cols,
            "left",
        )

    orders = known(facts.count_order_outcomes(tables.orders), "order_id").selectExpr(
        "order_id", "customer_id", "1L AS item_rows", *facts.OUTCOME_COLUMNS
    )
    # Join orders to customers first, so items are shuffled only twice: by order and by seller.
    destinations = (
        join_coordinates(orders, tables.customers, "customer")
        .groupBy("order_id", "customer_lat", "customer_lng")
        .agg(*map(total, weight_cols))
    )
    items = known(tables.items, "order_id").select(
        "order_id", "seller_id", "freight_value"
    )
    shipments = join_coordinates(
        join_aggregate(items, destinations, "order_id"), tables.sellers, "seller"
    )
    freight_measures = {
        "charged_rows": F.expr("if(freight_value IS NULL, 0, item_rows)"),
        "freight": F.expr("item_rows * freight_value"),
    }
    distance = distance_km("customer_lat", "customer_lng", "seller_lat", "seller_lng")
    band = F.coalesce(F.floor(distance / band_width_km) * band_width_km, F.lit(-1))
    banded_shipments = shipments.withColumns({"band_km": band, **freight_measures})
    # These settings let Spark use a hash join if one side is small at runtime, avoiding an item sort.
    with defaults(spark, RECOMMENDED_SETTINGS):
        band_totals = materialize(
            sum_by(banded_shipments, ["band_km"], [*weight_cols, *freight_measures])
        )
    avg_freight = money_mean("freight", "charged_rows").alias("avg_freight")
    return with_failure_rate(
        band_totals.select("band_km", "item_rows", avg_freight, *facts.OUTCOME_COLUMNS)
    )
