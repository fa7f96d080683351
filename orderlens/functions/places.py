"""Coordinate validation, distances and place name normalization."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def is_valid_point(lat: str, lng: str) -> Column:
    """Check whether coordinates are in range and not the (0, 0) placeholder. NaN is invalid."""
    return F.expr(
        f"{lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180 AND ({lat} != 0 OR {lng} != 0)"
    )


def distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Compute great-circle distance with the haversine formula; null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)"
    )
    angle = f"2 * asin(sqrt(least({haversine}, 1D)))"
    return F.expr(
        f"if({lat1} + {lng1} + {lat2} + {lng2} IS NULL, NULL, {EARTH_RADIUS_KM} * {angle})"
    )


def normalize_place_name(column: str) -> Column:
    """Strip accents from a place name, then lowercase and trim it; null if the result is empty.

    Spark has no Unicode decomposition, so this uses a pandas UDF. Apply it to distinct values.
    """

    def normalize(name: str) -> str | None:
        decomposed = unicodedata.normalize("NFD", name)
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )
        return unaccented.lower().strip(" ") or None

    @F.pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(normalize, na_action="ignore")

    return normalize_udf(column)
