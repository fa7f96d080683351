"""Predict an order's delivery time at the time of purchase."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.places import distance_km
from orderlens.functions.times import days_between
from orderlens.models import fitting
from orderlens.operators.grouping import group_by_non_null, known
from orderlens.operators.joins import join_aggregate
from orderlens.plans import facts
from orderlens.plans.geography import (
    ZIP_PREFIX,
    add_coordinates,
    compute_prefix_centroids,
)
from orderlens.schema import DELIVERED_AT, PURCHASED_AT, STATE
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store

PRIOR_ROWS = 5
FEATURES = (
    "seller_effect",
    f"{STATE}_effect",
    "mean_km",
    "sqrt(mean_km)",
    "sqrt(max_km)",
    "mean_km IS NULL",
    "log1p(abs(mean_freight))",
)


def delivery_time_model(
    spark: SparkSession, store: str, *, cutoff: date = fitting.DEFAULT_CUTOFF
) -> DataFrame:
    """Return predicted and actual delivery days for delivered orders placed on or after ``cutoff``.

    A regression is trained on orders delivered before the cutoff, using shipping distance, freight
    and target encodings of the sellers and the customer's state. The label is log-transformed, so
    the model predicts typical delivery times and isn't skewed by a few extreme delays.
    """
    tables = open_store(spark, store)
    centroids = materialize(compute_prefix_centroids(tables))
    customers = _deduplicate_locations(tables.customers, centroids, "customer")
    deliveries = _build_delivery_dataset(tables, cutoff)
    orders = materialize(join_aggregate(deliveries, customers, "customer_id", "left"))
    state_stats = materialize(
        fitting.aggregate_fold_stats(fitting.add_folds_and_deviations(orders), STATE)
    )
    encoded_orders = fitting.add_target_encoding(orders, state_stats, STATE, PRIOR_ROWS)
    order_features = materialize(
        encoded_orders.join(
            _build_route_features(tables, orders, centroids), "order_id", "left"
        )
    )
    dataset = fitting.assemble_features(order_features, FEATURES)
    max_label = order_features.agg(F.max("label")).scalar()
    predicted_days = F.expm1(F.greatest(F.least("prediction", max_label), F.lit(0.0)))
    return fitting.predict_value(dataset, dataset.filter("is_new")).select(
        "order_id", "actual_days", predicted_days.alias("predicted_days")
    )


def _build_route_features(
    tables: Tables, orders: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute shipping distances, mean freight and the mean seller target encoding per order."""
    labelled_items = tables.items.join(
        fitting.add_folds_and_deviations(orders), "order_id"
    )
    encodings = fitting.compute_target_encodings(
        fitting.aggregate_fold_stats(labelled_items, "seller_id"),
        "seller_id",
        PRIOR_ROWS,
    )
    locations = _deduplicate_locations(tables.sellers, centroids, "seller")
    sellers = materialize(locations.join(encodings, "seller_id", "full"))
    distance = distance_km("customer_lat", "customer_lng", "seller_lat", "seller_lng")
    # Join orders first: Spark won't split a skewed order_id in a join that feeds its aggregation.
    return (
        tables.items.join(orders, "order_id")
        .join(sellers, "seller_id", "left")
        .select(
            "order_id",
            "freight_value",
            distance.alias("km"),
            fitting.select_fold_encoding("seller_id"),
        )
        .groupBy("order_id")
        .agg(
            F.expr("avg(seller_id_effect) AS seller_effect"),
            F.expr("avg(km) AS mean_km"),
            F.expr("max(km) AS max_km"),
            F.expr("avg(double(freight_value)) AS mean_freight"),
        )
    )


def _build_delivery_dataset(tables: Tables, cutoff: date) -> DataFrame:
    """Return one row per delivered order, labelled only if delivered before ``cutoff``."""
    return (
        group_by_non_null(facts.get_delivered_orders(tables), "order_id")
        .agg(
            F.expr("min(customer_id) AS customer_id"),
            days_between(f"min({PURCHASED_AT})", f"min({DELIVERED_AT})").alias(
                "actual_days"
            ),
            F.expr(f"date(min({PURCHASED_AT})) >= DATE '{cutoff}' AS is_new"),
            F.expr(f"date(min({DELIVERED_AT})) < DATE '{cutoff}' AS has_arrived"),
        )
        .filter("actual_days >= 0")
        .withColumn("label", F.expr("if(has_arrived, log1p(actual_days), NULL)"))
    )


def _deduplicate_locations(df: DataFrame, centroids: DataFrame, role: str) -> DataFrame:
    """Deduplicate to one state and coordinate pair per customer or seller id."""
    deduplicated = (
        known(df, f"{role}_id")
        .groupBy(f"{role}_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in (f"{role}_{ZIP_PREFIX}", f"{role}_state")
            )
        )
    )
    return add_coordinates(deduplicated, centroids, role)
