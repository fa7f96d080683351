"""Predict product categories so that uncategorized products can be included in reports."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.grouping import group_by_non_null
from orderlens.operators.joins import join_aggregate
from orderlens.plans import facts
from orderlens.schema import CATEGORY
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Tables, open_store

PRODUCT_MEASURES = (
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
MEASURES = (*PRODUCT_MEASURES, "price")
LABELS = ["product_id", "known_category"]
# Pseudo-count of products added to each seller, following the catalogue's category distribution.
PRIOR_PRODUCTS = 2.0
# Prior for the within-category variance of a log-transformed measure.
PRIOR_VARIANCE = 0.1


def missing_category_model(spark: SparkSession, store: str) -> DataFrame:
    """Return each product's ``known_category``, if any, and its predicted category.

    Uses Gaussian naive Bayes on log-transformed size, photo count and price, with a class prior
    based on the categories of the seller's other products. The model consists only of sums, so a
    product's own contribution can be subtracted before it is scored. These leave-one-out
    predictions avoid label leakage, so agreement with known categories is a fair accuracy estimate.
    """
    products = materialize(_build_product_features(open_store(spark, store)))
    labels = products.select(LABELS)
    class_stats = _compute_class_stats(products)
    if not class_stats:
        return labels.withColumn("predicted_category", F.lit(None).cast("string"))
    class_names = F.lit([row.known_category for row in class_stats])
    indexed = products.withColumn(
        "own", F.array_position(class_names, F.col("known_category")) - 1
    )
    seller_class_counts = (
        group_by_non_null(indexed, "seller_id", "own")
        .count()
        .groupBy("seller_id")
        .agg(F.expr("collect_list(struct(own, count)) AS seller_range"))
    )
    scored = join_aggregate(
        indexed, seller_class_counts, "seller_id", "left"
    ).mapInArrow(_make_classifier(class_stats), f"{labels.schema.toDDL()}, best int")
    return scored.select(
        *LABELS, F.get(class_names, "best").alias("predicted_category")
    )


def _compute_class_stats(products: DataFrame) -> list[Row]:
    """Collect the sufficient statistics: one row per translation-table category, sorted by name."""
    class_stats = group_by_non_null(products, "known_category").agg(
        F.expr("count(*) AS products"),
        _aggregate_per_measure("count({0})", "counts"),
        _aggregate_per_measure("coalesce(sum({0}), 0)", "sums"),
        _aggregate_per_measure("coalesce(sum({0} * {0}), 0)", "squares"),
    )
    return sorted(class_stats.collect())


def _aggregate_per_measure(agg_template: str, alias: str) -> Column:
    return F.expr(f"array({', '.join(map(agg_template.format, MEASURES))}) AS {alias}")


def _mean_logarithm(measure: str) -> Column:
    """Average the logs of positive, finite values; null if none. Spark sorts NaN above infinity."""
    return F.expr(
        f"avg(if({measure} < double('Infinity'), ln({measure}), NULL)) AS {measure}"
    )


def _build_product_features(tables: Tables) -> DataFrame:
    """Return one row per product with its log measures, main seller and known category."""
    log_prices = group_by_non_null(tables.items, "product_id").agg(
        _mean_logarithm("price")
    )
    main_sellers = (
        group_by_non_null(tables.items, "product_id", "seller_id")
        .count()
        .groupBy("product_id")
        .agg(F.expr("max(struct(count, seller_id)).seller_id AS seller_id"))
    )
    return (
        group_by_non_null(tables.products, "product_id")
        .agg(*map(_mean_logarithm, PRODUCT_MEASURES))
        .join(facts.get_primary_categories(tables), "product_id", "left")
        .join(log_prices, "product_id", "left")
        .join(main_sellers, "product_id", "left")
        .withColumnRenamed(CATEGORY, "known_category")
    )


def _make_classifier(class_stats: list[Row]) -> Callable:
    """Build a batch function adding the ``best`` class, or -1 if no other product is labelled."""
    class_sizes, counts, sums, sum_squares = (
        np.array([row[field] for row in class_stats], dtype=float)
        for field in ("products", "counts", "sums", "squares")
    )

    def predict_classes(batch: pa.RecordBatch) -> np.ndarray:
        values = np.column_stack([batch[name].to_numpy(False) for name in MEASURES])
        is_observed = ~np.isnan(values)
        values = np.nan_to_num(values)
        label_mask = batch["own"].fill_null(-1).to_numpy()[:, None] == np.arange(
            len(class_sizes)
        )

        # Axes: product, class, measure. Leave-one-out (loo) statistics exclude the scored product.
        loo_counts = counts - label_mask[:, :, None] * is_observed[:, None]
        loo_sums = sums - label_mask[:, :, None] * values[:, None]
        global_means = loo_sums.sum(1, keepdims=True) / np.maximum(
            loo_counts.sum(1, keepdims=True), 1
        )
        means = np.where(
            loo_counts > 0, loo_sums / np.maximum(loo_counts, 1), global_means
        )
        scatter = (
            sum_squares.sum(0)
            - label_mask.any(1)[:, None] * values**2
            - (loo_counts * means**2).sum(1)
        )
        variance = (scatter + PRIOR_VARIANCE) / (
            np.maximum(loo_counts - 1, 0).sum(1) + 1
        )
        neg_log_likelihood = (
            (values[:, None] - means) ** 2 * (is_observed / variance)[:, None]
        ).sum(2) / 2

        seller_counts = np.zeros(label_mask.shape)
        seller_entries = batch["seller_range"].flatten()
        row_indices = np.repeat(
            np.arange(len(batch)), batch["seller_range"].value_lengths().fill_null(0)
        )
        seller_counts[row_indices, seller_entries.field("own").to_numpy()] = (
            seller_entries.field("count").to_numpy()
        )
        loo_sizes = class_sizes - label_mask
        class_shares = loo_sizes / np.maximum(loo_sizes.sum(1, keepdims=True), 1)
        prior = (
            np.maximum(seller_counts - label_mask, 0) + PRIOR_PRODUCTS * class_shares
        )
        scores = (
            np.log(prior, out=np.full(prior.shape, -np.inf), where=loo_sizes > 0)
            - neg_log_likelihood
        )
        return np.where(loo_sizes.any(1), scores.round(8).argmax(1), -1)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = pa.array(predict_classes(batch), pa.int32())
            yield batch.select(LABELS).append_column("best", predictions)

    return classify
