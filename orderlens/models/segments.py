"""Customer segmentation by clustering on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.models.fitting import assemble_features
from orderlens.operators.columns import as_double
from orderlens.plans.customers import LIFETIME_VALUE
from orderlens.plans.retention import compute_rfm_metrics
from orderlens.session import run_concurrently
from orderlens.sources.tables import open_store

FEATURES = (
    "recency_days",
    "log1p(order_count)",
    f"log1p(greatest({LIFETIME_VALUE}, 0))",
)
NUM_RESTARTS = 3


def customer_segments(
    spark: SparkSession, store: str, *, segments: int = 5
) -> DataFrame:
    """Return each customer's recency, order count, lifetime value and assigned ``segment``.

    K-means is fitted on standardised features with several seeds, and the lowest-cost model is
    kept. Segments are numbered by ascending centroid lifetime value, so labels are comparable
    across runs.
    """
    rfm = as_double(compute_rfm_metrics(open_store(spark, store)), LIFETIME_VALUE)
    if rfm.isEmpty():
        return rfm.withColumn("segment", F.expr("0L"))
    features_df = assemble_features(rfm, FEATURES)
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="point")
    scaled_df = scaler.fit(features_df).transform(features_df)

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than segments.
        kmeans = KMeans(
            featuresCol="point", k=segments, seed=seed, tol=0.01, solver="row"
        )
        return kmeans.fit(scaled_df)

    models = run_concurrently(spark, fit_kmeans, range(NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_value = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = F.array_position(F.lit(clusters_by_value), F.col("prediction")) - 1
    return best_model.transform(scaled_df).select(
        *rfm.columns, segment.alias("segment")
    )
