"""Behavioural customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, avg, count, lit, stddev_pop, struct

from tillhouse.functions.columns import log_scale
from tillhouse.marts.definitions import customer_segments
from tillhouse.sources.catalog import Warehouse
from tillhouse.sources.inputs import literal_frame
from tillhouse.sources.scratch import materialize

FEATURES = ["recency_days", "frequency", "monetary_value"]

# One row per cluster. Arrays are in FEATURES order; means and standard deviations are of the log-scaled features.
MODEL_COLUMNS = {
    "cluster": "int",
    "centre": "array<double>",
    "means": "array<double>",
    "deviations": "array<double>",
}

_SEEDS = (1, 2, 3)


def fit_segments(features: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Fit k-means on ``FEATURES`` and return the centroids and scaling parameters, or no rows for empty input."""
    log_features = [log_scale(name) for name in FEATURES]
    customer_count, means, stddevs = features.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    centroids = []
    if customer_count:
        training = features.select(
            array_to_vector(array(*_standardize_features(means, stddevs))).alias(
                "features"
            )
        )
        # Poor initialization can leave a cluster empty; if so, retry with the next seed.
        for seed in _SEEDS:
            model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01).fit(
                training
            )
            if all(model.summary.clusterSizes):
                break
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    rows = [
        (cluster_id, centroid, means, stddevs)
        for cluster_id, centroid in enumerate(sorted(centroids))
    ]
    return literal_frame(features.sparkSession, MODEL_COLUMNS, rows)


def assign_segments(features: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each customer to the ``cluster`` with the nearest centroid."""
    distances = [
        struct(
            _squared_distance(
                _standardize_features(row.means, row.deviations), row.centre
            ),
            lit(row.cluster).alias("cluster"),
        )
        for row in model.collect()
    ]
    nearest_cluster = (
        array_min(array(*distances))["cluster"] if distances else lit(None).cast("int")
    )
    return features.withColumn("cluster", nearest_cluster)


def segment_customers(
    warehouse: Warehouse, as_of: date, num_clusters: int = 8
) -> DataFrame:
    """Fit and store ``segment_model``, and return every registered customer's features and cluster."""
    customers = customer_segments(
        warehouse.fact.read(), warehouse.dim_customer.read(), as_of
    )
    features = materialize(customers.select("customer_key", *FEATURES))
    return assign_segments(
        features,
        warehouse.table("segment_model").replace(fit_segments(features, num_clusters)),
    )


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (log_scale(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs, strict=True)
    ]


def _squared_distance(point: list[Column], centroid: list[float]) -> Column:
    return sum(
        (value - centroid_value) ** 2
        for value, centroid_value in zip(point, centroid, strict=True)
    ).alias("distance")
