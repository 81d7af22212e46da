"""Cluster series by their daily profile, independent of level and amplitude."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.numeric import TOLERANCE, is_finite
from fleetcast.operators.periods import DAY
from fleetcast.operators.series import filter_by_min_length
from fleetcast.schemas import SERIES_KEY
from fleetcast.session import materialize

HOURS_PER_DAY = 24

_MAX_ITERATIONS = 1000
_SEEDS = range(10)


def compute_daily_profiles(series: DataFrame) -> DataFrame:
    """Compute ``profile`` (z-scored hourly means) and ``peak_hour`` for each series of at least three days."""
    series_window = Window.partitionBy(*SERIES_KEY)
    mean = F.col("mean")
    hourly = (
        filter_by_min_length(series, DAY.min_points)
        .groupBy(*SERIES_KEY, F.hour("ts").alias("hour"))
        .agg(F.avg("value").alias("mean"))
        .withColumns(
            {
                "offset": mean - F.avg(mean).over(series_window),
                "deviation": F.stddev_pop(mean).over(series_window),
            }
        )
        .filter((F.col("deviation") >= TOLERANCE) & is_finite(F.col("deviation")))
        # Round off floating-point error so identical shapes at different levels compare equal.
        .withColumn("score", F.round(F.col("offset") / F.col("deviation"), 9))
        .withColumn(
            "is_peak", F.col("score") >= F.max("score").over(series_window) - TOLERANCE
        )
    )
    return hourly.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(F.struct("hour", "score")))["score"].alias(
            "profile"
        ),
        F.min(F.when(F.col("is_peak"), F.col("hour"))).alias("peak_hour"),
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, max_iterations: int = _MAX_ITERATIONS
) -> DataFrame:
    """Run k-means to convergence and add ``cluster_id`` and the Euclidean ``distance`` to the cluster centroid.

    Returns fewer than ``num_clusters`` clusters only if there are fewer distinct profiles. Raises
    ``RuntimeError`` if k-means does not converge.
    """
    assigned = _assign_clusters(materialize(profiles), num_clusters, max_iterations)
    centroids = assigned.groupBy("cluster_id").agg(
        F.array(
            *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
        ).alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda score, mean: (score - mean) * (score - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # The centroids have only one row per cluster, so they are safe to broadcast.
    return assigned.join(F.broadcast(centroids), "cluster_id").select(
        *profiles.columns, "cluster_id", distance.alias("distance")
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, max_iterations: int
) -> DataFrame:
    effective_k = min(num_clusters, profiles.select("profile").distinct().count())
    if effective_k < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(
        k=effective_k, maxIter=max_iterations, tol=TOLERANCE, predictionCol="cluster_id"
    )
    # An initialisation occasionally leaves a cluster empty, so retry with another seed.
    # If every seed does, the profiles differ only by rounding error.
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).setInitSteps(2 + seed).fit(vectors)
        if all(model.summary.clusterSizes):
            break
    if model.summary.numIter >= max_iterations:
        raise RuntimeError(
            f"k-means has not converged after {max_iterations} iterations"
        )
    if not all(model.summary.clusterSizes) and model.summary.trainingCost > TOLERANCE:
        raise RuntimeError(
            f"k-means left a cluster empty from each of {len(_SEEDS)} starts"
        )
    return model.transform(vectors)
