"""Compute pairwise correlations between each host's metrics."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.catalog import METRICS
from fleetcast.functions.numeric import TOLERANCE
from fleetcast.schemas import HOST_KEY

MIN_SHARED_BUCKETS = 48


def compute_metric_correlation(
    buckets_df: DataFrame, min_buckets: int = MIN_SHARED_BUCKETS
) -> DataFrame:
    """Return the Pearson correlation of each pair of a host's metrics over the ``points`` where both were observed.

    The correlation is null if either metric is constant over those points. Metrics are pivoted to one row per bucket
    to avoid a self-join, and the pairs are partially aggregated within each task before the shuffle by host.
    """
    metric_names = sorted({metric.name for metric in METRICS})
    pivot_aggs = [
        F.max(F.when(F.col("metric") == name, F.col("value"))).alias(name)
        for name in metric_names
    ]
    pairs = [
        F.struct(
            F.lit(a).alias("metric_a"),
            F.lit(b).alias("metric_b"),
            F.col(a).alias("a"),
            F.col(b).alias("b"),
        )
        for a, b in combinations(metric_names, 2)
    ]

    def stddev_or_null(col_name: str) -> Column:
        return F.when(
            F.max(col_name) - F.min(col_name) >= TOLERANCE, F.stddev_pop(col_name)
        )

    correlation = F.covar_pop("a", "b") / stddev_or_null("a") / stddev_or_null("b")
    return (
        buckets_df.groupBy(*HOST_KEY, "ts")
        .agg(*pivot_aggs)
        .select(*HOST_KEY, F.inline(F.array(*pairs)))
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy(*HOST_KEY, "metric_a", "metric_b")
        .agg(F.count("*").alias("points"), correlation.alias("correlation"))
        .filter(F.col("points") >= min_buckets)
    )
