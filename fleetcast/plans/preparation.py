"""Queries that prepare series and features for the models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.operators import outages, series, trace
from fleetcast.operators.lags import lag_summary
from fleetcast.plans.dataset import TRACE_END, full_series, usage_trace
from fleetcast.schemas import HOST_KEY, SERIES, TRACE_KEY
from fleetcast.sources.metrics import MetricSource


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average every host's irregular readings into 5-minute buckets."""
    return MetricSource(data_dir).read_buckets(spark)


def regular_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series on a gap-filled 5-minute grid, with interpolated buckets flagged."""
    return full_series(spark, data_dir).select(*SERIES.names, "is_filled")


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages of at least an hour, for which the models receive only interpolated values."""
    return outages.find_gaps(resample_series(spark, data_dir))


def outage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per metric over time, the hosts in concurrent outages of at least an hour and the hosts reporting."""
    return outages.build_outage_timeline(resample_series(spark, data_dir))


def prepare_trace(
    spark: SparkSession, data_dir: str, as_of: datetime = TRACE_END
) -> DataFrame:
    """Return each host's latest trace rows with missing values filled and network usage added.

    Rows are assigned timestamps at one-minute intervals up to ``as_of``.
    """
    prepared = trace.prepare_tail(trace.tail_rows(usage_trace(spark, data_dir)), as_of)
    return prepared.select("seq", *HOST_KEY, "ts", *trace.USAGE_COLUMNS, "net")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the trace series of each host and resource into training and validation (the last 288 points)."""
    points = series.assign_holdout_split(
        trace.trace_series(usage_trace(spark, data_dir))
    )
    return points.select(
        *TRACE_KEY,
        "seq",
        (F.col("position") + 1).alias("point_no"),
        "value",
        "split_name",
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training target in the trace with a summary of the 2,016 lag features used by the tree model."""
    training = series.get_training_split(
        trace.trace_series(usage_trace(spark, data_dir))
    )
    summary = lag_summary(training, TRACE_KEY)
    return summary.withColumnRenamed("value", "target").drop("ts", "position", "points")
