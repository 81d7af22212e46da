"""Detect gaps in resampled series, per host and across the fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.timegrid import STEPS_PER_HOUR, bucket_number, bucket_time
from fleetcast.functions.windows import ordered_window, cumulative_window, whole
from fleetcast.schemas import PROVIDER_METRIC_KEY, SERIES_KEY


def find_gaps(buckets_df: DataFrame, min_buckets: int = STEPS_PER_HOUR) -> DataFrame:
    """Return gaps of at least ``min_buckets`` empty buckets within a series, with the values before and after."""
    gap_start = F.col("bucket") + 1
    gap_length = F.col("empty_after")
    return (
        _with_adjacent_gaps(buckets_df)
        .filter(gap_length >= min_buckets)
        .select(
            *SERIES_KEY,
            bucket_time(gap_start).alias("gap_start"),
            bucket_time(gap_start + gap_length).alias("gap_end"),
            gap_length.alias("empty_buckets"),
            F.col("value").alias("value_before"),
            "value_after",
        )
    )


def build_outage_timeline(
    buckets_df: DataFrame, min_buckets: int = STEPS_PER_HOUR
) -> DataFrame:
    """Return each metric's outage intervals, with counts of reporting and non-reporting hosts.

    ``hosts_down`` counts hosts that later recovered. ``hosts_silent`` counts those that had not by the metric's latest
    bucket: they are decommissioned or still down. ``newly_silent`` of them stopped at the start of the interval. Many
    hosts dropping out at once suggests a collector failure rather than host failures.

    Each series emits only state-change events, which are summed per bucket before the running sum, so a window
    partition holds at most one row per time bucket.
    """
    bucket = F.col("bucket")
    gap_before = F.col("empty_before")
    gap_after = F.col("empty_after")

    def make_event(
        event_bucket: Column, up: int, down: int = 0, ended: int = 0
    ) -> Column:
        return F.struct(
            event_bucket.alias("at"),
            F.lit(up).alias("up"),
            F.lit(down).alias("down"),
            F.lit(ended).alias("ended"),
        )

    start_event = F.when(gap_before.isNull(), make_event(bucket, 1)).when(
        gap_before >= min_buckets, make_event(bucket, 1, -1)
    )
    next_bucket = bucket + 1
    stop_event = F.when(gap_after.isNull(), make_event(next_bucket, -1, ended=1)).when(
        gap_after >= min_buckets, make_event(next_bucket, -1, 1)
    )
    is_overdue = (
        F.max("at").over(whole(PROVIDER_METRIC_KEY, "at")) - F.col("at") >= min_buckets
    )
    net_changes_df = (
        _with_adjacent_gaps(buckets_df)
        .select(*PROVIDER_METRIC_KEY, F.inline(F.array(start_event, stop_event)))
        .filter(F.col("at").isNotNull())
        .groupBy(*PROVIDER_METRIC_KEY, "at")
        .agg(*(F.sum(name).alias(name) for name in ("up", "down", "ended")))
        .filter("up != 0 OR down != 0 OR ended != 0")
        .withColumn("newly_silent", F.when(is_overdue, F.col("ended")).otherwise(0))
    )
    return net_changes_df.select(
        *PROVIDER_METRIC_KEY,
        bucket_time(F.col("at")).alias("start_ts"),
        bucket_time(F.lead("at").over(ordered_window(PROVIDER_METRIC_KEY, "at"))).alias(
            "end_ts"
        ),
        F.sum("down")
        .over(cumulative_window(PROVIDER_METRIC_KEY, "at"))
        .alias("hosts_down"),
        F.sum("up")
        .over(cumulative_window(PROVIDER_METRIC_KEY, "at"))
        .alias("hosts_up"),
        F.sum("newly_silent")
        .over(cumulative_window(PROVIDER_METRIC_KEY, "at"))
        .alias("hosts_silent"),
        "newly_silent",
    ).filter("end_ts IS NOT NULL AND hosts_down + hosts_silent > 0")


def _with_adjacent_gaps(buckets_df: DataFrame) -> DataFrame:
    """Add the number of empty buckets before and after each row (null at series boundaries) and the next value."""
    bucket = F.col("bucket")
    series_window = ordered_window(SERIES_KEY, "bucket")
    return buckets_df.withColumn("bucket", bucket_number(F.col("ts"))).withColumns(
        {
            "empty_before": bucket - F.lag(bucket).over(series_window) - 1,
            "empty_after": F.lead(bucket).over(series_window) - bucket - 1,
            "value_after": F.lead("value").over(series_window),
        }
    )
