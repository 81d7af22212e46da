"""Capacity early warnings: forecast peaks, saturation, forecast revisions, disk exhaustion and memory leaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.numeric import TOLERANCE
from fleetcast.functions.timegrid import (
    STEPS_PER_DAY,
    STEPS_PER_HOUR,
    add_steps,
    bucket_number,
    bucket_start,
    steps_between,
)
from fleetcast.functions.windows import (
    Keys,
    ordered_window,
    consecutive_run_id,
    cumulative_window,
    whole,
)
from fleetcast.operators.readings import drop_null_readings
from fleetcast.operators.series import filter_by_min_length
from fleetcast.schemas import SERIES_KEY

SATURATION_PCT = 90.0
FULL_PCT = 100.0
# Growth below this rate, in percent per day, is treated as zero.
MIN_GROWTH_RATE = 0.001

_PEAK_TOLERANCE = 1e-9
_MIN_RAMP_HOURS = 6
_MIN_RAMP_BUCKETS = 12


def get_forecast_peak(
    forecast_df: DataFrame, keys: Keys = SERIES_KEY, name: str = "peak_pct"
) -> DataFrame:
    """Return the maximum point forecast of each series."""
    return forecast_df.groupBy(*keys).agg(F.max("predict_value").alias(name))


def get_peaks_with_timestamps(forecast_df: DataFrame) -> DataFrame:
    """Return each series' peak value, peak timestamp and mean. Ties resolve to the earliest bucket."""
    value = F.col("predict_value")
    peak = F.col("peak")
    is_peak = peak - value <= _PEAK_TOLERANCE * F.greatest(F.abs(peak), F.lit(1.0))
    return (
        forecast_df.withColumn(
            "peak", F.max(value).over(Window.partitionBy(*SERIES_KEY))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.min(F.when(is_peak, F.col("timestamp"))).alias("peak_ts"),
            F.max(value).alias("peak_value"),
            F.avg(value).alias("mean_value"),
        )
    )


def find_saturation_windows(
    forecast_df: DataFrame, threshold: float = SATURATION_PCT
) -> DataFrame:
    """Return the contiguous intervals in which a forecast's upper bound exceeds ``threshold``."""
    return (
        forecast_df.filter(F.col("predict_max") - threshold > TOLERANCE)
        .withColumn("bucket", bucket_number(F.col("timestamp")))
        .withColumn("run", consecutive_run_id(SERIES_KEY, "bucket"))
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("timestamp").alias("start_ts"),
            add_steps(F.max("timestamp"), 1).alias("end_ts"),
            F.max("predict_value").alias("peak_value"),
            F.max("predict_max").alias("peak_bound"),
        )
        .drop("run")
    )


def compare_forecast_peaks(
    previous: DataFrame, current: DataFrame, new_readings: DataFrame
) -> DataFrame:
    """Return the change in each series' peak between two forecast runs, given the readings received in between.

    ``status`` is 'new' if there is no previous forecast, 'stale' if there are no new readings, else 'refreshed'.
    """
    reading_counts_df = (
        drop_null_readings(new_readings)
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("new_readings"))
    )
    previous_peak = F.col("previous_peak")
    current_peak = F.col("current_peak")
    status = (
        F.when(previous_peak.isNull(), "new")
        .when(F.col("new_readings").isNull(), "stale")
        .otherwise("refreshed")
    )
    return (
        get_forecast_peak(current, name="current_peak")
        .join(
            get_forecast_peak(previous, name="previous_peak"), list(SERIES_KEY), "left"
        )
        .join(reading_counts_df, list(SERIES_KEY), "left")
        .select(
            *SERIES_KEY,
            status.alias("status"),
            previous_peak,
            current_peak,
            (current_peak - previous_peak).alias("peak_change"),
        )
    )


def estimate_days_to_full(series_df: DataFrame) -> DataFrame:
    """Estimate the days until the least-squares trend reaches 100, for percentage series of at least one day."""
    slope = F.regr_slope("value", "position")
    trends_df = (
        filter_by_min_length(series_df, STEPS_PER_DAY)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("ts").alias("last_ts"),
            (F.avg("value") + slope * F.max("position") / 2).alias("level_pct"),
            (slope * STEPS_PER_DAY).alias("growth_per_day"),
        )
    )
    growth_rate = F.col("growth_per_day")
    days_remaining = F.greatest(
        (FULL_PCT - F.col("level_pct")) / growth_rate, F.lit(0.0)
    )
    return trends_df.withColumn(
        "days_to_full", F.when(growth_rate >= MIN_GROWTH_RATE, days_remaining)
    )


def detect_linear_ramps(
    buckets_df: DataFrame, min_rise: float = 5.0, min_r2: float = 0.9
) -> DataFrame:
    """Detect intervals of at least six hours in which a percentage metric grew linearly, as in a memory leak.

    A drop of more than ``min_rise`` between consecutive buckets is treated as a restart. Between restarts, the ramp
    starts at the changepoint of the best flat-then-linear fit, which excludes any healthy period before it. ``min_r2``
    is the minimum R-squared of the linear fit from there. Only observed buckets are used, since an interpolated gap is
    perfectly linear. ``hours_to_full`` is set only where ``is_ongoing`` is true.
    """
    series_window = ordered_window(SERIES_KEY, "bucket")
    value = F.col("value")
    growth_rate = F.col("growth_per_hour")
    segments_df = (
        buckets_df.withColumn("bucket", bucket_number(F.col("ts")))
        .withColumns(
            {
                "fall": F.lag(value).over(series_window) - value,
                "is_last": F.lead(value).over(series_window).isNull(),
            }
        )
        .withColumn(
            "restarts",
            F.count_if(F.col("fall") > min_rise + TOLERANCE).over(
                cumulative_window(SERIES_KEY, "bucket")
            ),
        )
        .transform(_trim_to_ramp_start, [*SERIES_KEY, "restarts"])
        .groupBy(*SERIES_KEY, "restarts")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("last_ts"),
            F.max_by(value, "bucket").alias("last_value"),
            (F.regr_slope(value, "bucket") * STEPS_PER_HOUR).alias("growth_per_hour"),
            F.bool_or("is_last").alias("is_ongoing"),
            (
                (F.count("*") >= _MIN_RAMP_BUCKETS)
                & (F.regr_r2(value, "bucket") >= min_r2)
            ).alias("is_steady"),
        )
    )
    duration_hours = steps_between(F.col("start_ts"), F.col("last_ts")) / STEPS_PER_HOUR
    hours_remaining = F.greatest(
        (FULL_PCT - F.col("last_value")) / growth_rate, F.lit(0.0)
    )
    return (
        segments_df.filter(
            F.col("is_steady")
            & (duration_hours >= _MIN_RAMP_HOURS)
            & (growth_rate * duration_hours >= min_rise)
        )
        .withColumn("hours_to_full", F.when(F.col("is_ongoing"), hours_remaining))
        .drop("restarts", "is_steady")
    )


def _trim_to_ramp_start(points: DataFrame, keys: Keys) -> DataFrame:
    """Drop each group's points before the changepoint whose flat-then-linear ramp correlates best with the values.

    Cumulative sums in reverse time order score every candidate changepoint in one pass.
    """
    age = F.col("age")
    centered_value = F.col("centred")
    newest_first = F.desc("bucket")
    group_window = whole(keys, newest_first)
    suffix_window = cumulative_window(keys, newest_first)
    terms = (F.lit(1), age, age * age, centered_value, age * centered_value)
    count, sum_age, sum_age_sq, sum_value, sum_age_value = (
        F.sum(term).over(suffix_window) for term in terms
    )
    sum_ramp = count * age - sum_age
    sum_ramp_sq = count * age * age - 2 * age * sum_age + sum_age_sq
    score = F.try_divide(
        age * sum_value - sum_age_value,
        F.sqrt(sum_ramp_sq - sum_ramp * sum_ramp / F.count("*").over(group_window)),
    )
    return (
        points.withColumn(
            "age", (F.max("bucket").over(group_window) - F.col("bucket")).cast("double")
        )
        .withColumn("centred", F.col("value") - F.avg("value").over(group_window))
        .withColumn("start", F.struct(F.round(score, 6).alias("score"), age))
        .withColumn("start", F.max("start").over(group_window))
        .filter(age <= F.col("start.age"))
        .select(*points.columns)
    )


def find_bound_breaches(readings_df: DataFrame, forecast_df: DataFrame) -> DataFrame:
    """Return the readings that fall outside the bounds of their forecast bucket. Supports streaming readings.

    The join key includes the bucket, which limits skew by distributing a high-volume host across the forecast horizon.
    """
    value = F.col("value")
    breach_side = F.when(F.col("predict_min") - value > TOLERANCE, "below").when(
        value - F.col("predict_max") > TOLERANCE, "above"
    )
    return (
        drop_null_readings(readings_df)
        .withColumn("timestamp", bucket_start(F.col("ts")))
        .join(forecast_df, [*SERIES_KEY, "timestamp"])
        .select(
            *SERIES_KEY,
            "ts",
            "value",
            "predict_value",
            "predict_min",
            "predict_max",
            breach_side.alias("side"),
        )
        .filter(F.col("side").isNotNull())
    )
