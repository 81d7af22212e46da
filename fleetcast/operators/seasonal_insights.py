"""Analyses based on daily seasonality: busy hours, anomalies, level shifts, growth and next-day forecasts."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.numeric import TOLERANCE
from fleetcast.functions.timegrid import STEPS_PER_DAY, add_steps
from fleetcast.functions.windows import ordered_window, cumulative_window
from fleetcast.operators.decomposition import decompose, seasonal_profile, with_trend
from fleetcast.operators.periods import DAY
from fleetcast.operators.series import filter_by_min_length
from fleetcast.schemas import PROVIDER_METRIC_KEY, SERIES_KEY

# Five days of input yield two full days of trend and residuals.
MIN_POINTS_FOR_TREND = 5 * STEPS_PER_DAY
# In percentage points.
MIN_LEVEL_SHIFT = 10.0


def compute_busy_hours(series_df: DataFrame) -> DataFrame:
    """Return the mean seasonal effect per hour of day and flag the busiest and quietest. Ties go to the earliest."""
    hourly_df = (
        seasonal_profile(series_df, DAY, F.hour(F.min("ts")).alias("hour_of_day"))
        .groupBy(*SERIES_KEY, "hour_of_day")
        .agg(F.avg("seasonal").alias("effect"))
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    hour = F.col("hour_of_day")
    effect = F.col("effect")

    def is_earliest_match(extreme_col: str) -> Column:
        return hour == F.min(
            F.when(F.abs(effect - F.col(extreme_col)) <= TOLERANCE, hour)
        ).over(series_window)

    return hourly_df.withColumns(
        {
            "highest": F.max(effect).over(series_window),
            "lowest": F.min(effect).over(series_window),
        }
    ).select(
        *hourly_df.columns,
        is_earliest_match("highest").alias("is_busiest"),
        is_earliest_match("lowest").alias("is_quietest"),
    )


def detect_residual_anomalies(
    series_df: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Return the points whose residual has an absolute z-score above ``z_threshold`` within its series."""
    resid, stddev = F.col("resid"), F.col("deviation")
    z_score = F.when(stddev >= TOLERANCE, (resid - F.col("mean")) / stddev)
    return (
        decompose(
            filter_by_min_length(series_df, MIN_POINTS_FOR_TREND),
            [DAY],
            mean=np.mean,
            deviation=np.std,
        )
        .filter(resid.isNotNull())
        .select(
            *SERIES_KEY,
            "ts",
            "value",
            (F.col("trend") + F.col("seasonal")).alias("expected"),
            "resid",
            z_score.alias("score"),
        )
        .filter(F.abs("score") > z_threshold)
    )


def detect_level_shifts(
    series_df: DataFrame, min_shift: float = MIN_LEVEL_SHIFT
) -> DataFrame:
    """Detect sustained level shifts of at least ``min_shift`` in each series.

    Levels are the means of the preceding and following weeks, which cancels daily and weekly seasonality. On at least
    six of seven days, the week-over-week change must be at least half the shift, which rules out transient spikes.
    Within a week of a series boundary, three days on each side are used instead, and every before/after pair of days
    must show at least 80% of the shift; a weekend effect reaches 75% at most.

    A step change is detected for hours around it, so candidates in the same direction are grouped into one episode
    until a day passes without any. Each episode is reported at the point with the largest absolute shift.
    """
    series_window = ordered_window(SERIES_KEY)
    running_total = F.col("total")
    shift = F.col("shift")
    direction_keys = [*SERIES_KEY, "is_rise"]
    day_mean = (
        F.lead(running_total, STEPS_PER_DAY - 1).over(series_window)
        - running_total
        + F.col("value")
    ) / STEPS_PER_DAY
    daily_means = {
        f"day_{day}": F.lag("day_mean", (7 - day) * STEPS_PER_DAY).over(series_window)
        for day in range(14)
    }
    days_before = [*map(F.col, daily_means)][:7]
    days_after = [*map(F.col, daily_means)][7:]
    has_full_weeks = days_before[0].isNotNull() & days_after[-1].isNotNull()
    levels = {
        "level_before": F.when(has_full_weeks, sum(days_before) / 7).otherwise(
            sum(days_before[-3:]) / 3
        ),
        "level_after": F.when(has_full_weeks, sum(days_after) / 7).otherwise(
            sum(days_after[:3]) / 3
        ),
    }

    def count_unshifted_pairs(
        pairs: Iterable[tuple[Column, Column]], min_ratio: float
    ) -> Column:
        return sum(
            ((after - before) * shift < min_ratio * shift * shift).cast("int")
            for before, after in pairs
        )

    weekly_unshifted = count_unshifted_pairs(zip(days_before, days_after), 0.5)
    daily_unshifted = count_unshifted_pairs(
        product(days_before[-3:], days_after[:3]), 0.8
    )
    largest_shift = F.min_by(
        F.struct("ts", *levels, shift), F.struct(-F.round(F.abs(shift), 6), "position")
    )
    return (
        filter_by_min_length(series_df, 6 * STEPS_PER_DAY)
        .withColumn("total", F.sum("value").over(cumulative_window(SERIES_KEY)))
        .withColumn("day_mean", day_mean)
        .withColumns(daily_means)
        .withColumns(levels)
        .withColumn("shift", F.col("level_after") - F.col("level_before"))
        .filter(
            (F.abs(shift) >= min_shift - TOLERANCE)
            & F.when(has_full_weeks, weekly_unshifted <= 1).otherwise(
                daily_unshifted == 0
            )
        )
        .withColumn("is_rise", shift > 0)
        .withColumn(
            "pause",
            F.col("position") - F.lag("position").over(ordered_window(direction_keys)),
        )
        .withColumn(
            "episode",
            F.count_if(F.col("pause") > STEPS_PER_DAY).over(
                cumulative_window(direction_keys)
            ),
        )
        .groupBy(*direction_keys, "episode")
        .agg(largest_shift.alias("clearest"))
        .select(*SERIES_KEY, "clearest.*")
    )


def rank_fastest_growing_hosts(series_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` hosts by daily trend growth for each provider and metric.

    Spark applies the rank limit within each task before shuffling by provider and metric.
    """
    growth_df = (
        with_trend(filter_by_min_length(series_df, MIN_POINTS_FOR_TREND), [DAY])
        .filter(F.col("trend").isNotNull())
        .groupBy(*SERIES_KEY)
        .agg(
            (F.regr_slope("trend", "position") * STEPS_PER_DAY).alias("growth_per_day"),
            F.max_by("trend", "position").alias("last_trend"),
        )
    )
    rank_window = Window.partitionBy(*PROVIDER_METRIC_KEY).orderBy(
        F.round("growth_per_day", 6).desc(), "host_id"
    )
    return growth_df.select(
        *PROVIDER_METRIC_KEY,
        F.row_number().over(rank_window).alias("place"),
        "host_id",
        "growth_per_day",
        "last_trend",
    ).filter(F.col("place") <= top_n)


def forecast_from_components(series_df: DataFrame) -> DataFrame:
    """Forecast the next day as the linear trend of the seasonally adjusted series plus the daily seasonal component.

    The seasonal component is constant within a phase, so the trend can be fitted from the 288 phases' summary
    statistics. Each phase's row then becomes the forecast for its next occurrence.
    """
    phase_stats_df = seasonal_profile(
        series_df,
        DAY,
        F.count("*").alias("rows"),
        F.avg("position").alias("time"),
        F.avg("value").alias("mean"),
        F.covar_pop("position", "value").alias("covariance"),
        F.max("points").cast("double").alias("points"),
        (F.max("position") + STEPS_PER_DAY).alias("next_position"),
        add_steps(F.max("ts"), STEPS_PER_DAY).alias("timestamp"),
    )
    num_points = F.col("points")
    adjusted_mean = F.col("mean") - F.col("seasonal")
    mean_time = (num_points - 1) / 2
    time_variance = (num_points * num_points - 1) / 12

    def weighted_mean(column: Column) -> Column:
        return (
            F.sum(F.col("rows") * column).over(Window.partitionBy(*SERIES_KEY))
            / num_points
        )

    slope = (
        weighted_mean(F.col("covariance") + (F.col("time") - mean_time) * adjusted_mean)
        / time_variance
    )
    level = weighted_mean(adjusted_mean) + slope * (F.col("next_position") - mean_time)
    forecast_df = phase_stats_df.select(
        *SERIES_KEY, "timestamp", level.alias("level"), "seasonal"
    )
    return forecast_df.withColumn("predict_value", F.col("level") + F.col("seasonal"))
