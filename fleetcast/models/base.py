"""Shared model components: the forecast horizon, prediction intervals, the naive fallback and the output schema."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.numeric import TOLERANCE
from fleetcast.functions.timegrid import STEP, STEPS_PER_DAY, add_steps
from fleetcast.functions.windows import Keys
from fleetcast.schemas import SERIES_KEY

HORIZON = STEPS_PER_DAY
MIN_POINTS = 48
NAIVE = "Naive"
# The z-score for an 80% prediction interval.
BOUND_Z = 1.2816

FORECAST_COLUMNS = ("predict_value", "predict_min", "predict_max", "model")


def series_summary() -> list[Column]:
    """Return aggregate expressions for an indexed series' length, last timestamp, last value and value range."""
    return [
        F.count("*").alias("points"),
        F.max("ts").alias("last_ts"),
        F.max_by("value", "ts").alias("last_value"),
        (F.max("value") - F.min("value")).alias("value_range"),
    ]


def is_fittable() -> Column:
    """Return a predicate on the ``series_summary`` columns that is true unless the series is too short or constant."""
    return (F.col("points") >= MIN_POINTS) & (F.col("value_range") >= TOLERANCE)


def explode_horizon_steps(fits: DataFrame, horizon: int) -> DataFrame:
    """Explode each fit into one row per ``step`` from 1 to ``horizon``."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one step")
    return fits.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))


def with_forecast(
    steps_df: DataFrame, model: str, fitted: Column, value: Column, deviation: Column
) -> DataFrame:
    """Add the forecast columns. A series that is not ``fitted`` falls back to its last value, with null bounds."""
    margin = F.when(fitted, BOUND_Z * deviation)
    return steps_df.withColumn(
        "predict_value", F.when(fitted, value).otherwise(F.col("last_value"))
    ).withColumns(
        {
            "predict_min": F.col("predict_value") - margin,
            "predict_max": F.col("predict_value") + margin,
            "model": F.when(fitted, model).otherwise(NAIVE),
        }
    )


def forecast_naive(
    series: DataFrame, keys: Keys = SERIES_KEY, horizon: int = HORIZON
) -> DataFrame:
    """Repeat each series' last value over the horizon. This is the baseline for the other models."""
    steps_df = explode_horizon_steps(
        series.groupBy(*keys).agg(*series_summary()), horizon
    )
    return with_forecast(steps_df, NAIVE, F.lit(False), F.col("last_value"), F.lit(0.0))


def with_timestamp(forecast: DataFrame, step: timedelta = STEP) -> DataFrame:
    """Add ``timestamp``, the time bucket of each forecast step."""
    return forecast.withColumn(
        "timestamp", add_steps(F.col("last_ts"), F.col("step"), step)
    )


def format_forecast(
    forecast: DataFrame, *extra: str, step: timedelta = STEP
) -> DataFrame:
    """Project a model's output to the forecast table schema, followed by any ``extra`` columns."""
    return with_timestamp(forecast, step).select(
        *SERIES_KEY, "timestamp", *FORECAST_COLUMNS, *extra
    )
