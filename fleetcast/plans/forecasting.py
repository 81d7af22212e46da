"""Forecast queries for each model, and reports derived from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetcast.catalog import METRICS
from fleetcast.jobs.forecast import (
    forecast_with_saved_models,
    publish_forecasts,
    run_forecast,
    train_models,
)
from fleetcast.models import arima, autoreg, curves, stationarity
from fleetcast.models.base import format_forecast
from fleetcast.models.custom import forecast_last_day
from fleetcast.models.first_order import forecast_first_order
from fleetcast.operators import outlook
from fleetcast.operators.readings import is_at_or_before, drop_null_readings
from fleetcast.operators.registry import assign_model
from fleetcast.operators.series import filter_by_min_length
from fleetcast.plans.dataset import (
    CPU_AND_MEMORY_SCOPE,
    FORECAST_RUN,
    ONE_DAY,
    PERCENTAGE_SCOPE,
    algorithm_registry,
    full_series,
    table_path,
)
from fleetcast.schemas import SERIES_KEY
from fleetcast.session import new_work_dir
from fleetcast.sources.metrics import MetricSource, read_metrics_parquet
from fleetcast.sources.results import forecast_table


def assign_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each series in the fleet the model registered for its provider."""
    series_keys = (
        drop_null_readings(read_metrics_parquet(spark, data_dir))
        .select(*SERIES_KEY)
        .distinct()
    )
    return assign_model(series_keys, algorithm_registry(spark, data_dir))


def forecast_fleet_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish forecasts for all nine provider/metric pairs in one run, each using its registered model."""
    registry_path = table_path(data_dir, "algorithm_registry")
    output = output or new_work_dir(spark, "forecasts")
    return run_forecast(spark, MetricSource(data_dir), registry_path, output, METRICS)


def forecast_overwrite(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = FORECAST_RUN,
    output: str | None = None,
) -> DataFrame:
    """Publish VM CPU and memory forecasts as of the previous day, then overwrite only CPU, leaving memory unchanged."""
    source = MetricSource(data_dir)
    output = output or new_work_dir(spark, "forecasts")
    for run_time, scope in (
        (as_of - ONE_DAY, ["vm/cpu", "vm/memory"]),
        (as_of, ["vm/cpu"]),
    ):
        publish_forecasts(
            source.read_series(spark, scope, is_at_or_before(run_time)),
            forecast_first_order,
            output,
            scope,
        )
    return forecast_table(output).read(spark)


def forecast_from_saved_models(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = FORECAST_RUN,
    output: str | None = None,
) -> DataFrame:
    """Train and save CPU and memory models as of the previous day, then forecast from all readings without refitting."""
    source = MetricSource(data_dir)
    models_path = output or new_work_dir(spark, "models")
    train_models(
        source.read_series(
            spark, CPU_AND_MEMORY_SCOPE, is_at_or_before(as_of - ONE_DAY)
        ),
        models_path,
        CPU_AND_MEMORY_SCOPE,
    )
    forecast = forecast_with_saved_models(
        source.read_buckets(spark, CPU_AND_MEMORY_SCOPE), models_path
    )
    return forecast.drop("predict_min", "predict_max")


def apply_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom pandas model to each series; this example repeats the last day (seasonal naive)."""
    return forecast_last_day(full_series(spark, data_dir))


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next day with the default model: a trend with changepoints plus seasonality."""
    return format_forecast(curves.forecast_additive(full_series(spark, data_dir)))


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend changepoints in CPU, memory and filesystem usage, with the change in slope per day."""
    return curves.trend_changepoints(full_series(spark, data_dir, PERCENTAGE_SCOPE))


def forecast_autoreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next day with a 12-lag autoregressive model."""
    return format_forecast(autoreg.forecast_autoreg(full_series(spark, data_dir)))


def forecast_auto_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next day with ARIMA and include the selected (p, d, q) order."""
    return format_forecast(
        arima.forecast_auto_arima(full_series(spark, data_dir)), "p", "d", "q"
    )


def differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order of differencing needed to make each series stationary."""
    return stationarity.differencing_order(full_series(spark, data_dir))


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' ARIMA order search: all candidates, their fits, and which were rejected or selected."""
    return arima.order_search_report(full_series(spark, data_dir))


def forecast_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value and timestamp of each series' predicted next-day peak."""
    return outlook.get_peaks_with_timestamps(
        format_forecast(curves.forecast_harmonic(full_series(spark, data_dir)))
    )


def forecast_revision(
    spark: SparkSession, data_dir: str, as_of: datetime = FORECAST_RUN
) -> DataFrame:
    """Compare predicted CPU and memory peaks with the previous day's run, flagging new and inactive series."""
    source = MetricSource(data_dir)
    in_previous_run = is_at_or_before(as_of - ONE_DAY)
    in_current_run = is_at_or_before(as_of)
    return outlook.compare_forecast_peaks(
        previous=curves.forecast_harmonic(
            source.read_series(spark, CPU_AND_MEMORY_SCOPE, in_previous_run)
        ),
        current=curves.forecast_harmonic(
            source.read_series(spark, CPU_AND_MEMORY_SCOPE, in_current_run)
        ),
        new_readings=source.read(spark, CPU_AND_MEMORY_SCOPE).where(
            in_current_run & ~in_previous_run
        ),
    )


def saturation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find next-day intervals in which a host's CPU, memory or filesystem usage may exceed 90 percent."""
    series = filter_by_min_length(
        full_series(spark, data_dir, PERCENTAGE_SCOPE), curves.HARMONIC.min_points
    )
    return outlook.find_saturation_windows(
        format_forecast(curves.forecast_harmonic(series))
    )


def memory_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect steady memory growth between restarts, which a larger instance would not fix."""
    return outlook.detect_linear_ramps(
        MetricSource(data_dir).read_buckets(spark, ["vm/memory", "pod/memory"])
    ).drop("metric")


def filesystem_days_to_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days until each VM's filesystem is full at its current growth rate."""
    return outlook.estimate_days_to_full(
        full_series(spark, data_dir, ["vm/filesystem"])
    ).drop("provider", "metric")
