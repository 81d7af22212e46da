"""Capacity planning queries for hosts and providers."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.timegrid import (
    STEPS_PER_DAY,
    add_steps,
    timestamp_ntz_literal,
    steps_between,
)
from fleetcast.jobs.rightsizing import (
    resize_specs,
    run_instance_sizing,
    run_rightsizing,
    size_single_instance,
)
from fleetcast.models.base import format_forecast, explode_horizon_steps
from fleetcast.models.curves import (
    HARMONIC,
    fit_curve,
    forecast_harmonic,
    project_curve,
)
from fleetcast.models.evaluation import against_holdout, peak_shortfall
from fleetcast.models.first_order import forecast_first_order
from fleetcast.operators import sizing
from fleetcast.operators.outlook import get_forecast_peak
from fleetcast.plans.dataset import (
    CPU_SCOPE,
    CPU_AND_MEMORY_SCOPE,
    FORECAST_RUN,
    ONE_DAY,
    full_series,
    instance_specs,
    materialize_trace_series,
    table_path,
    usage_trace,
)
from fleetcast.schemas import HOST_KEY, TRACE_KEY
from fleetcast.session import new_work_dir


def cpu_peak_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's predicted next-day CPU peak and the CPU capacity it requires."""
    peaks = get_forecast_peak(
        forecast_first_order(full_series(spark, data_dir, CPU_SCOPE))
    )
    sized = sizing.size_to_peak(
        peaks, instance_specs(spark, data_dir), resource="metric"
    )
    return sized.select(*HOST_KEY, "capacity", "peak_pct", "required")


def fleet_sizing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise, per provider, the CPU and memory freed or added by sizing every host to its predicted peak."""
    peaks = get_forecast_peak(
        forecast_harmonic(full_series(spark, data_dir, CPU_AND_MEMORY_SCOPE))
    )
    return sizing.summarize_sizing(
        sizing.size_to_peak(peaks, instance_specs(spark, data_dir), resource="metric")
    )


def fleet_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = FORECAST_RUN
) -> DataFrame:
    """Forecast next-day CPU and memory demand for hosts that last reported on the ``as_of`` date.

    Demand is summed per bucket because hosts peak at different times.
    """
    forecast = _forecast_next_day_for_active_series(
        full_series(spark, data_dir, CPU_AND_MEMORY_SCOPE), as_of
    )
    return sizing.aggregate_demand(
        sizing.attach_capacity(
            forecast, instance_specs(spark, data_dir), resource="metric"
        )
    )


def scaling_schedule(
    spark: SparkSession, data_dir: str, as_of: datetime = FORECAST_RUN
) -> DataFrame:
    """Build a next-day vCPU schedule for each host that last reported on the ``as_of`` date.

    Intended for platforms that use scheduled scaling.
    """
    forecast = _forecast_next_day_for_active_series(
        full_series(spark, data_dir, CPU_SCOPE), as_of
    )
    return sizing.schedule_vcpus(forecast, instance_specs(spark, data_dir))


def headroom_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each safety margin above the predicted peak, reporting required capacity and under-provisioned hosts."""
    series = materialize_trace_series(spark, data_dir)
    peaks = peak_shortfall(
        against_holdout(series, forecast_harmonic, TRACE_KEY), TRACE_KEY
    )
    return sizing.evaluate_headroom(
        sizing.attach_capacity(peaks, instance_specs(spark, data_dir))
    )


def percentile_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size each host to the approximate 95th percentile of its usage, as a cross-check on peak-based sizing."""
    return sizing.size_to_percentile(
        usage_trace(spark, data_dir), instance_specs(spark, data_dir)
    )


def rightsizing_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale each trace host's spec to the peak predicted by boosted trees and write the result."""
    trace_path = table_path(data_dir, "usage_trace")
    specs_path = table_path(data_dir, "instance_specs")
    return run_rightsizing(
        spark, trace_path, specs_path, output or new_work_dir(spark, "sizing")
    )


def rightsizing_single_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-size the standard instance from the tail of the trace, treating the whole trace as one workload."""
    return size_single_instance(usage_trace(spark, data_dir))


def resize_instance_specs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the specs recommended from the trace's predicted peaks into a stored copy of the spec table."""
    output = output or new_work_dir(spark, "specs")
    return resize_specs(
        usage_trace(spark, data_dir), instance_specs(spark, data_dir), output
    )


def instance_size_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """For each trace host, write the smallest instance size in use at its provider that covers its predicted peaks."""
    trace_path = table_path(data_dir, "usage_trace")
    specs_path = table_path(data_dir, "instance_specs")
    return run_instance_sizing(
        spark, trace_path, specs_path, output or new_work_dir(spark, "sizes")
    )


def _forecast_next_day_for_active_series(
    series: DataFrame, as_of: datetime
) -> DataFrame:
    """Forecast the next calendar day with the harmonic model, fitting only series that end on the ``as_of`` date."""
    next_day_start = timestamp_ntz_literal(datetime.combine(as_of, time.min) + ONE_DAY)
    last_ts = add_steps(F.col("ts"), F.col("points") - 1 - F.col("position"))
    fits = fit_curve(
        series.filter(last_ts.cast("date") == as_of.date()),
        HARMONIC,
        horizon=2 * STEPS_PER_DAY,
    )
    steps_left_today = steps_between(F.col("last_ts"), next_day_start).cast("int") - 1
    steps = explode_horizon_steps(fits, STEPS_PER_DAY).withColumn(
        "step", F.col("step") + steps_left_today
    )
    return format_forecast(project_curve(steps, HARMONIC))
