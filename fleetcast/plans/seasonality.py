"""Seasonality, trend and anomaly queries over the last three months."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.timegrid import HOUR
from fleetcast.jobs.decomposition import (
    Settings,
    compare_runs,
    run_decomposition,
    run_schedule,
    run_seasonality,
    seasonality_history,
)
from fleetcast.jobs.status import tag_run
from fleetcast.operators import (
    calendar_effects,
    correlation,
    decomposition,
    periods,
    seasonal_insights,
    shapes,
    stl,
)
from fleetcast.operators.readings import in_lookback_window
from fleetcast.plans.dataset import (
    CPU_SCOPE,
    CPU_AND_MEMORY_SCOPE,
    DECOMPOSITION_RUN,
    ONE_DAY,
    PERCENTAGE_SCOPE,
    VM_CPU_AND_POD_SCOPE,
    full_series,
    load_recent_series,
)
from fleetcast.schemas import HOST_KEY
from fleetcast.session import new_work_dir
from fleetcast.sources.metrics import MetricSource

NETWORK_AND_DISK_SCOPE = (
    "vm/network-in",
    "vm/network-out",
    "vm/diskio-read",
    "vm/diskio-write",
)
COMPARED_SETTINGS = {
    "standard": Settings(),
    "recent": Settings(lookback_months=1, step=HOUR, cycles=2, threshold=0.6),
    "coarse": Settings(lookback_months=4, step=ONE_DAY),
}


def eligible_periods(
    spark: SparkSession, data_dir: str, as_of: datetime = DECOMPOSITION_RUN
) -> DataFrame:
    """List the seasonal periods each series is long enough to be decomposed by, with their smoother settings."""
    return periods.eligible_periods(
        MetricSource(data_dir).read_buckets(spark, during=in_lookback_window(as_of))
    )


def period_autocorrelation(
    spark: SparkSession, data_dir: str, as_of: datetime = DECOMPOSITION_RUN
) -> DataFrame:
    """Identify each series' dominant period by autocorrelation: 6, 8 or 12 hours, a day or a week."""
    return periods.autocorrelation_profile(load_recent_series(spark, data_dir, as_of))


def seasonal_strength(
    spark: SparkSession, data_dir: str, as_of: datetime = DECOMPOSITION_RUN
) -> DataFrame:
    """Compute each series' daily and weekly seasonal strength, flagging values of 0.4 or more as seasonal."""
    return decomposition.seasonal_strength(load_recent_series(spark, data_dir, as_of))


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each host's metrics, such as CPU and network traffic."""
    return correlation.compute_metric_correlation(
        MetricSource(data_dir).read_buckets(spark)
    )


def decomposition_settings_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DECOMPOSITION_RUN,
    output: str | None = None,
) -> DataFrame:
    """Decompose the fleet's series under three configurations and report which seasonality classifications differ."""
    output = output or new_work_dir(spark, "decomposition")
    run_tokens = {name: uuid4() for name in COMPARED_SETTINGS}
    for name, settings in COMPARED_SETTINGS.items():
        run_decomposition(
            spark,
            MetricSource(data_dir),
            output,
            as_of,
            run_tokens[name],
            settings=settings,
        )
    return compare_runs(
        spark,
        output,
        {name: tag_run(as_of, token) for name, token in run_tokens.items()},
        "standard",
    )


def decomposition_resume_job(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DECOMPOSITION_RUN,
    output: str | None = None,
    first_window: int = 3,
) -> DataFrame:
    """Decompose the VM metrics over two maintenance windows and report what each attempt wrote."""
    run_args = (
        spark,
        MetricSource(data_dir),
        output or new_work_dir(spark, "decomposition"),
        as_of,
        uuid4(),
    )
    run_schedule(*run_args, max_tasks=first_window)
    return run_schedule(*run_args).select(
        F.substring_index("scope", "/", -1).alias("metric"),
        "task_no",
        "status",
        "attempt",
        "hosts",
        "decomposed_hosts",
        "component_rows",
    )


def decomposition_daily_runs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DECOMPOSITION_RUN,
    output: str | None = None,
    days: int = 3,
) -> DataFrame:
    """Backfill seasonality classifications for the last ``days`` daily runs and return their history."""
    output = output or new_work_dir(spark, "decomposition")
    for days_ago in reversed(range(days)):
        run_seasonality(
            spark,
            MetricSource(data_dir),
            output,
            as_of - days_ago * ONE_DAY,
            scope=VM_CPU_AND_POD_SCOPE,
        )
    return seasonality_history(spark, output).drop("run_id")


def decompose_stl(
    spark: SparkSession, data_dir: str, as_of: datetime = DECOMPOSITION_RUN
) -> DataFrame:
    """Decompose CPU and memory into trend, seasonal and residual components with STL, up to the latest point."""
    return stl.decompose_stl(
        load_recent_series(spark, data_dir, as_of, CPU_AND_MEMORY_SCOPE)
    )


def decompose_day_and_week(
    spark: SparkSession, data_dir: str, as_of: datetime = DECOMPOSITION_RUN
) -> DataFrame:
    """Jointly estimate time-of-day and day-of-week effects for sufficiently long network and disk series."""
    return calendar_effects.decompose_day_and_week(
        load_recent_series(spark, data_dir, as_of, NETWORK_AND_DISK_SCOPE)
    )


def busy_hours(
    spark: SparkSession, data_dir: str, as_of: datetime = DECOMPOSITION_RUN
) -> DataFrame:
    """Return each host's daily CPU and memory seasonality by hour, with its peak and trough hours."""
    return seasonal_insights.compute_busy_hours(
        load_recent_series(spark, data_dir, as_of, CPU_AND_MEMORY_SCOPE)
    )


def residual_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = DECOMPOSITION_RUN
) -> DataFrame:
    """Detect buckets in which usage deviates sharply from a host's trend and daily seasonality."""
    return seasonal_insights.detect_residual_anomalies(
        load_recent_series(spark, data_dir, as_of)
    )


def level_shifts(
    spark: SparkSession, data_dir: str, as_of: datetime = DECOMPOSITION_RUN
) -> DataFrame:
    """Detect sustained level shifts of ten percentage points, which make a host's earlier history unrepresentative."""
    return seasonal_insights.detect_level_shifts(
        load_recent_series(spark, data_dir, as_of, PERCENTAGE_SCOPE)
    )


def fastest_growing_hosts(
    spark: SparkSession, data_dir: str, as_of: datetime = DECOMPOSITION_RUN
) -> DataFrame:
    """Return the top ten hosts by trend growth for each provider and percentage metric."""
    return seasonal_insights.rank_fastest_growing_hosts(
        load_recent_series(spark, data_dir, as_of, PERCENTAGE_SCOPE)
    )


def forecast_from_components(
    spark: SparkSession, data_dir: str, as_of: datetime = DECOMPOSITION_RUN
) -> DataFrame:
    """Forecast each host's next-day CPU and memory as its seasonally adjusted level plus daily seasonality."""
    return seasonal_insights.forecast_from_components(
        load_recent_series(spark, data_dir, as_of, CPU_AND_MEMORY_SCOPE)
    )


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster VMs and pods into four groups by their daily CPU profile."""
    clusters = shapes.cluster_profiles(
        shapes.compute_daily_profiles(full_series(spark, data_dir, CPU_SCOPE))
    )
    return clusters.select(*HOST_KEY, "peak_hour", "cluster_id", "distance")
