"""Ingestion and data quality queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetcast.jobs import ingest
from fleetcast.operators import census, deliveries
from fleetcast.operators.readings import in_lookback_window
from fleetcast.plans.dataset import CPU_SCOPE, DECOMPOSITION_RUN, metric_files
from fleetcast.session import new_work_dir
from fleetcast.sources.metrics import MetricSource, read_metrics_parquet


def stack_metric_families(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpivot the six wide metric tables and write them as one long table, keeping duplicates."""
    return ingest.run_stacking(
        spark, MetricSource(data_dir), output or new_work_dir(spark, "series")
    )


def ingest_metric_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered CSV files into a typed table and quarantine invalid records."""
    return ingest.ingest_files(
        metric_files(spark, data_dir), output or new_work_dir(spark, "ingest")
    )


def merge_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the metric tables into a history table, then upsert new, late and corrected readings from deliveries."""
    history_path = output or new_work_dir(spark, "history")
    ingest.load_history(read_metrics_parquet(spark, data_dir), history_path)
    return ingest.merge_files(metric_files(spark, data_dir), history_path)


def audit_metric_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's name and header, count its invalid lines and detect redeliveries."""
    return deliveries.audit_files(metric_files(spark, data_dir))


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery latency and the number of readings that arrived too late for their forecast run."""
    return deliveries.delivery_lateness(metric_files(spark, data_dir))


def metric_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each metric's invalid rows, negative values, duplicates and conflicts before modelling."""
    return census.build_quality_report(MetricSource(data_dir).read_families(spark))


def host_census(
    spark: SparkSession, data_dir: str, as_of: datetime = DECOMPOSITION_RUN
) -> DataFrame:
    """List and count the hosts that reported each metric in the last three months."""
    return census.build_host_inventory(
        read_metrics_parquet(spark, data_dir).filter(in_lookback_window(as_of))
    )


def cloned_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host names shared by multiple machines, based on CPU readings.

    The forecast for a shared name averages those machines, so it is not valid for sizing any of them.
    """
    return census.find_shared_host_names(
        read_metrics_parquet(spark, data_dir, CPU_SCOPE)
    ).drop("metric")


def approx_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week active hosts per metric to track fleet growth and pod churn."""
    return census.estimate_active_hosts(read_metrics_parquet(spark, data_dir))


def approx_fleet_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet-wide daily median, 95th and 99th percentiles of each metric."""
    return census.estimate_fleet_percentiles(read_metrics_parquet(spark, data_dir))
