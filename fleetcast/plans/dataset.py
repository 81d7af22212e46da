"""Dataset directory layout, table loaders and shared query defaults."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetcast.catalog import METRICS, Scope
from fleetcast.operators.readings import in_lookback_window
from fleetcast.operators.trace import trace_series
from fleetcast.session import materialize
from fleetcast.sources import inputs
from fleetcast.sources.metrics import MetricSource

ONE_DAY = timedelta(days=1)

# Default run times for queries called with only a dataset directory. The CLI always passes its own ``as_of``.
DECOMPOSITION_RUN = datetime(2024, 4, 30, 13)
FORECAST_RUN = datetime(2024, 4, 30, 17)
TRACE_END = datetime(2024, 5, 1)

CPU_SCOPE = ("vm/cpu", "pod/cpu")
VM_CPU_AND_POD_SCOPE = ("vm/cpu", "pod")
CPU_AND_MEMORY_SCOPE = ("vm/cpu", "vm/memory", "pod")
PERCENTAGE_SCOPE = (*CPU_AND_MEMORY_SCOPE, "vm/filesystem")


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a dataset table."""
    return f"{data_dir}/{name}.parquet"


def full_series(
    spark: SparkSession, data_dir: str, scope: Scope = METRICS
) -> DataFrame:
    """Load indexed 5-minute series over all readings."""
    return MetricSource(data_dir).read_series(spark, scope)


def load_recent_series(
    spark: SparkSession, data_dir: str, as_of: datetime, scope: Scope = METRICS
) -> DataFrame:
    """Load indexed 5-minute series for the three months up to ``as_of``."""
    return MetricSource(data_dir).read_series(spark, scope, in_lookback_window(as_of))


def usage_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's raw usage trace."""
    return inputs.read_usage_trace(spark, table_path(data_dir, "usage_trace"))


def materialize_trace_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the trace's indexed series for queries that read both the training and holdout splits."""
    return materialize(trace_series(usage_trace(spark, data_dir)))


def instance_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's per-host instance specs."""
    return inputs.read_instance_specs(spark, table_path(data_dir, "instance_specs"))


def metric_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's table of delivered CSV files."""
    return inputs.read_metric_files(spark, table_path(data_dir, "metric_files"))


def algorithm_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's export of the algorithm registry."""
    return inputs.read_algorithm_registry(
        spark, table_path(data_dir, "algorithm_registry")
    )
