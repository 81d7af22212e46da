"""Catalog of providers, their metrics, and the wide tables that store them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PROVIDERS = ("vm", "pod")
TIME_COLUMN = "datetime"
HOST_COLUMN = "host_name"


@dataclass(frozen=True)
class Family:
    """Metrics that are collected together and share one CSV file or one Parquet table."""

    name: str
    table: str

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def metrics(self) -> tuple[Metric, ...]:
        return tuple(metric for metric in METRICS if metric.family == self)

    @property
    def schema(self) -> StructType:
        """The table schema: timestamp and host, followed by one column per metric."""
        key_fields = [
            StructField(TIME_COLUMN, TimestampNTZType()),
            StructField(HOST_COLUMN, StringType()),
        ]
        return StructType(
            key_fields
            + [StructField(metric.column, DoubleType()) for metric in self.metrics]
        )


@dataclass(frozen=True)
class Metric:
    """A provider/metric pair and its column in the family's table."""

    provider: str
    name: str
    family: Family
    column: str

    def __str__(self) -> str:
        return f"{self.provider}/{self.name}"


CPU = Family("cpu", "vm_cpu")
MEMORY = Family("memory", "vm_memory")
NETWORK = Family("network", "vm_network")
DISKIO = Family("diskio", "vm_diskio")
FILESYSTEM = Family("filesystem", "vm_filesystem")
POD = Family("pod", "pod_metrics")
FAMILIES = (CPU, MEMORY, NETWORK, DISKIO, FILESYSTEM, POD)

# Metric and column names match the collectors' output.
METRICS = (
    Metric("vm", "cpu", CPU, "mean_cpu_usage"),
    Metric("vm", "memory", MEMORY, "mean_memory_usage"),
    Metric("vm", "network-in", NETWORK, "mean_network_in_bytes"),
    Metric("vm", "network-out", NETWORK, "mean_network_out_bytes"),
    Metric("vm", "diskio-read", DISKIO, "mean_read_bytes"),
    Metric("vm", "diskio-write", DISKIO, "mean_write_bytes"),
    Metric("vm", "filesystem", FILESYSTEM, "mean_filesystem_usage"),
    Metric("pod", "cpu", POD, "mean_cpu_usage"),
    Metric("pod", "memory", POD, "mean_memory_usage"),
)

# The metrics a job processes: pairs such as "vm/cpu", whole providers such as "pod", or catalog entries.
Scope = Sequence[str | Metric]


def get_metric(provider: str, name: str) -> Metric:
    """Return the catalog entry for a provider/metric pair, or raise ``ValueError`` if it is unknown."""
    for metric in METRICS:
        if (metric.provider, metric.name) == (provider, name):
            return metric
    raise ValueError(
        f"unknown metric '{provider}/{name}'; known are {', '.join(map(str, METRICS))}"
    )


def resolve_metric_scope(scope: Scope) -> tuple[Metric, ...]:
    """Resolve a scope to deduplicated catalog entries, preserving input order."""
    metrics: list[Metric] = []
    for entry in [scope] if isinstance(scope, str) else scope:
        provider, separator, name = str(entry).partition("/")
        if provider not in PROVIDERS:
            raise ValueError(
                f"unknown provider '{provider}'; known are {', '.join(PROVIDERS)}"
            )
        if separator:
            metrics.append(get_metric(provider, name))
        else:
            metrics.extend(metric for metric in METRICS if metric.provider == provider)
    if not metrics:
        raise ValueError("the scope names no metric")
    return tuple(dict.fromkeys(metrics))


def group_metrics_by_family(scope: Scope) -> dict[Family, list[Metric]]:
    """Group a scope's metrics by family, so a table with multiple metrics is scanned only once."""
    metrics_by_family: dict[Family, list[Metric]] = {}
    for metric in resolve_metric_scope(scope):
        metrics_by_family.setdefault(metric.family, []).append(metric)
    return metrics_by_family
