"""Convert percentage usage to absolute capacity using each host's spec.

The spec table grows with the fleet, so it is joined on the host key without a broadcast hint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.capacity import cpu_capacity, required_capacity
from fleetcast.functions.numeric import TOLERANCE, finite_or_null
from fleetcast.functions.timegrid import HOUR, add_steps, bucket_number, bucket_start
from fleetcast.functions.windows import consecutive_run_id
from fleetcast.operators.census import PERCENTILE_ACCURACY
from fleetcast.operators.trace import observed_usage
from fleetcast.schemas import HOST_KEY, PROVIDER_METRIC_KEY, TRACE_KEY

# Maps each resource to its capacity column in a recommended spec.
SPEC_COLUMNS = {"cpu": "cpu_res", "memory": "memory", "network": "network"}
HEADROOMS_PCT = (0, 5, 10, 20, 30, 50, 100)


@dataclass(frozen=True)
class InstanceSpec:
    """The size of one instance. Defaults describe the standard instance."""

    vcpu: int = 4
    cpu_perf: float = 3.1
    memory: float = 16.0
    network: float = 10.0


def get_capacity_columns() -> dict[str, Column]:
    """Return each resource's capacity as an expression over the spec columns; non-finite values become null."""
    return {
        "cpu": cpu_capacity(F.col("vcpu"), F.col("cpu_perf")),
        "memory": finite_or_null(F.col("memory")),
        "network": finite_or_null(F.col("network")),
    }


def attach_capacity(
    usage: DataFrame, specs: DataFrame | InstanceSpec, resource: str = "resource"
) -> DataFrame:
    """Add ``capacity`` for the resource named in the ``resource`` column. Hosts without a spec are dropped.

    ``specs`` is either the fleet's spec table or a single spec applied to every row.
    """
    if isinstance(specs, InstanceSpec):
        with_spec = usage.withColumns(
            {name: F.lit(value) for name, value in asdict(specs).items()}
        )
    else:
        with_spec = usage.join(specs, list(HOST_KEY))
    capacity_cases = [
        F.when(F.col(resource) == name, capacity)
        for name, capacity in get_capacity_columns().items()
    ]
    return with_spec.select(
        *usage.columns, F.coalesce(*capacity_cases).alias("capacity")
    )


def size_to_peak(
    peaks: DataFrame, specs: DataFrame | InstanceSpec, resource: str = "resource"
) -> DataFrame:
    """Add ``capacity`` and ``required``, the capacity needed at ``peak_pct`` usage."""
    required = required_capacity(F.col("peak_pct"), F.col("capacity"))
    return attach_capacity(peaks, specs, resource).withColumn("required", required)


def size_to_percentile(trace: DataFrame, specs: DataFrame) -> DataFrame:
    """Size each host and resource to the approximate 95th percentile of its observed usage."""
    usage = (
        observed_usage(trace)
        .groupBy(*TRACE_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.max("value").alias("peak_pct"),
            F.percentile_approx("value", 0.95, PERCENTILE_ACCURACY).alias("p95_pct"),
        )
    )
    required = required_capacity(F.col("p95_pct"), F.col("capacity"))
    return attach_capacity(usage, specs).withColumn("required", required)


def recommend_specs(
    specs: DataFrame, peaks: DataFrame, *extra_columns: str
) -> DataFrame:
    """Scale each spec's capacities to the host's resource peaks; ``resized`` flags hosts with at least one peak."""
    host_peaks = peaks.groupBy(*HOST_KEY).agg(
        *(
            F.max(F.when(F.col("resource") == resource, F.col("peak_pct"))).alias(
                f"{resource}_peak"
            )
            for resource in SPEC_COLUMNS
        )
    )
    peak_columns = {resource: F.col(f"{resource}_peak") for resource in SPEC_COLUMNS}
    scaled = [
        required_capacity(
            F.coalesce(peak_columns[resource], F.lit(100.0)), capacity
        ).alias(SPEC_COLUMNS[resource])
        for resource, capacity in get_capacity_columns().items()
    ]
    resized = F.coalesce(*peak_columns.values()).isNotNull().alias("resized")
    return specs.join(host_peaks, list(HOST_KEY), "left").select(
        *HOST_KEY, "vcpu", "cpu_perf", *scaled, resized, *extra_columns
    )


def summarize_sizing(sizing: DataFrame) -> DataFrame:
    """Sum the capacity that right-sizing would free (``reclaimable``) or add (``shortfall``) by provider and metric."""
    spare_capacity = F.col("capacity") - F.col("required")
    return (
        sizing.filter(F.col("capacity").isNotNull())
        .groupBy(*PROVIDER_METRIC_KEY)
        .agg(
            F.count("*").alias("hosts"),
            F.sum("capacity").alias("capacity"),
            F.sum("required").alias("required"),
            F.sum(F.greatest(spare_capacity, F.lit(0.0))).alias("reclaimable"),
            F.sum(F.greatest(-spare_capacity, F.lit(0.0))).alias("shortfall"),
        )
    )


def aggregate_demand(forecast: DataFrame) -> DataFrame:
    """Aggregate host forecasts, which must include ``capacity``, into demand per provider, metric and bucket."""
    return (
        forecast.filter(F.col("capacity").isNotNull())
        .groupBy(*PROVIDER_METRIC_KEY, "timestamp")
        .agg(
            F.count("*").alias("hosts"),
            F.sum("capacity").alias("capacity"),
            F.sum(required_capacity(F.col("predict_value"), F.col("capacity"))).alias(
                "demand"
            ),
        )
    )


def evaluate_headroom(
    sizing: DataFrame, margins_pct: Sequence[int] = HEADROOMS_PCT
) -> DataFrame:
    """Compute the required capacity and under-provisioned host count for each margin above the predicted peak.

    ``sizing`` must also include ``actual_peak_pct``, the observed peak.
    """
    provisioned_pct = F.col("peak_pct") * (1 + F.col("headroom_pct") / 100)
    return (
        sizing.filter(F.col("capacity").isNotNull())
        .withColumn("headroom_pct", F.explode(F.lit(list(margins_pct))))
        .groupBy("provider", "resource", "headroom_pct")
        .agg(
            F.count("*").alias("hosts"),
            F.count_if(F.col("actual_peak_pct") - provisioned_pct > TOLERANCE).alias(
                "hosts_short"
            ),
            F.sum("capacity").alias("capacity"),
            F.sum(required_capacity(provisioned_pct, F.col("capacity"))).alias(
                "required"
            ),
        )
    )


def schedule_vcpus(cpu_forecast: DataFrame, specs: DataFrame) -> DataFrame:
    """Compute the vCPU count needed to cover each host's upper CPU forecast bound, in hour-aligned intervals.

    Counts are rounded up, with a minimum of one, and consecutive hours with the same count are merged.
    Forecasts without bounds fall back to the predicted value. Hosts with an unknown vCPU count are dropped.
    """
    hourly = (
        cpu_forecast.withColumn("start_ts", bucket_start(F.col("timestamp"), HOUR))
        .groupBy(*HOST_KEY, "start_ts")
        .agg(F.max(F.coalesce("predict_max", "predict_value")).alias("usage_pct"))
    )
    vcpu_needed = F.greatest(
        F.ceil(required_capacity(F.col("usage_pct"), F.col("vcpu")) - TOLERANCE),
        F.lit(1),
    )
    return (
        hourly.join(specs.filter(F.col("vcpu").isNotNull()), list(HOST_KEY))
        .withColumns(
            {"vcpu_needed": vcpu_needed, "hour": bucket_number(F.col("start_ts"), HOUR)}
        )
        .withColumn("run", consecutive_run_id([*HOST_KEY, "vcpu_needed"], "hour"))
        .groupBy(*HOST_KEY, "vcpu", "vcpu_needed", "run")
        .agg(
            F.min("start_ts").alias("start_ts"),
            add_steps(F.max("start_ts"), 1, HOUR).alias("end_ts"),
        )
        .select(*HOST_KEY, "start_ts", "end_ts", "vcpu", "vcpu_needed")
    )
