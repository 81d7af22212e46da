"""Right-size instances based on usage forecast from their traces."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.models.base import HORIZON
from fleetcast.models.boosted import forecast_boosted, forecast_boosted_by_branch
from fleetcast.models.curves import forecast_harmonic
from fleetcast.models.lag_trees import Boosting
from fleetcast.operators.instance_sizes import select_instance_sizes, with_default_specs
from fleetcast.operators.outlook import get_forecast_peak
from fleetcast.operators.series import (
    HOLDOUT_POINTS,
    assign_holdout_split,
    get_training_split,
)
from fleetcast.operators.sizing import InstanceSpec, recommend_specs, size_to_peak
from fleetcast.operators.trace import TAIL_ROWS, trace_series, whole_trace_series
from fleetcast.schemas import (
    BOOLEAN,
    DOUBLE,
    HOST,
    HOST_KEY,
    INT,
    TRACE_KEY,
    build_schema,
)
from fleetcast.sources.inputs import read_instance_specs, read_usage_trace
from fleetcast.sources.results import sizing_table, write_report, write_sizing
from fleetcast.sources.tables import ParquetTable


def run_rightsizing(
    spark: SparkSession,
    trace_path: str,
    specs_path: str,
    output_path: str,
    lags: int | None = None,
    holdout: int = HOLDOUT_POINTS,
    file_format: str = "parquet",
    boosting: Boosting = Boosting(),
    tail: int = TAIL_ROWS,
) -> DataFrame:
    """Size each host that has a spec to its boosted-tree forecast peak, and return the stored sizing table.

    The model uses each host's latest ``tail`` rows and the ``boosting`` settings, with ``lags`` as an optional override.
    The last ``holdout`` points are excluded from training and forecast; if 0, the next 288 points are forecast.
    """
    boosting = replace(boosting, lags=lags or boosting.lags)
    specs = read_instance_specs(spark, specs_path, file_format)
    series = trace_series(read_usage_trace(spark, trace_path, file_format), tail).join(
        specs, list(HOST_KEY), "left_semi"
    )
    forecast = forecast_boosted(
        get_training_split(series, holdout), TRACE_KEY, holdout or HORIZON, boosting
    )
    write_sizing(
        size_to_peak(get_forecast_peak(forecast, TRACE_KEY), specs), output_path
    )
    return sizing_table(output_path).read(spark)


def size_single_instance(
    trace: DataFrame,
    spec: InstanceSpec = InstanceSpec(),
    boosting: Boosting = Boosting(),
    holdout: int = HOLDOUT_POINTS,
    tail: int = TAIL_ROWS,
) -> DataFrame:
    """Size one instance for the workload in the last ``tail`` rows of a trace, regardless of host."""
    series = whole_trace_series(trace, tail)
    keys = ["resource"]
    is_training = F.col("split_name") == "train"
    split_stats = (
        assign_holdout_split(series, holdout)
        .groupBy(*keys)
        .agg(
            F.count_if(is_training).alias("train_points"),
            F.max(F.when(~is_training, F.col("value"))).alias("actual_peak_pct"),
        )
    )
    forecast = forecast_boosted_by_branch(
        get_training_split(series, holdout), keys, holdout or HORIZON, boosting
    )
    sizing = size_to_peak(get_forecast_peak(forecast, keys), spec)
    return split_stats.join(sizing, keys).select(
        *split_stats.columns, "capacity", "peak_pct", "required"
    )


def run_instance_sizing(
    spark: SparkSession,
    trace_path: str,
    specs_path: str,
    output_path: str,
    default_spec: InstanceSpec = InstanceSpec(),
    tail: int = TAIL_ROWS,
    file_format: str = "parquet",
) -> DataFrame:
    """For each host in a trace, store the smallest size in use by its provider that covers its forecast peaks.

    Hosts without a spec fall back to ``default_spec``.
    """
    usage = read_usage_trace(spark, trace_path, file_format)
    known_specs = read_instance_specs(spark, specs_path, file_format)
    peaks = get_forecast_peak(
        forecast_harmonic(trace_series(usage, tail), TRACE_KEY), TRACE_KEY
    )
    host_specs = with_default_specs(
        usage.select(*HOST_KEY).distinct(), known_specs, default_spec
    )
    requirements = recommend_specs(host_specs, peaks, "spec_assumed").select(
        *HOST_KEY,
        "spec_assumed",
        F.col("cpu_res").alias("required_cpu"),
        F.col("memory").alias("required_memory"),
        F.col("network").alias("required_network"),
    )
    return write_report(select_instance_sizes(requirements, known_specs), output_path)


def spec_table(location: str) -> ParquetTable:
    """Return the table that stores a copy of the specs with their recommended capacities."""
    capacity_schema = build_schema(
        cpu_res=DOUBLE, memory=DOUBLE, network=DOUBLE, resized=BOOLEAN, shard=INT
    )
    return ParquetTable(
        location,
        build_schema(HOST, build_schema(vcpu=INT, cpu_perf=DOUBLE), capacity_schema),
        ("shard",),
    )


def resize_specs(trace: DataFrame, specs: DataFrame, output_path: str) -> DataFrame:
    """Upsert specs scaled to the next day's peaks into the stored spec table, and return its contents.

    Resized hosts are updated, new hosts are inserted, and other rows are unchanged. Scaling always
    starts from ``specs``, the sizes in effect when the trace was recorded, so the job is idempotent.
    """

    def upsert_specs(existing: DataFrame, recommended: DataFrame) -> DataFrame:
        unchanged = existing.join(
            recommended.filter("resized"), list(HOST_KEY), "left_anti"
        )
        return unchanged.unionByName(
            recommended.join(unchanged, list(HOST_KEY), "left_anti")
        )

    peaks = get_forecast_peak(
        forecast_harmonic(trace_series(trace), TRACE_KEY), TRACE_KEY
    )
    table = spec_table(output_path)
    table.merge(table.sharded(recommend_specs(specs, peaks)), upsert_specs)
    return table.read(trace.sparkSession).drop("shard")
