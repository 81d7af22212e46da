"""End-to-end tests for the batch jobs, including reruns, failures and restarts."""

import re
from datetime import datetime, timedelta
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from fleetcast.jobs import rightsizing
from fleetcast.operators.instance_sizes import select_instance_sizes
from fleetcast.operators.sizing import InstanceSpec
from fleetcast.plans.sql import load_sql
from fleetcast.schemas import FORECAST, INSTANCE_SPECS, METRIC_FILES, USAGE_TRACE
from fleetcast.sources.metrics import MetricSource
from tests.helpers import START, assert_rows_equal, make_df

AS_OF = START + timedelta(days=10)
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def source(tmp_path):
    return MetricSource(str(tmp_path), "csv")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def make_cpu_file(file_id, hour, *lines):
    return (
        file_id,
        "cpu.csv",
        datetime(2024, 5, 1, hour),
        "\n".join(["datetime,host_name,mean_cpu_usage", *lines]),
    )


def test_rightsizing_excludes_holdout_points(spark, tmp_path, output):
    usage = [25.0, 50.0] * 100 + [90.0] * 40
    trace_path = str(tmp_path / "trace")
    specs_path = str(tmp_path / "specs")
    rows = [(seq, "vm", "a", cpu, 75.0, 110.0, 130.0) for seq, cpu in enumerate(usage)]
    make_df(spark, USAGE_TRACE, rows).write.parquet(trace_path)
    make_df(spark, INSTANCE_SPECS, [("vm", "a", 4, 3.1, 16.0, 10.0)]).write.parquet(
        specs_path
    )
    for holdout, expected_cpu in ((40, 6.2), (0, 11.16)):
        sizing = rightsizing.run_rightsizing(
            spark, trace_path, specs_path, output, lags=4, holdout=holdout
        )
        assert_rows_equal(
            sizing.select("resource", "required"),
            [("cpu", expected_cpu), ("memory", 12), ("network", 12)],
            0.01,
        )


def test_resizing_preserves_hosts_missing_from_later_trace(spark, output):
    specs = make_df(
        spark, INSTANCE_SPECS, [("vm", host, 2, 2.0, 16.0, 10.0) for host in "abc"]
    )
    for host, cpu_usage in (("a", 50.0), ("b", 25.0)):
        trace = make_df(
            spark, USAGE_TRACE, [(1, "vm", host, cpu_usage, None, None, None)]
        )
        stored_df = rightsizing.resize_specs(trace, specs, output)
    assert_rows_equal(
        stored_df.select("host_id", "cpu_res", "memory", "resized"),
        [("a", 2, 16, True), ("b", 1, 16, True), ("c", 4, 16, False)],
    )


def test_selects_smallest_sufficient_instance_size_from_same_provider(
    spark, tmp_path, output
):
    trace_path = str(tmp_path / "trace")
    specs_path = str(tmp_path / "specs")
    sizes = [
        ("vm", "large", 8, 2.0, 32.0, 10.0),
        ("vm", "idle", 2, 2.0, 8.0, 10.0),
        ("vm", "fast", 2, 3.0, 8.0, 10.0),
    ]
    sizes += [("vm", "vague", None, 2.0, 1.0, 1.0), ("pod", "tiny", 1, 9.0, 99.0, 99.0)]
    latest_usage = {"large": 25.0, "fast": 100.0, "vague": 1.0, "stranger": 50.0}
    usage = [(host, 99.0) for host in latest_usage] + list(latest_usage.items())
    rows = [
        (seq, "vm", host, *[utilization] * 4)
        for seq, (host, utilization) in enumerate(usage)
    ]
    make_df(spark, USAGE_TRACE, rows).write.parquet(trace_path)
    make_df(spark, INSTANCE_SPECS, sizes).write.parquet(specs_path)
    for _ in range(2):
        selected_df = rightsizing.run_instance_sizing(
            spark,
            trace_path,
            specs_path,
            output,
            InstanceSpec(vcpu=20, cpu_perf=2),
            tail=1,
        )
    expected = [
        ("vm", "large", False, 4, 8, 2.5, "fitted", 2, 2, 8, 10),
        ("vm", "fast", False, 6, 8, 10, "fitted", 2, 3, 8, 10),
        ("vm", "vague", False, None, 0.01, 0.01, "unknown", None, None, None, None),
        ("vm", "stranger", True, 20, 8, 5, "too_large", None, None, None, None),
    ]
    assert_rows_equal(selected_df, expected)
    assert_rows_equal(
        select_instance_sizes(
            selected_df.select(selected_df.columns[:6]),
            spark.read.parquet(specs_path),
            sizes_per_block=1,
        ),
        expected,
    )
