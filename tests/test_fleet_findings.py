"""Tests that fleet health reports detect their target conditions without false positives."""

import numpy as np
import pytest

from fleetcast.functions.timegrid import STEP
from fleetcast.operators.outages import build_outage_timeline
from fleetcast.operators.outlook import detect_linear_ramps
from fleetcast.operators.seasonal_insights import detect_level_shifts
from fleetcast.plans import capacity, ingestion
from fleetcast.plans.dataset import table_path
from fleetcast.schemas import ALGORITHM_REGISTRY, INSTANCE_SPECS
from tests.helpers import START, assert_rows_equal, make_df, make_readings, make_series

WIDE_SCHEMA = "datetime timestamp_ntz, host_name string, mean_cpu_usage double, mean_memory_usage double"


def timestamp_at(position):
    return START + position * STEP


@pytest.fixture
def dataset(spark, tmp_path):
    """Return a function that writes VM CPU (host, values) pairs, an empty pod table and any extra tables."""

    def write_dataset(hosts, **tables):
        rows = [
            (timestamp_at(i), host, float(value), None)
            for host, values in hosts
            for i, value in enumerate(values)
        ]
        for name, table in {
            "vm_cpu": (WIDE_SCHEMA, rows),
            "pod_metrics": (WIDE_SCHEMA, []),
            **tables,
        }.items():
            make_df(spark, *table).write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)

    return write_dataset


def test_detects_memory_leak_regardless_of_onset_time(spark):
    ramp = np.linspace(30, 95, 577)
    hosts = {
        f"after {days}": np.append(np.full(288 * days, 30.0), ramp)
        for days in (0, 3, 20)
    }
    hosts |= {
        "restarted": np.append(hosts["after 3"], [30.0] * 99),
        "flat": [30.0] * 999,
    }
    hosts["noisy"] = np.random.default_rng(0).normal(30, 0.5, 3000)
    leaks = detect_linear_ramps(make_readings(spark, hosts, "vm/memory"))
    expected = [
        (f"after {days}", timestamp_at(288 * days), 65 / 48, 5 / (65 / 48))
        for days in (0, 3, 20)
    ]
    expected.append(("restarted", timestamp_at(864), 65 / 48, None))
    assert_rows_equal(
        leaks.select("host_id", "start_ts", "growth_per_hour", "hours_to_full"),
        expected,
    )


def test_level_shift_detection_is_robust_to_weekly_seasonality_and_bursts(spark):
    t = np.arange(8 * 2016)
    weekly_pattern = np.where(t % 2016 < 5 * 288, 50.0, 30.0)
    hosts = {
        "weekends": weekly_pattern,
        "burst": 20 + 75 * (abs(t - 5000) < 24),
        "moved": weekly_pattern + 15 * (t >= 7000),
    }
    shifts = detect_level_shifts(make_series(spark, hosts))
    assert_rows_equal(
        shifts.select("host_id", "ts", "shift"), [("moved", timestamp_at(7000), 15)]
    )


def test_detects_ongoing_outage(spark):
    hosts = {f"lost {i}": [1.0] * 100 for i in range(9)} | {"alive": [1.0] * 196}
    hosts |= {"returned": [1.0] * 10 + [None] * 20 + [1.0] * 166}
    timeline = build_outage_timeline(
        make_readings(spark, hosts).filter("value IS NOT NULL")
    ).drop("provider", "metric")
    assert_rows_equal(
        timeline,
        [
            (timestamp_at(10), timestamp_at(30), 1, 10, 0, 0),
            (timestamp_at(100), timestamp_at(196), 0, 2, 9, 9),
        ],
    )


def test_scaling_schedule_covers_next_day_for_active_hosts_only(spark, dataset):
    specs = INSTANCE_SPECS, [
        ("vm", host, 8, 1.0, 1.0, 1.0) for host in ("live", "gone")
    ]
    dataset_dir = dataset(
        [("live", [30] * 900), ("gone", [30] * 600)], instance_specs=specs
    )
    assert_rows_equal(
        capacity.scaling_schedule(spark, dataset_dir, as_of=timestamp_at(900)),
        [("vm", "live", timestamp_at(1152), timestamp_at(1440), 8, 3)],
    )


def test_distinguishes_cloned_hosts_from_duplicate_readings(spark, dataset):
    values_a, values_b = np.random.default_rng(0).uniform(0, 100, (2, 300))
    dataset_dir = dataset(
        [
            ("clone", values_a),
            ("clone", values_b),
            ("echo", values_a),
            ("echo", values_a),
            ("single", values_b),
        ]
    )
    assert_rows_equal(
        ingestion.cloned_hosts(spark, dataset_dir).select("host_id"), [("clone",)]
    )
