"""Tests that each decomposition recovers known trends and seasonality from synthetic series."""

import numpy as np
import pytest

from fleetcast.functions.timegrid import STEP
from fleetcast.operators.seasonal_insights import detect_level_shifts
from fleetcast.operators.shapes import cluster_profiles, compute_daily_profiles
from tests.helpers import (
    START,
    assert_rows_equal,
    collect_as_pandas,
    make_df,
    make_series,
)


def test_reports_each_level_shift_once_and_ignores_daily_seasonality(spark):
    t = np.arange(3000)
    baseline = (
        50
        + 30 * np.sin(2 * np.pi * t / 288)
        + np.random.default_rng(3).normal(0, 2, len(t))
    )
    shifts = detect_level_shifts(
        make_series(
            spark,
            {
                "steady": baseline,
                "moved": baseline + 25 * (t >= 1000) - 18 * (t >= 2000),
            },
        )
    )
    expected = [("moved", START + 1000 * STEP, 25), ("moved", START + 2000 * STEP, -18)]
    assert_rows_equal(shifts.select("host_id", "ts", "shift"), expected, tolerance=0.5)


@pytest.mark.parametrize("peaks", [[6], [6, 18], [0, 6, 12, 18]])
def test_hosts_with_same_daily_profile_share_cluster_regardless_of_scale(spark, peaks):
    hours = np.arange(864) // 12
    hosts = {
        f"{peak}-{scale}": scale * (2 + np.cos(np.pi * (hours - peak) / 12))
        for peak in peaks
        for scale in (1, 30)
    }
    clusters = collect_as_pandas(
        cluster_profiles(
            compute_daily_profiles(make_series(spark, hosts | {"flat": [1.0] * 864}))
        )
    )
    assert sorted(clusters.groupby("cluster_id").peak_hour.apply(list)) == [
        [peak, peak] for peak in peaks
    ]
    np.testing.assert_allclose(clusters.distance, 0, atol=1e-8)


def test_rare_profiles_get_own_clusters_when_duplicates_dominate(spark):
    one_hot_profiles = np.eye(24).tolist()
    profiles = make_df(
        spark,
        "profile array<double>",
        zip([one_hot_profiles[0]] * 500 + one_hot_profiles[1:4]),
    )
    cluster_sizes = cluster_profiles(profiles).groupBy("cluster_id").count()
    assert_rows_equal(cluster_sizes.select("count"), [(500,), (1,), (1,), (1,)])
