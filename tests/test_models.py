"""Tests that each model recovers a known signal, independently of other series and of row order."""

import numpy as np
import pandas as pd
import pytest
from fleetcast.models.base import FORECAST_COLUMNS
from fleetcast.models.curves import (
    forecast_additive,
    forecast_harmonic,
    trend_changepoints,
)
from fleetcast.models.pooled import build_pooled_features
from tests.awkward_fleet import make_trend_with_seasonality
from tests.helpers import START, collect_as_pandas, make_series


def simulate_arma(ar, ma, n_points, seed):
    shocks = np.random.default_rng(seed).normal(size=n_points + 3)
    values = np.zeros(n_points + 3)
    for t in range(3, n_points + 3):
        values[t] = (
            shocks[t]
            + np.dot(ar, values[t - 1 :: -1][: len(ar)])
            + np.dot(ma, shocks[t - 1 :: -1][: len(ma)])
        )
    return values[3:]


def collect_forecasts(forecast):
    return collect_as_pandas(
        forecast.select("host_id", "step", *FORECAST_COLUMNS), "host_id", "step"
    ).set_index("host_id")


def test_additive_model_extrapolates_piecewise_trend_with_daily_and_weekly_seasonality(
    spark,
):
    t = np.arange(5000)
    actuals = {
        "two days": make_trend_with_seasonality(576 + 288),
        "bent": (make_trend_with_seasonality(5000) - 0.03 * (t - 1234).clip(0))[:3000],
        "weekly": make_trend_with_seasonality(5000) + 9 * np.cos(2 * np.pi * t / 2016),
    }
    forecast = collect_forecasts(
        forecast_additive(
            make_series(spark, {name: y[:-288] for name, y in actuals.items()})
        )
    )
    for name, y in actuals.items():
        np.testing.assert_allclose(
            forecast.predict_value[name], y[-288:], atol=0.005 * np.ptp(y), err_msg=name
        )


def test_detects_changepoints_only_where_slope_changes(spark):
    noisy_linear = make_trend_with_seasonality(3000) + np.random.default_rng(5).normal(
        0, 0.3, 3000
    )
    hosts = {
        "bent": noisy_linear + 0.02 * (np.arange(3000) - 1440).clip(0),
        "exact": make_trend_with_seasonality(3000),
    }
    hosts |= {
        f"wandering {seed}": simulate_arma([0.9 + seed / 100], [], 5000, seed)
        for seed in range(10)
    }
    changepoints = collect_as_pandas(
        trend_changepoints(make_series(spark, hosts | {"straight": noisy_linear})),
        "slope_change",
    )
    assert set(changepoints.host_id) == {"bent"}
    largest_change = changepoints.iloc[-1]
    assert largest_change.ts == START + pd.Timedelta(days=5)
    assert (largest_change.slope_before, largest_change.slope_after) == pytest.approx(
        (0.01 * 288, 0.03 * 288), rel=0.1
    )


def test_pooled_features_do_not_leak_future_data(spark):
    values = np.random.default_rng(7).uniform(0, 100, 3000)
    series = make_series(
        spark, {"whole": values, "cut": values[:-288]}
    ).withColumnRenamed("metric", "resource")
    examples = collect_as_pandas(build_pooled_features(series)).round(6)
    feature_cols = examples.columns.drop(
        ["host_id", "label", "is_future", "is_validation"]
    )
    future_features = examples.query("host_id == 'cut' and is_future")[feature_cols]
    assert (
        len(future_features)
        == len(
            future_features.merge(
                examples.query("host_id == 'whole' and not is_future")
            )
        )
        == 288
    )
