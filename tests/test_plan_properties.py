"""Invariant and holdout accuracy tests for queries that have no single exact result."""

import numpy as np
import pandas as pd
import pytest

from fleetcast.plans import capacity, forecasting, ingestion, seasonality
from fleetcast.plans.dataset import CPU_SCOPE, CPU_AND_MEMORY_SCOPE
from fleetcast.schemas import (
    FORECAST,
    HOST_KEY,
    PROVIDER_METRIC_KEY,
    SERIES_KEY,
    TRACE_KEY,
)
from tests import brute_force as brute
from tests.helpers import collect_as_pandas

FORECAST_KEY = (*SERIES_KEY, "timestamp")


@pytest.fixture(scope="module")
def series(data_dir):
    return brute.load_metric_series(data_dir)


@pytest.fixture(scope="module")
def additive(spark, data_dir):
    return collect_as_pandas(
        forecasting.forecast_additive(spark, data_dir), *FORECAST_KEY
    )


@pytest.fixture(scope="module")
def arima(spark, data_dir):
    return collect_as_pandas(
        forecasting.forecast_auto_arima(spark, data_dir), *FORECAST_KEY
    )


@pytest.fixture(scope="module")
def by_model(spark, data_dir, additive, arima):
    """Return the forecasts of all three models, with the model name in a ``choice`` column."""
    autoreg = collect_as_pandas(forecasting.forecast_autoreg(spark, data_dir))
    forecasts = {"Prophet": additive, "Auto arima": arima, "Autoreg": autoreg}
    return pd.concat(rows.assign(choice=name) for name, rows in forecasts.items())


def assert_same_forecasts(result, expected):
    expected = expected[FORECAST.names].sort_values(
        list(FORECAST_KEY), ignore_index=True
    )
    pd.testing.assert_frame_equal(
        collect_as_pandas(result, *FORECAST_KEY), expected, rtol=1e-8
    )


def check_and_get_fitted_forecasts(forecast, series, model):
    """Check the invariants shared by all models and return the values and forecast rows of each fitted series."""
    groups = forecast.groupby(list(SERIES_KEY))
    fitted = []
    assert groups.groups.keys() == series.keys()
    for key, rows in groups:
        y = series[key].to_numpy()
        assert list(rows.timestamp) == list(brute.get_future_timestamps(series[key]))
        if len(y) < 48 or np.ptp(y) < 1e-6:
            assert set(rows.model) == {"Naive"}
            assert (
                rows.drop(columns=[*FORECAST_KEY, "predict_value", "model"])
                .isna()
                .all(axis=None)
            )
            np.testing.assert_allclose(rows.predict_value, y[-1])
        else:
            assert set(rows.model) == {model}, key
            assert np.isfinite(rows.select_dtypes("number")).all(axis=None)
            assert (rows.predict_min <= rows.predict_value).all()
            np.testing.assert_allclose(
                rows.predict_min + rows.predict_max, 2 * rows.predict_value, atol=1e-6
            )
            fitted.append((y, rows))
    return fitted


def test_additive_forecasts_follow_daily_seasonality(additive, series):
    correlations = []
    for y, rows in check_and_get_fitted_forecasts(additive, series, "Prophet"):
        phase_means, explained_variance = brute.compute_phase_means(y, 288)
        if len(y) >= 864 and explained_variance > 0.5:
            correlations.append(
                np.corrcoef(rows.predict_value, np.roll(phase_means, -len(y)))[0, 1]
            )
    assert np.mean(np.array(correlations) > 0.7) >= 0.8


def test_arima_starts_near_last_value_with_widening_bounds(arima, series):
    is_plausible = []
    for y, rows in check_and_get_fitted_forecasts(arima, series, "Auto arima"):
        ((p, d, q),) = rows[["p", "d", "q"]].drop_duplicates().to_numpy()
        assert (
            0 <= p <= 3 and 0 <= q <= 3 and d == brute.select_differencing_order(y)[0]
        )
        margin = (rows.predict_max - rows.predict_value).to_numpy()
        rms_diff = np.sqrt(np.mean(np.diff(y) ** 2))
        assert (np.diff(margin) >= -1e-9 * np.abs(y).max()).all()
        is_plausible.append(
            abs(rows.predict_value.iloc[0] - y[-1]) <= 3 * rms_diff
            and 0.1 <= margin[0] / rms_diff <= 2
        )
    assert np.mean(is_plausible) >= 0.9


def test_order_search_matches_arima_forecast_orders(spark, data_dir, arima):
    candidates = collect_as_pandas(
        forecasting.arima_order_search(spark, data_dir), *SERIES_KEY
    )
    for _, rows in candidates.groupby(list(SERIES_KEY)):
        assert len(rows[["p", "q"]].drop_duplicates()) == len(rows) == 16
        assert (
            rows[rows.verdict == "winner"].aicc.item()
            == rows[rows.verdict != "unstable"].aicc.min()
        )
    for row in candidates.fillna(0).itertuples():
        roots = [
            *np.roots([1, -row.ar_1, -row.ar_2, -row.ar_3]),
            *np.roots([1, row.ma_1, row.ma_2, row.ma_3]),
        ]
        assert (np.abs(roots).max() >= 0.999) == (row.verdict == "unstable")
    columns = [*SERIES_KEY, "p", "d", "q"]
    selected_orders = arima[columns].dropna().drop_duplicates()
    assert (
        candidates[candidates.verdict == "winner"][columns].values.tolist()
        == selected_orders.values.tolist()
    )


def test_fleet_job_uses_model_assigned_to_each_provider(spark, data_dir, by_model):
    assignments = collect_as_pandas(forecasting.assign_models(spark, data_dir)).rename(
        columns={"model": "choice"}
    )
    assert_same_forecasts(
        forecasting.forecast_fleet_job(spark, data_dir), by_model.merge(assignments)
    )


def test_stl_decomposes_every_point_and_recovers_seasonality(spark, data_dir):
    series = brute.load_metric_series(
        data_dir, CPU_AND_MEMORY_SCOPE, brute.LOOKBACK_FILTER
    )
    periods = {"day": 288, "week": 2016}
    groups = collect_as_pandas(
        seasonality.decompose_stl(spark, data_dir), "ts"
    ).groupby([*SERIES_KEY, "period"])
    assert groups.groups.keys() == {
        (*key, name)
        for key, y in series.items()
        for name, steps in periods.items()
        if len(y) >= 3 * steps
    }
    correlations = []
    for (*key, period), rows in groups:
        y = series[tuple(key)]
        assert (rows.ts.to_numpy() == y.index).all()
        np.testing.assert_allclose(
            [rows.value, rows.trend + rows.seasonal + rows.resid], [y, y], atol=1e-9
        )
        phase_means, explained_variance = brute.compute_phase_means(
            y.to_numpy(), periods[period]
        )
        if explained_variance > 0.5:
            correlations.append(
                np.corrcoef(rows.seasonal, np.resize(phase_means, len(y)))[0, 1]
            )
    assert np.mean(np.array(correlations) > 0.7) >= 0.9


def test_daily_profiles_are_assigned_to_nearest_centroid(spark, data_dir):
    profiles = {}
    for key, y in brute.load_metric_series(data_dir, CPU_SCOPE).items():
        hourly_means = y.groupby(y.index.hour).mean().to_numpy()
        if len(y) >= 864 and hourly_means.std() >= 1e-6:
            profiles[key[:2]] = (
                hourly_means - hourly_means.mean()
            ) / hourly_means.std()
    rows = collect_as_pandas(
        seasonality.daily_shape_clusters(spark, data_dir)
    ).set_index(list(HOST_KEY))
    assert sorted(rows.index) == sorted(profiles) and set(rows.cluster_id) == {
        0,
        1,
        2,
        3,
    }
    features = np.array([profiles[key] for key in rows.index])
    centroids = (
        pd.DataFrame(features).groupby(rows.cluster_id.to_numpy()).mean().to_numpy()
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        rows.distance, distances[np.arange(len(rows)), rows.cluster_id], atol=1e-7
    )
    np.testing.assert_allclose(rows.distance, distances.min(axis=1), atol=1e-3)
    assert list(rows.peak_hour) == list(
        np.argmax(features >= features.max(axis=1, keepdims=True) - 1e-6, axis=1)
    )


def uses_boosted_model(training):
    return len(training) > 2016 and np.ptp(training) >= 1e-6


def check_and_get_holdout_errors(forecast, splits):
    """Check steps and actuals, and return the forecast and naive baseline mean absolute errors per series."""
    groups = forecast.groupby(list(TRACE_KEY))
    errors = {}
    assert groups.groups.keys() == splits.keys()
    assert np.isfinite(forecast.predict_value).all()
    for key, rows in groups:
        training, actual = splits[key]
        assert list(rows.step) == list(range(1, 289))
        np.testing.assert_allclose(rows.actual, actual)
        errors[key] = (
            np.abs(rows.predict_value - actual).mean(),
            np.abs(training[-1] - actual).mean(),
        )
    return errors


def test_rightsizing_peaks_beat_naive_baseline(spark, data_dir):
    splits = brute.load_trace_splits(data_dir)
    capacities = brute.load_capacities(data_dir)
    beats_baseline = []
    rows = capacity.rightsizing_job(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(splits.keys() & capacities.keys())
    for row in rows:
        (training, actual), provisioned = splits[row[:3]], capacities[row[:3]]
        assert (row.capacity, row.required) == pytest.approx(
            (provisioned, provisioned and row.peak_pct / 100 * provisioned)
        )
        if uses_boosted_model(training):
            beats_baseline.append(
                abs(row.peak_pct - actual.max()) < abs(training[-1] - actual.max())
            )
        else:
            assert row.peak_pct == pytest.approx(training[-1])
    assert np.mean(beats_baseline) > 0.5


def test_single_instance_rightsizing_uses_full_trace(spark, data_dir):
    usage = brute.get_usage_by_resource(
        brute.interpolate_trace_tail(brute.table(data_dir, "usage_trace"))
    )
    rows = capacity.rightsizing_single_instance(spark, data_dir).collect()
    assert sorted((row.resource, row.capacity) for row in rows) == [
        ("cpu", 12.4),
        ("memory", 16),
        ("network", 10),
    ]
    for row in rows:
        training, actual = np.split(usage[row.resource].to_numpy(), [-288])
        assert (row.train_points, row.actual_peak_pct) == pytest.approx(
            (len(training), actual.max()), abs=1e-9
        )
        assert abs(row.peak_pct - (training.min() + training.max()) / 2) <= np.ptp(
            training
        )
        assert row.required == pytest.approx(row.peak_pct / 100 * row.capacity)


def assert_within_rank_error(estimate, values, quantile):
    sorted_values = np.sort(values)
    count = len(values)
    min_rank = max(1, int((quantile - 0.005) * count))
    max_rank = int(np.ceil((quantile + 0.005) * count))
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_percentile_sizing_is_within_half_percent_rank_error(spark, data_dir):
    capacities = brute.load_capacities(data_dir)
    usage = {
        (*host, resource): values
        for host, rows in brute.table(data_dir, "usage_trace").groupby(list(HOST_KEY))
        for resource, values in brute.get_usage_by_resource(rows).items()
    }
    rows = capacity.percentile_sizing(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(usage.keys() & capacities.keys())
    for row in rows:
        values, provisioned = usage[row[:3]], capacities[row[:3]]
        assert (row.readings, row.peak_pct) == (len(values), values.max())
        assert (row.capacity, row.required) == pytest.approx(
            (provisioned, provisioned and row.p95_pct / 100 * provisioned)
        )
        assert_within_rank_error(row.p95_pct, values, 0.95)


@pytest.fixture(scope="module")
def days(data_dir):
    readings = brute.readings(data_dir)
    return dict(list(readings.groupby([*PROVIDER_METRIC_KEY, readings.ts.dt.date])))


def test_fleet_percentiles_are_within_half_percent_rank_error(spark, data_dir, days):
    rows = ingestion.approx_fleet_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(days)
    for row in rows:
        values = days[row[:3]].value
        assert (row.readings, row.max_value) == (len(values), values.max())
        for estimate, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_within_rank_error(estimate, values, quantile)


def test_active_host_counts_are_within_five_percent(spark, data_dir, days):
    rows = ingestion.approx_active_hosts(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(days)
    hosts_by_day = {key: set(readings.host_id) for key, readings in days.items()}
    for row in rows:
        daily_hosts = [
            hosts_by_day.get(
                (*row[:2], row.reading_date - pd.Timedelta(days=lag)), set()
            )
            for lag in range(7)
        ]
        assert row.readings == len(days[row[:3]])
        assert (row.hosts_day, row.hosts_week) == pytest.approx(
            (len(daily_hosts[0]), len(set.union(*daily_hosts))), rel=0.05
        )
