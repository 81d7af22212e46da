"""Naive pandas and NumPy reference implementations of the library's algorithms, sharing no code with them."""

from __future__ import annotations

import numpy as np
import pandas as pd

from fleetcast.catalog import METRICS, resolve_metric_scope

STEP = pd.Timedelta(minutes=5)
LOOKBACK_FILTER = "'2024-01-30 13:00' < ts <= '2024-04-30 13:00'"


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def readings(data_dir: str, scope=METRICS) -> pd.DataFrame:
    metric_dfs = []
    for metric in resolve_metric_scope(scope):
        column_mapping = {
            "host_name": "host_id",
            "datetime": "ts",
            metric.column: "value",
        }
        df = (
            table(data_dir, metric.family.table)[list(column_mapping)]
            .rename(columns=column_mapping)
            .dropna()
        )
        metric_dfs.append(df.assign(provider=metric.provider, metric=metric.name))
    return pd.concat(metric_dfs, ignore_index=True)


def load_metric_series(
    data_dir: str, scope=METRICS, where: str = "ts == ts"
) -> dict[tuple, pd.Series]:
    groups = (
        readings(data_dir, scope)
        .query(where)
        .groupby(["provider", "host_id", "metric"])
    )
    return {
        key: df.set_index("ts")["value"].resample(STEP).mean().interpolate()
        for key, df in groups
    }


def get_usage_by_resource(trace_df: pd.DataFrame) -> dict[str, pd.Series]:
    network = trace_df[["net_in", "net_out"]].mean(axis=1)
    usage = {
        "cpu": trace_df["cpu_util_percent"],
        "memory": trace_df["mem_util_percent"],
        "network": network,
    }
    return {
        resource: values.dropna()
        for resource, values in usage.items()
        if values.notna().any()
    }


def interpolate_trace_tail(trace_df: pd.DataFrame) -> pd.DataFrame:
    return (
        trace_df.set_index("seq")
        .sort_index()
        .select_dtypes(float)
        .tail(187_962)
        .interpolate()
    )


def trace_series(data_dir: str) -> dict[tuple, np.ndarray]:
    return {
        (*host_key, resource): values.to_numpy()
        for host_key, trace_df in table(data_dir, "usage_trace").groupby(
            ["provider", "host_id"]
        )
        for resource, values in get_usage_by_resource(
            interpolate_trace_tail(trace_df)
        ).items()
    }


def load_trace_splits(data_dir: str) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    return {
        key: (y[:-288], y[-288:])
        for key, y in trace_series(data_dir).items()
        if len(y) > 288
    }


def load_capacities(data_dir: str) -> dict[tuple, float | None]:
    return {
        (spec.provider, spec.host_id, resource): (
            capacity if np.isfinite(capacity) else None
        )
        for spec in table(data_dir, "instance_specs").itertuples()
        for resource, capacity in {
            "cpu": spec.vcpu * spec.cpu_perf,
            "memory": spec.memory,
            "network": spec.network,
        }.items()
    }


def get_future_timestamps(series: pd.Series, periods: int = 288) -> pd.DatetimeIndex:
    return pd.date_range(series.index[-1] + STEP, periods=periods, freq=STEP)


def forecast_harmonic(values, horizon: int = 288) -> tuple[np.ndarray, float | None]:
    """Fit a linear trend plus four daily harmonics, and return the forecast and in-sample RMSE."""
    y = np.asarray(values)
    if len(y) < 576:
        return np.full(horizon, y[-1]), None
    t = np.arange(len(y) + horizon)
    angles = 2 * np.pi * np.outer(t, [1, 2, 3, 4]) / 288
    design = np.column_stack(
        [np.ones(len(t)), t / len(y), np.sin(angles), np.cos(angles)]
    )
    y_pred = design @ np.linalg.lstsq(design[: len(y)], y)[0]
    return y_pred[len(y) :], np.sqrt(np.mean((y_pred[: len(y)] - y) ** 2))


def forecast_autoregressive(
    values, lags: int, horizon: int = 288
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Return the forecast, its standard deviation, the AR coefficients, and whether the design matrix has full rank."""
    y = np.asarray(values)
    mean, scale = y.mean(), np.ptp(y)
    z = (y - mean) / scale
    design = np.column_stack(
        [np.ones(len(z) - lags), *(z[lags - k : -k] for k in range(1, lags + 1))]
    )
    coefs, _, rank, _ = np.linalg.lstsq(design, z[lags:], rcond=1e-9)
    forecast = list(z[-lags:])
    impulse_response = [0.0] * (lags - 1) + [1.0]
    for _ in range(horizon):
        forecast.append(coefs[0] + coefs[1:] @ forecast[: -lags - 1 : -1])
        impulse_response.append(coefs[1:] @ impulse_response[: -lags - 1 : -1])
    variance = np.mean((design @ coefs - z[lags:]) ** 2) * np.cumsum(
        np.square(impulse_response[lags - 1 : -1])
    )
    return (
        mean + scale * np.array(forecast[lags:]),
        scale * np.sqrt(variance),
        coefs[1:],
        rank == lags + 1,
    )


def forecast_first_order(y: np.ndarray) -> np.ndarray:
    if len(y) >= 48 and np.ptp(y[:-1]) >= 1e-6:
        forecast, _, (phi,), _ = forecast_autoregressive(y, 1)
        if abs(phi) <= 1.01:
            return forecast
    return np.full(288, y[-1])


def kpss_statistic(y: np.ndarray) -> float:
    if np.ptp(y) < 1e-6:
        return 0.0
    resid, n = y - y.mean(), len(y)
    lags = int(4 * (n / 100) ** 0.25)
    variance = resid @ resid / n + 2 * sum(
        (1 - k / (lags + 1)) * (resid[k:] @ resid[:-k]) / n for k in range(1, lags + 1)
    )
    return np.sum(np.cumsum(resid) ** 2) / (n**2 * variance)


def select_differencing_order(y: np.ndarray) -> tuple[int, float]:
    kpss_stats = [kpss_statistic(np.diff(y, d)) for d in range(3)]
    return next(
        ((d, stat) for d, stat in enumerate(kpss_stats) if stat <= 0.463),
        (2, kpss_stats[2]),
    )


def compute_phase_means(y: np.ndarray, period: int) -> tuple[np.ndarray, float]:
    """Return the mean at each phase (index modulo ``period``) and the fraction of variance these means explain."""
    phase = np.arange(len(y)) % period
    means = np.bincount(phase, y) / np.bincount(phase)
    return means, means[phase].var() / y.var() if np.ptp(y) >= 1e-6 else 0.0


def find_true_runs(mask: np.ndarray) -> list[slice]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return [slice(start, stop) for start, stop in boundaries.reshape(-1, 2)]


def seasonal_strength(y: np.ndarray, period: int, cycles: int) -> float | None:
    """Return the seasonal strength after detrending with a centred moving average over whole cycles."""
    weights = np.convolve(
        np.ones(period * cycles), [1] if period * cycles % 2 else [0.5, 0.5]
    ) / (period * cycles)
    if len(y) < len(weights) - 1 + 2 * period:
        return None
    detrended = pd.Series(
        y[len(weights) // 2 : -(len(weights) // 2)] - np.convolve(y, weights, "valid")
    )
    resid = detrended - detrended.groupby(detrended.index % period).transform("mean")
    return (
        0.0
        if detrended.var() <= 1e-18 * np.mean(y * y)
        else max(0.0, 1 - resid.var() / detrended.var())
    )
