"""Models that fit a curve in time: a trend, straight or with changepoints, plus Fourier seasons.

``HARMONIC`` is a line and a daily season by plain least squares. ``ADDITIVE`` follows Taylor and Letham
(2018): the slope may change at evenly spaced knots, and a Laplace prior keeps most changes at zero.

A series is reduced to its product with each regressor. The regressors' products with each other depend
on nothing but the series' length and have closed forms, so those sums are all that the solver needs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.matrices import matrix_udf
from fleetcast.functions.numeric import TOLERANCE
from fleetcast.functions.timegrid import STEP, STEPS_PER_DAY, STEPS_PER_WEEK, add_steps
from fleetcast.functions.windows import Keys, ordered_window, cumulative_window
from fleetcast.models.base import (
    HORIZON,
    MIN_POINTS,
    series_summary,
    with_forecast,
    explode_horizon_steps,
)
from fleetcast.models.reduction import sequential_sum, reduce_series
from fleetcast.operators.registry import ADDITIVE as ADDITIVE_NAME
from fleetcast.schemas import SERIES_KEY

# A season is fitted once the series holds this many of its cycles.
SEASON_CYCLES = 2
# Knots cover only this share of the history, so that the last slope rests on enough points.
KNOT_PERCENT = 80
# Slope changes are measured in ranges of the series per length of the series.
SLOPE_CHANGE_PRIOR_SCALE = 0.05
MIN_SLOPE_CHANGE = 0.01
# High, because each series has many knots to choose from.
MIN_T_VALUE = 5.0

_NOISE_LAGS = (1, 12, 72)
_REWEIGHTING_ITERATIONS = 40
# These keep the penalties positive for a perfect fit, and finite for a change that has shrunk to nothing.
_NOISE_FLOOR = 1e-6
_SLOPE_CHANGE_FLOOR = 1e-9


@dataclass(frozen=True)
class CurveSpec:
    """The shape of a curve, and the series it applies to. ``seasons`` holds (period, harmonics) pairs."""

    name: str
    seasons: tuple[tuple[int, int], ...]
    changepoints: int = 0
    min_points: int = MIN_POINTS
    min_range: float = 0.0

    @property
    def waves(self) -> list[tuple[int, float, float]]:
        """Period, frequency and phase of each regressor ``cos(frequency * position - phase)``."""
        return [
            (period, 2 * math.pi * harmonic / period, phase)
            for period, harmonics in self.seasons
            for harmonic in range(1, harmonics + 1)
            for phase in (0.0, math.pi / 2)
        ]

    @cached_property
    def cycles(self) -> list[np.ndarray]:
        """One period of each wave."""
        return [
            np.cos(frequency * np.arange(period) - phase)
            for period, frequency, phase in self.waves
        ]

    def knots(self, points: int) -> list[int]:
        """The positions at which a piece of the trend starts; the first is 0."""
        return [
            0,
            *(
                points * KNOT_PERCENT * k // (100 * self.changepoints)
                for k in range(1, self.changepoints + 1)
            ),
        ]

    def knot_terms(self) -> list[str]:
        """The ``knots`` as SQL."""
        spacing = 100 * self.changepoints
        later = [
            f"(points * {KNOT_PERCENT * k}) div {spacing}"
            for k in range(1, self.changepoints + 1)
        ]
        return ["0L", *later]


HARMONIC = CurveSpec(
    "Harmonic", ((STEPS_PER_DAY, 4),), min_points=SEASON_CYCLES * STEPS_PER_DAY
)
ADDITIVE = CurveSpec(
    ADDITIVE_NAME, ((STEPS_PER_DAY, 10), (STEPS_PER_WEEK, 3)), 25, min_range=TOLERANCE
)


def fit_curve(
    series: DataFrame, curve: CurveSpec, keys: Keys = SERIES_KEY, horizon: int = HORIZON
) -> DataFrame:
    """Each series' summary with the struct ``fit``, which is null where the curve does not apply.

    ``path`` continues the curve over the horizon, ``bends`` holds the change of slope at each knot, and
    ``deviation`` is the root mean squared residual.
    """
    if not curve.changepoints:
        return _with_fit(
            _aggregate_sufficient_stats(series, curve, keys), curve, horizon
        )
    # With a sum for every knot, there are too many for an aggregation to be fast.
    sums = reduce_series(
        series,
        keys,
        sums=partial(_compute_regressor_sums, curve=curve),
        variance=lambda y: [y.var()],
    )
    return _with_fit(sums.withColumn("variance", F.col("variance")[0]), curve, horizon)


def fit_curve_expanding_window(
    series: DataFrame, curve: CurveSpec, keys: Keys = SERIES_KEY, horizon: int = HORIZON
) -> DataFrame:
    """For each ``block`` of consecutive points, the fit to all points of earlier blocks.

    The sums of a straight-trend curve add up over blocks, so all these fits together read each point once.
    ``actuals`` holds the block's own values in order, so keep blocks short. The fits carry no deviation.
    """
    if curve.changepoints:
        raise ValueError(
            "knots move with the series' length, so their sums cannot be accumulated"
        )
    products = _regressor_product_exprs(curve)
    blocks = series.groupBy(*keys, "block").agg(
        F.min("position").alias("points"),
        F.sort_array(F.collect_list(F.struct("position", "value")))["value"].alias(
            "actuals"
        ),
        *(
            F.expr(f"sum({product})").alias(f"sum{i}")
            for i, product in enumerate(products)
        ),
    )
    earlier = cumulative_window(keys, "block", ahead=-1)
    low = F.min(F.array_min("actuals")).over(earlier)
    high = F.max(F.array_max("actuals")).over(earlier)
    sums = blocks.select(
        *keys,
        "block",
        "actuals",
        "points",
        F.last(F.element_at("actuals", -1)).over(earlier).alias("last_value"),
        (high - low).alias("value_range"),
        F.array(*(F.sum(f"sum{i}").over(earlier) for i in range(len(products)))).alias(
            "sums"
        ),
        F.lit(0.0).alias("variance"),
    )
    return _with_fit(sums, curve, horizon).withColumn(
        "fit", F.col("fit").dropFields("deviation")
    )


def project_curve(steps: DataFrame, curve: CurveSpec) -> DataFrame:
    """Add the forecast to rows that hold a fit and a ``step`` past the series' end."""
    return with_forecast(
        steps,
        curve.name,
        fitted=F.col("fit").isNotNull(),
        value=F.element_at("fit.path", F.col("step")),
        deviation=F.col("fit.deviation"),
    )


def forecast_harmonic(
    series: DataFrame, keys: Keys = SERIES_KEY, horizon: int = HORIZON
) -> DataFrame:
    """Extend a line and a daily season; series under two days repeat their last value."""
    return project_curve(
        explode_horizon_steps(fit_curve(series, HARMONIC, keys, horizon), horizon),
        HARMONIC,
    )


def forecast_additive(
    series: DataFrame, keys: Keys = SERIES_KEY, horizon: int = HORIZON
) -> DataFrame:
    """Extend the last piece of a trend with changepoints, plus daily and weekly seasons."""
    return project_curve(
        explode_horizon_steps(fit_curve(series, ADDITIVE, keys, horizon), horizon),
        ADDITIVE,
    )


def trend_changepoints(
    series: DataFrame, keys: Keys = SERIES_KEY, step: timedelta = STEP
) -> DataFrame:
    """The knots at which the additive model's trend bends beyond doubt, with its slopes per day around each.

    The bends that the model keeps are refitted without the prior, and the weakest is dropped until each is at least
    ``MIN_T_VALUE`` standard errors large. Those allow for the autocorrelation of the residuals, which makes a
    trendless series wander.
    """
    knots = F.expr(f"array({', '.join(ADDITIVE.knot_terms())})").alias("knot")
    moves = {
        f"move{lag}": F.col("value") - F.lag("value", lag).over(ordered_window(keys))
        for lag in _NOISE_LAGS
    }
    spreads = F.array(
        *(F.coalesce(F.var_pop(name) / 2, F.var_pop("value")) for name in moves)
    )
    judge = matrix_udf(
        _select_significant_changepoints, "bend array<double>, t_value array<double>"
    )
    bends = judge(
        F.when(_is_curve_applicable(ADDITIVE), F.col("points")),
        knots,
        "sums",
        "variance",
        "value_range",
        "spreads",
    )
    per_day = timedelta(days=1) / step
    bend = F.col("bend")
    slope = F.col("slope")
    return (
        _aggregate_sufficient_stats(
            series.withColumns(moves), ADDITIVE, keys, spreads.alias("spreads")
        )
        .withColumn("fit", bends)
        .select("*", F.inline(F.arrays_zip(knots, "fit.bend", "fit.t_value")))
        .withColumn("slope", F.sum("bend").over(cumulative_window(keys, "knot")))
        .filter((F.col("knot") > 0) & (bend != 0))
        .select(
            *keys,
            add_steps(
                F.col("last_ts"), F.col("knot") + 1 - F.col("points"), step
            ).alias("ts"),
            ((slope - bend) * per_day).alias("slope_before"),
            (slope * per_day).alias("slope_after"),
            (bend * per_day).alias("slope_change"),
            (bend * F.col("points") / F.col("value_range")).alias("relative_change"),
            "t_value",
        )
    )


def _aggregate_sufficient_stats(
    series: DataFrame, curve: CurveSpec, keys: Keys, *extra: Column
) -> DataFrame:
    products = F.array(
        *(F.expr(f"sum({product})") for product in _regressor_product_exprs(curve))
    ).alias("sums")
    return series.groupBy(*keys).agg(
        *series_summary(), products, F.var_pop("value").alias("variance"), *extra
    )


def _compute_regressor_sums(values: np.ndarray, curve: CurveSpec) -> list[float]:
    """The sums of ``_products`` over the values of one series."""
    points = len(values)
    places = {period: np.arange(points) % period for period, _ in curve.seasons}
    ramp = np.arange(points, dtype=float)
    waves = [
        sequential_sum(values * cycle[places[len(cycle)]]) for cycle in curve.cycles
    ]
    ramps = [
        sequential_sum(values[knot:] * ramp[: points - knot])
        for knot in curve.knots(points)
    ]
    return [sequential_sum(values), *waves, *ramps]


def _is_curve_applicable(curve: CurveSpec) -> Column:
    return (F.col("points") >= curve.min_points) & (
        F.col("value_range") >= curve.min_range
    )


def _regressor_product_exprs(curve: CurveSpec) -> list[str]:
    """The series times each regressor, as SQL: the constant, the waves, then one ramp for each knot."""
    waves = [
        f"cos({frequency}D * (position % {period}) - {phase}D)"
        for period, frequency, phase in curve.waves
    ]
    ramps = [f"greatest(position - {knot}, 0)" for knot in curve.knot_terms()]
    return ["value", *(f"value * {term}" for term in waves + ramps)]


def _with_fit(sums: DataFrame, curve: CurveSpec, horizon: int) -> DataFrame:
    kernel = partial(_solve_curves, curve=curve, horizon=horizon)
    solve = matrix_udf(
        kernel, "path array<double>, bends array<double>, deviation double"
    )
    knots = F.expr(f"array({', '.join(curve.knot_terms())})")
    fit = solve(
        F.when(_is_curve_applicable(curve), F.col("points")),
        knots,
        "sums",
        "variance",
        "value_range",
    )
    return sums.withColumn("fit", fit).drop("sums", "variance")


def _solve_curves(
    points: np.ndarray,
    knots: np.ndarray,
    sums: np.ndarray,
    variance: np.ndarray,
    value_range: np.ndarray,
    curve: CurveSpec,
    horizon: int,
) -> dict[str, np.ndarray]:
    """Fit and continue the curves."""
    n = points[:, None]
    unit = np.maximum(value_range, TOLERANCE)[:, None]
    periods, frequencies, phases = _get_fourier_terms(curve)
    gram, moments, in_use = _build_normal_equations(n, knots, sums, unit, curve)
    mean = sums[:, :1] / n
    total = variance[:, None] / unit**2
    fit, error = _fit_with_laplace_prior(
        gram, moments, total, n, in_use, curve.changepoints
    )
    # What is left of a perfect fit is the rounding of the sums, which the square root would magnify.
    error[error <= 1e-13 * np.sqrt(total * (total + (mean / unit) ** 2))] = 0

    waves, ramps = np.hsplit(fit * unit, [len(periods)])
    bends, ahead = ramps / n, np.arange(horizon)
    trend = (
        mean
        + np.vecdot(bends, n - knots)[:, None]
        + bends.sum(axis=1, keepdims=True) * ahead
    )
    season = (waves * np.exp(1j * (frequencies * n - phases))) @ np.exp(
        1j * np.outer(frequencies, ahead)
    )
    return {
        "path": trend + season.real,
        "bends": bends,
        "deviation": (np.sqrt(error) * unit)[:, 0],
    }


def _select_significant_changepoints(
    points: np.ndarray,
    knots: np.ndarray,
    sums: np.ndarray,
    variance: np.ndarray,
    value_range: np.ndarray,
    spreads: np.ndarray,
) -> dict[str, np.ndarray]:
    """Backward elimination of the knots. ``spreads`` is half the variance of the moves over each of ``_NOISE_LAGS``."""
    n = points[:, None]
    unit = value_range[:, None]
    lags = np.array(_NOISE_LAGS)
    frequencies = _get_fourier_terms(ADDITIVE)[1]
    total = variance[:, None] / unit**2
    gram, moments, in_use = _build_normal_equations(n, knots, sums, unit, ADDITIVE)
    fit, error = _fit_with_laplace_prior(
        gram, moments, total, n, in_use, ADDITIVE.changepoints
    )

    # What the seasons do not explain of the moves is the residuals', and says how slowly those forget.
    noise = np.maximum(error, _NOISE_FLOOR)
    seasonal = (
        fit[:, : len(frequencies)] ** 2 / 2 @ (1 - np.cos(np.outer(frequencies, lags)))
    )
    correlations = (1 - (spreads / unit**2 - seasonal) / noise).clip(0, 1)
    memory = np.minimum(
        (correlations * (correlations > 0.1)) ** (1 / lags), 1 - 1 / n
    ).max(axis=1, keepdims=True)
    long_run_noise = np.maximum(error * (1 + memory) / (1 - memory), _NOISE_FLOOR)

    first_bend = len(frequencies) + 1
    rows = np.arange(len(n))
    in_use[:, first_bend:] &= np.abs(fit[:, first_bend:]) >= MIN_SLOPE_CHANGE
    for _ in range(ADDITIVE.changepoints + 1):
        inverse = np.linalg.inv(
            gram * in_use[:, None] * in_use[:, :, None]
            + ~in_use[:, None] * np.eye(gram.shape[1])
        )
        fit = np.vecdot(inverse, (moments * in_use)[:, None])
        t_values = fit / np.sqrt(
            np.abs(np.diagonal(inverse, axis1=1, axis2=2)) * long_run_noise / n
        )
        strength = np.where(in_use, np.abs(t_values), np.inf)[:, first_bend:]
        is_weak = strength.min(axis=1) < MIN_T_VALUE
        if not is_weak.any():
            break
        in_use[rows[is_weak], first_bend + strength.argmin(axis=1)[is_weak]] = False
    return {
        "bend": (fit * in_use * unit / n)[:, first_bend - 1 :],
        "t_value": t_values[:, first_bend - 1 :],
    }


def _get_fourier_terms(curve: CurveSpec) -> np.ndarray:
    """Periods, frequencies and phases. The constant counts as a wave of frequency zero."""
    return np.array([(0, 0, 0), *curve.waves]).T


def _build_normal_equations(
    n: np.ndarray,
    knots: np.ndarray,
    sums: np.ndarray,
    unit: np.ndarray,
    curve: CurveSpec,
) -> list[np.ndarray]:
    """The normal equations and the regressors in use. Time is scaled to a series' length, and values to its range."""
    periods, frequencies, phases = _get_fourier_terms(curve)
    wave_sums, ramp_sums = np.hsplit(sums, [len(periods)])
    gram = _compute_gram_matrix(n, knots, frequencies, phases)
    moments = (
        np.hstack([wave_sums, ramp_sums / n]) / n - sums[:, :1] / n * gram[:, 0]
    ) / unit
    return [
        gram,
        moments,
        np.hstack([n >= SEASON_CYCLES * periods, np.ones_like(knots, dtype=bool)]),
    ]


def _fit_with_laplace_prior(
    gram: np.ndarray,
    moments: np.ndarray,
    total: np.ndarray,
    points: np.ndarray,
    in_use: np.ndarray,
    changepoints: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and mean squared residual, with a Laplace prior on the last ``changepoints`` regressors.

    Ridge fits whose penalties follow the previous fit converge on that estimate (Figueiredo, 2003).
    Regressors that are not in use are cut out of the equations, which leaves their coefficients at zero.
    """
    gram = gram * in_use[:, None] * in_use[:, :, None]
    moments = moments * in_use
    size, penalty = gram.shape[1], 1.0 - in_use
    changes = np.s_[:, size - changepoints :]
    fit, error = np.ones_like(moments), total
    for _ in range(_REWEIGHTING_ITERATIONS if changepoints else 1):
        noise = np.maximum(error, _NOISE_FLOOR)
        penalty[changes] = noise / (
            points
            * SLOPE_CHANGE_PRIOR_SCALE
            * (np.abs(fit[changes]) + _SLOPE_CHANGE_FLOOR)
        )
        fit = np.linalg.solve(
            gram + penalty[:, None] * np.eye(size), moments[:, :, None]
        )[:, :, 0]
        error = total - np.vecdot(fit, moments + penalty * fit)[:, None]
    return fit, error


def _compute_gram_matrix(
    n: np.ndarray, knots: np.ndarray, frequencies: np.ndarray, phases: np.ndarray
) -> np.ndarray:
    """The mean product of any two regressors over n points; a ramp is ``max(position - knot, 0) / n``."""
    n, start = n[:, :, None], knots[:, :, None]
    waves = sum(
        np.exp(-1j * combine.outer(phases, phases))
        * _geometric_sums(combine.outer(frequencies, frequencies), n)[0]
        for combine in (np.add, np.subtract)
    ).real / (2 * n)
    mixed = (
        np.exp(1j * (frequencies * start - phases))
        * _geometric_sums(frequencies, n - start)[1]
    ).real / n**2
    shared = n - np.maximum(start, start.mT)
    apart = np.abs(start - start.mT)
    ramps = shared * (shared - 1) * ((2 * shared - 1) / 6 + apart / 2) / n**3
    return np.block([[waves, mixed.mT], [mixed, ramps]])


def _geometric_sums(
    frequency: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sums of ``z ** t`` and of ``t * z ** t`` for t below ``count``, where ``z = exp(i * frequency)``."""
    still = frequency == 0
    z = np.exp(1j * frequency)
    last = np.exp(1j * frequency * count)
    gap = np.where(still, 1, z - 1)
    plain = np.where(still, count, (last - 1) / gap)
    return plain, np.where(
        still, count * (count - 1) / 2, (count * last - z * plain) / gap
    )
