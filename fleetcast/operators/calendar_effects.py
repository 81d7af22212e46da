"""Estimate a linear trend, time-of-day effects and weekday effects jointly in one least-squares fit.

Estimating them sequentially would confound the components whenever a series does not span whole weeks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.matrices import matrix_udf
from fleetcast.functions.timegrid import STEPS_PER_DAY, STEPS_PER_WEEK, bucket_number
from fleetcast.operators.partitioning import disable_broadcast
from fleetcast.operators.periods import WEEK
from fleetcast.operators.series import filter_by_min_length
from fleetcast.schemas import SERIES_KEY

_DAYS_PER_WEEK = 7


def decompose_day_and_week(series_df: DataFrame) -> DataFrame:
    """Decompose each series of at least three weeks into ``value = trend + daily + weekly + resid``.

    Points in the same weekly slot share their seasonal effects, so each series is first aggregated to
    its 2,016 slots. The regression is solved from the slot statistics and joined back to the points.
    """
    slotted_df = filter_by_min_length(series_df, WEEK.min_points).withColumn(
        "slot", bucket_number(F.col("ts")) % STEPS_PER_WEEK
    )
    slot_stats = {
        "rows": F.count("*"),
        "time": F.avg("position"),
        "level": F.avg("value"),
        "time_variance": F.var_pop("position"),
        "covariance": F.covar_pop("position", "value"),
    }
    regression_udf = matrix_udf(
        _solve_seasonal_regression,
        "intercept double, slope double, daily array<double>, weekly array<double>",
    )
    coefficients_df = (
        slotted_df.groupBy(*SERIES_KEY, "slot")
        .agg(*(column.alias(name) for name, column in slot_stats.items()))
        .groupBy(*SERIES_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("slot", *slot_stats))).alias("slots"))
        .select(
            *SERIES_KEY,
            regression_udf(*(f"slots.{name}" for name in slot_stats)).alias("fit"),
        )
    )
    components_df = slotted_df.join(
        disable_broadcast(coefficients_df), list(SERIES_KEY)
    ).select(
        *SERIES_KEY,
        "ts",
        "value",
        F.expr("fit.intercept + fit.slope * position").alias("trend"),
        F.expr(f"fit.daily[slot % {STEPS_PER_DAY}]").alias("daily"),
        F.expr(f"fit.weekly[slot div {STEPS_PER_DAY}]").alias("weekly"),
    )
    return components_df.withColumn("resid", F.expr("value - trend - daily - weekly"))


def _solve_seasonal_regression(*slots: np.ndarray) -> dict[str, np.ndarray]:
    """Demean within each of the 288 times of day, then solve for the slope and six weekday contrasts."""
    counts, mean_time, mean_value, time_variance, covariance = (
        column.reshape(-1, _DAYS_PER_WEEK, STEPS_PER_DAY, 1) for column in slots
    )
    contrasts = np.eye(_DAYS_PER_WEEK)[:, 1:] - 1 / _DAYS_PER_WEEK
    augmented_design = np.concatenate(
        [mean_time, np.ones_like(counts) * contrasts[:, None], mean_value], axis=3
    )
    means = (counts * augmented_design).sum(axis=1) / counts.sum(axis=1)
    demeaned = (np.sqrt(counts) * (augmented_design - means[:, None])).reshape(
        len(counts), STEPS_PER_WEEK, -1
    )
    gram_matrix = demeaned.mT @ demeaned
    gram_matrix[:, 0, 0] += (counts * time_variance).sum(axis=(1, 2, 3))
    gram_matrix[:, 0, -1] += (counts * covariance).sum(axis=(1, 2, 3))

    coefficients = np.linalg.solve(gram_matrix[:, :-1, :-1], gram_matrix[:, :-1, -1:])
    time_of_day_effects = (means[:, :, -1:] - means[:, :, :-1] @ coefficients)[:, :, 0]
    intercept = time_of_day_effects.mean(axis=1)
    return {
        "intercept": intercept,
        "slope": coefficients[:, 0, 0],
        "daily": time_of_day_effects - intercept[:, None],
        "weekly": coefficients[:, 1:, 0] @ contrasts.T,
    }
