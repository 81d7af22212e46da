"""One gradient-boosted tree model per resource, trained with MLlib on the whole fleet.

Daily CPU and memory patterns are learned across all hosts, so a host needs only three days of its own history.
The model uses direct multi-step forecasting: each step is predicted from what is known at the forecast origin, so
the whole horizon takes one pass over the data rather than one job per step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.timegrid import STEPS_PER_DAY, STEPS_PER_HOUR, STEPS_PER_WEEK
from fleetcast.functions.windows import ordered_window, cumulative_window
from fleetcast.models.lag_trees import Boosting
from fleetcast.operators.series import filter_by_min_length
from fleetcast.schemas import TRACE_KEY
from fleetcast.session import run_concurrently, configured, materialize

MIN_HISTORY_POINTS = 3 * STEPS_PER_DAY
VALIDATION_ONE_IN = 8
MIN_GAIN = 0.01

# MLlib holds a task's training rows as objects, many times their size on disk, so limit each task to four small files.
_ROWS_PER_FILE = 125_000
_FOUR_FILES_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "4m",
}
_PROFILE_DAYS = 5
_FEATURES = [
    "step",
    "profile",
    "day_ago",
    "week_ago",
    "last_value",
    "hour_surprise",
    "day_surprise",
]


def forecast_pooled(
    series: DataFrame, settings: Boosting = Boosting(), min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return ``step`` and ``predict_value`` for the next 288 points of each trace series of three days or more.

    One in ``VALIDATION_ONE_IN`` days is held out for early stopping. Trees are added, up to ``settings.trees``, as long
    as each reduces the squared validation error by the fraction ``min_gain``.
    """
    spark = series.sparkSession
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": _ROWS_PER_FILE}):
        features_df = materialize(
            build_pooled_features(filter_by_min_length(series, MIN_HISTORY_POINTS)),
            "resource",
            "is_future",
        )
    split_flags_df = (
        features_df.filter("NOT is_future")
        .groupBy("resource")
        .agg(F.min("is_validation") < F.max("is_validation"))
    )
    can_validate = dict(split_flags_df.collect())
    assembled_df = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        features_df
    )

    def fit_and_predict(resource: str) -> DataFrame:
        resource_df = assembled_df.filter(F.col("resource") == resource)
        estimator = GBTRegressor(
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            maxBins=settings.bins,
            minInstancesPerNode=settings.min_leaf_rows,
            validationTol=min_gain,
            seed=0,
        )
        if can_validate[resource]:
            estimator.setValidationIndicatorCol("is_validation")
        return estimator.fit(resource_df.filter("NOT is_future")).transform(
            resource_df.filter("is_future")
        )

    # Each fit is a long sequence of short Spark jobs, so train the per-resource models concurrently.
    with configured(spark, _FOUR_FILES_PER_TASK_CONF):
        resource_predictions = run_concurrently(
            spark, fit_and_predict, sorted(can_validate)
        )
    predictions_df = reduce(
        DataFrame.unionByName,
        resource_predictions,
        assembled_df.withColumn("prediction", F.lit(0.0)).limit(0),
    )
    return predictions_df.select(
        *TRACE_KEY,
        "step",
        (F.col("profile") + F.col("prediction")).alias("predict_value"),
    )


def build_pooled_features(series: DataFrame) -> DataFrame:
    """Build features for every point with enough history, and for the next 288 points (``is_future``).

    History is split into days aligned to the end of the series, each treated as one forecast with its own origin.
    ``profile`` is the mean value at the same time on previous days. The label and the other value features are
    residuals from it, which lets hosts with different baseline levels share one model.
    """
    value, profile = F.col("value"), F.col("profile")
    window = ordered_window(TRACE_KEY)
    daily_lags = [
        F.lag("value", day * STEPS_PER_DAY).over(window)
        for day in range(1, _PROFILE_DAYS + 1)
    ]
    lagged_df = _append_future_rows(series).withColumns(
        {
            "profile": _mean_ignoring_nulls(daily_lags),
            "day_ago": daily_lags[0],
            "week_ago": F.lag("value", STEPS_PER_WEEK).over(window),
            "last_value": F.lag("value").over(window),
        }
    )

    def rolling_mean_residual(num_rows: int) -> Column:
        total = F.col("surprises") - F.coalesce(
            F.lag("surprises", num_rows).over(window), F.lit(0.0)
        )
        return F.coalesce(total / num_rows, F.lit(0.0))

    def value_at_origin(name: str) -> Column:
        return F.last(F.when(F.col("step") == 1, F.col(name)), ignorenulls=True).over(
            cumulative_window(TRACE_KEY)
        )

    is_validation = (
        F.pmod(
            F.xxhash64(*TRACE_KEY, F.col("position") - F.col("step")), VALIDATION_ONE_IN
        )
        == 0
    )
    return (
        lagged_df.withColumn(
            "surprises",
            F.sum(value - profile).over(cumulative_window(TRACE_KEY, ahead=-1)),
        )
        .withColumns(
            {
                "hour_surprise": rolling_mean_residual(STEPS_PER_HOUR),
                "day_surprise": rolling_mean_residual(STEPS_PER_DAY),
            }
        )
        .withColumns(
            {
                name: value_at_origin(name)
                for name in ("last_value", "hour_surprise", "day_surprise")
            }
        )
        .filter(profile.isNotNull())
        .withColumns(
            {
                name: F.coalesce(name, profile) - profile
                for name in ("day_ago", "week_ago", "last_value")
            }
        )
        .withColumns(
            {
                "label": value - profile,
                "is_future": value.isNull(),
                "is_validation": is_validation,
            }
        )
        .select(*TRACE_KEY, *_FEATURES, "label", "is_future", "is_validation")
    )


def _append_future_rows(series: DataFrame) -> DataFrame:
    """Append 288 rows with a null value to each series, and add each row's ``step`` within its day."""
    position = F.col("position")
    points = F.col("points")
    steps_ahead = F.col("ahead")
    offsets = F.sequence(
        F.lit(0), F.when(position == points - 1, STEPS_PER_DAY).otherwise(0)
    )
    return series.withColumn("ahead", F.explode(offsets)).select(
        *TRACE_KEY,
        (position + steps_ahead).alias("position"),
        (F.pmod(position + steps_ahead - points, STEPS_PER_DAY) + 1)
        .cast("int")
        .alias("step"),
        F.when(steps_ahead == 0, F.col("value")).alias("value"),
    )


def _mean_ignoring_nulls(values: list[Column]) -> Column:
    total = sum(F.coalesce(value, F.lit(0.0)) for value in values)
    return F.try_divide(total, sum(value.isNotNull().cast("int") for value in values))
