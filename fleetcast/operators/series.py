"""Resample irregular readings to a regular time grid and split the resulting series for validation.

Models operate on *indexed series*: one row per point, with the series key columns and

* ``ts`` and ``value``, both non-null;
* ``position``, a contiguous zero-based index;
* ``points``, the length of the series.

``resample`` protects per-series processing from data skew. It aggregates by series *and* bucket with a
map-side combine, so even a host with a third of all readings is distributed across the cluster and reduced
to at most 288 rows per day, like any other host. Only the aggregated rows are then partitioned by series.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.catalog import Family, Metric, Scope, group_metrics_by_family
from fleetcast.functions.timegrid import (
    STEP,
    STEPS_PER_DAY,
    bucket_number,
    bucket_start,
    bucket_time,
    steps_between,
)
from fleetcast.functions.windows import Keys, ordered_window, whole
from fleetcast.operators.partitioning import repartition_series
from fleetcast.operators.readings import (
    drop_null_readings,
    select_metrics,
    unpivot_metrics,
)
from fleetcast.schemas import SERIES_KEY

HOLDOUT_POINTS = STEPS_PER_DAY
GAP_CHUNK_SIZE = 16_384
# Each reading updates every aggregate in its packed row, so wider rows cost more to aggregate than they save later.
BUCKETS_PER_PACKED_ROW = 12


def resample(readings: DataFrame, step: timedelta = STEP) -> DataFrame:
    """Compute the mean and reading count of each non-empty bucket, labelled by the bucket's start time."""
    return (
        drop_null_readings(readings)
        .select(*SERIES_KEY, bucket_start(F.col("ts"), step).alias("ts"), "value")
        .groupBy(*SERIES_KEY, "ts")
        .agg(F.avg("value").alias("value"), F.count("*").alias("readings"))
    )


def resample_families(
    tables: Mapping[Family, DataFrame],
    scope: Scope,
    step: timedelta = STEP,
    packed: bool = False,
) -> DataFrame:
    """Resample the wide metric tables directly, producing the same result as ``resample``.

    This is the only step that processes every raw row, so it aggregates before unpivoting: each row is
    hashed and shuffled once, on a shorter key, which roughly halves the cost.

    If ``packed`` is true, each row instead has a ``means`` array covering ``BUCKETS_PER_PACKED_ROW`` buckets
    starting at ``ts``, with nulls for empty buckets. Shuffle, sort and window costs scale with row count,
    so this is the cheaper input for ``fill_gaps``.
    """
    resample_fn = _resample_packed if packed else _resample_unpacked
    family_dfs = [
        resample_fn(select_metrics(tables[family], metrics), metrics, step)
        for family, metrics in group_metrics_by_family(scope).items()
    ]
    return reduce(DataFrame.unionByName, family_dfs)


def fill_gaps(buckets: DataFrame, step: timedelta = STEP) -> DataFrame:
    """Build indexed series from packed or unpacked buckets, interpolating gaps and flagging them ``is_filled``.

    Each bucket is linearly interpolated up to the next observed one, so the window only processes observed
    buckets and no calendar join is needed. Points are generated in chunks because a single reading from a
    faulty clock can create a gap of centuries.
    """
    bucket, first, offset = (F.col(name) for name in ("bucket", "first", "offset"))
    value_col, build_segments = (
        ("value", _build_unpacked_segments)
        if "value" in buckets.columns
        else ("means", _build_packed_segments)
    )
    numbered = buckets.select(
        *SERIES_KEY, bucket_number(F.col("ts"), step).alias("bucket"), value_col
    )
    segments = build_segments(repartition_series(numbered, SERIES_KEY))
    # Most buckets are not followed by a gap, so skip building a sequence for them.
    chunks_expr = f"explode(if(length = 1, array(0L), sequence(0L, length - 1, {GAP_CHUNK_SIZE}L))) AS piece"
    offsets_expr = f"explode(if(length = 1, array(0L), sequence(piece, least(piece + {GAP_CHUNK_SIZE}, length) - 1))) AS offset"
    points = segments.selectExpr("*", chunks_expr).selectExpr("*", offsets_expr)
    return points.select(
        *SERIES_KEY,
        bucket_time(bucket + offset, step).alias("ts"),
        F.expr("if(offset = 0, value, value + rise * offset / length)").alias("value"),
        (offset > 0).alias("is_filled"),
        (bucket + offset - first).alias("position"),
        (F.col("last") - first + 1).alias("points"),
    )


def to_series(readings: DataFrame, step: timedelta = STEP) -> DataFrame:
    """Convert long-format raw readings to indexed series by resampling and filling gaps."""
    return fill_gaps(resample(readings, step), step)


def filter_by_min_length(series: DataFrame, min_points: int) -> DataFrame:
    """Keep series with at least ``min_points`` points. Spark pushes this filter down ahead of gap filling."""
    return series.filter(F.col("points") >= min_points)


def assign_holdout_split(series: DataFrame, holdout: int = HOLDOUT_POINTS) -> DataFrame:
    """Add ``split_name``: 'val' for the last ``holdout`` points of a series and 'train' for the others."""
    is_training = F.col("position") < F.col("points") - holdout
    return series.withColumn(
        "split_name", F.when(is_training, "train").otherwise("val")
    )


def get_training_split(series: DataFrame, holdout: int = HOLDOUT_POINTS) -> DataFrame:
    """Return the indexed series without their last ``holdout`` points."""
    shortened = series.withColumn("points", F.col("points") - holdout)
    return shortened.filter(F.col("position") < F.col("points"))


def get_holdout_split(
    series: DataFrame, keys: Keys, holdout: int = HOLDOUT_POINTS
) -> DataFrame:
    """Return the last ``holdout`` points as ``actual``, with ``step`` aligned to a forecast from the training split."""
    step = F.col("position") - F.col("points") + holdout + 1
    return (
        filter_by_min_length(series, holdout + 1)
        .filter(step >= 1)
        .select(*keys, step.cast("int").alias("step"), F.col("value").alias("actual"))
    )


def _resample_unpacked(
    readings: DataFrame, metrics: Sequence[Metric], step: timedelta
) -> DataFrame:
    columns = [metric.column for metric in metrics]
    agg_exprs = [
        F.expr(f"{func}({column}) AS {func}_{column}")
        for column in columns
        for func in ("avg", "count")
    ]
    wide = (
        readings.withColumn("ts", bucket_start(F.col("ts"), step))
        .groupBy("host_id", "ts")
        .agg(*agg_exprs)
    )
    buckets = unpivot_metrics(wide, metrics, value="avg_{}", readings="count_{}")
    return drop_null_readings(buckets).select(*SERIES_KEY, "ts", "value", "readings")


def _resample_packed(
    readings: DataFrame, metrics: Sequence[Metric], step: timedelta
) -> DataFrame:
    def build_means_array(column: str) -> Column:
        slot_means_sql = ", ".join(
            f"avg({column}) FILTER (WHERE slot = {slot})"
            for slot in range(BUCKETS_PER_PACKED_ROW)
        )
        return F.expr(f"array({slot_means_sql}) AS {column}")

    with_start = readings.withColumn(
        "start", bucket_start(F.col("ts"), step, BUCKETS_PER_PACKED_ROW)
    )
    with_slot = with_start.withColumns(
        {"slot": steps_between(F.col("start"), F.col("ts"), step), "ts": F.col("start")}
    )
    wide = with_slot.groupBy("host_id", "ts").agg(
        *(build_means_array(metric.column) for metric in metrics)
    )
    packed = unpivot_metrics(wide, metrics, means="{}")
    return packed.filter(F.array_max("means").isNotNull()).select(
        *SERIES_KEY, "ts", "means"
    )


def _build_unpacked_segments(buckets: DataFrame) -> DataFrame:
    """Add the series bounds (``first``, ``last``) and the ``length`` and ``rise`` from each bucket to the next."""
    bucket_window = ordered_window(SERIES_KEY, "bucket")
    series_window = whole(SERIES_KEY, "bucket")
    bucket, value = F.col("bucket"), F.col("value")
    return buckets.withColumns(
        {
            "first": F.min(bucket).over(series_window),
            "last": F.max(bucket).over(series_window),
            "length": F.coalesce(F.lead(bucket).over(bucket_window) - bucket, F.lit(1)),
            "rise": F.lead(value).over(bucket_window) - value,
        }
    )


def _build_packed_segments(packed: DataFrame) -> DataFrame:
    """Build the same segments as ``_build_unpacked_segments``, exploding packed rows only after the window."""
    bucket_window = ordered_window(SERIES_KEY, "bucket")
    series_window = whole(SERIES_KEY, "bucket")
    slots_sql = ", ".join(
        f"if(means[{slot}] IS NULL, -1, {slot})"
        for slot in range(BUCKETS_PER_PACKED_ROW)
    )
    windowed = packed.selectExpr(
        "*", f"array_remove(array({slots_sql}), -1) AS slots"
    ).withColumns(
        {
            "first": F.expr("min(bucket + slots[0])").over(series_window),
            "last": F.expr("max(bucket + element_at(slots, -1))").over(series_window),
            "next_bucket": F.expr("lead(bucket + slots[0])").over(bucket_window),
            "next_value": F.expr("lead(means[slots[0]])").over(bucket_window),
        }
    )
    return windowed.selectExpr("*", "posexplode(slots) AS (place, slot)").selectExpr(
        *SERIES_KEY,
        "first",
        "last",
        "bucket + slot AS bucket",
        "means[slot] AS value",
        "coalesce(get(slots, place + 1) - slot, next_bucket - bucket - slot, 1) AS length",
        "coalesce(means[get(slots, place + 1)], next_value) - means[slot] AS rise",
    )
