"""Tests for resampling, gap filling, lookback windows, train/holdout splits and geometric sums."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcast.functions.numeric import geometric_sum
from fleetcast.operators.readings import in_lookback_window
from fleetcast.operators.series import (
    GAP_CHUNK_SIZE,
    get_holdout_split,
    resample,
    to_series,
    get_training_split,
)
from fleetcast.schemas import SERIES, SERIES_KEY
from fleetcast.sources.metrics import MetricSource
from tests.helpers import START, assert_rows_equal, make_df, make_series


def make_readings_at(spark, values_by_ts):
    return make_df(
        spark,
        SERIES,
        [("vm", "a", "cpu", ts, value) for ts, value in values_by_ts.items()],
    )


@pytest.mark.parametrize(
    "start", [START, datetime(2024, 3, 10, 1, 55), datetime(1969, 12, 31, 23, 55)]
)
def test_averages_buckets_and_interpolates_gaps(spark, start):
    minute = timedelta(minutes=1)
    series = to_series(
        make_readings_at(
            spark,
            {start + minute: 10.0, start + 4 * minute: 20.0, start + 10 * minute: 35.0},
        )
    )
    assert_rows_equal(
        series.drop(*SERIES_KEY),
        [
            (start, 15.0, False, 0, 3),
            (start + 5 * minute, 25.0, True, 1, 3),
            (start + 10 * minute, 35.0, False, 2, 3),
        ],
    )


def test_resample_step_must_evenly_divide_a_day(spark):
    hour = timedelta(hours=1)
    readings = make_readings_at(
        spark, {START + 0.5 * hour: 1.0, START + 2.9 * hour: 3.0}
    )
    assert_rows_equal(
        to_series(readings, hour).select("ts", "value"),
        [(START + n * hour, n + 1.0) for n in range(3)],
    )
    with pytest.raises(ValueError, match="divide a day"):
        resample(readings, timedelta(minutes=7))


def test_wide_and_long_format_resampling_match(spark, data_dir):
    source = MetricSource(data_dir)
    assert_rows_equal(
        resample(source.read(spark)), source.read_buckets(spark).toArrow()
    )


def test_lookback_window_uses_calendar_months(spark):
    as_of = datetime(2024, 5, 31, 13)
    start = datetime(2024, 2, 29, 13)
    epsilon = timedelta.resolution
    readings = make_readings_at(
        spark, {start: 1.0, start + epsilon: 2.0, as_of: 3.0, as_of + epsilon: 4.0}
    )
    assert_rows_equal(
        readings.filter(in_lookback_window(as_of)).select("value"), [(2.0,), (3.0,)]
    )


def test_splits_exclude_series_without_training_points(spark):
    series = make_series(spark, {"long": [5, 6, 7, 8], "short": [1, 2]})
    assert_rows_equal(
        get_training_split(series, 2).select("value", "position", "points"),
        [(5.0, 0, 2), (6.0, 1, 2)],
    )
    assert_rows_equal(
        get_holdout_split(series, SERIES_KEY, 2).select("step", "actual"),
        [(1, 7.0), (2, 8.0)],
    )


def test_geometric_sum_is_accurate_for_ratios_near_one(spark):
    ratios = [-1.01, -1.0, 0.0, 0.5, 0.9, 1 - 1e-15, 1.0, 1 + 1e-12, 1.01]
    sums = make_df(spark, "ratio double", zip(ratios)).select(
        "ratio", geometric_sum(F.col("ratio"), F.lit(288))
    )
    assert_rows_equal(
        sums.toDF("ratio", "total"),
        [(ratio, sum(ratio**j for j in range(288))) for ratio in ratios],
        1e-12,
    )


def test_fills_very_long_gaps_with_bounded_memory(spark):
    def make_series_with_gap(end):
        return to_series(
            make_df(
                spark,
                SERIES,
                [("vm", "a", "cpu", START, 0.0), ("vm", "a", "cpu", end, 1.0)],
            )
        )

    num_points = 288 * 11_000 + 1
    totals = make_series_with_gap(START + timedelta(days=11_000)).agg(
        F.count("*"), F.sum("position"), F.avg("value")
    )
    assert_rows_equal(totals, [(num_points, num_points * (num_points - 1) // 2, 0.5)])
    # Materializing this gap as a single array would exceed the heap size.
    assert (
        make_series_with_gap(datetime(9999, 12, 31))
        .filter(F.col("position") == 3 * GAP_CHUNK_SIZE)
        .first()
        .is_filled
    )
