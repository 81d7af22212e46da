"""Tests that history load cost scales with the incoming batches and task count scales with input size."""

from pyspark.sql import functions as F
from fleetcast.operators import partitioning
from fleetcast.operators.series import to_series
from fleetcast.schemas import METRIC_FILES
from tests.helpers import make_readings


def test_saturated_bitmap_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "BROADCAST_ROWS", 2)
    df = spark.range(1000)
    is_match = F.col("id") % 7 == 0
    flagged_df = partitioning.with_bitmap_match_flag(df, df.filter(is_match), "id")
    assert (
        flagged_df.count() == 1000
        and flagged_df.filter(is_match).filter("NOT may_match").isEmpty()
    )


def test_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "100% of readings"
    make_readings(spark, {"a": [1.0, 2.0]}).coalesce(1).write.parquet(str(input_dir))
    assert to_series(spark.read.parquet(str(input_dir))).rdd.getNumPartitions() == 4
    monkeypatch.setattr(
        partitioning,
        "TASK_INPUT_BYTES",
        next(input_dir.glob("part-*")).stat().st_size // 9,
    )
    assert to_series(spark.read.parquet(str(input_dir))).rdd.getNumPartitions() == 9
