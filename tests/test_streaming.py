"""Tests that streaming queries match batch results despite restarts, late data and replayed micro-batches."""

from datetime import timedelta
from pathlib import Path

import pytest
from fleetcast.schemas import (
    FORECAST,
    INSTANCE_SPECS,
    METRIC_FILES,
    SERIES,
    USAGE_TRACE,
)
from fleetcast.sources.results import write_forecasts
from fleetcast.streaming import ingest, monitoring, peaks
from tests.helpers import START, assert_rows_equal, make_df


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Return a function that streams rows, simulates a crash between batch write and commit, and restarts the query."""

    def run_with_replay(start_query, df):
        input_dir = str(tmp_path / "inbox")
        df.write.parquet(input_dir, "append")
        stream = spark.readStream.schema(df.schema).parquet(input_dir)
        start_query(stream, output).awaitTermination()
        last_commit = max(Path(output, "checkpoint", "commits").glob("[0-9]*"))
        for file in last_commit.parent.glob(f"*{last_commit.name}*"):
            file.unlink()
        restarted_query = start_query(stream, output)
        restarted_query.awaitTermination()
        assert restarted_query.recentProgress[0].batchId == int(last_commit.name)

    return run_with_replay


def timestamp_at(minutes):
    return START + timedelta(minutes=minutes)


def make_cpu_readings(spark, *rows):
    return make_df(
        spark,
        SERIES,
        [
            ("vm", host, "cpu", timestamp_at(minutes), value)
            for host, minutes, value in rows
        ],
    )


def test_ingest_deduplicates_redelivered_readings(spark, deliver, output):
    for file_id, values in enumerate(
        [("1", "1.0", "0", "1,5"), ("1e0", "-0", "2", "n/a")]
    ):
        csv_text = "\n".join(
            [
                "datetime,host_name,mean_cpu_usage",
                *(f"{START},a,{value}" for value in values),
            ]
        )
        deliver(
            ingest.start_ingest,
            make_df(spark, METRIC_FILES, [(file_id, "cpu.csv", START, csv_text)]),
        )
    assert_rows_equal(
        ingest.series_table(output).read(spark).select("value"), [(0,), (1,), (2,)]
    )
    assert_rows_equal(
        ingest.quarantine_table(output).read(spark).select("line_no", "reason"),
        [(5, "bad_shape")],
    )


def test_late_row_is_counted_without_replacing_latest_value(spark, deliver, output):
    deliver(
        monitoring.start_host_status,
        make_cpu_readings(spark, ("a", 10, 1.0), ("b", 11, 2.0), ("c", 71, 4.0)),
    )
    deliver(
        monitoring.start_host_status,
        make_cpu_readings(spark, ("a", 0, 9.0), ("c", 71, 3.0)),
    )
    assert_rows_equal(
        monitoring.read_host_status(spark, output).drop("provider", "metric"),
        [
            ("a", 2, timestamp_at(0), timestamp_at(10), 1, True),
            ("b", 1, timestamp_at(11), timestamp_at(11), 2, False),
            ("c", 2, timestamp_at(71), timestamp_at(71), 4, False),
        ],
    )


def test_each_breach_is_reported_once(spark, deliver, tmp_path, output):
    forecast_path = str(tmp_path / "forecasts")
    forecast_rows = [
        ("vm", "a", "cpu", START, 5.0, 4.0, 6.0, "Harmonic"),
        ("vm", "b", "cpu", START, 5.0, None, None, "Naive"),
    ]
    write_forecasts(make_df(spark, FORECAST, forecast_rows), forecast_path, ["vm/cpu"])

    def start_monitor(readings, output):
        return monitoring.start_breach_monitor(readings, forecast_path, output)

    deliver(
        start_monitor,
        make_cpu_readings(
            spark,
            ("a", 4, 7.0),
            ("a", 4, 7.0),
            ("a", 2, 6.0),
            ("a", 5, 99.0),
            ("b", 0, 99.0),
        ),
    )
    deliver(start_monitor, make_cpu_readings(spark, ("a", 4, 7.0), ("a", 0, 3.0)))
    breaches = (
        monitoring.breach_table(output)
        .read(spark)
        .select("host_id", "ts", "value", "side")
    )
    assert_rows_equal(
        breaches,
        [("a", timestamp_at(4), 7, "above"), ("a", timestamp_at(0), 3, "below")],
    )


def test_running_breach_monitor_picks_up_republished_forecast(spark, tmp_path, output):
    forecast_path = str(tmp_path / "forecasts")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    readings = spark.readStream.schema(SERIES).parquet(str(input_dir))
    query = monitoring.start_breach_monitor(
        readings, forecast_path, output, every="0.2 seconds"
    )
    try:
        for minute, upper_bound in enumerate([6.0, 9.0, 5.0]):
            forecast_rows = [
                ("vm", "a", "cpu", START, 4.0, 3.0, upper_bound, "Harmonic")
            ]
            write_forecasts(
                make_df(spark, FORECAST, forecast_rows), forecast_path, ["vm/cpu"]
            )
            make_cpu_readings(spark, ("a", minute, 7.0)).write.parquet(
                str(input_dir), "append"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        monitoring.breach_table(output).read(spark).select("ts", "predict_max"),
        [(timestamp_at(0), 6), (timestamp_at(2), 5)],
    )


def test_peak_seq_advances_to_earliest_reading_within_tolerance_of_new_max(
    spark, deliver, output
):
    specs = make_df(
        spark, INSTANCE_SPECS, [("vm", host, 4, 2.0, 16.0, 10.0) for host in "ab"]
    )

    def run_peak_sizing(*usage_rows):
        trace = make_df(
            spark,
            USAGE_TRACE,
            [
                (seq, "vm", host, cpu_pct, None, None, None)
                for seq, host, cpu_pct in usage_rows
            ],
        )
        deliver(
            lambda stream, output: peaks.start_peak_sizing(stream, specs, output), trace
        )
        return (
            peaks.peak_table(output)
            .read(spark)
            .select("host_id", "peak_seq", "required")
        )

    first_batch = [
        (1, "a", 10.0),
        (3, "a", 50.0),
        (4, "a", 50 + 6e-10),
        (7, "b", 25.0),
        (8, "unsized", 99.0),
    ]
    assert_rows_equal(run_peak_sizing(*first_batch), [("a", 3, 4), ("b", 7, 2)])
    assert_rows_equal(
        run_peak_sizing((2, "a", 49.0), (9, "a", 50 + 12e-10)),
        [("a", 4, 4), ("b", 7, 2)],
    )
