"""Tests for running each job type through the CLI."""

import pytest

from fleetcast import cli
from fleetcast.catalog import CPU
from tests.awkward_fleet import make_trend_with_seasonality
from tests.helpers import assert_rows_equal, write_family_csv

METRICS_ARGS = "--metrics {csv} --format csv --scope vm/cpu"
SETTINGS_ARGS = "--lookback-months 1 --step 60 --cycles 2 --threshold 1"

COMMANDS = [
    (
        f"forecast {METRICS_ARGS} --registry {{data}}/algorithm_registry.parquet --horizon 12",
        "",
        12,
    ),
    (f"decompose {METRICS_ARGS} --as-of 2024-04-01 --method stl", "components", 900),
    (
        f"decompose-in-turn {METRICS_ARGS} vm/memory --as-of 2024-04-01T13:00 --max-tasks 1",
        "status",
        1,
    ),
    (f"decompose {METRICS_ARGS} --as-of 2024-04-05 {SETTINGS_ARGS}", "components", 51),
    (
        "size-instance --trace {data}/usage_trace.parquet --tail 900 --vcpu 2 --lags 9 --trees 3 --depth 2",
        "",
        3,
    ),
    (f"load-history {METRICS_ARGS}", "", 900),
    (f"stream-buckets {METRICS_ARGS}", "buckets", 900),
    ("query host_census --data {data} --as-of 2023-01-01", "", 0),
    ("query metric_quality_report --data {data}", "", 9),
]


@pytest.mark.parametrize(
    "command, table, rows",
    COMMANDS,
    ids=[command.split()[0] for command, *_ in COMMANDS],
)
def test_command_writes_expected_row_count(
    spark, data_dir, tmp_path, command, table, rows
):
    write_family_csv(tmp_path, CPU, {"a": make_trend_with_seasonality(900)})
    output = tmp_path / "output"
    cli.main(
        [arg.format(csv=tmp_path, data=data_dir) for arg in command.split()]
        + ["--output", str(output)]
    )
    assert spark.read.parquet(str(output / table)).count() == rows


def test_streaming_forecast_with_registry_matches_batch_forecast(
    spark, data_dir, tmp_path
):
    write_family_csv(tmp_path, CPU, {"a": make_trend_with_seasonality(900), "b": [1.0]})
    options = [
        *METRICS_ARGS.format(csv=tmp_path).split(),
        "--registry",
        f"{data_dir}/algorithm_registry.parquet",
    ]
    for command in ("forecast", "stream-forecasts"):
        cli.main([command, *options, "--output", str(tmp_path / command)])
    batch_df, streamed_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("forecast", "stream-forecasts/forecasts")
    )
    assert_rows_equal(streamed_df, batch_df.toArrow())


@pytest.mark.parametrize(
    "command, message",
    [
        ("decompose --metrics in --scope vm/gpu", "unknown metric 'vm/gpu'"),
        ("query forecast_peaks --data in --as-of 2024-01-01", "takes no --as-of"),
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(capsys, command, message):
    with pytest.raises(SystemExit):
        cli.main([*command.split(), "--output", "out"])
    assert message in capsys.readouterr().err
