"""Run batch jobs, streaming jobs and predefined queries from a shell or a scheduler."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timedelta
from typing import TypeVar
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession

from fleetcast.catalog import PROVIDERS, resolve_metric_scope
from fleetcast.jobs import decomposition, forecast, ingest, rightsizing, scorecard
from fleetcast.models.base import HORIZON
from fleetcast.models.lag_trees import Boosting
from fleetcast.operators.series import HOLDOUT_POINTS
from fleetcast.operators.sizing import InstanceSpec
from fleetcast.operators.trace import TAIL_ROWS
from fleetcast.plans import (
    accuracy,
    capacity,
    forecasting,
    ingestion,
    preparation,
    seasonality,
)
from fleetcast.session import get_session
from fleetcast.sources import inputs
from fleetcast.sources.metrics import MetricSource
from fleetcast.sources.results import export_forecasts, forecast_table
from fleetcast.streaming.ingest import start_ingest
from fleetcast.streaming.monitoring import start_breach_monitor, start_host_status
from fleetcast.streaming.peaks import start_peak_sizing
from fleetcast.streaming.refresh import (
    by_first_order,
    by_registry,
    start_delivery_refresh,
    start_refresh,
)
from fleetcast.streaming.resample import start_resample

# Spark configs with this prefix are passed to the registry reader, keeping its password off the command line.
REGISTRY_CONF_PREFIX = "spark.fleetcast.registry."

Settings = TypeVar("Settings")

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (ingestion, preparation, forecasting, seasonality, accuracy, capacity)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_OPTIONS = {
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "--data": {
        "required": True,
        "help": "dataset folder with one NAME.parquet for each table",
    },
    "--metrics": {
        "required": True,
        "help": "folder with one file or folder for each metric family",
    },
    "--files": {
        "required": True,
        "help": "delivered CSV files: a Parquet table of them, or a folder",
    },
    "--files-format": {
        "choices": ("parquet", "csv"),
        "default": "parquet",
        "help": "csv for a folder of the files",
    },
    "--trace": {"required": True, "help": "usage trace"},
    "--specs": {"required": True, "help": "instance specs"},
    "--registry": {
        "required": True,
        "help": "algorithm registry: a jdbc: URL, or a CSV or Parquet export",
    },
    "--forecasts": {"required": True, "help": "stored forecast table"},
    "--sink": {
        "required": True,
        "help": "format name of a Spark connector, such as json or es",
    },
    "--format": {
        "choices": ("parquet", "csv"),
        "default": "parquet",
        "help": "format of the input",
    },
    "--scope": {
        "nargs": "+",
        "default": PROVIDERS,
        "help": "providers or pairs, such as: pod vm/cpu",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the run's moment on the readings' clock, by default now",
    },
    "--token": {"type": UUID, "help": "the UUID of an earlier run to repeat"},
    "--method": {"choices": tuple(decomposition.METHODS)},
    "--lookback-months": {"type": int, "help": "calendar months to decompose"},
    "--step": {
        "type": lambda minutes: timedelta(minutes=float(minutes)),
        "help": "minutes in a bucket",
    },
    "--cycles": {"type": int, "help": "cycles of a period that a series must hold"},
    "--threshold": {
        "type": float,
        "help": "strength from which a series counts as seasonal",
    },
    "--max-tasks": {"type": int, "help": "stop after this many metrics"},
    "--horizon": {"type": int, "default": HORIZON, "help": "buckets to forecast"},
    "--lags": {"type": int, "help": "previous values that the trees see"},
    "--trees": {"type": int, "help": "rounds of boosting"},
    "--depth": {"type": int, "help": "levels of a tree"},
    "--learning-rate": {"type": float, "help": "share of its fit that each tree adds"},
    "--bins": {"type": int, "help": "ranges of values between which a tree can split"},
    "--min-leaf-rows": {"type": int, "help": "fewest points in a leaf"},
    "--split-penalty": {
        "type": float,
        "help": "gain that a split needs, as a multiple of what noise would give",
    },
    "--tail": {
        "type": int,
        "default": TAIL_ROWS,
        "help": "newest rows of the trace that count",
    },
    "--vcpu": {"type": int, "help": "virtual CPUs of the instance"},
    "--cpu-perf": {"type": float, "help": "performance of one virtual CPU"},
    "--memory": {"type": float, "help": "memory of the instance"},
    "--network": {"type": float, "help": "network capacity of the instance"},
    "--holdout": {
        "type": int,
        "default": HOLDOUT_POINTS,
        "help": "points to hold out; 0 forecasts the future",
    },
    "--max-offset": {
        "type": lambda days: timedelta(days=float(days)),
        "help": "skip readings dated more than this many days before or after their file's arrival",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so the scheduler gets a non-zero exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "scope" in args:
        try:
            resolve_metric_scope(args.scope)
        except ValueError as error:
            parser.error(str(error))
    if (
        "query" in args
        and args.as_of
        and "as_of" not in _get_query_parameters(args.query)
    ):
        parser.error(f"{args.query} covers all data and takes no --as-of")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetcast").setLevel(logging.INFO)
    args.run(get_session(f"fleetcast {args.command}"), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fleetcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        *options: str,
        **defaults: object,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            overrides = {"required": False} if option.lstrip("-") in defaults else {}
            subparser.add_argument(option, **_OPTIONS[option] | overrides)
        subparser.add_argument(
            "--output", required=True, help="where the results are stored"
        )
        subparser.set_defaults(run=handler, **defaults)

    metric_flags = ("--metrics", "--format", "--scope")
    run_flags = ("--as-of", "--token", *_get_option_flags(decomposition.Settings))
    file_flags = ("--files", "--files-format")
    trace_flags = ("--trace", "--format", "--tail")
    boosting_flags = _get_option_flags(Boosting)
    spec_flags = _get_option_flags(InstanceSpec)
    add_command(
        "forecast",
        _forecast,
        *metric_flags,
        "--registry",
        "--as-of",
        "--horizon",
        scope=forecast.DAILY_SCOPE,
    )
    add_command("score", _score, "--forecasts", *file_flags, "--metrics", "--format")
    add_command("export", _export, "--forecasts", "--scope", "--sink")
    add_command("decompose", _decompose, *metric_flags, *run_flags)
    add_command(
        "decompose-in-turn",
        _decompose_in_turn,
        *metric_flags,
        *run_flags,
        "--max-tasks",
        scope=decomposition.SCHEDULE,
    )
    add_command(
        "rightsize", _rightsize, *trace_flags, "--specs", "--holdout", *boosting_flags
    )
    add_command(
        "size-instance",
        _size_instance,
        *trace_flags,
        "--holdout",
        *spec_flags,
        *boosting_flags,
    )
    add_command("choose-sizes", _choose_sizes, *trace_flags, "--specs", *spec_flags)
    add_command("resize-specs", _resize_specs, "--trace", "--specs", "--format")
    add_command("ingest", _ingest, *file_flags)
    add_command("load-history", _load_history, *metric_flags)
    add_command("merge", _merge, *file_flags)
    add_command(
        "stream-forecasts",
        _stream_forecasts,
        *metric_flags,
        "--registry",
        "--every",
        registry=None,
    )
    add_command(
        "stream-deliveries",
        _stream_deliveries,
        "--metrics",
        "--format",
        *file_flags,
        "--registry",
        "--every",
        "--max-offset",
    )
    add_command("stream-buckets", _stream_buckets, *metric_flags, "--every")
    add_command("stream-hosts", _stream_hosts, *metric_flags, "--every")
    add_command(
        "stream-breaches", _stream_breaches, *metric_flags, "--forecasts", "--every"
    )
    add_command("stream-files", _stream_files, *file_flags, "--every")
    add_command("stream-peaks", _stream_peaks, "--trace", "--specs", "--every")
    add_command("query", _query, "query", "--data", "--as-of", *boosting_flags)
    return parser


def _get_option_flags(settings_cls: type) -> list[str]:
    return [f"--{field.name.replace('_', '-')}" for field in fields(settings_cls)]


def _build_settings(settings_cls: type[Settings], args: Namespace) -> Settings:
    """Build a settings dataclass, overriding its defaults with any CLI options provided."""
    values = {field.name: getattr(args, field.name) for field in fields(settings_cls)}
    return settings_cls(
        **{name: value for name, value in values.items() if value is not None}
    )


def _get_query_parameters(query_name: str) -> Sequence[str]:
    return list(inspect.signature(QUERIES[query_name]).parameters)


def _build_metric_source(args: Namespace) -> MetricSource:
    return MetricSource(args.metrics, args.format)


def _get_registry_options(spark: SparkSession) -> dict[str, str]:
    return {
        name.removeprefix(REGISTRY_CONF_PREFIX): value
        for name, value in spark.sparkContext.getConf().getAll()
        if name.startswith(REGISTRY_CONF_PREFIX)
    }


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast the next day with the registered models, and replace the published forecasts."""
    source = _build_metric_source(args)
    options = _get_registry_options(spark)
    forecast.run_forecast(
        spark,
        source,
        args.registry,
        args.output,
        args.scope,
        args.as_of,
        args.horizon,
        options,
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score published forecasts against the readings that were delivered afterwards."""
    scorecard.run_scorecard(
        spark,
        args.forecasts,
        args.files,
        _build_metric_source(args),
        args.output,
        args.files_format,
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Copy published forecasts to one target per pair; write the output like forecast-{provider}-{metric}."""
    export_forecasts(
        forecast_table(args.forecasts).read(spark), args.scope, args.sink, args.output
    )


def _decompose(spark: SparkSession, args: Namespace) -> None:
    """Decompose recent months into trend, seasonal and residual components, and store the results."""
    decomposition.run_decomposition(spark, *_build_decomposition_args(args))


def _decompose_in_turn(spark: SparkSession, args: Namespace) -> None:
    """Decompose metrics sequentially, resuming where an earlier attempt stopped."""
    decomposition.run_schedule(spark, *_build_decomposition_args(args), args.max_tasks)


def _build_decomposition_args(args: Namespace) -> tuple:
    as_of = args.as_of or decomposition.latest_run(datetime.now())
    return (
        _build_metric_source(args),
        args.output,
        as_of,
        args.token,
        args.scope,
        _build_settings(decomposition.Settings, args),
    )


def _rightsize(spark: SparkSession, args: Namespace) -> None:
    """Size every host in a trace to the peak usage predicted by boosted trees."""
    locations = (args.trace, args.specs, args.output)
    boosting = _build_settings(Boosting, args)
    rightsizing.run_rightsizing(
        spark, *locations, args.lags, args.holdout, args.format, boosting, args.tail
    )


def _size_instance(spark: SparkSession, args: Namespace) -> None:
    """Size one instance of the given spec for a whole trace, and write the result to a new Parquet directory."""
    trace = inputs.read_usage_trace(spark, args.trace, args.format)
    spec = _build_settings(InstanceSpec, args)
    sizing = rightsizing.size_single_instance(
        trace, spec, _build_settings(Boosting, args), args.holdout, args.tail
    )
    sizing.write.parquet(args.output)


def _choose_sizes(spark: SparkSession, args: Namespace) -> None:
    """Select the smallest sufficient size for each host; hosts without a spec default to the given one."""
    default_spec = _build_settings(InstanceSpec, args)
    rightsizing.run_instance_sizing(
        spark, args.trace, args.specs, args.output, default_spec, args.tail, args.format
    )


def _resize_specs(spark: SparkSession, args: Namespace) -> None:
    """Merge recommended specs into a stored copy of the spec table."""
    trace = inputs.read_usage_trace(spark, args.trace, args.format)
    rightsizing.resize_specs(
        trace, inputs.read_instance_specs(spark, args.specs, args.format), args.output
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load delivered CSV files into a typed table, and quarantine invalid records."""
    ingest.ingest_files(
        inputs.read_metric_files(spark, args.files, args.files_format), args.output
    )


def _load_history(spark: SparkSession, args: Namespace) -> None:
    """Initialize the history table from the metric tables."""
    ingest.load_history(_build_metric_source(args).read(spark, args.scope), args.output)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert readings from delivered CSV files into the history table."""
    ingest.merge_files(
        inputs.read_metric_files(spark, args.files, args.files_format), args.output
    )


def _stream_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Refit series with new readings, using the registered models or, without a registry, a fast first-order model."""
    forecaster = (
        by_registry(args.registry, **_get_registry_options(spark))
        if args.registry
        else by_first_order
    )
    start_refresh(
        _build_metric_source(args).stream(spark, args.scope),
        args.output,
        args.every,
        forecaster,
    ).awaitTermination()


def _stream_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Merge delivered CSV files into a copy of the history, and refit the series that they correct or extend."""
    locations = (_build_metric_source(args), args.files, args.registry, args.output)
    settings = (args.every, args.files_format, args.max_offset)
    start_delivery_refresh(
        spark, *locations, *settings, **_get_registry_options(spark)
    ).awaitTermination()


def _stream_buckets(spark: SparkSession, args: Namespace) -> None:
    """Maintain 5-minute means, including late-arriving readings."""
    start_resample(
        _build_metric_source(args).stream(spark, args.scope), args.output, args.every
    ).awaitTermination()


def _stream_hosts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a status table of hosts and their latest values."""
    start_host_status(
        _build_metric_source(args).stream(spark, args.scope), args.output, args.every
    ).awaitTermination()


def _stream_breaches(spark: SparkSession, args: Namespace) -> None:
    """Report readings outside the bounds of a published forecast."""
    readings = _build_metric_source(args).stream(spark, args.scope)
    start_breach_monitor(
        readings, args.forecasts, args.output, args.every
    ).awaitTermination()


def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest delivered CSV files as they arrive, deduplicating readings."""
    files = inputs.stream_metric_files(spark, args.files, args.files_format)
    start_ingest(files, args.output, args.every).awaitTermination()


def _stream_peaks(spark: SparkSession, args: Namespace) -> None:
    """Keep each host sized to the running peak usage in its trace."""
    trace = inputs.stream_usage_trace(spark, args.trace)
    specs = inputs.read_instance_specs(spark, args.specs)
    start_peak_sizing(trace, specs, args.output, args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a dataset directory, and write its result to a new Parquet directory."""
    available_kwargs = {
        "as_of": args.as_of or datetime.now(),
        "trees": _build_settings(Boosting, args),
    }
    query_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in _get_query_parameters(args.query)
    }
    QUERIES[args.query](spark, args.data, **query_kwargs).write.parquet(args.output)
