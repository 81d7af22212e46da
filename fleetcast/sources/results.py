"""Output tables and writers for forecasts, decomposition runs and sizing results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetcast import schemas
from fleetcast.catalog import METRICS, PROVIDERS, Scope, resolve_metric_scope
from fleetcast.operators.readings import in_scope
from fleetcast.operators.trace import RESOURCES
from fleetcast.session import configured, series_sized_windows
from fleetcast.sources.tables import ParquetTable

_RUN_PARTITION_COLUMNS = ("run_id", *schemas.PROVIDER_METRIC_KEY)
_DECOMPOSITION_WRITE_CONF = {
    # Allow one open writer per (provider, metric) partition, so tasks can skip the sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": len(METRICS) + 1,
    # Rows are narrow, so the row limit already bounds Arrow batches. A byte limit adds a size check after every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1,
}


def forecast_table(location: str) -> ParquetTable:
    """Return the table of current forecasts, partitioned by provider and metric."""
    return ParquetTable(location, schemas.FORECAST, schemas.PROVIDER_METRIC_KEY)


def components_table(location: str) -> ParquetTable:
    """Return the table of trend, seasonal and residual components for all decomposition runs under ``location``."""
    return ParquetTable(
        f"{location}/components", schemas.COMPONENTS, _RUN_PARTITION_COLUMNS
    )


def seasonality_table(location: str) -> ParquetTable:
    """Return the table of seasonality detection results for all decomposition runs under ``location``."""
    return ParquetTable(
        f"{location}/seasonality", schemas.SEASONALITY, _RUN_PARTITION_COLUMNS
    )


def settings_table(location: str) -> ParquetTable:
    """Return the table of settings for all decomposition runs under ``location``."""
    return ParquetTable(f"{location}/settings", schemas.RUN_SETTINGS, ("run_id",))


def sizing_table(location: str) -> ParquetTable:
    """Return the table of required capacity per host and resource."""
    return ParquetTable(location, schemas.SIZING, ("resource",))


def overwrite_scope_partitions(
    table: ParquetTable, df: DataFrame, scope: Scope
) -> None:
    """Overwrite every (provider, metric) partition in scope, clearing those with no rows in ``df``."""
    with series_sized_windows(df.sparkSession):
        table.replace(
            df,
            covering=[
                (metric.provider, metric.name) for metric in resolve_metric_scope(scope)
            ],
        )


def write_forecasts(forecasts_df: DataFrame, location: str, scope: Scope) -> None:
    """Overwrite the forecasts for the (provider, metric) pairs in scope, leaving other partitions unchanged."""
    overwrite_scope_partitions(forecast_table(location), forecasts_df, scope)


def export_forecasts(
    forecasts_df: DataFrame,
    scope: Scope,
    sink_format: str,
    target_template: str,
    **options: str,
) -> None:
    """Overwrite one target, such as a search index, per (provider, metric) pair using any Spark connector.

    ``sink_format`` is the connector's format name; ``target_template`` looks like ``forecast-{provider}-{metric}``.
    Pass a DataFrame read from the stored table, so each write benefits from partition pruning.
    """
    targets = {
        metric: target_template.format(provider=metric.provider, metric=metric.name)
        for metric in resolve_metric_scope(scope)
    }
    if len(set(targets.values())) < len(targets):
        raise ValueError(
            f"several pairs would overwrite each other in '{target_template}'"
        )
    for metric, target in targets.items():
        forecasts_df.filter(in_scope([metric])).write.save(
            target, sink_format, "overwrite", **options
        )


def write_decomposition(
    table: ParquetTable, df: DataFrame, run_id: str, scope: Scope
) -> None:
    """Write decomposition output under ``run_id``. A rerun overwrites it without affecting other runs."""
    with configured(df.sparkSession, _DECOMPOSITION_WRITE_CONF):
        overwrite_scope_partitions(table.partition(run_id), df, scope)


def write_sizing(sizing_df: DataFrame, location: str) -> None:
    """Overwrite the sizing results for all resources."""
    sizing_table(location).replace(
        sizing_df, covering=[(resource,) for resource in RESOURCES]
    )


def write_report(report_df: DataFrame, location: str) -> DataFrame:
    """Overwrite the provider partitions of a small report (a few rows per host) and return the stored table."""
    table = ParquetTable(location, report_df.schema.toNullable(), ("provider",))
    table.replace(report_df, covering=[(provider,) for provider in PROVIDERS])
    return table.read(report_df.sparkSession)
