"""Monitor a stream of readings for host liveness and forecast bound breaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetcast.operators.census import compute_host_status, flag_silent_series
from fleetcast.operators.outlook import find_bound_breaches
from fleetcast.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    HOST,
    INT,
    SERIES,
    SERIES_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from fleetcast.sources.changes import ChangeTable, newest_by
from fleetcast.sources.results import forecast_table
from fleetcast.sources.tables import ParquetTable, with_day_partition
from fleetcast.streaming.runner import start


def host_status_table(output: str) -> ChangeTable:
    """Return the table of activity statistics and the latest value per series.

    The ``readings`` count increases with every update, so it serves as the row version.
    """
    activity_schema = build_schema(
        readings=BIGINT,
        first_ts=TIMESTAMP,
        last_ts=TIMESTAMP,
        latest_value=DOUBLE,
        shard=INT,
    )
    base_table = ParquetTable(
        f"{output}/hosts",
        build_schema(HOST, build_schema(metric=STRING), activity_schema),
        ("shard",),
    )
    return ChangeTable(base_table, SERIES_KEY, newest_by("readings"))


def start_host_status(
    readings: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts host status. State is one row per series, and only updated rows are written."""
    table = host_status_table(output)

    def write_batch(updates_df: DataFrame, _batch_id: int) -> None:
        table.add(table.files.sharded(updates_df))

    return start(
        compute_host_status(readings)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch),
        output,
        every,
    )


def read_host_status(spark: SparkSession, output: str) -> DataFrame:
    """Read host status with ``is_silent``, computed at read time because an inactive host triggers no updates."""
    return flag_silent_series(host_status_table(output).read(spark).drop("shard"))


def breach_table(output: str) -> ChangeTable:
    """Return the table of deduplicated readings that breached their forecast bounds."""
    schema = build_schema(
        SERIES,
        predict_value=DOUBLE,
        predict_min=DOUBLE,
        predict_max=DOUBLE,
        side=STRING,
        day=DATE,
    )
    return ChangeTable(
        ParquetTable(f"{output}/breaches", schema, ("day",)), SERIES.names
    )


def start_breach_monitor(
    readings: DataFrame, forecast_location: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that records readings outside their forecast bounds.

    Each batch is checked against the forecast published at ``forecast_location`` when the batch is processed.
    """

    def write_breaches(batch_df: DataFrame) -> None:
        forecasts_df = forecast_table(forecast_location).read(batch_df.sparkSession)
        breach_table(output).add_new(
            with_day_partition(find_bound_breaches(batch_df, forecasts_df))
        )

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        try:
            write_breaches(batch_df)
        except Exception as error:
            # Retry once, since the forecast may be overwritten between listing its files and reading them.
            if "FILE_NOT_EXIST" not in str(error):
                raise
            write_breaches(batch_df)

    return start(readings.writeStream.foreachBatch(write_batch), output, every)
