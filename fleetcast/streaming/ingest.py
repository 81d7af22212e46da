"""Streaming ingestion of raw metric CSV files, deduplicating readings across batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetcast.operators.deliveries import delivered_readings, known_lines, quarantined
from fleetcast.operators.readings import drop_null_readings
from fleetcast.schemas import BIGINT, DATE, QUARANTINE, SERIES, build_schema
from fleetcast.session import cached
from fleetcast.sources.changes import ChangeTable
from fleetcast.sources.tables import ParquetTable, with_day_partition
from fleetcast.streaming.runner import start


def series_table(output: str) -> ChangeTable:
    """Return the table of deduplicated readings, partitioned by day."""
    return ChangeTable(
        ParquetTable(f"{output}/series", build_schema(SERIES, day=DATE), ("day",)),
        SERIES.names,
    )


def quarantine_table(output: str) -> ParquetTable:
    """Return the table of quarantined files and lines, partitioned by batch ID."""
    return ParquetTable(
        f"{output}/quarantine", build_schema(QUARANTINE, batch_id=BIGINT), ("batch_id",)
    )


def start_ingest(
    files: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that inserts new readings from a stream of metric files into the series table."""
    return start(
        files.writeStream.foreachBatch(partial(ingest_batch, output)), output, every
    )


def ingest_batch(output: str, files: DataFrame, batch_id: int) -> None:
    """Insert new readings and quarantine invalid input. Deduplication scans only the affected day partitions."""
    with cached(known_lines(files)) as lines_df:
        series_table(output).add_new(
            with_day_partition(
                drop_null_readings(delivered_readings(lines_df)).select(*SERIES.names)
            )
        )
        quarantine_table(output).replace(
            quarantined(files, lines_df).withColumn("batch_id", F.lit(batch_id))
        )
