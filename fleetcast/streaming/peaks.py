"""Incrementally update each host's required capacity from its running peak usage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from fleetcast.functions.capacity import required_capacity
from fleetcast.functions.windows import Keys, cumulative_window, whole
from fleetcast.operators.sizing import size_to_peak
from fleetcast.operators.trace import observed_usage
from fleetcast.schemas import BIGINT, DOUBLE, HOST, INT, STRING, TRACE_KEY, build_schema
from fleetcast.sources.changes import ChangeTable
from fleetcast.sources.tables import ParquetTable
from fleetcast.streaming.runner import start

# Values within this tolerance of the peak are treated as ties.
PEAK_TOLERANCE = 1e-9

PEAK_SIZING = build_schema(
    HOST,
    resource=STRING,
    peak_pct=DOUBLE,
    peak_seq=BIGINT,
    capacity=DOUBLE,
    required=DOUBLE,
)


def peak_table(output: str) -> ChangeTable:
    """Return the sizing table by host and resource. ``contenders`` holds candidates for the peak's first occurrence."""
    schema = build_schema(
        PEAK_SIZING,
        contenders=ArrayType(build_schema(value=DOUBLE, seq=BIGINT)),
        batch_id=BIGINT,
        shard=INT,
    )
    return ChangeTable(
        ParquetTable(f"{output}/sizing", schema, ("shard",)),
        TRACE_KEY,
        _merge_batch_peaks,
    )


def start_peak_sizing(
    trace: DataFrame, specs: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts sizing for the hosts in each micro-batch of a usage trace."""
    return start(
        trace.writeStream.foreachBatch(partial(size_batch, specs, output)),
        output,
        every,
    )


def size_batch(specs: DataFrame, output: str, trace: DataFrame, batch_id: int) -> None:
    """Write sizing based on this batch's peaks only. The table merges it with the results of other batches."""
    table = peak_table(output)
    sizing_df = size_to_peak(
        _resolve_peaks(_find_peak_candidates(observed_usage(trace)), TRACE_KEY), specs
    )
    table.add(
        table.files.sharded(sizing_df).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
    )


def _merge_batch_peaks(rows: DataFrame, keys: Keys) -> DataFrame:
    """Compute the peak across all batches and size it using the latest batch's capacity.

    Min and max are idempotent, so a replayed batch does not change the result.
    """
    latest_batch = F.max(F.struct("batch_id", "capacity")).over(whole(keys, "seq"))
    candidates_df = rows.select(
        *keys, "batch_id", "capacity", F.inline("contenders")
    ).withColumn("newest", latest_batch)
    peaks_df = _resolve_peaks(candidates_df, keys, "newest").select("*", "newest.*")
    return peaks_df.withColumn(
        "required", required_capacity(F.col("peak_pct"), F.col("capacity"))
    )


def _find_peak_candidates(usage_df: DataFrame) -> DataFrame:
    """Return the first ``seq`` of each usage value close enough to tie with its series' peak.

    The join key includes the quantized usage as well as the series key, to avoid skew from high-volume hosts.
    """

    def quantize(value: Column) -> Column:
        return F.rint(value / (4 * PEAK_TOLERANCE))

    peak = F.col("peak")
    peaks_df = (
        usage_df.groupBy(*TRACE_KEY)
        .agg(F.max("value").alias("peak"))
        .withColumn(
            "level",
            F.explode(
                F.array_distinct(
                    F.array(quantize(peak), quantize(peak - PEAK_TOLERANCE))
                )
            ),
        )
    )
    first_occurrences_df = usage_df.groupBy(*TRACE_KEY, "value").agg(
        F.min("seq").alias("seq")
    )
    candidates_df = first_occurrences_df.withColumn(
        "level", quantize(F.col("value"))
    ).join(peaks_df, [*TRACE_KEY, "level"], "left_semi")
    return candidates_df.drop("level")


def _resolve_peaks(
    candidates_df: DataFrame, keys: Keys, *passthrough_columns: str
) -> DataFrame:
    """Return each series' peak and the first ``seq`` within tolerance of it.

    A slightly higher peak in a later batch could push that row out of tolerance, so the rows that could
    replace it are retained in ``contenders``.
    """
    value = F.col("value")
    previous_max = F.max(value).over(cumulative_window(keys, "seq", ahead=-1))
    is_within_tolerance = (
        F.max(value).over(whole(keys, "seq")) - value <= PEAK_TOLERANCE
    )
    return (
        candidates_df.withColumn(
            "contends",
            is_within_tolerance & (previous_max.isNull() | (value > previous_max)),
        )
        .filter("contends")
        .groupBy(*keys, *passthrough_columns)
        .agg(
            F.max(value).alias("peak_pct"),
            F.min("seq").alias("peak_seq"),
            F.collect_list(F.struct(value, "seq")).alias("contenders"),
        )
    )
