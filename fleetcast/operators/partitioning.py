"""Partitioning and join helpers for when Spark's size estimates are unreliable, e.g. series that expand later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.windows import Keys
from fleetcast.sources.files import estimate_input_bytes

# Broadcast row limit. This many narrow numeric rows make a hash table of a few tens of megabytes.
BROADCAST_ROWS = 500_000
# Compressed readings take a few bytes each, so this is about a million points, which a task can sort in memory.
TASK_INPUT_BYTES = 4 << 20
# Above this task count, shuffle blocks and output files get too small. The session config may still set more.
MANY_TASKS_THRESHOLD = 2000


def repartition_by_keys(df: DataFrame, keys: Keys) -> DataFrame:
    """Repartition by ``keys`` for compute-heavy work on small data, such as gap filling or model fitting.

    The partition count is explicit because adaptive query execution coalesces by bytes and would leave cores idle.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def estimate_series_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or more if the size of the readings' input files requires it."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions,
        min(estimate_input_bytes(df) // TASK_INPUT_BYTES, MANY_TASKS_THRESHOLD),
    )


def repartition_series(df: DataFrame, keys: Keys) -> DataFrame:
    """Like ``repartition_by_keys``, but scale the partition count with the input size so that sorts do not spill."""
    return df.repartition(estimate_series_partitions(df), *keys)


def with_bitmap_match_flag(
    rows: DataFrame, lookup_df: DataFrame, *key: Column | str
) -> DataFrame:
    """Add ``may_match``, which is true for every row whose key occurs in ``lookup_df``, plus a few false positives.

    The keys are hashed into a bounded broadcast bitmap, so ``rows`` is not shuffled however large ``lookup_df`` is.
    Key types must match in both DataFrames. Flagged rows still need an exact check to remove false positives.
    """
    bit_index = F.pmod(F.xxhash64(*key), F.lit(64 * BROADCAST_ROWS))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_df = lookup_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    joined_df = rows.withColumn("word", word_index).join(
        F.broadcast(bitmap_df), "word", "left"
    )
    return joined_df.select(
        *rows.columns,
        (F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != 0).alias("may_match"),
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the fleet and has generated data Spark cannot estimate."""
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a narrow join side if its row count is at most ``BROADCAST_ROWS``; otherwise use a sort-merge join."""
    return df.hint("broadcast") if rows <= BROADCAST_ROWS else disable_broadcast(df)
