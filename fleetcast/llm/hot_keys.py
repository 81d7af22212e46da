"""Salted join for arbitrarily skewed keys, such as a boilerplate line or the centre of a large duplicate cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.operators.partitioning import disable_broadcast
from fleetcast.session import materialize_with_count

ROWS_PER_SALT_BUCKET = 100_000
# Salt only the most frequent keys to bound the broadcast size. Any other key has under 1 / HOT_KEYS of the rows.
HOT_KEYS = 100_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    salt_col: str,
    how: str = "inner",
    part_rows: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run an inner or left join, salting hot keys so no task gets much more than ``part_rows`` rows of one key.

    ``key_counts`` has the join key columns, named as in both tables, followed by a row count. A hot key's rows are
    assigned to salt buckets by a hash of ``salt_col``, and its few ``lookup`` rows are replicated to every bucket. The
    counts only affect load balancing; the result always equals that of a plain join, where null keys never match.
    """
    *join_keys, count_col = key_counts.columns
    hot_key_counts = (
        key_counts.filter(F.col(count_col) > part_rows)
        .orderBy(F.desc(count_col))
        .limit(HOT_KEYS)
    )
    hot_keys, num_hot_keys = materialize_with_count(
        hot_key_counts.select(
            *join_keys, F.ceil(F.col(count_col) / part_rows).alias("parts")
        )
    )
    if not num_hot_keys:
        return rows.join(lookup, join_keys, how)

    num_buckets = F.coalesce("parts", F.lit(1))
    rows, lookup = (
        df.join(F.broadcast(hot_keys), join_keys, "left") for df in (rows, lookup)
    )
    salted_rows = rows.withColumn(
        "part", F.pmod(F.xxhash64(salt_col), num_buckets)
    ).drop("parts")
    replicated_lookup = lookup.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).drop("parts")
    return salted_rows.join(
        disable_broadcast(replicated_lookup), [*join_keys, "part"], how
    ).drop("part")
