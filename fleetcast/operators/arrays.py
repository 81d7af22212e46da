"""Stream a partition's series to NumPy, for work that would cost microseconds per point as Spark expressions.

Spark partitions and sorts the points. A task holds only one Arrow batch and one series in memory at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetcast.functions.windows import Keys
from fleetcast.operators.partitioning import repartition_series

# Maps each column name to a list of arrays, one per series.
ColumnArrays = dict[str, list[np.ndarray]]


def sort_series_points(
    series: DataFrame, keys: Keys, labels: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Return ``value`` and ``extra_cols`` sorted within each indexed series, with ``labels`` in the last row's ``end``.

    Every column adds a per-row Arrow serialization cost, even where it is null. The labels, which may be of any
    primitive type, are therefore packed into a single string array; ``cast_labels`` restores their types.
    """
    label_strings = F.array(*(F.col(name).cast("string") for name in labels))
    # Arrow serializes a long run of empty arrays much faster than a run of nulls.
    end_marker = F.when(
        F.col("position") == F.col("points") - 1, label_strings
    ).otherwise(F.array())
    points_df = series.select(
        *keys,
        "position",
        end_marker.alias("end"),
        F.col("value").cast("double"),
        *extra_cols,
    )
    return (
        repartition_series(points_df, keys)
        .sortWithinPartitions(*keys, "position")
        .select("end", "value", *extra_cols)
    )


def cast_labels(df: DataFrame, label_schema: StructType) -> DataFrame:
    """Cast label columns from strings back to their original types."""
    return df.withColumns(
        {field.name: F.col(field.name).cast(field.dataType) for field in label_schema}
    )


def iter_complete_series(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[pa.Array], ColumnArrays]]:
    """Yield the labels and all points of the series that end in each batch of ``sort_series_points`` output."""
    pending: ColumnArrays = defaultdict(list)
    for batch in batches:
        end_indices = np.flatnonzero(batch["end"].value_lengths().to_numpy())
        columns = {}
        for name in batch.schema.names[1:]:
            *columns[name], remainder = np.split(
                batch[name].to_numpy(zero_copy_only=False), end_indices + 1
            )
            if len(end_indices):
                columns[name][0] = np.concatenate(
                    [*pending.pop(name, []), columns[name][0]]
                )
            # Copy the remainder, because a view would keep the whole batch in memory.
            pending[name].append(remainder.copy())
        if len(end_indices):
            labels = batch["end"].take(end_indices)
            yield [
                pc.list_element(labels, index) for index in range(len(labels[0]))
            ], columns
