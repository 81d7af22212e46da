"""Reduce each series to the sufficient statistics that a model needs, in a single pass.

Spark partitions and sorts the points. Dozens of sums cost microseconds per point as window and aggregate expressions,
but a fraction of that in NumPy. A task holds only one batch and the values of one series in memory at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetcast.functions.windows import Keys
from fleetcast.operators.arrays import (
    sort_series_points,
    iter_complete_series,
    cast_labels,
)
from fleetcast.schemas import DOUBLE, STRING, build_schema

# Maps the ordered values of a series to a sequence of statistics, or to None if the series is too short.
Measure = Callable[[np.ndarray], Sequence[float] | None]


def reduce_series(series: DataFrame, keys: Keys, **measures: Measure) -> DataFrame:
    """Reduce each indexed series to the ``series_summary`` columns, its mean (``centre``) and one array per measure."""
    label_schema = series.select(
        *keys,
        "points",
        F.col("ts").alias("last_ts"),
        F.col("value").alias("last_value"),
    ).schema
    sorted_df = sort_series_points(series, keys, [*keys, "points", "ts", "value"])
    stat_types = {"value_range": DOUBLE, "centre": DOUBLE} | dict.fromkeys(
        measures, ArrayType(DOUBLE)
    )
    schema = build_schema(**dict.fromkeys(label_schema.names, STRING), **stat_types)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, columns in iter_complete_series(batches):
            series_values = columns["value"]
            scalar_stats = [
                pa.array(map(measure, series_values), pa.float64())
                for measure in (np.ptp, mean)
            ]
            array_stats = [
                pa.array(map(measure, series_values), pa.list_(pa.float64()))
                for measure in measures.values()
            ]
            yield pa.record_batch(
                [*labels, *scalar_stats, *array_stats], names=schema.names
            )

    return cast_labels(sorted_df.mapInArrow(reduce_partition, schema), label_schema)


def sequential_sum(terms: np.ndarray) -> float:
    """Sum from left to right so that rounding is identical on every machine, which near-singular fits depend on."""
    return np.add.accumulate(terms)[-1]


def mean(values: np.ndarray) -> float:
    """Compute the mean using ``sequential_sum``."""
    return sequential_sum(values) / len(values)
