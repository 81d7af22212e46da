"""Vectorised UDFs for the small linear systems that remain once Spark has aggregated a series."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kernels build one matrix per row, so each batch is processed in slices that fit in the CPU cache.
_ROWS_PER_SLICE = 256


def matrix_udf(
    kernel: Callable[..., dict[str, np.ndarray]], return_fields: str
) -> Callable[..., Column]:
    """Wrap a batched NumPy function as an Arrow UDF that returns a struct.

    Numeric columns are passed as vectors, and columns of equal-length arrays as matrices. The kernel
    returns one array per field in ``return_fields``, with rows on the first axis. Rows with null or
    non-finite input are skipped and get a null result, so one invalid series cannot fail the job.
    """

    def evaluate(*columns: pa.Array) -> pa.Array:
        inputs = [_to_numpy(column) for column in columns]
        is_valid = np.all(
            [
                np.isfinite(values).reshape(len(values), -1).all(axis=1)
                for values in inputs
            ],
            axis=0,
        )
        valid_indices = np.flatnonzero(is_valid)
        if not len(valid_indices):
            return pa.nulls(len(is_valid))
        slices = []
        for start in range(0, len(valid_indices), _ROWS_PER_SLICE):
            fields = kernel(
                *(
                    values[valid_indices[start : start + _ROWS_PER_SLICE]]
                    for values in inputs
                )
            )
            slices.append(
                pa.StructArray.from_arrays(
                    map(_to_arrow, fields.values()), names=list(fields)
                )
            )
        return pa.concat_arrays(slices).take(
            pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        )

    # The kernel is deterministic, but marking it nondeterministic stops Spark re-evaluating it for a downstream filter.
    return F.arrow_udf(evaluate, f"struct<{return_fields}>").asNondeterministic()


def _to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a numeric column to a vector or an array column to a matrix, mapping nulls to NaN."""
    if not pa.types.is_nested(column.type):
        return column.to_numpy(zero_copy_only=False).astype(float)
    is_not_null = column.is_valid().to_numpy(zero_copy_only=False)
    if not is_not_null.any():
        return np.full((len(column), 1), np.nan)
    matrix = _to_numpy(column.flatten()).reshape(is_not_null.sum(), -1)
    return np.where(is_not_null[:, None], matrix[np.cumsum(is_not_null) - 1], np.nan)


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    num_rows, width, *inner_dims = values.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, _to_arrow(values.reshape(num_rows * width, *inner_dims))
    )
