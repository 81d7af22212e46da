"""Shared operator utilities for joining results onto input rows and handling text and models inside tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Bytes of text a task processes at once. Working memory is a small multiple of this, or of a single longer text.
SLICE_BYTES = 4 << 20


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def version(*columns: str) -> Column:
    """Return a hash of ``columns`` (``text`` by default) to distinguish rows with the same id but different content."""
    return F.hash(*(columns or ["text"]))


def sample_training_rows(df: DataFrame, max_rows: int, hash_col: Column) -> DataFrame:
    """Sample at most ``max_rows`` training rows by hash, downsampling within tasks before the global sort and limit."""
    return (
        df.where(F.pmod(hash_col, df.count() // (2 * max_rows) + 1) == 0)
        .orderBy(hash_col)
        .limit(max_rows)
    )


def rewrite(
    docs: DataFrame,
    findings: DataFrame,
    edit_fn: Callable[[pa.Scalar, pa.Scalar], tuple],
    report_ddl: str,
) -> DataFrame:
    """Rewrite ``text`` for rows with a finding, and add the array column declared by ``report_ddl``.

    ``findings`` has ``doc_id``, ``version`` and one more column. ``edit_fn`` takes a text and that column's value, and
    returns the new text and its report. Rows without a finding get an empty report, and their text never leaves the JVM.
    """
    schema = StructType.fromDDL(f"text string, {report_ddl}")
    result_type = to_arrow_type(schema)
    report_name = schema.names[1]

    @F.arrow_udf(schema)
    def edit_texts(texts: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            [
                edit_fn(text, value) if value.is_valid else (None, [])
                for text, value in zip(texts, values)
            ],
            result_type,
        )

    temp_cols = [
        unique_column_name(docs, name)
        for name in ("found_id", "found_version", "finding", "edited")
    ]
    finding_id, finding_version, finding, edited = map(F.col, temp_cols)
    joined = docs.join(
        findings.toDF(*temp_cols[:3]),
        (F.col("doc_id") == finding_id) & (version() == finding_version),
        "left",
    )
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a filter on the new text.
    edits = edit_texts.asNondeterministic()(
        F.when(finding.isNotNull(), F.col("text")), finding
    )
    output_cols = {
        "text": F.coalesce(edited.text, "text"),
        report_name: edited[report_name],
    }
    return (
        joined.withColumn(temp_cols[3], edits).withColumns(output_cols).drop(*temp_cols)
    )


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need the class installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices that split a batch into chunks of about ``target_bytes`` bytes each."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(end_offsets, end_offsets[start] + target_bytes))
        yield slice(start, stop)
        start = stop
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation indefinitely.
        pa.default_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with empty bytes for nulls."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its offsets, including the final end offset."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. This is the inverse of ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
