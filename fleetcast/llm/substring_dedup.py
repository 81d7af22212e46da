"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk boundary is placed at each local minimum. Boundaries
depend only on nearby bytes, so a passage splits into the same chunks regardless of its position, and an insertion
affects only the adjacent chunks. Chunks are compared by digest, and the first occurrence of each is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetcast.llm.frames import (
    flatten_binary_array,
    rewrite,
    iter_text_slices,
    version,
)
from fleetcast.llm.shingles import splitmix64

# The average chunk size is 2 * RADIUS + 1 bytes.
RADIUS = 20
# About 100 bytes of a passage fall in the chunks at its two ends, so it takes roughly 35 words to reach this minimum.
MIN_RUN_BYTES = 96

GEAR_WINDOW = 16
GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

_WORD_REST = re.compile(rb"\S{0,30}\s|[\x80-\xBF]*")
_WORD_START = re.compile(rb"(?<=\s)\S{0,30}\Z")


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each byte. The 16-bit hash depends on the last 16 bytes."""
    hashes, width = GEAR_TABLE[data], 1
    while width < GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def chunk_offsets(
    data: np.ndarray, text_offsets: np.ndarray, radius: int = RADIUS
) -> np.ndarray:
    """Return the chunk start offsets for concatenated texts, followed by the end offset of the last chunk.

    A boundary never depends on bytes from another text.
    """
    if len(data) <= 2 * radius:
        return np.unique(text_offsets)
    hashes = rolling_min = gear_hashes(data)
    width = 1
    while step := min(width, radius - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    centre = hashes[radius:-radius]
    boundaries = (
        np.flatnonzero(
            (centre < rolling_min[: -radius - 1])
            & (centre <= rolling_min[radius + 1 :])
        )
        + radius
    )
    text_idx = np.searchsorted(text_offsets, boundaries, "right")
    is_interior = (boundaries - text_offsets[text_idx - 1] >= radius + GEAR_WINDOW) & (
        text_offsets[text_idx] - boundaries > radius
    )
    return np.sort(np.concatenate([boundaries[is_interior], np.unique(text_offsets)]))


def _chunk_batch(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Split a batch of documents into chunks. ``known`` flags duplicates of an earlier chunk in the same batch."""
    batch = batch.sort_by([("doc_id", "ascending"), ("version", "ascending")])
    doc_ids = batch["doc_id"].to_numpy()
    versions = batch["version"].to_numpy()
    batch = batch.filter(
        np.append(True, (doc_ids[1:] != doc_ids[:-1]) | (versions[1:] != versions[:-1]))
    )

    data, text_offsets = flatten_binary_array(batch["text"])
    offsets = chunk_offsets(data, text_offsets, radius)
    chunks = map(
        data.tobytes().__getitem__,
        map(slice, offsets[:-1].tolist(), offsets[1:].tolist()),
    )
    digests = np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64).view(np.int64)
    is_duplicate = np.ones(len(digests), bool)
    is_duplicate[np.unique(digests, return_index=True)[1]] = False

    text_idx = np.searchsorted(text_offsets, offsets[:-1], "right") - 1
    starts = (offsets[:-1] - text_offsets[text_idx]).astype(np.int32)
    lengths = np.diff(offsets).astype(np.int32)
    doc_keys = {name: batch[name].take(text_idx) for name in ("doc_id", "version")}
    return pa.record_batch(
        doc_keys
        | {"start": starts, "length": lengths, "digest": digests, "known": is_duplicate}
    )


def find_duplicate_chunks(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return ``doc_id``, ``version`` and the byte ranges of duplicate ``chunks`` for each document that has any.

    Duplicates within an input slice are flagged locally and salted to limit skew, so a frequent digest sends only
    one row per slice to the same window partition.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _chunk_batch(batch[rows], radius)
            for batch in batches
            for rows in iter_text_slices(batch["text"])
        )

    text_df = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), version().alias("version"), "text"
    )
    chunks_df = text_df.mapInArrow(
        chunk_partition,
        "doc_id long, version int, start int, length int, digest long, known boolean",
    )
    salt = F.when(F.col("known"), F.hash("doc_id", "start"))
    occurrence = F.rank().over(
        Window.partitionBy("digest", "length", salt).orderBy(
            "doc_id", "version", "start"
        )
    )
    return (
        chunks_df.withColumn("occurrence", occurrence)
        .filter("known OR occurrence > 1")
        .groupBy("doc_id", "version")
        .agg(
            F.flatten(
                F.collect_list(F.array("start", F.col("start") + F.col("length")))
            ).alias("chunks")
        )
    )


def _find_duplicate_runs(
    text: bytes, chunks: np.ndarray, min_bytes: int
) -> Iterator[tuple[int, int]]:
    """Merge adjacent chunks and yield the byte ranges of runs of at least ``min_bytes``.

    Each run is trimmed to word boundaries, or to UTF-8 character boundaries where words are long.
    """
    starts, stops = np.sort(chunks.reshape(-1, 2), axis=0).T
    has_gap = starts[1:] > stops[:-1]
    for start, stop in zip(
        starts[np.append(True, has_gap)].tolist(),
        stops[np.append(has_gap, True)].tolist(),
    ):
        if stop - start < min_bytes:
            continue
        if start and not text[start - 1 : start].isspace():
            start = _WORD_REST.match(text, start).end()
        if stop < len(text) and (
            word := _WORD_START.search(text, max(start, stop - 30), stop)
        ):
            stop = word.start()
        while stop < len(text) and 0x80 <= text[stop] < 0xC0:
            stop -= 1
        if start < stop:
            yield start, stop


def _remove_duplicate_runs(
    text: bytes, chunks: np.ndarray, min_bytes: int
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text with duplicate runs removed, and the removed spans as code point offsets."""
    kept_parts = []
    removed_spans = []
    byte_pos = 0
    char_pos = 0
    for start, stop in _find_duplicate_runs(text, chunks, min_bytes):
        kept_parts.append(text[byte_pos:start].decode())
        span_start = char_pos + len(kept_parts[-1])
        byte_pos = stop
        char_pos = span_start + len(text[start:stop].decode())
        removed_spans.append((span_start, char_pos))
    return "".join(kept_parts) + text[byte_pos:].decode(), removed_spans


def dedup_substrings(
    docs: DataFrame, radius: int = RADIUS, min_run_bytes: int = MIN_RUN_BYTES
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans``, as code point offsets into the original.

    A passage is removed if it forms a run of at least ``min_run_bytes`` of duplicate chunks, whether it first occurred
    in an earlier document or earlier in the same one. A few words remain at each end, except at the ends of a fully
    duplicated document.

    Null or empty texts and rows with a null id are unchanged. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are separate documents, ordered by their hashes.
    """

    def remove_runs(text: pa.Scalar, chunks: pa.Scalar) -> tuple:
        return _remove_duplicate_runs(
            text.as_buffer().to_pybytes(), chunks.values.to_numpy(), min_run_bytes
        )

    report_schema = "removed_spans array<struct<start: int, end: int>>"
    return rewrite(
        docs, find_duplicate_chunks(docs, radius), remove_runs, report_schema
    )
