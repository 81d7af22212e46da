"""Find license notices in documents with banded MinHash over overlapping windows.

Templates are grouped into length classes, each with a window size a few times its template length. This gives a
lower bound on the Jaccard similarity between a template and any window that contains enough of it, which determines
the number of bands. Windows that collide with a template in a band are verified by exact containment of the
template's shingles. The template index is broadcast, and the scan is a single map-only step.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.frames import broadcast_model, iter_text_slices, to_utf8_bytes
from fleetcast.llm.license_templates import TEMPLATES, Template
from fleetcast.llm.shingles import splitmix64, shingle_hashes

# The shortest notices have three words.
SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-6
BAND_ROWS = 2

# Inserted words may make a match longer than its template by up to this factor.
MAX_MATCH_LENGTH_RATIO = 1.25

_SEPARATORS = string.punctuation.encode() + bytes(range(32))
_NORMALIZATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()
_VERSION_POINT = re.compile(rb"\.(?<=[0-9]\.)[0-9]")
# Multi-byte UTF-8 separators: Latin-1 symbols (e.g. no-break space) and general punctuation (e.g. dashes, quotes).
_WIDE_SEPARATOR = re.compile(rb"\xC2[\x80-\xBF]|\xE2\x80[\x80-\xBF]")


class Match(NamedTuple):
    """A template match: the license, the fraction of the template's shingles found, and the matched span."""

    license: str
    containment: float
    start: int
    end: int


def normalize_text(text: bytes) -> bytes:
    """Lowercase the text and replace punctuation with spaces, preserving byte offsets and dots in version numbers."""
    normalized = bytearray(text.translate(_NORMALIZATION_TABLE))
    for version_dot in _VERSION_POINT.finditer(text):
        normalized[version_dot.start()] = ord(".")
    if b"\xc2" in text or b"\xe2" in text:
        return _WIDE_SEPARATOR.sub(
            lambda separator: b" " * len(separator[0]), bytes(normalized)
        )
    return bytes(normalized)


def required_band_count(similarity: float, miss_probability: float) -> int:
    """Return the minimum band count that keeps the false negative rate within the limit at this Jaccard similarity."""
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**BAND_ROWS)))


class _LengthClass:
    """LSH index for templates whose matches span at most ``stride`` shingles, and so fit in one two-stride window."""

    def __init__(
        self,
        stride: int,
        templates: list[tuple[str, np.ndarray]],
        containment: float,
        miss_probability: float,
    ) -> None:
        self.stride = stride
        self.containment = containment
        self.templates = [
            (license, np.unique(shingles)) for license, shingles in templates
        ]
        self.shingles = np.unique(
            np.concatenate([shingles for _, shingles in templates])
        )

        min_size = min(len(shingles) for _, shingles in self.templates)
        min_similarity = (
            containment * min_size / (2 * stride + (1 - containment) * min_size)
        )
        permutations = np.arange(
            BAND_ROWS * required_band_count(min_similarity, miss_probability),
            dtype=np.uint64,
        )
        self.multipliers = splitmix64(permutations + 1) | 1

        keys = np.stack([self._band_keys(shingles) for _, shingles in self.templates])
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.owners = order // keys.shape[1]

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        signature = np.multiply.outer(splitmix64(shingles), self.multipliers).min(
            axis=0
        )
        return splitmix64(signature).reshape(BAND_ROWS, -1).sum(axis=0)

    def _retrieve(self, window: np.ndarray) -> set[int]:
        keys = self._band_keys(window)
        starts = np.searchsorted(self.keys, keys)
        stops = np.searchsorted(self.keys, keys, "right")
        is_hit = stops > starts
        return {
            template_id
            for start, stop in zip(starts[is_hit], stops[is_hit])
            for template_id in self.owners[start:stop].tolist()
        }

    def matches(
        self, shingles: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[Match, int]]:
        """Yield each verified match, with word offsets, and the size of its template.

        Only windows that contain a template shingle can collide, so signatures are computed for those alone.
        """
        stride_ids = (
            positions[_isin_sorted(shingles[positions], self.shingles)] // self.stride
        )
        for start in (
            self.stride * np.unique([stride_ids, np.maximum(stride_ids - 1, 0)])
        ).tolist():
            window = shingles[start : start + 2 * self.stride]
            for license, template in map(
                self.templates.__getitem__, self._retrieve(window)
            ):
                hits = start + np.flatnonzero(_isin_sorted(window, template))
                for first, last, num_distinct in _find_shortest_runs(
                    hits.tolist(), shingles[hits].tolist(), self.stride
                ):
                    if (
                        containment := num_distinct / len(template)
                    ) >= self.containment:
                        yield Match(
                            license, containment, first, last + SHINGLE_WORDS
                        ), len(template)


def _find_shortest_runs(
    positions: list[int], values: list[int], max_span: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(first, last, distinct count)`` for a sliding window ending at each position.

    Each window is the shortest run that covers every distinct value in the last ``max_span`` positions.
    """
    counts, left = Counter(), 0
    for position, value in zip(positions, values):
        counts[value] += 1
        while counts[values[left]] > 1 or position - positions[left] >= max_span:
            counts[values[left]] -= 1
            if not counts[values[left]]:
                del counts[values[left]]
            left += 1
        yield positions[left], position, len(counts)


def _match_sort_key(found: tuple[Match, int]) -> tuple:
    match, template_size = found
    return -match.containment, -template_size, match.end - match.start, match


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


class TemplateIndex:
    """LSH band tables for all templates. A match is missed with probability at most ``miss_probability``."""

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        containment: float = MIN_CONTAINMENT,
        miss_probability: float = MISS_PROBABILITY,
    ) -> None:
        by_stride = defaultdict(list)
        for license, text in templates:
            words = normalize_text(text.encode()).split()
            if len(words) < SHINGLE_WORDS:
                raise ValueError(
                    f"a template needs at least {SHINGLE_WORDS} words: {text!r}"
                )
            shingles = shingle_hashes(words, SHINGLE_WORDS)
            by_stride[
                2 ** math.ceil(math.log2(MAX_MATCH_LENGTH_RATIO * len(shingles)))
            ].append((license, shingles))
        self.classes = [
            _LengthClass(*entry, containment, miss_probability)
            for entry in by_stride.items()
        ]
        self.shingles = np.unique(
            np.concatenate([length_class.shingles for length_class in self.classes])
        )

    def scan(self, text: bytes) -> list[Match]:
        """Return the matches in a text, sorted by position, with offsets in code points.

        Overlaps are resolved by highest containment, then largest template, then shortest span.
        """
        normalized = normalize_text(text)
        shingles = shingle_hashes(normalized.split(), SHINGLE_WORDS)
        positions = np.flatnonzero(_isin_sorted(shingles, self.shingles))
        candidates = (
            [
                match
                for length_class in self.classes
                for match in length_class.matches(shingles, positions)
            ]
            if len(positions)
            else []
        )
        if not candidates:
            return []

        in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
        code_points = np.append(
            0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        )
        word_spans = code_points[
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        ].reshape(-1, 2)
        is_covered = np.zeros(len(word_spans), bool)
        selected = []
        for match, _ in sorted(candidates, key=_match_sort_key):
            if not is_covered[match.start : match.end].any():
                is_covered[match.start : match.end] = True
                selected.append(
                    match._replace(
                        start=int(word_spans[match.start, 0]),
                        end=int(word_spans[match.end - 1, 1]),
                    )
                )
        return sorted(selected, key=lambda match: match.start)


def scan_licenses(docs: DataFrame, index: TemplateIndex | None = None) -> DataFrame:
    """Add ``matches``, the license notices found in the full text, and ``licenses``, their sorted distinct names.

    Matching ignores case, punctuation and line breaks. A null or empty text has no matches. Ties on the same words
    go to the license whose name sorts first. Rows are scanned independently, including duplicates.
    """
    broadcast_index = broadcast_model(docs.sparkSession, index or TemplateIndex())
    match_type = pa.struct(
        {
            "license": pa.string(),
            "containment": pa.float64(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )

    @F.arrow_udf(
        "array<struct<license: string, containment: double, start: int, end: int>>"
    )
    def find_license_matches(texts: pa.Array) -> pa.Array:
        matches = [
            broadcast_index.value.scan(text)
            for rows in iter_text_slices(texts)
            for text in to_utf8_bytes(texts[rows])
        ]
        return pa.array(matches, pa.list_(match_type))

    scanned = docs.withColumn("matches", find_license_matches("text"))
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct("matches.license"))
    )
