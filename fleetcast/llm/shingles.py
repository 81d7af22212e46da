"""Hashing of word shingles (n-grams)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def shingle_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle of ``width`` words, in order.

    Input shorter than ``width`` produces a single shingle, and empty input produces none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width, 0) + 1
    hashes = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        hashes = hashes * 0x9E3779B97F4A7C15 + word_hashes[offset : offset + n_shingles]
    return hashes


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return a text's sorted, distinct shingle hashes after lowercasing A-Z and splitting on ASCII whitespace."""
    hashes = np.sort(shingle_hashes(text.lower().split(), width).view(np.int64))
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
