"""Tokenize texts word by word, so that each distinct word is tokenized only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from fleetcast.llm.frames import (
    build_binary_array,
    flatten_binary_array,
    iter_text_slices,
)

MAX_CACHED_WORDS = 1_000_000

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces that follow a non-whitespace character.

    Splitting at such a space is safe: no pre-token of the byte-level split pattern spans it or looks ahead past it.
    """
    spaces = np.flatnonzero(data[2:] == 0x20) + 2
    prev_bytes = data[spaces - 1]
    is_safe_split = (prev_bytes > 0x20) & (
        (prev_bytes < 0x80) | ~np.isin(data[spaces - 2], _WIDE_SPACE_BYTES)
    )
    is_offset = np.zeros(len(data) + 1, bool)
    is_offset[spaces[is_safe_split]] = is_offset[text_offsets] = True
    return np.flatnonzero(is_offset)


class WordCache:
    """Caches the token ids of up to ``capacity`` words across batches, evicting the newer half when full.

    Frequent words tend to appear early, so they survive eviction. ``encode_words`` maps an array of strings to
    an array of binary-encoded token ids, and must pre-tokenize with the byte-level split pattern.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.Array],
        capacity: int = MAX_CACHED_WORDS,
    ) -> None:
        self.encode_words = encode_words
        self.capacity = capacity
        self.words = self.ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the binary-encoded token ids of each text. A null text yields no tokens."""
        return pa.concat_arrays(
            [
                self.ids[:0],
                *(self._encode_slice(texts[rows]) for rows in iter_text_slices(texts)),
            ]
        )

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        if len(self.words) > self.capacity:
            self.words, self.ids = (
                self.words[: self.capacity // 2],
                self.ids[: self.capacity // 2],
            )
        data, text_offsets = flatten_binary_array(texts)
        offsets = word_offsets(data, text_offsets)
        num_cached = len(self.words)
        dict_encoded = pa.concat_arrays(
            [self.words, build_binary_array(data, offsets)]
        ).dictionary_encode()
        new_ids = self.encode_words(
            dict_encoded.dictionary[num_cached:].cast(pa.string())
        )
        self.words, self.ids = dict_encoded.dictionary, pa.concat_arrays(
            [self.ids, new_ids]
        )
        ids, id_offsets = flatten_binary_array(
            self.ids.take(dict_encoded.indices[num_cached:])
        )
        return build_binary_array(
            ids, id_offsets[np.searchsorted(offsets, text_offsets)]
        )
