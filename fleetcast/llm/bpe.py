"""Byte-level BPE encoding and decoding, as map-only steps over a broadcast vocabulary.

Token ids are packed into binary columns as little-endian uint32, matching the training shard format.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from fleetcast.llm.frames import (
    build_binary_array,
    flatten_binary_array,
    broadcast_model,
    iter_text_slices,
)
from fleetcast.llm.perfect_hash import PerfectHash
from fleetcast.llm.word_cache import WordCache

# Pre-tokenization regex used by byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        return {
            b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def pack_ids(id_lists: list[list[int]]) -> pa.Array:
    """Pack each list of token ids into a binary value."""
    ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
    return build_binary_array(
        ids.view(np.uint8), ID_TYPE.itemsize * np.cumsum([0, *map(len, id_lists)])
    )


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary column."""
    return F.call_function("div", F.octet_length(ids), F.lit(ID_TYPE.itemsize))


class Encoder:
    """BPE encoder that looks up each pre-token in a minimal perfect hash and falls back to byte merges on a miss."""

    def __init__(self, ranks: Ranks) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self.whole = PerfectHash(ranks)
        self.byte_ranks = [ranks[bytes([byte])] for byte in range(256)]
        self.pair_ranks = {
            (ranks[token[:split_pos]], ranks[token[split_pos:]]): rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }

    @cached_property
    def cache(self) -> WordCache:
        """The word cache, created lazily so each worker populates its own and reuses it across tasks."""
        return WordCache(self.encode_words)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each string as packed token ids."""
        # Python's regex libraries use different Unicode versions from tiktoken and would split on newly added letters.
        pre_tokenize = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        pretokens = pa.array(
            [
                [pretoken for pretoken, _ in pre_tokenize(word)]
                for word in words.to_pylist()
            ],
            pa.list_(pa.string()),
        )
        dict_encoded = pretokens.flatten().cast(pa.binary()).dictionary_encode()
        dictionary_ids = pack_ids(
            [
                self.encode_pretoken(pretoken)
                for pretoken in dict_encoded.dictionary.to_pylist()
            ]
        )
        ids, offsets = flatten_binary_array(dictionary_ids.take(dict_encoded.indices))
        return build_binary_array(ids, offsets[pretokens.offsets.to_numpy()])

    def encode_pretoken(self, pretoken: bytes) -> list[int]:
        """Return the token ids for one match of the split pattern."""
        rank = self.whole.get(pretoken)
        return self._merge(pretoken) if rank is None else [rank]

    def _merge(self, pretoken: bytes) -> list[int]:
        """Merge adjacent pairs in O(n log n), lowest rank first and leftmost on ties.

        The parts form a doubly linked list indexed by start offset and terminated by a sentinel. The heap holds
        candidate merges as (rank, start, end); an entry is stale once its range no longer spans exactly two parts.
        """
        size = len(pretoken)
        get_pair_rank = self.pair_ranks.get
        parts = [*map(self.byte_ranks.__getitem__, pretoken), None]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, pos, pos + 2)
            for pos, rank in enumerate(map(get_pair_rank, pairwise(parts)))
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, start, end = heappop(heap)
            middle = next_pos[start]
            if parts[start] is None or next_pos[middle] != end:
                continue
            parts[start], parts[middle] = rank, None
            next_pos[start], prev_pos[end] = end, start
            if (
                merged_rank := get_pair_rank((parts[prev_pos[start]], rank))
            ) is not None:
                heappush(heap, (merged_rank, prev_pos[start], end))
            if (merged_rank := get_pair_rank((rank, parts[end]))) is not None:
                heappush(heap, (merged_rank, start, next_pos[end]))
        return [part for part in parts if part is not None]


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``. Special tokens are treated as plain text.

    Null or empty text produces no ids. Rows are encoded independently, so duplicate rows get identical ids.
    Encoding a pre-token of n bytes takes O(n log n) time, even for very long ones.
    """
    encoder = broadcast_model(docs.sparkSession, Encoder(ranks))

    @F.arrow_udf("binary")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return encoder.value.cache.encode(texts)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every Python UDF that reads the ids.
    return docs.withColumn("ids", bpe_encode.asNondeterministic()("text"))


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Add a ``decoded`` column with the bytes for ``ids``. A partial text may not be valid UTF-8.

    Null ids decode to empty bytes. An out-of-vocabulary id, or a byte length not divisible by four, raises an error.
    """
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )
    vocabulary = broadcast_model(encoded.sparkSession, tokens)

    def decode_slice(ids: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(ids)
        decoded_tokens = vocabulary.value.take(data.view(ID_TYPE))
        if decoded_tokens.null_count or (offsets % ID_TYPE.itemsize).any():
            raise ValueError("these are not ids of this vocabulary")
        text, token_offsets = flatten_binary_array(decoded_tokens)
        return build_binary_array(text, token_offsets[offsets // ID_TYPE.itemsize])

    @F.arrow_udf("binary")
    def bpe_decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decode_slice(ids[row_slice]) for row_slice in iter_text_slices(ids)]
        )

    return encoded.withColumn("decoded", bpe_decode("ids"))
