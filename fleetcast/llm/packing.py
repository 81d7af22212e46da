"""Pack tokenized documents into fixed-length training sequences by sum-of-squares bin packing (Csirik et al. 2006).

Only documents longer than a sequence are split. Pieces are hash-partitioned into shards of a fixed expected size and
each shard is packed independently, which costs about one partially filled sequence per ``PIECES_PER_SHARD`` pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from fleetcast.llm.bpe import ID_TYPE, pack_ids, token_count
from fleetcast.llm.frames import broadcast_model, iter_text_slices, unique_column_name
from fleetcast.llm.word_cache import WordCache
from fleetcast.operators.partitioning import repartition_by_keys
from fleetcast.session import materialize_with_count

SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 16_384

_PIECES_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("ids", pa.binary())]))
_SHARD_SHIFT = 32


class FileTokenizer:
    """A tokenizer loaded once per worker from a ``tokenizers`` JSON file. It does not add special tokens.

    A special token's string inside a text is encoded as that token's id, unless ``specials_as_text`` is set.
    """

    def __init__(self, path: str, specials_as_text: bool = False) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        self.specials_as_text = specials_as_text

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_each)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        batches = (
            texts[start : start + 256].fill_null("").to_pylist()
            for start in range(0, len(texts), 256)
        )
        return pack_ids(
            [
                encoding.ids
                for batch in batches
                for encoding in encode(batch, add_special_tokens=False)
            ]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as binary token ids.

        Plain byte-level tokenizers use the per-word cache, which produces the same ids faster.
        """
        pre_tokenizer = self._tokenizer.pre_tokenizer
        splits_by_word = (
            getattr(pre_tokenizer, "use_regex", False)
            and not pre_tokenizer.add_prefix_space
        )
        return (
            self._cache.encode(texts)
            if splits_by_word and self._tokenizer.normalizer is None
            else self._encode_each(texts)
        )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: FileTokenizer,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and return ``doc_id, piece, start, length, ids`` for every piece.

    A document that fits in a sequence is one piece. A longer one is split into full-length pieces, with the remainder
    in the first piece. A null or empty text yields only the EOS token. Rows are split independently, even if their id
    is null or duplicated. Other columns are dropped.
    """
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    capacity_bytes = capacity * ID_TYPE.itemsize
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def split_ids(ids: bytes) -> list[tuple[int, bytes]]:
        stops = range(
            len(ids) % capacity_bytes or capacity_bytes, len(ids) + 1, capacity_bytes
        )
        return [
            (start // ID_TYPE.itemsize, ids[start:stop])
            for start, stop in zip([0, *stops], stops)
        ]

    @F.arrow_udf("array<struct<start: long, ids: binary>>")
    def tokenize_to_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch)
        ):
            yield pa.array(
                [
                    split_ids(ids + eos_bytes)
                    for ids in broadcast_tokenizer.value.encode(texts).to_pylist()
                ],
                _PIECES_TYPE,
            )

    pieces = docs.select(
        "doc_id", F.posexplode(tokenize_to_pieces("text")).alias("piece", "cut")
    )
    return pieces.select(
        "doc_id",
        "piece",
        "cut.start",
        token_count("cut.ids").alias("length"),
        "cut.ids",
    )


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence and an offset, in input order.

    Let N(g) be the number of open sequences with g free tokens. Each piece goes where it minimizes the sum of N(g)
    squared, which keeps many gap sizes available for exact fits. Ties go to the smallest gap. A new sequence is opened
    only when none has room: with pieces sorted longest first, opening one early has no benefit.
    """
    gap_counts = np.zeros(capacity, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for index, length in enumerate(lengths.tolist()):
        residuals = np.flatnonzero(gap_counts[length:])
        if len(residuals):
            cost_deltas = (
                2 * (gap_counts[residuals] - gap_counts[residuals + length])
                + 1
                + (residuals > 0)
            )
            gap = int(residuals[cost_deltas.argmin()]) + length
            gap_counts[gap] -= 1
            sequence = sequences_by_gap[gap].pop()
        else:
            gap, sequence = capacity, num_sequences
            num_sequences += 1
        sequences[index], offsets[index] = sequence, capacity - gap
        if gap > length:
            gap_counts[gap - length] += 1
            sequences_by_gap[gap - length].append(sequence)
    return sequences, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Every row is packed exactly once, including duplicates. Length ties are broken by ``doc_id`` and ``piece``, so the
    result does not depend on input partitioning. A length that is null or outside 1..capacity raises an error.
    """
    materialized, num_pieces = materialize_with_count(
        pieces.drop("sequence_id", "offset")
    )
    shard_col = unique_column_name(materialized, "shard")

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        lengths = rows["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"the length of a piece must be between 1 and {capacity}")
        sequences, offsets = place(lengths, capacity)
        sequences += rows[shard_col][0].as_py() << _SHARD_SHIFT
        return (
            rows.drop_columns(shard_col)
            .append_column("sequence_id", [sequences])
            .append_column("offset", [offsets])
        )

    sharded = materialized.withColumn(
        shard_col,
        F.pmod(
            F.xxhash64("doc_id", "piece", "length"), num_pieces // pieces_per_shard + 1
        ),
    )
    schema = (
        StructType([*materialized.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        repartition_by_keys(sharded, [shard_col])
        .groupBy(shard_col)
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )
