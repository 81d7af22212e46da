from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetcast.llm import bpe, queries
from fleetcast.llm.perfect_hash import PerfectHash
from fleetcast.llm.word_cache import WordCache
from tests.helpers import make_df
from tests.llm.corpus import (
    make_documents,
    collect_sorted_rows,
    with_conflicting_columns,
)

RANKS = bpe.read_ranks(queries.vocabulary_path(queries.RANK_FILE))
ENCODER = bpe.Encoder(RANKS)
REFERENCE_ENCODER = tiktoken.Encoding(
    "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


def library_ids(text):
    return np.array(REFERENCE_ENCODER.encode_ordinary(text or ""), "<u4").tobytes()


def test_perfect_hash_fills_every_slot_and_rejects_unknown_keys():
    assert sorted(ENCODER.whole.keys) == sorted(RANKS)
    assert all(ENCODER.whole.get(token) == rank for token, rank in RANKS.items())
    assert (
        ENCODER.whole.get(b"no such token") is None
        and PerfectHash({b"": 7}).get(b"") == 7
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(
            " \n\t\x1c\x85\xa0\u1680\u2003\u205f\u3000\0aaelst'.1é漢😀", max_size=30
        ),
        max_size=5,
    )
)
def test_whitespace_handling_matches_tiktoken(texts):
    assert ENCODER.cache.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


def test_character_classification_matches_tiktoken():
    characters = [
        chr(code_point)
        for code_point in range(0x33500)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}'s" for char in characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    token_ids = ENCODER.encode_words(pa.array(texts)).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, actual in zip(texts, token_ids)
        if actual != library_ids(text)
    ] == []


def test_cache_overflow_does_not_change_token_ids(texts):
    cache = WordCache(ENCODER.encode_words, capacity=50)
    for text in list(texts.values())[:10]:
        assert cache.encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_sample_documents_match_tiktoken(spark, corpus_dir, texts):
    expected_ids = {doc_id: library_ids(text) for doc_id, text in texts.items()}
    assert collect_sorted_rows(queries.bpe_round_trip(spark, corpus_dir)) == sorted(
        (
            doc_id,
            len(expected_ids[doc_id]) // 4,
            sha256(expected_ids[doc_id]).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts.items()
    )


def test_round_trip_preserves_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "ab" * 100_000),
        (4, "<|endoftext|>"),
        (4, "<|endoftext|>"),
        (None, " " * 50_000),
    ]
    result_df = bpe.decode(
        bpe.encode(with_conflicting_columns(make_documents(spark, rows)), RANKS), RANKS
    )
    expected = [
        (doc_id, library_ids(text), (text or "").encode(), "mine")
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", "ids", "decoded", "piece") == expected
    )
    assert (
        bpe.decode(bpe.encode(make_documents(spark, []), RANKS), RANKS).collect() == []
    )


def test_decode_raises_on_unknown_token_id(spark):
    with pytest.raises(Exception, match="not ids of this vocabulary"):
        bpe.decode(
            make_df(spark, "ids binary", [(b"\1\0\0\0",)]), {b"a": 0, b"b": 2}
        ).collect()
