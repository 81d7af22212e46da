import numpy as np

from fleetcast.llm import queries
from fleetcast.llm.substring_dedup import (
    GEAR_TABLE,
    GEAR_WINDOW,
    RADIUS,
    chunk_offsets,
    dedup_substrings,
)
from tests.llm.corpus import (
    make_documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


def get_chunk_boundaries(*texts):
    data = np.frombuffer(b"".join(texts), np.uint8)
    return chunk_offsets(data, np.cumsum([0, *map(len, texts)])).tolist()


def test_chunk_boundaries_match_bytewise_rolling_hash():
    text = prose(1, 400).encode()
    hashes = []
    rolling_hash = 0
    for byte in text:
        hashes.append(
            rolling_hash := (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        )
    positions = range(RADIUS + GEAR_WINDOW, len(text) - RADIUS)
    assert get_chunk_boundaries(text)[1:-1] == [
        i for i in positions if np.argmin(hashes[i - RADIUS : i + RADIUS + 1]) == RADIUS
    ]


def test_chunk_boundaries_are_stable_after_insertion_and_independent_of_adjacent_texts():
    text = prose(1, 400).encode()
    other_text = prose(2, 50).encode()
    shifted_offsets = {
        offset - 5
        for offset in get_chunk_boundaries(text[:100] + b"added" + text[100:])
    }
    assert {
        offset
        for offset in get_chunk_boundaries(text)
        if offset > 100 + RADIUS + GEAR_WINDOW
    } <= shifted_offsets
    assert get_chunk_boundaries(other_text, b"", text) == get_chunk_boundaries(
        other_text
    ) + [len(other_text) + offset for offset in get_chunk_boundaries(text)[1:]]


def test_removes_duplicate_fifty_word_passages_from_all_but_first_document(spark):
    texts = [
        f"{prose(n, 20 + n % 7)} {prose(-n // 3 + 5000, 50)} {prose(n + 900, 30)}"
        for n in range(1, 301)
    ]
    for doc_id, text, spans in collect_sorted_rows(
        dedup_substrings(make_documents(spark, texts).repartition(5))
    ):
        if doc_id % 3 == 0:
            assert (text, spans) == (texts[doc_id], [])
        else:
            ((start, end),) = spans
            assert (
                text == texts[doc_id][:start] + texts[doc_id][end:] and end - start > 60
            )
            assert set(text.split()) <= set(texts[doc_id].split())


def test_removes_only_previously_seen_text_from_sample_documents(
    spark, corpus_dir, texts
):
    seen_texts, duplicate_count = {}, 0
    for doc_id, text, removed_chars, spans in collect_sorted_rows(
        queries.deduplicated_passages(spark, corpus_dir)
    ):
        original = texts[doc_id]
        assert len(text or "") == len(original) - removed_chars
        for start, _ in spans:
            assert any(
                original[start : start + 10] in prior_text
                for prior_text in (original[:start], *seen_texts)
            )
        if original in seen_texts and len(original) > 100:
            duplicate_count += 1
            assert text == ""
        seen_texts[original] = doc_id
    assert duplicate_count


def test_handles_edge_case_rows(spark):
    short_text = prose(1, 60)
    long_text = prose(2, 200_000)
    cjk_text = "".join(chr(0x4E00 + i * 7919 % 9000) for i in range(400))
    rows = [
        (1, None),
        (2, ""),
        (3, short_text),
        (3, short_text),
        (4, short_text),
        (4, "x"),
        (5, long_text),
        (6, long_text),
    ]
    rows += [(7, "a" * 999), (None, short_text)]
    result = dedup_substrings(
        with_conflicting_columns(
            make_documents(spark, [*rows, (8, cjk_text), (9, f"一二{cjk_text}三")])
        )
    )
    *leading_rows, (_, deduped_cjk_text, _), null_id_row = collect_sorted_rows(
        result, "doc_id", "text", "edited"
    )
    expected = [
        *rows[:4],
        (4, ""),
        (4, "x"),
        (5, long_text),
        (6, ""),
        rows[8],
        (8, cjk_text),
        rows[9],
    ]
    assert [*leading_rows, null_id_row] == [(*row, "mine") for row in expected] and len(
        deduped_cjk_text
    ) < 100
    assert dedup_substrings(make_documents(spark, [])).collect() == []
    assert collect_sorted_rows(dedup_substrings(make_documents(spark, [None, ""]))) == [
        (0, None, []),
        (1, "", []),
    ]
