"""Remove blocks of lines that a document shares with an earlier document.

Each document containing a rare line is paired with the first document that contains it. The pair is aligned by
patience diff on the lines that paired them, then again on the unaligned remainder so that moved blocks are also
found. Aligned blocks are removed from the later document. Lines too frequent to indicate which documents overlap
skip alignment and match their first document directly, which also removes boilerplate and large duplicate clusters.
Matching shuffles only hashes and line numbers, and each line belongs to a single pair.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.frames import rewrite, version
from fleetcast.llm.hot_keys import salted_join
from fleetcast.session import materialize

MAX_DOCUMENT_FREQUENCY = 50
MIN_BLOCK_CHARS = 20

_LINE_WHITESPACE = " \t\v\f\r"

Match = tuple[int, int]


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence increasing in the second index, using patience sorting.

    ``matches`` must already be sorted by the first index.
    """
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1], chains[pile + 1 : pile + 2] = [match[1]], [
            (match, chains[pile])
        ]
    longest, node = [], chains[-1]
    while node:
        match, node = node
        longest.append(match)
    return longest[::-1]


def _find_unique_positions(
    items: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    counts = Counter(items[start:stop])
    return {
        items[position]: position
        for position in range(start, stop)
        if counts[items[position]] == 1
    }


def patience_diff(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return the aligned index pairs of two sequences.

    The common prefix and suffix are matched first. Between them, items that occur exactly once on each side are
    anchors, and the gaps in the longest increasing chain of anchors are aligned in the same way.
    """
    matches: list[Match] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        i, a_stop, j, b_stop = gaps.pop()
        while i < a_stop and j < b_stop and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < a_stop and j < b_stop and a[a_stop - 1] == b[b_stop - 1]:
            a_stop, b_stop = a_stop - 1, b_stop - 1
            matches.append((a_stop, b_stop))
        unique_a, unique_b = _find_unique_positions(
            a, i, a_stop
        ), _find_unique_positions(b, j, b_stop)
        if anchors := _longest_increasing_subsequence(
            [
                (position, unique_b[item])
                for item, position in unique_a.items()
                if item in unique_b
            ]
        ):
            matches += anchors
            gap_bounds = zip([(i - 1, j - 1), *anchors], [*anchors, (a_stop, b_stop)])
            gaps += [
                (before[0] + 1, after[0], before[1] + 1, after[1])
                for before, after in gap_bounds
            ]
    return sorted(matches)


def _align_shared_lines(shared_lines: list[dict]) -> list[int]:
    """Return the aligned line numbers in the later document, given each shared line's positions in both documents.

    A single diff only aligns blocks that keep their order, so the remainder is realigned until no shared line is left.
    Splitting the remainder in half keeps the number of passes logarithmic in its length, even if all lines are reversed.
    """

    def order_by_position(line_ids: list[int], field: str) -> list[int]:
        return [
            line_id
            for _, line_id in sorted(
                (number, line_id)
                for line_id in line_ids
                for number in shared_lines[line_id][field]
            )
        ]

    aligned: set[int] = set()
    pending = [list(range(len(shared_lines)))]
    while pending:
        line_ids = pending.pop()
        later_lines = order_by_position(line_ids, "numbers")
        aligned.update(
            later_lines[position]
            for position, _ in patience_diff(
                later_lines, order_by_position(line_ids, "first_numbers")
            )
        )
        unaligned = [
            line_id for line_id in dict.fromkeys(later_lines) if line_id not in aligned
        ]
        pending += filter(
            None, (unaligned[: len(unaligned) // 2], unaligned[len(unaligned) // 2 :])
        )
    return [
        number for line_id in aligned for number in shared_lines[line_id]["numbers"]
    ]


def find_matched_lines(
    docs: DataFrame, max_doc_frequency: int = MAX_DOCUMENT_FREQUENCY
) -> DataFrame:
    """Return ``doc_id``, ``version`` and the ``matched`` line numbers of each document that matches an earlier one."""

    @F.arrow_udf("array<int>")
    def align_lines(pairs: pa.Array) -> pa.Array:
        return pa.array(
            [_align_shared_lines(shared_lines.as_py()) for shared_lines in pairs],
            pa.list_(pa.int32()),
        )

    doc_key = ["doc_id", "version"]
    trimmed_line = F.btrim("line", F.lit(_LINE_WHITESPACE))
    doc_lines = materialize(
        docs.select("doc_id", version().alias("version"), "text")
        .select(*doc_key, F.posexplode(F.split("text", "\n")).alias("number", "line"))
        .filter(F.col("doc_id").isNotNull() & (trimmed_line != ""))
        .groupBy(
            *doc_key,
            F.xxhash64(trimmed_line).alias("hash"),
            F.octet_length(trimmed_line).alias("bytes"),
        )
        .agg(F.collect_set("number").alias("numbers"))
    )
    is_rare = F.col("holders") <= max_doc_frequency
    first_occurrences = materialize(
        doc_lines.groupBy("hash", "bytes")
        .agg(
            F.count("*").alias("holders"),
            F.min(F.struct(F.struct(*doc_key).alias("key"), "numbers")).alias("first"),
        )
        .filter("holders > 1")
        .select(
            "hash",
            "bytes",
            "holders",
            "first.key",
            F.when(is_rare, F.col("first.numbers")).alias("first_numbers"),
        )
    )
    joined = salted_join(
        doc_lines,
        first_occurrences,
        first_occurrences.select("hash", "bytes", "holders"),
        "doc_id",
    )
    duplicates = joined.filter(F.struct(*doc_key) != F.col("key"))
    aligned = (
        duplicates.filter(is_rare)
        .groupBy(*doc_key, "key")
        .agg(F.collect_list(F.struct("numbers", "first_numbers")).alias("shared"))
        .select(*doc_key, align_lines("shared").alias("numbers"))
    )
    matched = aligned.union(duplicates.filter(~is_rare).select(*doc_key, "numbers"))
    return matched.groupBy(*doc_key).agg(
        F.flatten(F.collect_list("numbers")).alias("matched")
    )


def _remove_matched_blocks(
    text: str, matched: set[int], min_chars: int
) -> tuple[str, list[int]]:
    """Remove runs of matched lines with at least ``min_chars`` characters; return the text and removed line numbers."""
    lines = text.split("\n")
    lengths = {
        number: length
        for number, line in enumerate(lines)
        if (length := len(line.strip(_LINE_WHITESPACE)))
    }
    blocks = [
        list(run)
        for is_matched, run in groupby(lengths, matched.__contains__)
        if is_matched
    ]
    blocks = [block for block in blocks if sum(map(lengths.get, block)) >= min_chars]
    removed = {number for block in blocks for number in range(block[0], block[-1] + 1)}
    return "\n".join(
        line for number, line in enumerate(lines) if number not in removed
    ), sorted(removed)


def dedup_lines(
    docs: DataFrame,
    max_doc_frequency: int = MAX_DOCUMENT_FREQUENCY,
    min_block_chars: int = MIN_BLOCK_CHARS,
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and add ``removed_lines``, their zero-based line numbers.

    Lines are compared after trimming whitespace. Blank lines never match and are removed only inside a block. Blocks
    shorter than ``min_block_chars`` are treated as coincidental and kept. The first document containing a line keeps
    every occurrence of it. Later documents lose every occurrence of an aligned line and may end up blank.

    Null or empty texts and rows with a null id are unchanged. Rows with the same id and text count as one document and
    get the same result; different texts under one id are separate documents, ordered by hash.
    """

    def remove_blocks(text: pa.Scalar, matched: pa.Scalar) -> tuple:
        return _remove_matched_blocks(
            text.as_py(), set(matched.as_py()), min_block_chars
        )

    return rewrite(
        docs,
        find_matched_lines(docs, max_doc_frequency),
        remove_blocks,
        "removed_lines array<int>",
    )
