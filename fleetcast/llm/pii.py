"""Detect and mask PII with a semi-Markov conditional random field (CRF) on top of exact patterns.

The patterns detect PII that has a fixed format. The model adds names, street addresses, dates of birth, identity and
account numbers, secrets, and the phone numbers, cards and addresses that the patterns miss. It is fitted on a
bounded sample and broadcast, and tagging is a single map-only step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.frames import broadcast_model, iter_text_slices, sample_training_rows
from fleetcast.llm.pii_examples import generate_synthetic_examples
from fleetcast.llm.pii_features import Tokens, regions
from fleetcast.llm.pii_patterns import Span, find_base_spans
from fleetcast.llm.segment_crf import SegmentCrf

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "name",
    "address",
    "birth_date",
    "national_id",
    "bank_account",
    "secret",
)

TRAINING_EXAMPLES = 5000

# Batch sizes: bytes of text per tokenization batch, and tokens per candidate-scoring batch.
_TAGGED_BYTES, _SCORED_TOKENS = 1 << 19, 1 << 14


def fit_model(examples: DataFrame, max_examples: int = TRAINING_EXAMPLES) -> SegmentCrf:
    """Fit the CRF on at most ``max_examples`` hash-sampled rows of sentence-length ``text`` and its ``spans``.

    A span is a struct of ``kind`` (one of ``KINDS``), ``start`` and ``end``. Spans that do not match a candidate
    segment are ignored.
    """
    valid_examples = examples.filter("text IS NOT NULL AND spans IS NOT NULL").select(
        "text", "spans"
    )
    rows = sample_training_rows(
        valid_examples, max_examples, F.xxhash64("text", "spans")
    ).collect()
    tokens = Tokens((row.text, 0, len(row.text)) for row in rows)
    segments = tokens.segments()

    label_by_span = {
        (i, span.start, span.end): KINDS.index(span.kind)
        for i, row in enumerate(rows)
        for span in row.spans
    }
    key_columns = (
        segments.sequence,
        tokens.starts[segments.start],
        tokens.ends[segments.start + segments.length - 1],
    )
    labels = np.array(
        [
            label_by_span.get(key, -1)
            for key in zip(*(column.tolist() for column in key_columns))
        ]
    )

    model = SegmentCrf(len(KINDS))
    model.fit(
        replace(
            segments,
            start=segments.start - np.searchsorted(tokens.stretch, segments.sequence),
        ),
        labels,
    )
    return model


def predict_spans(model: SegmentCrf, texts: list[str]) -> Iterator[tuple[int, Span]]:
    """Yield ``(text index, span)`` for each span in the highest-scoring labelling of the texts."""
    text_regions = [
        (index, *region) for index, text in enumerate(texts) for region in regions(text)
    ]
    tokens = Tokens((texts[index], start, stop) for index, start, stop in text_regions)
    batches = (
        tokens.segments(offset, offset + _SCORED_TOKENS)
        for offset in range(0, len(tokens.texts), _SCORED_TOKENS)
    )
    for kind, start, end in model.best_labelling(
        [segment for batch in batches for segment in model.promising(batch)]
    ):
        span = Span(KINDS[kind], int(tokens.starts[start]), int(tokens.ends[end - 1]))
        yield text_regions[tokens.stretch[start]][0], span


def _drop_covered_spans(spans: list[tuple]) -> list[tuple]:
    selected, max_end = [], 0
    for kind, start, end, is_base in sorted(
        spans, key=lambda span: (span[1], not span[3])
    ):
        if is_base or end > max_end:
            selected.append((kind, start, end, is_base))
            max_end = max(max_end, end)
    return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0])))


def _tag_texts(model: SegmentCrf, batch: pa.Array) -> Iterator[tuple[str, list[tuple]]]:
    """Yield each text with its spans as ``(kind, start, end, is_base)`` tuples."""
    for texts in (
        batch[rows].fill_null("").to_pylist()
        for rows in iter_text_slices(batch, _TAGGED_BYTES)
    ):
        spans_by_text = [
            [(*span, True) for span in find_base_spans(text)] for text in texts
        ]
        for index, span in predict_spans(model, texts):
            spans_by_text[index].append((*span, False))
        yield from zip(texts, map(_drop_covered_spans, spans_by_text))


def _broadcast_pii_model(docs: DataFrame, model: SegmentCrf | None) -> Broadcast:
    return broadcast_model(
        docs.sparkSession,
        model or fit_model(generate_synthetic_examples(docs, TRAINING_EXAMPLES)),
    )


def find_personal_data(docs: DataFrame, model: SegmentCrf | None = None) -> DataFrame:
    """Add ``spans``: each span's ``kind``, ``start`` and ``end`` in code points, and ``base`` (found by a pattern).

    Spans are sorted by start, then by ``KINDS`` order. Base spans are always kept, even if they overlap; model spans
    are added unless a base span covers them. If no ``model`` is given, one is fitted on synthetic examples generated
    from ``docs``. A null or empty text has no spans. Runtime is linear in text length, and identical texts get
    identical spans.
    """
    broadcast_crf = _broadcast_pii_model(docs, model)
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, base: boolean>>")
    def find_pii_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _tag_texts(broadcast_crf.value, texts)],
            pa.list_(span_type),
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on the spans.
    return docs.withColumn("spans", find_pii_spans.asNondeterministic()("text"))


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def mask_personal_data(docs: DataFrame, model: SegmentCrf | None = None) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts and texts without spans are unchanged.
    """
    broadcast_crf = _broadcast_pii_model(docs, model)

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        masked = [
            _mask_spans(text, spans) if spans else None
            for text, spans in _tag_texts(broadcast_crf.value, texts)
        ]
        return pa.array(masked, pa.string())

    return docs.withColumn("text", F.coalesce(mask_texts("text"), "text"))
