"""All names, numbers, addresses and keys in these tests are synthetic."""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetcast.llm import pii, queries
from fleetcast.llm.pii_examples import synthesize_example, generate_synthetic_examples
from fleetcast.llm.pii_features import WORD_CLASSES
from fleetcast.llm.pii_patterns import find_base_spans
from fleetcast.llm.segment_crf import SegmentCrf, Segments
from tests.llm.corpus import (
    make_documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return pii.fit_model(
        generate_synthetic_examples(
            queries.read_table(spark, corpus_dir, "documents"), pii.TRAINING_EXAMPLES
        )
    )


def find_reference_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_card_number(match):
        luhn_sum = sum(
            sum(map(int, str(d * (1 + i % 2))))
            for i, d in enumerate(reversed(extract_digits(match)))
        )
        return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@. -+(0é",
                "b.c",
                "@d.e",
                "1.2",
                ".255",
                ".256",
                ".007",
                "4111",
                "1111",
            ]
        )
    )
)
def test_base_spans_match_reference_regexes(parts):
    assert find_base_spans("".join(parts)) == find_reference_spans("".join(parts))


@pytest.mark.parametrize("seed", range(5))
def test_crf_marginals_and_decoding_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = SegmentCrf(2)
    candidates = [
        (start, length)
        for start in range(5)
        for length in (1, 2, 3)
        if start + length <= 5
    ]
    segments = Segments(
        np.zeros(len(candidates), int),
        *np.array(candidates).T,
        np.arange(len(candidates))[:, None],
    )
    crf.weights[: len(candidates)], crf.transitions = rng.normal(
        -0.5, 1, (len(candidates), 2)
    ), rng.normal(0, 1, (2, 2))

    def enumerate_labellings(min_start):
        yield []
        for row, (start, length) in enumerate(candidates):
            if start >= min_start:
                yield from (
                    [(row, kind), *rest]
                    for kind in (0, 1)
                    for rest in enumerate_labellings(start + length)
                )

    def score(labelling):
        adjacent_kinds = [
            (a, b)
            for (i, a), (j, b) in zip(labelling, labelling[1:])
            if sum(candidates[i]) == candidates[j][0]
        ]
        return sum(crf.weights[segment] for segment in labelling) + sum(
            crf.transitions[pair] for pair in adjacent_kinds
        )

    expected = np.zeros((len(candidates), 2))
    normalizer = sum(np.exp(score(labelling)) for labelling in enumerate_labellings(0))
    for labelling in enumerate_labellings(0):
        for segment in labelling:
            expected[segment] += np.exp(score(labelling)) / normalizer
    np.testing.assert_allclose(crf.marginals(segments)[0], expected, rtol=1e-4)
    best_spans = [
        (kind, candidates[row][0], sum(candidates[row]))
        for row, kind in max(enumerate_labellings(0), key=score)
    ]
    assert crf.best_labelling(crf.promising(segments)) == best_spans


def test_exact_span_precision_and_recall_on_held_out_examples(model):
    texts, spans = zip(
        *(
            synthesize_example(prose(seed, 20).split(), Random(seed + 1))
            for seed in range(1000)
        )
    )
    expected = {
        (index, span)
        for index, example_spans in enumerate(spans)
        for span in example_spans
    }
    predicted = set(pii.predict_spans(model, texts))
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_candidate_region_predictions_match_full_text_predictions(model, monkeypatch):
    # Synthetic keys and names that contain no digits.
    key = "gcAnADMaoOCkkCgLSYepraty"
    cases = [
        f'{change_case(cue)} = "{key}"'
        for cue in WORD_CLASSES["secret"]
        for change_case in (str.lower, str.upper)
    ]
    cases += [
        f"{title.capitalize()}{dot} Šimek"
        for title in WORD_CLASSES["title"]
        for dot in ("", ".")
    ]
    cases += [
        f"Bearer {key}",
        f"sk_live_{key}",
        f"password:{' ' * 60}{key * 3}",
        "Maria Żak",
        "Dear Иван Петров",
    ]
    cases += [
        synthesize_example(prose(seed, 20).split(), Random(seed + 1))[0]
        for seed in range(2000)
    ]
    filler = "and so it went on " * 5
    texts = [f"{filler}{case} {filler}" for case in cases]
    region_spans = list(pii.predict_spans(model, texts))
    monkeypatch.setattr(pii, "regions", lambda text: [(0, len(text))])
    assert region_spans == list(pii.predict_spans(model, texts))
    assert {key, "Šimek"} <= {
        texts[index][span.start : span.end] for index, span in region_spans
    }


def test_masking_depends_on_context(spark, model):
    cases = {
        "Please ask Dr. Okafor or Maria Lindqvist about it.": "Please ask Dr. [NAME] or [NAME] about it.",
        "I was born on 14/03/1982 and live at 27 Birch Road.": "I was born on [BIRTH_DATE] and live at [ADDRESS].",
        "Call (212) 555-0147 or write to jo@example.com today.": "Call [PHONE] or write to [EMAIL] today.",
        "pay +1 (202) 555-0188 4111111111111111 now": "pay [PHONE] [CARD] now",
        f'set token = "{"3fa9c1" * 6}" first': 'set token = "[SECRET]" first',
    }
    clean_texts = [
        f"see commit {'3fa9c1' * 6} too",
        "It was published 14/03/1982 in New York.",
    ]
    clean_texts.append("order 4111111111111112 left")
    result = pii.mask_personal_data(
        make_documents(spark, [*cases, *clean_texts]), model
    )
    assert [text for _, text in collect_sorted_rows(result, "doc_id", "text")] == [
        *cases.values(),
        *clean_texts,
    ]


def test_sample_documents_report_base_spans_and_clean_documents_report_none(
    spark, corpus_dir, texts
):
    for doc_id, *counts, digest, reported_spans in collect_sorted_rows(
        queries.personal_data(spark, corpus_dir)
    ):
        base_spans = sorted(
            find_reference_spans(texts[doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in pii.BASE_KINDS
        ]
        assert digest == sha256(
            ",".join(serialized_spans).encode()
        ).hexdigest() and set(serialized_spans) <= set(reported_spans.split(","))
        assert reported_spans.count("secret") == texts[doc_id].count('token = "')
        assert not reported_spans or re.search("[0-9]{2}", texts[doc_id])


def test_handles_edge_case_rows(spark, model):
    overlapping_text = "😀 1.2.3.4@a.b"
    long_text = "a" * 300_000 + " " + "7" * 300_000 + " " + "1 " * 20_000 + "or x@y.z"
    rows = [
        (1, None),
        (2, ""),
        (3, overlapping_text),
        (3, overlapping_text),
        (4, long_text),
        (None, "x@y.z"),
    ]
    result = collect_sorted_rows(
        pii.mask_personal_data(
            with_conflicting_columns(make_documents(spark, rows)), model
        ),
        "doc_id",
        "text",
    )
    assert result[:4] + result[5:] == [
        (1, None),
        (2, ""),
        (3, "😀 [EMAIL]"),
        (3, "😀 [EMAIL]"),
        (None, "[EMAIL]"),
    ]
    assert result[4][1].endswith("or [EMAIL]")
