"""Candidate span generation and segment-level feature extraction for PII detection.

Every PII format in the training data contains a digit, an at sign, colons, an API key prefix or two consecutive
capitalized words, or follows a secret, title or person cue word. Each text is scanned in full for these triggers, and
the segments around each match become candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from fleetcast.llm.pii_patterns import extract_digits, is_ip, passes_luhn
from fleetcast.llm.segment_crf import FEATURE_SLOTS, Segments
from fleetcast.llm.shingles import splitmix64

MAX_ENTITY_TOKENS = 8
CONTEXT_TOKENS = 4
# A word is at least one token, so this many words cover the context of any segment containing or following a trigger.
CONTEXT_WORDS = MAX_ENTITY_TOKENS + CONTEXT_TOKENS

# Gazetteer of words that introduce PII or are part of it, grouped by class.
WORD_CLASSES = {
    "title": "mr mrs ms dr prof herr frau madame monsieur señor señora".split(),
    "given": """ahmed alice amelia ana andrea anna antonio barbara camille carlos carmen charles chen claire daniel
        david elena elizabeth emily emma fatima francisco george hannah hans isabel ivan james jane javier jean
        jennifer jessica john josé joseph juan julia jürgen karen klaus laura linda lucas lucía luis marco maria marie
        mary michael mohammed nicolas olga olivia paul peter pierre priya richard robert sabine sarah sofia sophie
        stefan susan thomas ursula wei william yuki""".split(),
    "person": "name dear signed sincerely regards patient author nom nombre".split(),
    "street": "street st road rd avenue ave lane drive boulevard court rue calle avenida".split(),
    "phone": "phone tel telephone call mobile cell fax telefon téléphone teléfono".split(),
    "birth": "born birth birthday birthdate dob geboren geburtsdatum née naissance nacimiento".split(),
    "secret": "password passwd pwd secret token key api_key apikey access_token bearer passwort contraseña".split(),
    "identity": "ssn security passport".split(),
    "reference": "order invoice isbn version commit checksum sha256 md5 serial part ticket timestamp".split(),
}

_WORD_TO_CLASS = {word: name for name, words in WORD_CLASSES.items() for word in words}
_CUE_WORDS_PATTERN = "|".join(
    word for name in ("secret", "title", "person") for word in WORD_CLASSES[name]
)
# Use a single range for capitals outside the Basic Multilingual Plane; the regex would otherwise test them one by one.
_CAPITALS = (
    "".join(filter(str.istitle, map(chr, range(0x10000)))) + "\U00010400-\U0001f189"
)
_TRIGGER_PATTERNS = [
    re.compile(r"[\d@]\S*"),
    re.compile(r"[\[(]at[\])]"),
    re.compile(r":\w*+:"),
    re.compile(r"ghp_|sk_live_"),
    re.compile(rf"[{_CAPITALS}][^\W{_CAPITALS}]*+[^\S\n]++(?=[{_CAPITALS}])"),
    re.compile(r"assw(?:or[dt]|d)"),
    re.compile(rf"\b(?:{_CUE_WORDS_PATTERN})\b", re.IGNORECASE),
]
_CONTEXT = re.compile(rf"(\S*+)(?:\s++\S++){{0,{CONTEXT_WORDS}}}")
_TOKEN = re.compile(r"\[\w++\]|\(\w++\)|\+?\w++(?:[-.@/:+%!#$*]++\w++)*+|\S|\n")
_SHAPES = {
    ord(char): "9" if char.isdigit() else "A" if char.isupper() else "a"
    for char in filter(str.isalnum, map(chr, range(0x530)))
}
_REPEATS = re.compile(r"(.)\1+")
_LETTER_RUNS = re.compile(r"a+")


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield sorted, non-overlapping, word-aligned (start, stop) ranges around the PII triggers in a text."""
    start = stop = word_end = 0
    reversed_text = text[::-1]
    for pos in sorted(
        match.start()
        for pattern in _TRIGGER_PATTERNS
        for match in pattern.finditer(text)
    ):
        if pos < word_end:
            continue
        context_start = len(text) - _CONTEXT.match(reversed_text, len(text) - pos).end()
        if context_start > stop:
            if stop:
                yield start, stop
            start = context_start
        right_context = _CONTEXT.match(text, pos)
        word_end = right_context.end(1)
        stop = right_context.end()
    if stop:
        yield start, stop


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return a token's word, class, fine and coarse shape hashes, digit count, and word/lowercase/newline flags."""
    word = token.lower()
    shape = token.translate(_SHAPES)
    fine_shape, coarse_shape = _LETTER_RUNS.sub("a", shape), _REPEATS.sub(r"\1", shape)
    if "@" in token or is_ip(token):
        fine_shape = coarse_shape = "email" if "@" in token else "ip"
    elif token.count(":") > 2:
        fine_shape = coarse_shape = "colons"
    elif (
        "9" in coarse_shape
        and len(coarse_shape) > 3
        and coarse_shape.lower().count("a") > 1
    ):
        coarse_shape = "mixed" + "".join(sorted(set(coarse_shape)))
        fine_shape = f"mixed{len(token).bit_length()}"
    word_class = _WORD_TO_CLASS.get(
        word, "street" if word.endswith(("straße", "strasse", "weg", "platz")) else ""
    )
    hashes = [
        xxh3_64_intdigest(part.encode()) if part else 0
        for part in (word, word_class, fine_shape, coarse_shape)
    ]
    return (
        *hashes,
        shape.count("9"),
        len(token) > 1 or token.isalnum(),
        coarse_shape == "a",
        token == "\n",
    )


class Tokens:
    """Tokens and token features for (text, start, stop) regions, concatenated with newline padding between them."""

    def __init__(self, text_regions: Iterable[tuple[str, int, int]]) -> None:
        self.texts = ["\n"] * CONTEXT_TOKENS
        positions = [(0, 0, 0)] * CONTEXT_TOKENS
        for region_id, region in enumerate(text_regions):
            matches = list(_TOKEN.finditer(*region))
            self.texts += [match[0] for match in matches] + ["\n"] * CONTEXT_TOKENS
            positions += [(region_id, *match.span()) for match in matches] + [
                (region_id, 0, 0)
            ] * CONTEXT_TOKENS
        self.stretch, self.starts, self.ends = np.array(positions).T

        features_by_token = {
            token: _extract_token_features(token) for token in set(self.texts)
        }
        columns = np.array(
            [features_by_token[token] for token in self.texts], np.uint64
        ).T
        self.word, self.kind, self.exact, self.rough = columns[:4]
        digit_counts, is_word, is_lowercase, is_newline = columns[4:].astype(np.int64)
        self.is_word = is_word > 0
        padded_counts = np.pad(
            [digit_counts, is_word - is_lowercase, is_newline], ((0, 0), (1, 0))
        )
        self.digits, self.marked, self.breaks = padded_counts.cumsum(axis=1)
        self.cue = np.zeros_like(self.kind)
        for distance in range(CONTEXT_TOKENS, 0, -1):
            self.cue = np.where(
                prev_class := np.roll(self.kind, distance), prev_class, self.cue
            )

    def segments(self, first: int = 0, stop: int | None = None) -> Segments:
        """Return the candidate segments that start in the given token range.

        A candidate lies within one line, starts and ends on a word, and is not made up of lowercase words only.
        """
        start = np.repeat(
            np.flatnonzero(self.is_word[first:stop]) + first, MAX_ENTITY_TOKENS
        )
        end = np.minimum(
            start + np.arange(len(start)) % MAX_ENTITY_TOKENS + 1, len(self.texts)
        )
        is_single_line = self.breaks[end] == self.breaks[start]
        is_candidate = (
            self.is_word[end - 1]
            & is_single_line
            & (self.marked[end] > self.marked[start])
        )
        start = start[is_candidate]
        end = end[is_candidate]
        return Segments(
            self.stretch[start], start, end - start, self._features(start, end)
        )

    def _features(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        def hash_sequence(values: np.ndarray) -> np.ndarray:
            hashes = values[start]
            for pos in (start + offset for offset in range(1, MAX_ENTITY_TOKENS)):
                hashes = np.where(
                    pos < end, hashes * 31 + values.take(pos, mode="clip"), hashes
                )
            return hashes

        digit_counts = (self.digits[end] - self.digits[start]).astype(np.uint64)
        luhn = np.zeros_like(digit_counts)
        for row in np.flatnonzero((digit_counts >= 14) & (digit_counts <= 19)):
            luhn[row] = 1 + passes_luhn(
                extract_digits("".join(self.texts[start[row] : end[row]]))
            )
        fine_shape = hash_sequence(self.exact)
        coarse_shape = hash_sequence(self.rough)
        shape_class = self.rough + self.kind
        cue = self.cue[start]
        left_context = shape_class[start - 1]
        right_context = shape_class[end]
        features = [
            np.zeros_like(digit_counts),
            (end - start).astype(np.uint64),
            luhn,
            fine_shape + luhn,
            coarse_shape,
            coarse_shape + 3 * digit_counts + luhn,
            hash_sequence(shape_class),
            shape_class[start],
            shape_class[end - 1],
            cue,
            cue + coarse_shape,
            left_context,
            left_context + 3 * cue,
            left_context + 3 * shape_class[start],
            right_context,
            right_context + 3 * shape_class[end - 1],
        ]
        salts = splitmix64(np.arange(1, len(features) + 1, dtype=np.uint64))
        return (splitmix64(np.column_stack(features) + salts) % FEATURE_SLOTS).astype(
            np.int32
        )
