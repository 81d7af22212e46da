"""Generate synthetic labelled examples for the PII model when no annotated data is available.

Fake PII and hard negatives (similar-looking values that are not PII) are embedded in words sampled from the corpus.
All values are random.
"""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.frames import sample_training_rows
from fleetcast.llm.pii_features import WORD_CLASSES
from fleetcast.llm.pii_patterns import Span, extract_digits, passes_luhn

# Placeholders: # is a digit, ~ a hex digit, ^ an uppercase letter, ? a letter or digit, {...} a word from that class.
_DATE_FORMATS = ["19##-0#-1#", "20##-1#-2#", "##/##/19##", "#/##/20##", "##.##.19##"]
_DATE_FORMATS += ["{day} {Month} 19##", "{Month} {day}, 19##"]
_CARD_FORMATS = [
    "4" + "#" * 15,
    "5### #### #### ####",
    "4###-####-####-####",
    "37## ###### #####",
    "3" + "#" * 14,
]
_SERIAL_FORMATS = ["##########", "######", "978-#-###-#####-#", "^^-####", "####-####"]
_KEY_FORMATS = ["~" * 32, "~" * 40, "~" * 64, "?" * 24, "?" * 40]
_PHONE_FORMATS = [
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    "0## #### ####",
    "1-###-###-####",
]
_INTERNATIONAL_PHONE_FORMATS = [
    "+# (###) ###-####",
    "+## ## #### ####",
    "+# ###-###-####",
    "+## ### #######",
    "+###########",
]

# Each entry is (kind, context prefixes, value formats). A kind of None marks a hard negative.
EXAMPLE_TEMPLATES = [
    (
        "email",
        ["", "write to "],
        [
            "{word}.##@{word}.com",
            "{word} [at] {word} [dot] org",
            "{word} (at) {word}.net",
        ],
    ),
    (
        "ip",
        ["", "from "],
        ["{byte}.{byte}.{byte}.{byte}", "2001:db8:~~~~::~~~", ":".join(["~~~~"] * 8)],
    ),
    ("card", ["", "", "card "], _CARD_FORMATS),
    ("phone", ["", "", "call ", "Tel: "], _PHONE_FORMATS),
    ("phone", ["", "", "phone "], _INTERNATIONAL_PHONE_FORMATS),
    (
        "phone",
        ["{phone} ", "{Phone}: ", "call me at "],
        ["##########", "### ### ####", "0### ######", "###-####"],
    ),
    (
        "name",
        ["", "by ", "with "],
        [
            "{Given} {Word}",
            "{Given} {Word}",
            "{Given} ^. {Word}",
            "{Given} {Word}-{Word}",
        ],
    ),
    (
        "name",
        ["Mr. ", "Mrs. ", "Dr. ", "{Title} "],
        ["{Word}", "{Word} {Word}", "{Given} {Word}"],
    ),
    (
        "name",
        ["my name is ", "{Person}: ", "Dear ", "signed by "],
        ["{Word} {Word}", "{Given} {Word}"],
    ),
    (
        "address",
        ["", "at "],
        [
            "{house} {Word} {Street}",
            "{house} {Word} {Word} {Street}",
            "{Word}straße {house}",
        ],
    ),
    ("national_id", ["", "SSN ", "social security number: "], ["###-##-####"]),
    (
        "bank_account",
        ["", "IBAN "],
        ["^^## #### #### #### #### ##", "^^" + "#" * 20, "^^## ^^^^ #### #### #### ##"],
    ),
    (
        "birth_date",
        ["born ", "born on ", "date of birth: ", "{Birth}: ", "DOB "],
        _DATE_FORMATS,
    ),
    (
        "secret",
        [
            '{secret} = "',
            "{secret}: ",
            "{secret}=",
            "{secret} = '",
            '"{secret}": "',
            "Bearer ",
        ],
        _KEY_FORMATS,
    ),
    (
        "secret",
        ["password: ", "password is ", 'password = "'],
        ["{Word}##{word}#", "{word}##", "^?#?a?#???#?"],
    ),
    ("secret", ["", "{secret} "], ["ghp_" + "?" * 36, "sk_live_" + "?" * 24]),
    (None, ["", "", "{reference} "], _CARD_FORMATS),
    (None, ["", "on ", "published ", "Updated: "], _DATE_FORMATS),
    (None, ["", "commit ", "{reference}: ", '{word} = "'], _KEY_FORMATS),
    (None, ["", "{reference} ", "{Reference}: "], _SERIAL_FORMATS),
    (
        None,
        ["", "version "],
        [
            "#.#",
            "#.##.#",
            "v#.#.#",
            "9##.###.#.3##",
            "#.#.###.####",
            "##:##",
            "##:##:##",
            "^#",
        ],
    ),
    (
        None,
        ["", "in ", "$"],
        [
            "#",
            "##",
            "###",
            "19##",
            "#,###",
            "##.##",
            "## %",
            "## ## ##",
            "### ###",
            "{word}#",
        ],
    ),
    (
        None,
        ["", "the ", "by ", "in "],
        ["{Word} {Word}", "{Word} {Word} {Word}", "^^^ {Word} {Word}", "^^ ^^-^^ #.#"],
    ),
    (
        None,
        ["", "the ", ". "],
        ["{house} {Word} {Word}", "{Word} {Word}, {Word} #.#", "{Word} {house}"],
    ),
]

_ALPHABETS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "?": string.ascii_letters + string.digits,
}
_MONTHS = "january february march april may june july august september october november december".split()
_NUMBER_RANGES = {
    "byte": range(256),
    "day": range(1, 29),
    "house": [*range(1, 120), *range(120, 3000, 40)],
}
_FILLER_WORDS = "We wrote to the office about it last week, and they said that an answer is on its way. Thank you.".split()
_PLACEHOLDER = re.compile(r"\{(\w+)\}|[#~^?]")

_SOURCE_TEXT_CHARS = 160
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def _fill_template(template: str, words: list[str], rng: Random) -> str:
    choices = WORD_CLASSES | _NUMBER_RANGES | {"month": _MONTHS, "word": words}

    def fill_placeholder(placeholder: re.Match) -> str:
        if not placeholder[1]:
            return rng.choice(_ALPHABETS[placeholder[0]])
        word = str(rng.choice(choices[placeholder[1].lower()])).strip(".,")
        return word.capitalize() if placeholder[1].istitle() else word.lower()

    return _PLACEHOLDER.sub(fill_placeholder, template)


def synthesize_example(words: list[str], rng: Random) -> tuple[str, list[Span]]:
    """Return a short text built from ``words`` and two random, possibly adjacent values, along with its PII spans."""
    text, spans = "", []
    for _ in range(2):
        start = rng.randrange(len(words))
        text += "".join(
            word + " " for word in words[start : start + rng.choice([0, 2, 4])]
        )
        kind, prefixes, formats = rng.choice(EXAMPLE_TEMPLATES)
        prefix = _fill_template(rng.choice(prefixes), words, rng)
        value_format = rng.choice(formats)
        value = _fill_template(value_format, words, rng)
        while value_format in _CARD_FORMATS and passes_luhn(extract_digits(value)) != (
            kind == "card"
        ):
            value = _fill_template(value_format, words, rng)
        text += prefix + value
        if kind:
            spans.append(Span(kind, len(text) - len(value), len(text)))
        text += (
            prefix[-1] + " "
            if prefix.endswith(("'", '"'))
            else rng.choice([" ", " ", " ", ", ", ". ", "\n"])
        )
    return text + " ".join(words[: rng.choice([0, 2])]), spans


def generate_synthetic_examples(
    docs: DataFrame, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans``, using context words from up to ``count`` sampled documents."""
    snippets = docs.select(
        "doc_id", F.substring("text", 1, _SOURCE_TEXT_CHARS).alias("words")
    )
    passages = [
        row.words or ""
        for row in sample_training_rows(
            snippets, count, F.xxhash64("doc_id", "words")
        ).collect()
    ]
    word_lists = [
        [word for word in passage.split() if word.rstrip(".,").isalpha()]
        for passage in passages
    ]
    word_lists, rng = [*filter(None, word_lists), _FILLER_WORDS], Random(seed)
    texts, spans = zip(
        *(
            synthesize_example(word_lists[i % len(word_lists)], rng)
            for i in range(count)
        )
    )
    return docs.sparkSession.createDataFrame(
        pa.table({"text": texts, "spans": pa.array(spans, _SPANS_TYPE)})
    )
