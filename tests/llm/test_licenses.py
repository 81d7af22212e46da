from random import Random

import pytest

from fleetcast.llm import licenses, queries
from fleetcast.llm.license_templates import TEMPLATES, Template
from tests.llm.corpus import (
    make_documents,
    prose,
    collect_sorted_rows,
    with_conflicting_columns,
)

INDEX = licenses.TemplateIndex()


def test_each_template_matches_only_its_own_license_at_any_offset():
    for i, (license_id, text) in enumerate(TEMPLATES):
        prefix = prose(i, 1 + i * 7 % 90) + " "
        assert INDEX.scan(f"{prefix}{text}. {prose(1, 9)}".encode()) == [
            (license_id, 1, len(prefix), len(prefix + text))
        ]


def test_edited_templates_match_brute_force_containment():
    def make_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    rng = Random(0)
    templates = [
        Template(str(size), prose(size, size)) for size in (12, 27, 28, 60, 104, 300)
    ]
    index = licenses.TemplateIndex(templates)
    outcomes = set()
    for seed in range(300):
        license_id, text = rng.choice(templates)
        words = [word if rng.random() > 0.07 else "x" for word in text.split()]
        containment = len(make_shingles(words) & make_shingles(text.split())) / len(
            make_shingles(text.split())
        )
        matches = index.scan(
            f"{prose(seed + 1000, seed)} {' '.join(words)} {prose(2000, 40)}".encode()
        )
        assert [match[:2] for match in matches] == [(license_id, containment)] * (
            containment >= 0.8
        )
        outcomes.add(containment >= 0.8)
    assert outcomes == {True, False}


@pytest.mark.parametrize(
    "notices",
    [
        [("MIT", "Released under the MIT License")] * 5,
        [
            ("MIT", "SPDX-License-Identifier: MIT"),
            ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
        ],
        [
            ("GPL-2.0", "GNU General Public License, version 2"),
            ("GPL-3.0", "GNU General Public License, version 3"),
        ],
    ],
)
def test_finds_all_adjacent_notices_with_shared_words(notices):
    for offset in range(20):
        text = ". ".join([prose(1, offset), *(notice for _, notice in notices)])
        assert [
            (match.license, text[match.start : match.end])
            for match in INDEX.scan(text.encode())
        ] == notices


def test_band_count_meets_target_false_negative_rate():
    num_bands = licenses.required_band_count(0.15, 1e-6)
    assert (
        (1 - 0.15**licenses.BAND_ROWS) ** num_bands
        <= 1e-6
        < (1 - 0.15**licenses.BAND_ROWS) ** (num_bands - 1)
    )
    with pytest.raises(ValueError, match="at least 3 words"):
        licenses.TemplateIndex([Template("MIT", "MIT License")])


def test_sample_documents_match_substring_search(spark, corpus_dir, texts):
    phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    expected = [
        (doc_id, [name for name in phrases if phrases[name] in text])
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted_rows(
            queries.license_notices(spark, corpus_dir), "doc_id", "licenses"
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    notice = "“ALL\xa0RIGHTS\n * reserved” — cc by-sa 4.0, all rights reserved"
    rows = [
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (4, f"{prose(1, 200_000)} {notice}"),
        (None, "All rights"),
    ]
    result_df = licenses.scan_licenses(
        with_conflicting_columns(make_documents(spark, rows))
    )
    result_df = result_df.selectExpr("doc_id", "licenses", "size(matches)")
    license_ids = ["All-Rights-Reserved", "CC-BY-SA-4.0"]
    assert collect_sorted_rows(result_df) == [
        (1, [], 0),
        (2, [], 0),
        (3, license_ids, 3),
        (3, license_ids, 3),
        (4, license_ids, 3),
        (None, [], 0),
    ]
    assert licenses.scan_licenses(make_documents(spark, [])).collect() == []
