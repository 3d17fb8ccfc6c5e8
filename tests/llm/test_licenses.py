"""Tests for license detection with inserted, modified or absent notices. All are synthetic."""

import textwrap
from itertools import permutations

import pytest

from hailmark.llm.license_texts import TEMPLATES
from hailmark.llm.licenses import CUE_PATTERN, LicenseScanner, scan_licenses
from hailmark.llm.queries import license_notices
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    create_documents_df,
    generate_text,
    read_rows,
)

SAMPLE_LINES = {
    "All rights reserved.": "LicenseRef-Proprietary",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}
TEMPLATE_CASES = [
    (name, index) for name, texts in TEMPLATES.items() for index in range(len(texts))
]


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, CUE_PATTERN)


def scan_notice_fields(scanner, text):
    fields = ("license", "confirmed", "missing_words", "added_words")
    return [
        tuple(notice[field] for field in fields) for notice in scanner.notices(text)
    ]


def test_detects_expected_licenses_in_sample_documents(spark, sample_dir):
    expected = {
        row["doc_id"]: sorted(
            name for line, name in SAMPLE_LINES.items() if line in row["text"]
        )
        for row in read_rows(sample_dir, "documents")
    }
    result = license_notices(spark, sample_dir).select("doc_id", "licenses")
    assert dict(result.collect()) == expected and any(expected.values())


@pytest.mark.parametrize(("name", "number"), TEMPLATE_CASES)
def test_identifies_each_template_regardless_of_surrounding_text(scanner, name, number):
    template = TEMPLATES[name][number]
    comment = textwrap.indent(
        textwrap.fill(template.upper(), 50, break_on_hyphens=False), " * "
    )
    for text in [
        template,
        *(
            f"{generate_text(n, 90)}\n{comment}\n{generate_text(n + 9, 90)}"
            for n in range(9)
        ),
    ]:
        assert scan_notice_fields(scanner, text) == [(name, True, [], [])]


@pytest.mark.parametrize(("name", "number"), TEMPLATE_CASES)
def test_bytes_saved_is_unaffected_by_surrounding_text_with_cues(scanner, name, number):
    template = TEMPLATES[name][number]
    (baseline,) = scanner.notices(template)
    for num_paragraphs in (1, 4, 8, 20):
        padding = " copyright ".join(
            generate_text(n, 62) for n in range(num_paragraphs)
        )
        text = f"{padding}\n{template}\n{padding}"
        assert scan_notice_fields(scanner, text) == [(name, True, [], [])]
        assert scanner.notices(text)[0]["bytes_saved"] == baseline["bytes_saved"]


def test_matching_template_ranks_first(scanner):
    words = (
        "this is free and unencumbered software released into the public domain".split()
    )
    assert scanner.rank([*generate_text(1, 50).split(), *words])[0][1] == "Unlicense"


def test_minor_edit_is_reported_and_material_edit_is_unconfirmed(scanner):
    text = TEMPLATES["MIT"][0]
    minor_edit = text.replace("person ", "individual ")
    material_edit = text.replace("hereby", "not hereby")
    assert scan_notice_fields(scanner, minor_edit) == [
        ("MIT", True, ["person"], ["individual"])
    ]
    assert scan_notice_fields(scanner, material_edit) == [("MIT", False, [], ["not"])]
    older_version = "Licensed under the Apache License, Version 1.1"
    assert scan_notice_fields(scanner, older_version) == [
        ("Apache-2.0", False, ["2.0"], [])
    ]


@pytest.mark.parametrize("copies", [20, 1000])
def test_reports_offset_of_each_repeated_notice(scanner, copies):
    line = "A component: Released under the MIT License.\n"
    actual = [
        (n["license"], n["confirmed"], n["start"])
        for n in scanner.notices(line * copies)
    ]
    assert actual == [
        ("MIT", True, n * len(line) + line.index("under")) for n in range(copies)
    ]


@pytest.mark.parametrize(("name", "number"), TEMPLATE_CASES)
def test_detects_both_adjacent_notices(scanner, name, number):
    for next_name, next_index in TEMPLATE_CASES:
        text = f"{TEMPLATES[name][number]}\n{TEMPLATES[next_name][next_index]}"
        assert scan_notice_fields(scanner, text) == [
            (name, True, [], []),
            (next_name, True, [], []),
        ]


def test_adjacent_notices_report_edits_independently(scanner):
    text = TEMPLATES["MIT"][0]
    expected = {
        text: ("MIT", True, [], []),
        text.replace("hereby", "not hereby"): ("MIT", False, [], ["not"]),
        text.replace("furnished", "").replace("substantial", "large"): (
            ("MIT", True, ["furnished", "substantial"], ["large"])
        ),
        text.replace("whom", "which"): ("MIT", True, ["whom"], ["which"]),
    }
    for variants in permutations(expected):
        assert scan_notice_fields(scanner, "\n".join(variants)) == [
            expected[variant] for variant in variants
        ]


def test_long_fragment_does_not_mask_notice_with_shorter_matching_runs(scanner):
    text = TEMPLATES["MIT"][0]
    fragment = text[: text.index("The above")]
    variant = text.replace("whom", "which")
    expected = [("MIT", True, ["whom"], ["which"])]
    assert (
        scan_notice_fields(scanner, f"{fragment}{' copyright' * 400} {variant}")
        == expected
    )


def test_material_insertion_near_either_end_is_attributed_to_notice(scanner):
    insertion = "not ever by whichever means"
    for word in ("hereby", "KIND"):
        text = TEMPLATES["MIT"][0].replace(word, f"{insertion} {word}")
        assert (
            scan_notice_fields(scanner, f"{text}\n{text}")
            == [("MIT", False, [], insertion.split())] * 2
        )


def test_ignores_clause_numbering_and_british_spelling(scanner):
    text = TEMPLATES["BSD-2-Clause"][0].replace(
        "Redistributions", "\n1. Redistributions"
    )
    assert scan_notice_fields(scanner, text) == [("BSD-2-Clause", True, [], [])]
    assert scan_notice_fields(scanner, "under the MIT licence") == [
        ("MIT", True, [], [])
    ]


def test_incidental_license_keywords_are_not_confirmed(scanner):
    text = "She renewed her driving license at MIT, with permission, under the old copyright law."
    assert not [notice for notice in scan_notice_fields(scanner, text) if notice[1]]


def test_reports_all_notice_offsets_in_very_long_text(spark):
    text = f"é😀 All rights reserved. {generate_text(1, 300_000)}{' license' * 5000} under the ISC License"
    scanned = (
        scan_licenses(create_documents_df(spark, [text, *EDGE_CASE_TEXTS]))
        .drop("text")
        .cache()
    )
    notices, *edge_case_notices = column(scanned, "notices")
    matched_texts = [text[notice["start"] : notice["stop"]] for notice in notices]
    assert matched_texts == ["All rights reserved", "under the ISC License"]
    assert edge_case_notices == [[]] * len(EDGE_CASE_TEXTS)


def test_custom_templates_must_match_cue_pattern(spark):
    custom_templates = {"House": ["Share this freely with friends"]}
    docs = create_documents_df(spark, ["Share this freely with friends!"])
    with pytest.raises(ValueError, match="no cue"):
        scan_licenses(docs, custom_templates)
    assert scan_licenses(docs, custom_templates, cues="freely").first().licenses == [
        "House"
    ]


def test_detects_multi_block_template_with_distant_cues():
    template = f"Example License {generate_text(1, 700)} under this license {generate_text(2, 700)}"
    text = f"{generate_text(3, 2000)}\n{textwrap.fill(template, subsequent_indent='# ')}\n{generate_text(4, 2000)}"
    (notice,) = LicenseScanner({"Example": [template]}, CUE_PATTERN).notices(text)
    assert (
        notice["confirmed"] and notice["missing_words"] == notice["added_words"] == []
    )
