"""Test the license scan against brute-force shingle containment."""

import re
from pathlib import Path

import pytest

from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    read_table_rows,
    words,
)
from tokenledger.llm import license_scan, queries
from tokenledger.llm.banding import bands_needed
from tokenledger.llm.license_notices import NOTICES
from tokenledger.llm.license_scan import find_licenses

RESERVED = "LicenseRef-All-Rights-Reserved"

# Directory of full license texts on Debian-based systems, and the expected license id for each file.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
FULL_TEXTS = {
    **{
        name: name
        for name in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    },
    **{name: f"{name}.0" for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()},
    **{"Artistic": "Artistic-1.0-Perl", "BSD": "BSD-3-Clause"},
}


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(tokens, tokens[1:], tokens[2:]))


def brute_force(rows, notices=NOTICES) -> list[tuple]:
    templates = [
        (name, shingles(text))
        for name, variants in notices.items()
        for text in variants
    ]
    best_scores = {}
    for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in rows):
        matches = [
            (name, doc_shingles & template, len(template - doc_shingles))
            for name, template in templates
            if len(doc_shingles & template) / len(template)
            >= (0.8 if len(template) >= 20 else 1)
        ]
        for name, matched, n_missing in matches:
            better_matches = (
                other
                for _, other, other_missing in matches
                if len(other) - other_missing > len(matched) - n_missing
            )
            if all(len(matched - other) > n_missing for other in better_matches):
                best_scores[doc_id, name] = max(
                    best_scores.get((doc_id, name), 0),
                    len(matched) / (len(matched) + n_missing),
                )
    return sort_rows((*key, containment) for key, containment in best_scores.items())


def detect_licenses(spark, texts: list[str]) -> list[set[str]]:
    matches = collect_sorted_rows(
        find_licenses(documents(spark, enumerate(texts))), "doc_id", "license"
    )
    return [
        {name for doc_id, name in matches if doc_id == index} - {RESERVED}
        for index in range(len(texts))
    ]


@pytest.mark.parametrize(("similarity", "rows"), [(0.125, 1), (0.5, 2), (0.8, 6)])
def test_bands_needed_returns_minimum_for_target_miss_rate(similarity, rows):
    bands = bands_needed(similarity, rows, 1e-4)
    band_miss_rate = 1 - similarity**rows
    assert band_miss_rate**bands <= 1e-4 < band_miss_rate ** (bands - 1)


def test_finds_all_notices_at_every_offset_and_handles_edge_case_rows(spark):
    templates = [template for variants in NOTICES.values() for template in variants]
    texts = [
        f"{generate_text(n, n)} {template.upper()} {generate_text(n % 3, 0)}"
        for template in templates
        for n in range(6)
    ]
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (-3, "two words"),
        (-4, f"{generate_text(20_000, 1)} {templates[0]}"),
    ]
    rows = [*enumerate(texts), *edge_case_rows, (None, templates[1]), (0, texts[0])]
    matches_df = find_licenses(documents(spark, rows))
    assert collect_sorted_rows(
        matches_df, "doc_id", "license", "containment"
    ) == brute_force(rows)
    assert find_licenses(documents(spark, [])).isEmpty()


def test_edited_notices_match_down_to_threshold_across_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(license_scan, "PASS_CHARACTERS", 500)
    notices = {name: [generate_text(62, name)] for name in ("first", "second")}
    rows = []
    for name in notices:
        for n_edits in range(7):
            edited = words(62, name)
            edited[5 : 5 + 8 * n_edits : 8] = ["changed"] * n_edits
            rows.append(
                (
                    len(rows),
                    f"{generate_text(30, n_edits)} {' '.join(edited)} {generate_text(30, 9)}",
                )
            )
    matches_df = find_licenses(documents(spark, rows), notices, band_rows=2)
    assert collect_sorted_rows(
        matches_df, "doc_id", "license", "containment"
    ) == brute_force(rows, notices)
    assert len(brute_force(rows, notices)) == 10


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system has no full license texts"
)
def test_full_text_matches_only_its_own_license(spark):
    names = [name for name in FULL_TEXTS if (SYSTEM_LICENSES / name).exists()]
    texts = [(SYSTEM_LICENSES / name).read_text() for name in names]
    assert detect_licenses(spark, texts) == [{FULL_TEXTS[name]} for name in names]


def test_detects_version_in_headers_tags_and_statements_and_ignores_mentions(spark):
    header = """ * Frob is free software: you may redistribute it and/or modify it under the terms of the
        * GNU {} Public License as published by the Free Software Foundation, either version {} of the
        * License, or (at your option) any later version. Frob is distributed in the hope that it helps."""
    bsd_2_clause = re.sub(r"\d\.", "*", NOTICES["BSD-2-Clause"][-2])
    cases = {
        header.format("General", 2): {"GPL-2.0"},
        header.format("Lesser General", 2.1): {"LGPL-2.1"},
        header.format("Affero General", 3)
        + header.format("General", 2): {"AGPL-3.0", "GPL-2.0"},
        bsd_2_clause: {"BSD-2-Clause"},
        "// SPDX-License-Identifier: LGPL-2.1-or-later": {"LGPL-2.1"},
        "SPDX-License-Identifier: MPL-2.0 SPDX-License-Identifier: BSD-3-Clause": {
            "MPL-2.0",
            "BSD-3-Clause",
        },
        "It is available under the GNU General Public License.": {"GPL"},
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0": {
            "CC-BY-NC-SA-4.0"
        },
        "We compare the GNU General Public License, version 3, with the MIT License and CC BY 4.0.": set(),
    }
    assert detect_licenses(spark, list(cases)) == list(cases.values())


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(documents(spark, []), {"MIT": ["MIT License"]})


def test_query_uses_no_python_udfs_and_matches_brute_force(spark, sample, capsys):
    matches_df = queries.license_matches(spark, sample)
    matches_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
    expected = brute_force(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample)
    )
    assert (
        expected
        and collect_sorted_rows(matches_df, "doc_id", "license", "containment")
        == expected
    )
