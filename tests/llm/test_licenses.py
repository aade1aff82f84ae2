"""Tests for license scanning, validated against a naive phrase search and handwritten notices."""

import re

import pytest

from matchrank.llm.licenses import match_templates, scan_licenses
from matchrank.llm.token_automata import TokenAutomaton
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import table

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# A BSD notice with a fictional copyright holder.
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
   disclaimer.
*  Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE EXAMPLE TEAM AND CONTRIBUTORS "AS IS"."""
ENDORSEMENT = """3. Neither the name of The Example Team nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """


def reference_license_scan(doc_id, text):
    words = [
        word.decode()
        for word in re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
    ]
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_phrase_scan_matches_naive_search(spark, sample_rows):
    rows = [
        *sample_rows,
        (
            9100,
            "CC-BY-NC cc_by_nc, under\nthe MIT License; Apache License, Version 2.0",
        ),
        (9101, "ends under the"),
        (
            9102,
            "mit license, under the mit licenses, cc by ncé, apache license version 20",
        ),
    ]
    scanned = scan_licenses(table(spark, rows))
    assert_rows(
        scanned.drop("labels", "score"), [reference_license_scan(*row) for row in rows]
    )
    for row in collect_rows(scanned):
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def test_templates_require_all_mandatory_text(spark):
    expected = {
        BSD.format(""): "bsd-2-clause",
        BSD.format(ENDORSEMENT): "bsd-3-clause",
        BSD.format("").replace("must retain", "may retain"): "",
        BSD.format("").replace("are permitted", "are not permitted"): "",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "Released under GPL v2. All rights reserved.": "all-rights-reserved,gpl-2",
        "Distributed under the terms of the MIT licence": "mit",
        "They studied at MIT and hold a license.": "",
    }
    scanned = scan_licenses(table(spark, enumerate(expected)))
    assert_rows(scanned.select("doc_id", "labels"), enumerate(expected.values()))


def test_bsd_matches_copyright_holder_of_any_length(spark):
    # Fictional copyright holders whose names contain the first words of the template text that follows them.
    holders = [
        "the Example Team, known as neither North nor the South Lab, Dept. of Tests "
        * n
        for n in (1, 300)
    ]
    notices = {BSD.format(""): "bsd-2-clause", BSD.format(ENDORSEMENT): "bsd-3-clause"}
    expected = {
        re.sub("(?i)the example team", name, text): notices[text]
        for text in notices
        for name in holders
    }
    scanned = scan_licenses(table(spark, enumerate(expected)))
    assert_rows(scanned.select("doc_id", "labels"), enumerate(expected.values()))


def test_unbounded_region_ends_at_next_literal_in_same_document(spark):
    texts = [
        "a x e y e f e f",
        "a x y",
        "z e f",
        "a x e",
        "f",
        "a e f",
        "a x e f a y e f",
    ]
    actual = collect_rows(
        match_templates(
            table(spark, enumerate(texts)).coalesce(1), [("t", "a <<who:1->> e f")]
        )
    )
    matches = [
        (row["doc_id"], m["start"], m["end"], m["fixed_words"])
        for row in actual
        for m in row["matches"]
    ]
    assert sorted(matches) == [(0, 0, 6, 3), (6, 0, 4, 3), (6, 4, 8, 3)]


@pytest.mark.parametrize("markup", ["a <<x:1->>", "a <<x:1->> [[b]]", "<<x:0->> a"])
def test_unbounded_region_requires_literals_on_both_sides(markup):
    with pytest.raises(ValueError):
        TokenAutomaton.compile(markup, {})


def test_optional_and_replaceable_regions(spark):
    texts = ["a x e", "a b c x y e", "a b d x e", "a e", "a x y z e", "z a b x e"]
    actual = collect_rows(
        match_templates(
            table(spark, enumerate(texts)), [("t", "a [[b ((c|d))]] <<who:1-2>> e")]
        )
    )
    matches = {
        row["doc_id"]: [
            (m["start"], m["end"], m["fixed_words"]) for m in row["matches"]
        ]
        for row in actual
    }
    assert matches == {
        0: [(0, 3, 2)],
        1: [(0, 6, 4)],
        2: [(0, 5, 4)],
        3: [],
        4: [],
        5: [(1, 5, 2)],
    }


@pytest.mark.parametrize(
    "markup",
    ["", "[[a]]", "a [[b", "a ((b]]", "a | b", "<<x:1-2>> a", "a <<x>>", "a <<x:2-1>>"],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton.compile(markup, {})


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_and_null_text(spark, rows):
    assert_rows(
        scan_licenses(table(spark, rows)),
        [(1, 0, 0, None, None, "", "", 0.0)] * len(rows),
    )
