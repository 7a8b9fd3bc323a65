"""Tests for license matching, using brute-force search and notices edited for testing."""

import re
from itertools import combinations, pairwise, starmap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from glycotrace.llm.license_texts import PHRASES, TEMPLATES, LicenseTemplate
from glycotrace.llm.licenses import LicenseMatcher, scan_licenses
from glycotrace.llm.suffix_automaton import SuffixAutomaton
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import records

MATCHER = LicenseMatcher()
MIT = next(
    template.text for template in TEMPLATES if template.key == "without restriction"
)


def reference_phrase_matches(text: str | None) -> tuple[int, list[tuple[str, int]]]:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    return len(words), [
        (label, i)
        for i in range(len(words))
        for phrase, label in PHRASES.items()
        if words[i : i + phrase.count(" ") + 1] == phrase.split()
    ]


def scan_notice_labels(text: str) -> list[str]:
    return [label for label, *_ in MATCHER.scan(text.encode())["notices"]]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*" ".join(PHRASES).split(), "CC", "é", " ", "-", "_", "\n"])
    )
)
def test_phrases_match_reference_on_random_text(fragments):
    scan = MATCHER.scan(" ".join(fragments).replace("  ", "").encode())
    assert (scan["n_words"], scan["phrases"]) == reference_phrase_matches(
        " ".join(fragments).replace("  ", "")
    )


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_equal_brute_force_search(sequences, text):
    automaton = SuffixAutomaton(sequences)
    actual = {
        (end, *location): length
        for end, state, longest in automaton.matching_statistics(text, 2)
        for location, length in automaton.occurrences(state, longest, 2).items()
    }
    assert actual == {
        (end, seq_index, seq_end): length
        for end in range(len(text) + 1)
        for seq_index, sequence in enumerate(sequences)
        for seq_end in range(len(sequence) + 1)
        for length in range(2, seq_end + 1)
        if text[:end].endswith(sequence[seq_end - length : seq_end])
    }


def test_each_template_matches_only_its_own_label():
    for template in TEMPLATES:
        assert scan_notice_labels(
            f"{generate_prose(1, 30)}\n{template.text}\n{generate_prose(2, 30)}"
        ) == [template.label]


def test_matches_are_chained_across_edits():
    edited = (
        MIT.replace("any person", "all good men")
        .replace("merge,", "")
        .replace("\n", "\n #")
    )
    text = f"é😀 {edited} The end."
    ((label, start, end, coverage),) = MATCHER.scan(text.encode())["notices"]
    assert (label, text[start:end]) == ("mit", edited.removesuffix(":"))
    assert coverage == pytest.approx(1 - 3 / len(re.findall(r"\w+", MIT)))


def test_ignores_fragments_and_unknown_licenses():
    words = MIT.split()
    assert not scan_notice_labels(
        " ".join([*words[:35], generate_prose(3, 40), *words[35:]])
    )
    assert not scan_notice_labels(" ".join([*words[35:], *words[:35]]))
    assert not scan_notice_labels("Licensed under the Example License, Version 2.0")
    assert (
        scan_notice_labels("Released under the MIT License. " * 2000) == ["mit"] * 2000
    )


def test_ignores_mentions_and_detects_spdx_tags():
    assert not scan_notice_labels(
        "You may also want to read the GNU Affero General Public License first."
    )
    assert not scan_notice_labels(
        "a work licensed under version 3 of the GNU Affero General Public License"
    )
    assert scan_notice_labels(
        "Released under the terms of the GNU Affero General Public License"
    ) == ["agpl"]
    tags = "// SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: CC-BY-SA-4.0"
    assert scan_notice_labels(tags) == ["mit", "cc-by-sa"]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 17), st.integers(3, 6), st.integers(1, 6)), max_size=7
    )
)
def test_best_chain_matches_exhaustive_search(spans):
    template_words = [f"w{pos}" for pos in range(20)]
    words = []
    matches = []
    for start, length, gap_length in spans:
        excerpt = template_words[start : start + length]
        matches.append(
            (len(words), len(words) + len(excerpt), start, start + len(excerpt))
        )
        words += excerpt + ["other"] * gap_length

    def can_chain(prev: tuple, curr: tuple) -> bool:
        return curr[0] - prev[1] <= 4 and curr[2] - prev[3] <= 4 and curr[3] > prev[3]

    chains = (chain for size in range(8) for chain in combinations(matches, size))
    max_covered = max(
        len({pos for *_, start, end in chain for pos in range(start, end)})
        for chain in chains
        if all(starmap(can_chain, pairwise(chain)))
    )
    template = LicenseTemplate("own", "", " ".join(template_words))
    scan = LicenseMatcher([template], {}, max_gap=4, min_coverage=0).scan(
        " ".join(words).encode()
    )
    assert (
        max((coverage for *_, coverage in scan["notices"]), default=0)
        == max_covered / 20
    )


def test_custom_templates_on_edge_case_rows(spark):
    matcher = LicenseMatcher(
        [LicenseTemplate("house", "staff", "for use by staff only")], {}
    )
    df = documents(
        spark, [*EDGE_CASE_ROWS, (77, "For use by STAFF only!")], clashing=True
    )
    scans = records(scan_licenses(df, matcher))
    assert len(scans) == len(EDGE_CASE_ROWS) + 1
    assert [(scan["doc_id"], scan["notices"]) for scan in scans if scan["notices"]] == [
        (77, [{"label": "house", "start": 0, "end": 21, "coverage": 1.0}])
    ]
