"""Tests for prefix hashes, checked against direct string comparison."""

import random
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from glycotrace.llm.fingerprints import (
    BASES,
    MODULI,
    PrefixHashes,
    compare_spans,
    fingerprint_texts,
)
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, to_multiset
from tests.support import create_df, records


def reference_fingerprint(text: str) -> str:
    hashes = [0] * len(MODULI)
    for char in reversed(text):
        hashes = [
            (h * base + ord(char) + 1) % p for h, base, p in zip(hashes, BASES, MODULI)
        ]
    return "".join(f"{value:08x}" for value in (len(text), *hashes))


def test_fingerprints_match_reference_polynomial_hash(spark):
    rows = [*EDGE_CASE_ROWS, (20, "\U0010ffff" * 9000), (21, "\0"), (22, "\0\0")]
    actual = to_multiset(fingerprint_texts(documents(spark, rows, clashing=True)))
    expected = [
        (i, len(text or ""), reference_fingerprint(text or "")) for i, text, *_ in rows
    ]
    assert sorted(actual.elements(), key=str) == sorted(expected, key=str)
    assert fingerprint_texts(documents(spark, [])).isEmpty()


@settings(deadline=None, max_examples=40)
@given(st.text("ab", min_size=1, max_size=9), st.integers(0, 9999), st.randoms())
def test_common_extension_on_nearly_periodic_text(pattern, mismatch_pos, rng):
    text = (
        (pattern * 10_000)[:mismatch_pos]
        + "!"
        + (pattern * 10_000)[mismatch_pos + 1 : 10_000]
    )
    left, right = np.array(
        [[rng.randrange(10_001) for _ in range(20)] for _ in range(2)]
    )
    hashes = PrefixHashes(np.array(list(map(ord, text)), np.uint32))
    actual = hashes.common_extension(left, right, len(text) - np.maximum(left, right))
    assert list(actual) == [
        len(commonprefix([text[i:], text[j:]])) for i, j in zip(left, right)
    ]


def test_similarity_is_common_prefix_and_suffix_fraction(spark):
    cases = {
        ("abcdefgh", "abcXefgh"): (3, 4, 7 / 8),
        ("aaaa", "aaaaaa"): (4, 0, 4 / 6),
        ("😀é", "😀é"): (2, 0, 1),
        ("abc", None): (0, 0, 0),
        (None, ""): (0, 0, 1),
    }
    pairs = [(i, *pair) for i, pair in enumerate(cases)]
    df = create_df(spark, pairs, "i int, text string, b string")
    actual = [
        row["b"] for row in records(fingerprint_texts(df, ["b"], ["i"]).sort("i"))
    ]
    assert [tuple(result.values())[1:] for result in actual] == list(cases.values())
    assert [result["fingerprint"] for result in actual] == [
        reference_fingerprint(b or "") for _, b in cases
    ]


def test_compare_spans_handles_in_and_out_of_bounds_probes(spark):
    rng = random.Random(2)
    texts = [
        ["".join(rng.choices("a😀", k=i % n)) for n in (11, 12)] for i in range(30)
    ]
    probes = [
        (a, b, n) for a in (-1, 0, 3, 9) for b in (0, 2, 20) for n in (None, 0, 2, 5)
    ]
    df = spark.createDataFrame(
        [(i, *pair, probes if i else None) for i, pair in enumerate(texts)],
        "doc_id int, text string, other_text string,"
        "probes array<struct<start int, other_start int, length int>>",
    )
    results = [tuple(row.values()) for row in records(compare_spans(df))]
    assert len(results) == 29 * len(probes)
    for doc_id, a, b, n, equal, extension in results:
        text, other_text = texts[doc_id]
        in_bounds = 0 <= a <= len(text) and b <= len(other_text)
        assert extension == in_bounds * len(commonprefix([text[a:], other_text[b:]]))
        assert equal == (in_bounds and n is not None and n <= extension)
