"""Licence notice detection with fuzzy matching that tolerates local edits.

A single suffix automaton indexes the words of all templates and phrases. One pass over a text finds
the longest match ending at each word. Long matches that occur in the same order in the text and in
a template are chained, and a chain that covers most of its template is reported as a notice.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from glycotrace.llm.batches import Columns, map_batches, to_columns
from glycotrace.llm.corpus import text_or_empty
from glycotrace.llm.license_texts import PHRASES, TEMPLATES, LicenseTemplate
from glycotrace.llm.suffix_automaton import SuffixAutomaton

MIN_MATCH = 3
MAX_GAP = 10
MIN_COVERAGE = 0.7

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SCAN_SCHEMA = """
    doc_id bigint, n_words bigint, phrases array<struct<label string, word bigint>>,
    notices array<struct<label string, start bigint, end bigint, coverage double>>"""


class _Match(NamedTuple):
    end: int
    template_end: int
    length: int


class _MatchChain(NamedTuple):
    """A chain of matches against one template; ``covered`` is a bitmask of its matched words."""

    start: int
    end: int
    template_end: int
    covered: int


class LicenseMatcher:
    """Detects ``templates`` by chaining partial matches, and ``phrases`` by exact match.

    Matches of at least ``min_match`` words are chained across gaps of at most ``max_gap`` inserted,
    deleted or substituted words. A chain must cover the template's key and at least ``min_coverage``
    of its words. When notices overlap, the one with the most matched and fewest missing words is kept.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        phrases: Mapping[str, str] = PHRASES,
        min_match: int = MIN_MATCH,
        max_gap: int = MAX_GAP,
        min_coverage: float = MIN_COVERAGE,
    ):
        sequences = [
            _words(text.encode()) for text in (*(t.text for t in templates), *phrases)
        ]
        if not all(sequences):
            raise ValueError("every template and phrase needs a word")
        self._automaton = SuffixAutomaton(sequences)
        self._labels = [*(template.label for template in templates), *phrases.values()]
        self._sizes = list(map(len, sequences))
        self._keys = [
            reduce(
                or_,
                (_key_bitmask(segment, words) for segment in template.key.split(",")),
            )
            for template, words in zip(templates, sequences)
        ]
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan(self, text: bytes) -> dict:
        words, phrases = _words(text), []
        # Per template, the longest match so far for each (text start, template start) pair.
        matches: dict[int, dict[tuple[int, int], _Match]] = defaultdict(dict)
        min_length = min([self._min_match, *self._sizes])
        for end, state, max_length in self._automaton.matching_statistics(
            words, min_length
        ):
            occurrences = self._automaton.occurrences(state, max_length, min_length)
            for (sequence_id, sequence_end), length in occurrences.items():
                is_full_match = length == self._sizes[sequence_id]
                is_template = sequence_id < len(self._keys)
                if is_full_match and not is_template:
                    phrases.append((self._labels[sequence_id], end - length))
                elif is_template and (is_full_match or length >= self._min_match):
                    matches[sequence_id][end - length, sequence_end - length] = _Match(
                        end, sequence_end, length
                    )
        notices = self._best_notices(matches)
        decoded = text.decode(errors="replace") if notices else ""
        word_spans = [word.span() for word in _WORD_PATTERN.finditer(decoded)]
        return {
            "n_words": len(words),
            "phrases": sorted(phrases, key=lambda phrase: phrase[1]),
            "notices": [
                (label, word_spans[start][0], word_spans[end - 1][1], coverage)
                for start, end, label, coverage in notices
            ],
        }

    def _best_notices(
        self, matches: Mapping[int, dict]
    ) -> list[tuple[int, int, str, float]]:
        candidates = []
        for template_id, template_matches in matches.items():
            size = self._sizes[template_id]
            key_mask = self._keys[template_id]
            for chain in self._chains(sorted(template_matches.values())):
                n_covered = chain.covered.bit_count()
                if (
                    n_covered >= self._min_coverage * size
                    and chain.covered & key_mask == key_mask
                ):
                    notice = (
                        chain.start,
                        chain.end,
                        self._labels[template_id],
                        n_covered / size,
                    )
                    candidates.append(
                        (size - 2 * n_covered, chain.end - chain.start, notice)
                    )
        notices: list[tuple[int, int, str, float]] = []
        for *_, notice in sorted(candidates):
            start, end = notice[:2]
            insert_index = bisect_left(notices, (end,))
            if not insert_index or notices[insert_index - 1][1] <= start:
                notices.insert(insert_index, notice)
        return notices

    def _chains(self, matches: list[_Match]) -> Iterator[_MatchChain]:
        """Yield the highest-coverage chain ending at each match, given matches sorted by end."""
        chains: list[_MatchChain] = []
        for end, template_end, length in matches:
            best = _MatchChain(
                end - length, end, template_end, _span_bitmask(template_end, length)
            )
            window_start = bisect_left(
                chains, end - length - self._max_gap, key=lambda chain: chain.end
            )
            for previous in reversed(chains[window_start:]):
                n_new_words = min(
                    length, end - previous.end, template_end - previous.template_end
                )
                if (
                    n_new_words > 0
                    and template_end - length - previous.template_end <= self._max_gap
                ):
                    covered = previous.covered | _span_bitmask(
                        template_end, n_new_words
                    )
                    if covered.bit_count() > best.covered.bit_count():
                        best = _MatchChain(previous.start, end, template_end, covered)
            chains.append(best)
            yield best


def scan_licenses(
    documents_df: DataFrame, matcher: LicenseMatcher | None = None
) -> DataFrame:
    """Scan each document's ``text`` with ``matcher``, returning one row per input row.

    ``phrases`` lists each phrase occurrence with the zero-based index of its first word.
    ``notices`` lists the matched templates with their ``start`` and ``end`` in code points and the
    fraction of the template covered. Both are empty for null or empty texts, and long texts are not
    truncated. Rows are processed independently, so duplicates and null ids pass through and empty
    input returns no rows. Other columns are ignored, and no shuffle is needed.
    """
    matcher = matcher or LicenseMatcher()

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        results = to_columns([matcher.scan(text) for text in batch["text"].to_pylist()])
        return {"doc_id": batch["doc_id"], **results}

    texts_df = documents_df.select(
        "doc_id", text_or_empty("text").cast("binary").alias("text")
    )
    return map_batches(texts_df, scan_batch, _SCAN_SCHEMA)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _span_bitmask(end: int, length: int) -> int:
    return (1 << end) - (1 << end - length)


def _key_bitmask(key: str, words: list[bytes]) -> int:
    key_words = _words(key.encode())
    for end in range(len(key_words), len(words) + 1):
        if words[end - len(key_words) : end] == key_words:
            return _span_bitmask(end, len(key_words))
    raise ValueError(f"the key {key!r} is not part of its template")
