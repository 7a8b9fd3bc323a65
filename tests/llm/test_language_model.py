"""Tests for the interpolated n-gram model, checked against in-memory reference counts."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from glycotrace.llm import language_model, ngrams
from glycotrace.llm.ngrams import NgramCounts
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import session_setting, to_sorted_tuples

START, END = "start", "end"


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


def ngrams_per_token(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams of length 1 to `order` ending at each token."""
    padded = [START] * order + tokens(text)
    ends = range(order + 1, len(padded) + 1)
    return [[tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends]


class PlainCounts:
    def __init__(self, texts: list, order: int):
        ngrams = [
            ngram
            for text in texts
            for event in ngrams_per_token(text, order)
            for ngram in event
        ]
        self.ngrams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.uniform = 1 / (sum(len(ngram) == 1 for ngram in self.ngrams) + 1)

    def estimates(
        self, event: list[tuple], excluded: "PlainCounts"
    ) -> tuple[int, list[float]]:
        context_counts = [
            self.contexts[ngram[:-1]] - excluded.contexts[ngram[:-1]] for ngram in event
        ]
        bucket = max(
            (64 * n + c.bit_length() for n, c in enumerate(context_counts, 1) if c),
            default=0,
        )
        counts = [self.ngrams[ngram] - excluded.ngrams[ngram] for ngram in event]
        return bucket, [
            self.uniform,
            *(count / max(c, 1) for count, c in zip(counts, context_counts)),
        ]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_and_weights_match_reference_across_chunks_and_shards(spark, order):
    texts = [
        *(row[1] for row in EDGE_CASE_ROWS[:10]),
        *(generate_prose(seed % 40, 60) for seed in range(50)),
    ]
    df = documents(spark, enumerate(texts), clashing=True).repartition(5)
    is_training = F.col("doc_id") % 4 > 0
    training_texts = [t for i, t in enumerate(texts) if i % 4]
    weights = language_model.fit_mixture_weights(NgramCounts(df, is_training, order))
    counts = PlainCounts(training_texts, order)
    empty_counts = PlainCounts([], order)

    def probability(event: list[tuple], excluded: PlainCounts = empty_counts) -> float:
        bucket, estimates = counts.estimates(event, excluded)
        return weights[bucket] @ estimates

    scores_df = language_model.score_documents(df, is_training, order, shard_tokens=500)
    expected = [
        sum(math.log10(probability(e)) for e in ngrams_per_token(text, order))
        for text in texts
    ]
    _, actual, leave_one_out_scores = zip(
        *to_sorted_tuples(scores_df, "doc_id", "score", "leave_one_out_score")
    )
    assert list(actual) == pytest.approx(expected)
    for doc_id, text in enumerate(texts):
        doc_counts = PlainCounts([text] if doc_id % 4 else [], order)
        probs = [
            probability(event, doc_counts) for event in ngrams_per_token(text, order)
        ]
        assert leave_one_out_scores[doc_id] == pytest.approx(np.log10(probs).sum())

    outcomes = [("unseen",), *(ngram for ngram in counts.ngrams if len(ngram) == 1)]
    for event in ngrams_per_token(texts[12], order)[:5]:
        probs = [
            probability([ngram[:-1] + word for ngram in event]) for word in outcomes
        ]
        assert sum(probs) == pytest.approx(1)

    leave_one_out_estimates = defaultdict(list)
    for text in training_texts:
        doc_counts = PlainCounts([text], order)
        for bucket, estimates in (
            counts.estimates(event, doc_counts)
            for event in ngrams_per_token(text, order)
        ):
            leave_one_out_estimates[bucket].append(estimates)
    for bucket, estimates in leave_one_out_estimates.items():
        estimates, active_mask = np.array(estimates), weights[bucket] > 0
        exact_weights = language_model.expectation_maximisation(
            estimates, np.ones(len(estimates)), active_mask
        )
        loss = (
            np.log(estimates @ exact_weights).mean()
            - np.log(estimates @ weights[bucket]).mean()
        )
        assert loss < 0.01 + 0.2 / len(estimates)


def test_refine_weights_matches_reference_em_on_unrounded_events(spark):
    texts = [generate_prose(seed % 25, 60) for seed in range(30)]
    ngram_counts = NgramCounts(
        documents(spark, enumerate(texts)).repartition(3), F.lit(True), 2
    )
    expected = language_model.fit_mixture_weights(ngram_counts, 1)
    refined = language_model.refine_weights(ngram_counts, expected, tolerance=1)

    counts = PlainCounts(texts, 2)
    leave_one_out_estimates = [
        counts.estimates(e, PlainCounts([t], 2))
        for t in texts
        for e in ngrams_per_token(t, 2)
    ]
    for _ in range(2):
        soft_counts = (expected > 0).astype(float)
        for bucket, estimates in leave_one_out_estimates:
            soft_counts[bucket] += (
                expected[bucket] * estimates / (expected[bucket] @ estimates)
            )
        expected = soft_counts / soft_counts.sum(axis=1, keepdims=True)
    assert refined == pytest.approx(expected)


def test_multi_stage_shuffle_preserves_counts_and_bounds_messages(spark, monkeypatch):
    texts = [generate_prose(seed, 8) for seed in range(48)]
    message_counts = []
    original_answers = ngrams._answers

    def answers_spy(requests_df, *route):
        message_counts.append(requests_df.count())
        return original_answers(requests_df, *route)

    def get_unigram_counts(chunk, responses):
        return {"doc_id": chunk.doc_ids, "counts": [chunk.counts(1, responses)[0]]}

    monkeypatch.setattr(ngrams, "_answers", answers_spy)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        ngram_counts = NgramCounts(
            documents(spark, enumerate(texts)), F.lit(True), 1, shard_tokens=16
        )
    expected_counts = Counter(token for text in texts for token in tokens(text))
    actual = to_sorted_tuples(
        ngram_counts.map(get_unigram_counts, "doc_id bigint, counts array<bigint>")
    )
    assert actual == [
        (i, [expected_counts[token] for token in tokens(text)])
        for i, text in enumerate(texts)
    ]
    assert ngram_counts.sizes.vocabulary == len(expected_counts)
    assert len(message_counts) == 3 and max(message_counts) <= 3 * len(texts)


@pytest.mark.parametrize("n_shards", [1, 1000, 10**5, 10**7, 10**9])
def test_shuffle_fan_out_is_bounded_for_any_shard_count(n_shards):
    stages = ngrams.plan_shuffle_stages(n_shards, 1024)
    assert len(stages) <= 3 and stages[0].n_ranges <= 1024 and stages[-1].n_groups == 1
    assert all(
        n_shards <= stage.n_ranges * stage.n_groups <= 1.1 * n_shards
        for stage in stages
    )


def test_em_recovers_true_weights():
    estimates = np.array(
        [[0.25, 0.7, 0.0], [0.25, 0.3, 0.1], [0.25, 0.0, 0.9], [0.25, 0.0, 0.0]]
    )
    true_weights = np.array([0.2, 0.5, 0.3])
    n_events = estimates @ true_weights * 1e6
    actual = language_model.expectation_maximisation(
        estimates, n_events, true_weights > 0
    )
    assert actual == pytest.approx(true_weights, abs=0.005)


def test_log_probability_is_zero_without_training_rows(spark):
    scores_df = language_model.score_documents(
        documents(spark, EDGE_CASE_ROWS[:5]), F.lit(None)
    )
    assert set(
        to_sorted_tuples(scores_df, "held_out", "n_known", "base_score", "score")
    ) == {(True, 0, 0, 0)}
