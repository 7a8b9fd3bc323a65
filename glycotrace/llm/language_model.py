"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of each order. Mixture weights are bucketed by the length of the longest observed context and the
base-2 exponent of its count.

Weights are fitted by expectation-maximisation (EM) on leave-one-out counts. Each training document
is held out in turn by subtracting its own counts, so every training token is a held-out event.
Events are binned on a logarithmic grid of their estimates, and EM runs on this histogram. It can
optionally continue on the unrounded events, at the cost of one Spark job per iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycotrace.llm.batches import Columns, iter_rows, map_partitions
from glycotrace.llm.ngrams import (
    SHARD_TOKENS,
    TokenChunk,
    NgramCounts,
    TrainingSizes,
    store_large_rows,
)
from glycotrace.operators.kernels import (
    Arrays,
    KernelOutput,
    map_groups,
    unpack_matrices,
)
from glycotrace.storage.scratch import materialize

ORDER = 3
MAX_ORDER = 4
STEPS_PER_HALVING = 2
# At this resolution, the grid step of an estimate as small as 2**-63 still fits in one byte.
MAX_STEPS_PER_HALVING = 4
EM_TOLERANCE = 1e-7

_COUNT_CLASSES = 64
_TOKENS_PER_BATCH = 1 << 17
_SCORES_SCHEMA = """
    doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double, leave_one_out_score double"""


def score_documents(
    documents_df: DataFrame,
    is_training: Column,
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
    steps_per_halving: int = STEPS_PER_HALVING,
    exact_weights: bool = False,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    ``score`` is the model's log10 probability of a text's ``n_tokens`` tokens: its words, with A-Z
    lower-cased, plus an end token. All out-of-vocabulary words share one extra vocabulary entry.
    ``base_score`` is the log10 probability under an add-one smoothed unigram model, and ``n_known``
    counts the tokens seen in training.

    A training document's score is inflated by its own n-grams. ``leave_one_out_score`` excludes
    them, so use ``leave_one_out_perplexity`` to rank all documents on the same scale.

    A null or empty text has only the end token, long texts are not truncated, and rows where
    ``is_training`` is null are held out. Duplicate rows are counted once per occurrence. With no
    training rows, every score is zero. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 1 and {MAX_ORDER}")
    if not 1 <= steps_per_halving <= MAX_STEPS_PER_HALVING:
        raise ValueError(
            f"the grid must have 1 to {MAX_STEPS_PER_HALVING} steps per halving"
        )
    ngrams = NgramCounts(documents_df, is_training, order, shard_tokens)
    weights, sizes = fit_mixture_weights(ngrams, steps_per_halving), ngrams.sizes
    if exact_weights:
        weights = refine_weights(ngrams, weights)

    def compute_log_probs(
        chunk: TokenChunk, counts: list[np.ndarray], without_own: bool
    ) -> np.ndarray:
        mixture_probs = [
            np.einsum("ij,ij->i", weights.take(buckets, 0), estimates)
            for _, buckets, estimates in _iter_estimates(
                chunk, counts, sizes, without_own
            )
        ]
        return chunk.per_document(np.log10(np.concatenate(mixture_probs)))

    def score_chunk(chunk: TokenChunk, lookup_results: pa.Table) -> Columns:
        counts, leave_one_out_counts = zip(
            *(chunk.counts(n, lookup_results) for n in range(1, order + 1))
        )
        unigram_probs = (counts[0] + 1) / (sizes.tokens + sizes.vocabulary + 1)
        return {
            "doc_id": chunk.doc_ids,
            "held_out": ~chunk.is_training,
            "n_tokens": chunk.lengths,
            "n_known": chunk.per_document(np.sign(counts[0])),
            "train_tokens": np.full(len(chunk.lengths), sizes.tokens),
            "base_score": chunk.per_document(np.log10(unigram_probs)),
            "score": compute_log_probs(chunk, counts, without_own=False),
            "leave_one_out_score": compute_log_probs(
                chunk, leave_one_out_counts, without_own=True
            ),
        }

    perplexity_expr = "pow(10, -{0}score / n_tokens) AS {0}perplexity".format
    return ngrams.map(score_chunk, _SCORES_SCHEMA).selectExpr(
        "*", perplexity_expr(""), perplexity_expr("leave_one_out_")
    )


def fit_mixture_weights(
    ngrams: NgramCounts, steps_per_halving: int = STEPS_PER_HALVING
) -> np.ndarray:
    """Fit one row of mixture weights per bucket: the uniform weight, then one per n-gram order.

    The grid bounds each bucket's histogram size regardless of corpus size, and only the weights
    are collected to the driver. A bucket with no held-out events weights its estimates equally.
    """
    order, sizes = ngrams.order, ngrams.sizes

    def count_events(chunk: TokenChunk, lookup_results: pa.Table) -> Columns:
        events = [
            _encode_grid_cells(buckets, estimates, steps_per_halving)[
                chunk.in_training[batch_slice]
            ]
            for batch_slice, buckets, estimates in _iter_held_out_estimates(
                chunk, lookup_results, order, sizes
            )
        ]
        cells, n_events = np.unique(np.concatenate(events), return_counts=True)
        return {
            "bucket": _decode_grid_cells(cells, order, steps_per_halving)[0],
            "cell": cells,
            "n_events": n_events,
        }

    def fit_bucket(histogram: Arrays) -> KernelOutput:
        buckets, estimates = _decode_grid_cells(
            histogram["cell"], order, steps_per_halving
        )
        usable_mask = _usable_estimate_mask(order)[buckets[0]]
        yield {
            "weights": expectation_maximisation(
                estimates, histogram["n_events"], usable_mask
            )
        }

    partial_counts_df = ngrams.map(
        count_events, "bucket bigint, cell bigint, n_events bigint", once=True
    )
    histogram_df = partial_counts_df.groupBy("bucket", "cell").agg(
        F.sum("n_events").alias("n_events")
    )
    weights_df = map_groups(
        histogram_df, ["bucket"], fit_bucket, "weights array<double>", order=["cell"]
    )
    weights = _usable_estimate_mask(order) / _usable_estimate_mask(order).sum(
        axis=1, keepdims=True
    )
    for bucket, bucket_weights in materialize(weights_df).collect():
        weights[bucket] = bucket_weights
    return weights


def refine_weights(
    ngrams: NgramCounts, weights: np.ndarray, tolerance: float = EM_TOLERANCE
) -> np.ndarray:
    """Run EM on the unrounded events until convergence, starting from ``weights``.

    The events are stored by chunk and bucket, and each iteration collects a few sums per bucket.
    """
    order = ngrams.order
    sizes = ngrams.sizes
    usable_mask = _usable_estimate_mask(ngrams.order)

    def pack_events(chunk: TokenChunk, lookup_results: pa.Table) -> Columns:
        result = {"bucket": [], "estimates": []}
        for batch_slice, buckets, estimates in _iter_held_out_estimates(
            chunk, lookup_results, order, sizes
        ):
            is_event = chunk.in_training[batch_slice]
            for bucket in np.unique(buckets[is_event]):
                result["bucket"].append(bucket)
                result["estimates"].append(
                    estimates[is_event & (buckets == bucket)].tobytes()
                )
        return result

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((len(weights), order + 2))
        for row in iter_rows(batches):
            bucket_weights = weights[row["bucket"]]
            estimates = unpack_matrices([row["estimates"]], order + 1)
            mixture_probs = estimates @ bucket_weights
            sums[row["bucket"]] += np.append(
                bucket_weights * ((1 / mixture_probs) @ estimates),
                np.log(mixture_probs).sum(),
            )
        yield {"cell": np.flatnonzero(sums), "amount": sums[sums != 0]}

    events_df = ngrams.map(pack_events, "bucket bigint, estimates binary", once=True)
    events_df = store_large_rows(events_df)(events_df.sparkSession)
    gain = np.inf
    log_likelihood = -np.inf
    while gain > tolerance * sizes.tokens:
        sums = np.zeros((len(weights), order + 2))
        partial_sums_df = map_partitions(
            events_df, run_e_step, "cell bigint, amount double"
        )
        for cell, amount in partial_sums_df.groupBy("cell").sum("amount").collect():
            sums.flat[cell] = amount
        new_log_likelihood = sums[:, -1].sum() + np.log(weights[usable_mask]).sum()
        expected_counts = sums[:, :-1] + usable_mask
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        gain = new_log_likelihood - log_likelihood
        log_likelihood = new_log_likelihood
    return weights


def expectation_maximisation(
    estimates: np.ndarray, n_events: np.ndarray, usable_mask: np.ndarray
) -> np.ndarray:
    """Fit mixture weights over the usable columns of ``estimates`` to maximise event likelihood.

    Each usable column gets a pseudocount of one to avoid zero weights and probabilities.
    """
    weights = usable_mask / usable_mask.sum()
    gain = np.inf
    log_likelihood = -np.inf
    while gain > EM_TOLERANCE * n_events.sum():
        mixture_probs = estimates @ weights
        new_log_likelihood = (
            n_events @ np.log(mixture_probs) + np.log(weights[usable_mask]).sum()
        )
        expected_counts = (
            weights * ((n_events / mixture_probs) @ estimates) + usable_mask
        )
        weights = expected_counts / expected_counts.sum()
        gain = new_log_likelihood - log_likelihood
        log_likelihood = new_log_likelihood
    return weights


def _iter_held_out_estimates(
    chunk: TokenChunk, lookup_results: pa.Table, order: int, sizes: TrainingSizes
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    counts = [chunk.counts(n, lookup_results)[1] for n in range(1, order + 1)]
    return _iter_estimates(chunk, counts, sizes, without_own=True)


def _iter_estimates(
    chunk: TokenChunk, counts: list[np.ndarray], sizes: TrainingSizes, without_own: bool
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the slice, per-token buckets and per-token estimates for each batch of a chunk."""
    # Every token except the end token has a successor, so a context's count is its n-gram count.
    is_left_out = chunk.is_training * int(without_own)
    context_counts = [
        sizes.tokens - np.repeat(chunk.lengths * is_left_out, chunk.lengths)
    ]
    context_counts += [
        chunk.previous(ngram_counts, sizes.documents - is_left_out)
        for ngram_counts in counts[:-1]
    ]
    for start in range(0, len(counts[0]), _TOKENS_PER_BATCH):
        batch_slice = slice(start, start + _TOKENS_PER_BATCH)
        buckets = np.zeros(len(counts[0][batch_slice]), np.int64)
        estimates = np.full((len(buckets), len(counts) + 1), 1 / (sizes.vocabulary + 1))
        for n, (count, context_count) in enumerate(zip(counts, context_counts), 1):
            is_observed = context_count[batch_slice] > 0
            estimates[:, n] = count[batch_slice] / np.maximum(
                context_count[batch_slice], 1
            )
            buckets[is_observed] = (
                n * _COUNT_CLASSES
                + np.frexp(context_count[batch_slice][is_observed])[1]
            )
        yield batch_slice, buckets, estimates


def _usable_estimate_mask(order: int) -> np.ndarray:
    """Return a per-bucket mask of the estimates whose context was observed."""
    max_observed_order = np.arange((order + 1) * _COUNT_CLASSES) // _COUNT_CLASSES
    return np.arange(order + 1) <= max_observed_order[:, None]


def _encode_grid_cells(
    buckets: np.ndarray, estimates: np.ndarray, steps_per_halving: int
) -> np.ndarray:
    """Pack each event into an integer: its bucket, then one byte per estimate (0 encodes zero)."""
    cells = buckets
    for column in estimates.T:
        steps = np.rint(-steps_per_halving * np.log2(np.where(column > 0, column, 1)))
        cells = cells << 8 | np.where(column > 0, steps.astype(np.int64) + 1, 0)
    return cells


def _decode_grid_cells(
    cells: np.ndarray, order: int, steps_per_halving: int
) -> tuple[np.ndarray, np.ndarray]:
    steps = cells[:, None] >> 8 * np.arange(order, -1, -1) & 0xFF
    estimates = np.where(steps > 0, 0.5 ** ((steps - 1) / steps_per_halving), 0)
    return cells >> 8 * (order + 1), estimates
