"""Hard negative mining for contrastive training, using top-k selection per score slot.

Each positive of an anchor needs the top negatives in a score window below its own score, and these
windows overlap. Their upper bounds split the score range into disjoint slots, so a window consists
of the slot just below its upper bound followed by all lower slots. Keeping the top negatives per
slot is therefore enough: each task does so for its own rows, and the resulting candidates are
merged from the lowest slot up.

Scores are exact. Anchors and rows are cross-joined in tiles of bounded size and scored by matrix
multiplication; each tile emits only the top pairs of each slot.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glycotrace.llm.vectors import (
    select_exact_dtype,
    max_norm_bound,
    to_matrix,
    quantize_embeddings,
)
from glycotrace.operators.kernels import spread
from glycotrace.operators.lookups import lookup_join
from glycotrace.storage.scratch import materialize, get_observed_metrics

# Total vector components across the rows of one tile. A tile has 1/8 as many anchors as rows.
TILE_COMPONENTS = 1 << 22

_ROWS_PER_ANCHOR = 8
_SCORES_PER_BATCH = 1 << 21
# Ranking a score with its row and column costs about as much as sorting this many plain scores.
_CANDIDATE_COST = 16
_UNBOUNDED_SCORE_EDGES = (2**62, -(2**62))
_CANDIDATE_SCHEMA = "anchor bigint, slot bigint, score bigint, vec_id bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Positive and negative counts, and the score window as percentages of a positive's score.

    The upper bound excludes rows so close to the anchor that they are probably mislabelled, and
    the lower bound excludes easy negatives. Vector components are multiplied by ``scale``.
    """

    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256


def mine_hard_negatives(
    embeddings_df: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return the top-scoring negatives in the score window of each anchor-positive pair.

    A row's score is the inner product of its ``embedding`` with the anchor's, after each component
    is scaled and rounded down. Positives are the top-scoring other rows with the anchor's
    ``label``, and negatives have a different label. ``rank`` starts at 1. Ties are broken by
    ascending ``vec_id``, nulls last. A positive with a score below zero has an empty window and
    produces no rows.

    Rows with a null label, a null vector, or a null or non-finite component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Duplicate rows are kept and count as positives
    of each other. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= config.min_percent <= config.max_percent:
        raise ValueError("the window needs 0 <= min_percent <= max_percent")
    if min(config.n_positives, config.n_negatives) < 1:
        raise ValueError("at least one positive and one negative must be asked for")
    labelled_df = embeddings_df.filter(F.isnotnull("label")).select(
        F.col("vec_id").cast("long"), "label", "embedding", is_anchor.alias("is_anchor")
    )
    quantized_df = materialize(
        quantize_embeddings(labelled_df, config.scale).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        width=F.max(F.size("embedding")),
        n_anchors=F.count(F.when(F.col("is_anchor"), 1)),
    )
    tiled_join = _TiledCrossJoin(quantized_df, tile_components)
    anchors_df = quantized_df.filter("is_anchor")

    unbounded_anchors_df = anchors_df.withColumn(
        "edges", F.lit(list(_UNBOUNDED_SCORE_EDGES))
    )
    positives_df = tiled_join.best_per_slot(
        unbounded_anchors_df, config.n_positives, same_label=True
    )
    bounded_anchors_df = materialize(
        anchors_df.join(_with_score_windows(positives_df, config), "row")
    )
    negatives_df = tiled_join.best_per_slot(
        bounded_anchors_df, config.n_negatives, same_label=False
    )

    def merge_slot(acc: Column, slot: Column) -> Column:
        merged = F.concat(
            F.filter("best", lambda candidate: candidate.slot == slot), acc[0]
        )
        return F.array_prepend(acc, F.slice(merged, 1, config.n_negatives))

    slots = F.sequence(F.size("positives") - 1, F.lit(0))
    top_negatives = F.aggregate(slots, F.array(F.slice("best", 1, 0)), merge_slot)
    return (
        bounded_anchors_df.join(negatives_df, "row")
        .select(
            "vec_id",
            F.inline(F.arrays_zip("positives", top_negatives)).alias(
                "positive", "suffix"
            ),
        )
        .select("vec_id", "positive", F.posexplode("suffix").alias("place", "negative"))
        .filter("negative.score >= positive.lower")
        .selectExpr(
            "vec_id AS anchor_id",
            "positive.vec_id AS positive_id",
            "place + 1 AS rank",
            "negative.vec_id AS negative_id",
            "positive.score AS positive_score",
            "negative.score AS negative_score",
        )
    )


def _with_score_windows(positives_df: DataFrame, config: MiningConfig) -> DataFrame:
    """Return each anchor's ``positives`` with their lower bounds, and its slot ``edges``."""

    def percent_of_score(positive: Column, percent: int) -> Column:
        return positive.score.cast("decimal(19)") * percent / 100

    def with_lower_bound(positive: Column) -> Column:
        return positive.withField(
            "lower", F.ceil(percent_of_score(positive, config.min_percent)).cast("long")
        )

    upper_bounds = F.transform(
        "best", lambda x: F.floor(percent_of_score(x, config.max_percent)).cast("long")
    )
    min_edge = F.least(F.array_min("positives.lower") - 1, F.array_min(upper_bounds))
    edges = F.concat(
        upper_bounds, F.array_repeat(min_edge, config.n_positives + 1 - F.size("best"))
    )
    bounded_df = positives_df.withColumn(
        "positives", F.transform("best", with_lower_bound)
    )
    return bounded_df.select("row", "positives", edges.alias("edges"))


class _TiledCrossJoin:
    """Cross-joins blocks of anchors with blocks of the materialized rows."""

    def __init__(self, rows: DataFrame, tile_components: int):
        metrics = get_observed_metrics(rows)
        self._rows = rows
        self._width = metrics["width"] or 1
        max_rows = max(tile_components // self._width, _ROWS_PER_ANCHOR)
        self._block_anchors = max_rows // _ROWS_PER_ANCHOR
        rows_per_core = (
            metrics["n_rows"] // rows.sparkSession.sparkContext.defaultParallelism + 1
        )
        self._block_rows = min(max_rows, max(rows_per_core, self._block_anchors))
        self._n_anchor_blocks = max(
            math.ceil(metrics["n_anchors"] / self._block_anchors), 1
        )

    def best_per_slot(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return ``best`` for each anchor ``row``: the top ``k`` rows per slot by descending score.

        The anchor's ``edges`` are descending. A slot spans one edge (inclusive) to the next
        (exclusive).
        """
        width = self._width

        def score_tile(tile_anchors, tile_rows):
            return _best_in_tile(tile_anchors, tile_rows, width, k, same_label)

        # Search for same-label matches only within label hash buckets, which skips most tiles.
        n_buckets = self._n_anchor_blocks if same_label else 1
        label_bucket = F.pmod(F.xxhash64("label"), F.lit(n_buckets)).alias("cell")
        block_counts_df = materialize(
            self._rows.groupBy(label_bucket)
            .agg(
                F.ceil(F.count_if("is_anchor") / self._block_anchors).alias(
                    "anchor_block"
                ),
                F.ceil(F.count("*") / self._block_rows).alias("row_block"),
            )
            .filter("anchor_block > 0")
        )

        def group_by_tile(
            df: DataFrame, block_col: str, other_block_col: str, payload_col: str
        ):
            df = df.select(label_bucket, "row", "label", "embedding", payload_col)
            replicated_df = (
                lookup_join(df, block_counts_df, ["cell"], "inner")
                .withColumn(block_col, F.pmod(F.xxhash64("row"), block_col))
                .withColumn(
                    other_block_col,
                    F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1)),
                )
            )
            return spread(replicated_df, *block_counts_df.columns).groupBy(
                *block_counts_df.columns
            )

        tiles = group_by_tile(anchors, "anchor_block", "row_block", "edges").cogroup(
            group_by_tile(
                self._rows.toDF(*self._rows.columns),
                "row_block",
                "anchor_block",
                "vec_id",
            )
        )
        order = F.desc("score"), F.asc_nulls_last("vec_id")
        rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(*order))
        top_k_df = (
            tiles.applyInArrow(score_tile, _CANDIDATE_SCHEMA)
            .withColumn("rank", rank)
            .filter(f"rank <= {k}")
        )
        best = F.sort_array(F.collect_list(F.struct("slot", "rank", "score", "vec_id")))
        return top_k_df.groupBy(F.col("anchor").alias("row")).agg(best.alias("best"))


def _best_in_tile(
    anchors: pa.Table, rows: pa.Table, width: int, k: int, same_label: bool
) -> pa.Table:
    rows, results = rows.sort_by("vec_id"), [np.empty((4, 0), np.int64)]
    if len(anchors) and len(rows):
        edges = to_matrix(anchors["edges"], len(anchors["edges"][0]))
        labels = pc.unique(anchors["label"])
        (anchor_labels, anchor_row_ids), (row_labels, row_ids) = (
            (
                pc.index_in(table["label"], labels).fill_null(-1).to_numpy(),
                table["row"].to_numpy(),
            )
            for table in (anchors, rows)
        )
        matrices = (to_matrix(table["embedding"], width) for table in (anchors, rows))
        for batch_slice, scores, batch_edges in _iter_score_batches(*matrices, edges):
            is_eligible = (anchor_labels[batch_slice, None] == row_labels) == same_label
            if same_label:
                is_eligible &= anchor_row_ids[batch_slice, None] != row_ids
            anchor, slot, column = _top_k_per_slot(scores, is_eligible, batch_edges, k)
            results.append(
                [
                    anchor_row_ids[batch_slice][anchor],
                    slot,
                    scores[anchor, column].astype(np.int64),
                    column,
                ]
            )
    anchor, slot, score, row_indices = np.hstack(results)
    vec_ids = rows["vec_id"].take(row_indices)
    return pa.table({"anchor": anchor, "slot": slot, "score": score, "vec_id": vec_ids})


def _iter_score_batches(
    anchors: np.ndarray, rows: np.ndarray, edges: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each anchor batch's slice, inner products and edges, using a lossless dtype."""
    score_bound = math.ceil(max_norm_bound(anchors) * max_norm_bound(rows))
    anchors, rows = (
        matrix.astype(select_exact_dtype(score_bound)) for matrix in (anchors, rows)
    )
    edges = edges.clip(-score_bound - 1, score_bound).astype(rows.dtype)
    batch_size = max(_SCORES_PER_BATCH // len(rows), 1)
    for batch_slice in (
        slice(start, start + batch_size) for start in range(0, len(anchors), batch_size)
    ):
        yield batch_slice, anchors[batch_slice] @ rows.T, edges[batch_slice]


def _top_k_per_slot(
    scores: np.ndarray, is_eligible: np.ndarray, edges: np.ndarray, k: int
) -> np.ndarray:
    """Return row, slot and column of each slot's top ``k`` scores, breaking ties by column order."""
    results = []
    for slot, lower_bound in enumerate(
        _top_k_lower_bounds(scores, is_eligible, edges, k).T
    ):
        is_candidate = (
            is_eligible
            & (lower_bound[:, None] <= scores)
            & (scores <= edges[:, slot, None])
        )
        row, column = np.divmod(np.flatnonzero(is_candidate), scores.shape[1])
        rank = np.arange(len(row)) - np.searchsorted(row, np.arange(len(scores)))[row]
        top_k = np.lexsort([-scores[row, column], row])[rank < k]
        results.append([row[top_k], np.full(len(top_k), slot), column[top_k]])
    return np.hstack(results)


def _top_k_lower_bounds(
    scores: np.ndarray, is_eligible: np.ndarray, edges: np.ndarray, k: int
) -> np.ndarray:
    """Return a lower bound on the top ``k`` scores for each row and slot.

    The ``k``-th highest score in a sample of columns never exceeds that of all columns, so sorting
    a strided sample prunes most scores. The stride balances the cost of sorting the sample against
    that of sorting the remaining candidates.
    """
    stride = max(
        math.isqrt(scores.shape[1] // (_CANDIDATE_COST * k * edges.shape[1])), 1
    )
    min_edge = edges[:, -1:]
    sample = np.sort(np.where(is_eligible[:, ::stride], scores[:, ::stride], min_edge))
    ends = [
        row.searchsorted(upper_bounds, "right")
        for row, upper_bounds in zip(sample, edges[:, :-1])
    ]
    kth_indices = np.array(ends) - k
    kth_best = np.where(
        kth_indices < 0, min_edge, np.take_along_axis(sample, kth_indices.clip(0), 1)
    )
    return np.maximum(kth_best, edges[:, 1:] + 1)
