"""Tests for hard negative mining, checked against a brute-force ranking for each anchor."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from glycotrace.llm import hard_negatives
from glycotrace.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.made_up_corpus import to_multiset
from tests.llm.made_up_vectors import (
    EDGE_CASE_VECTORS,
    embeddings,
    reference_triplets,
    random_vectors,
)
from tests.support import to_sorted_tuples


@pytest.mark.parametrize(
    "rules, tile_components",
    [
        (MiningConfig(), hard_negatives.TILE_COMPONENTS),
        (MiningConfig(), 800),
        (MiningConfig(200, 3, 0, 100, scale=2), 800),
        (MiningConfig(2, 40, 85, 120, scale=2**28), 2000),
    ],
)
def test_ties_and_edge_cases_match_reference_for_any_tile_size(
    spark, rules, tile_components
):
    rows = [*EDGE_CASE_VECTORS, *random_vectors(260, step=0.25), (1000, [1.0], 7)]
    df = embeddings(spark, rows, clashing=True)
    triplets_df = mine_hard_negatives(
        df, F.col("vec_id") % 2 == 0, rules, tile_components
    )
    assert to_multiset(triplets_df) == Counter(
        reference_triplets(rows, lambda i: i % 2 == 0, rules)
    )


def test_overlapping_score_windows_have_inclusive_bounds(spark):
    scores = {
        1: 100,
        2: 50,
        3: -10,
        11: 91,
        12: 90,
        13: 45,
        14: 45,
        15: 30,
        16: 15,
        17: 14,
        18: -5,
    }
    rows = [
        (0, [1.0], 0),
        *((i, [float(score)], i // 10) for i, score in scores.items()),
    ]
    triplets_df = mine_hard_negatives(
        embeddings(spark, rows), F.expr("vec_id = 0"), MiningConfig(scale=1)
    )
    assert to_sorted_tuples(triplets_df, "positive_id", "rank", "negative_id") == [
        *((1, rank, vec_id) for rank, vec_id in enumerate([12, 13, 14, 15], 1)),
        *((2, rank, vec_id) for rank, vec_id in enumerate([13, 14, 15, 16], 1)),
    ]


@pytest.mark.parametrize("spread", [1, 30, 3000])
@pytest.mark.parametrize("allowed_share", [0.002, 0.9])
@pytest.mark.parametrize("arrange", [np.asarray, np.sort])
def test_top_k_pruning_on_wide_tiles_matches_full_sort(spread, allowed_share, arrange):
    rng = np.random.default_rng(spread)
    scores = arrange(rng.integers(-spread, spread + 1, (8, 20_000))).astype(np.float32)
    allowed = rng.random(scores.shape) < allowed_share
    edges = -np.sort(rng.integers(-spread - 1, spread + 2, (8, 4))).astype(np.float32)
    expected = []
    for row, slot in np.ndindex(8, 3):
        in_slot = (edges[row, slot + 1] < scores[row]) & (
            scores[row] <= edges[row, slot]
        )
        columns = sorted(
            np.flatnonzero(in_slot & allowed[row]), key=lambda i: -scores[row, i]
        )
        expected += [(row, slot, column) for column in columns[:3]]
    actual = hard_negatives._top_k_per_slot(scores, allowed, edges, 3)
    assert expected and sorted(map(tuple, actual.T)) == sorted(expected)


def test_heavily_duplicated_row_is_split_across_bounded_tiles(spark, monkeypatch):
    original_best_in_tile = hard_negatives._best_in_tile

    def checked_best_in_tile(anchors, rows, *args):
        assert len(anchors) <= 100 and len(rows) <= 600
        result = original_best_in_tile(anchors, rows, *args)
        assert len(result) <= 50 * len(anchors)
        return result

    monkeypatch.setattr(hard_negatives, "_best_in_tile", checked_best_in_tile)
    rows = random_vectors(300) + [(301, [0.2] * 8, 1)] * 2000
    triplets_df = mine_hard_negatives(
        embeddings(spark, rows), F.expr("vec_id % 2 = 0"), tile_components=3200
    )
    assert to_multiset(triplets_df) == Counter(
        reference_triplets(rows, lambda vec_id: vec_id % 2 == 0)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (3, [1.0], 1)], [(0, [1.0], 0)] * 2]
)
def test_returns_empty_without_rows_anchors_or_negatives(spark, rows):
    triplets_df = mine_hard_negatives(embeddings(spark, rows), F.expr("vec_id % 2 = 0"))
    assert triplets_df.isEmpty() and dict(triplets_df.dtypes)["rank"] == "int"
