"""Tests for product quantization, checked against brute-force nearest-centroid search."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from glycotrace.llm.vector_codes import (
    Codebooks,
    OrchardSearch,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)
from tests.llm.made_up_vectors import embeddings, random_vectors, scale_valid_vectors
from tests.support import records


def brute_force_search(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_report(rows: list) -> Counter:
    if not (rows := scale_valid_vectors(rows, 1024)):
        return Counter()
    padded_dim = -(-max(len(vector) for _, vector, _ in rows) // 4) * 4
    matrix = np.array(
        [vector + [0] * (padded_dim - len(vector)) for _, vector, _ in rows]
    )
    codebooks, search_results = [], []
    for points in np.hsplit(matrix, 4):
        centroids = points[:256].copy()
        for _ in range(4):
            nearest, _ = brute_force_search(points, centroids)
            for index in set(nearest):
                centroids[index] = points[nearest == index].sum(axis=0) // sum(
                    nearest == index
                )
        codebooks += centroids.ravel().tolist()
        search_results.append(brute_force_search(points, centroids))
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    codes = [
        bytes(code).hex()
        for code in zip(*(indexes.tolist() for indexes, _ in search_results))
    ]
    errors = sum(errors for _, errors in search_results).tolist()
    error_by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        error_by_label[label] += error
    return Counter(
        (vec_id, code, error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(rows, codes, errors)
    )


@pytest.mark.parametrize(
    "width, largest", [(1, 9), (2, 3), (16, 1), (16, 5000), (4, 10**8)]
)
@pytest.mark.parametrize("n_entries", [1, 2, 256])
def test_orchard_search_matches_brute_force(width, largest, n_entries):
    rng = np.random.default_rng(width)
    values = rng.integers(-largest, largest + 1, (n_entries + 2500, width))
    centroids, points = np.split(values, [n_entries])
    np.testing.assert_array_equal(
        OrchardSearch(centroids).nearest(points), brute_force_search(points, centroids)
    )


def test_tie_at_pruning_bound_resolves_to_lowest_index():
    indexes, errors = OrchardSearch(np.array([[0], [6]])).nearest(np.array([[3]]))
    assert (indexes.tolist(), errors.tolist()) == ([0], [9])


def test_search_prunes_for_clustered_points_and_never_revisits_centroids():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (256, 4))
    search = OrchardSearch(centroids)
    search.nearest(centroids + rng.integers(-9, 10, centroids.shape))
    assert search.n_distances < 0.25 * 256 * len(centroids)

    search = OrchardSearch(centroids)
    search.nearest(np.array([[10**6, -(10**6), 0, 0]]))
    assert search.n_distances == 255


def test_duplicate_centroids_resolve_to_lowest_index():
    centroids = np.array([[9, 9], *[[1, 2]] * 255])
    indexes, errors = OrchardSearch(centroids).nearest(centroids)
    assert indexes.tolist() == [0, *[1] * 255] and not errors.any()


def test_rejects_vectors_too_large_for_exact_arithmetic():
    with pytest.raises(OverflowError):
        OrchardSearch(np.array([[0], [1]])).nearest(np.array([[2**40]]))


def test_reloaded_codebooks_decode_with_reported_reconstruction_error(spark, tmp_path):
    rows = random_vectors(300)
    path = str(tmp_path / "codebooks")
    train_codebooks(embeddings(spark, rows[:200]), 2, 16, rounds=1).write(spark, path)
    codebooks = Codebooks.read(spark, path)
    encoded_df = encode_vectors(embeddings(spark, rows, clashing=True), codebooks)
    encoded_df = encoded_df.withColumn("code", F.expr("if(vec_id = 7, NULL, code)"))
    decoded = records(decode_vectors(encoded_df, codebooks).sort("vec_id"))
    assert decoded.pop(7)["embedding"] is None and len(decoded) == 299
    for row in decoded:
        residual = 1024 * (np.array(rows[row["vec_id"]][1]) - row["embedding"])
        assert (residual @ residual, len(row["code"]), row["slot"]) == (
            row["error"],
            2,
            "mine",
        )
