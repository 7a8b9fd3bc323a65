"""Product quantization of vectors to one byte per subvector, using Orchard's algorithm (1991).

Each subvector is replaced by the index of the nearest centroid in its subspace's codebook. If a
centroid is at distance ``d``, the triangle inequality puts every closer one within ``2 * d`` of that
centroid. The search therefore scans the current centroid's neighbors in order of distance, switches
to the neighbor list of any better match, and stops at the first neighbor beyond twice the current
distance. The result is identical to a brute-force search.

Codebooks are trained with k-means on all rows. In each iteration, every task pre-aggregates its
subvectors by centroid, so only partial sums are shuffled and only the codebooks reach the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.llm.batches import Columns, to_binary_array, map_partitions, text_bytes
from glycotrace.llm.vectors import (
    select_exact_dtype,
    max_norm_bound,
    to_matrix,
    quantize_embeddings,
)
from glycotrace.storage.scratch import materialize, get_observed_metrics

N_SUBVECTORS = 4
N_CENTROIDS = 256
KMEANS_ITERATIONS = 4
SCALE = 1024

# Batch sizes for point searches and distance computations, chosen to keep arrays in the CPU cache.
_SEARCHED_AT_ONCE, _MEASURED_AT_ONCE = 1024, 4096
# Closer centroids tend to come early in a neighbor list, so it is scanned in growing strides.
_FIRST_STRIDE, _STRIDE_GROWTH = 16, 4


@dataclass(frozen=True)
class Codebooks:
    """Centroids (``entries``) indexed by (subspace, centroid, component), in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new Parquet table so that codes can be decoded later."""
        columns = {
            "shape": [self.entries.shape],
            "entries": pa.array([self.entries.ravel()], pa.list_(pa.int64())),
            "scale": [self.scale],
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Codebooks":
        shape, entries, scale = spark.read.parquet(path).first()
        return cls(np.array(entries, np.int64).reshape(shape), scale)


def train_codebooks(
    embeddings: DataFrame,
    n_subvectors: int = N_SUBVECTORS,
    n_centroids: int = N_CENTROIDS,
    rounds: int = KMEANS_ITERATIONS,
    scale: int = SCALE,
) -> Codebooks:
    """Fit one codebook per subspace on all valid vectors, seeded from those with the smallest ids.

    Each iteration sets every centroid to the floored mean of its assigned subvectors; centroids of
    empty clusters are unchanged. For seeding, null ids sort last and ties are broken by the vector.
    Duplicate rows are all counted. Vectors are zero-padded to a common multiple of ``n_subvectors``.
    With fewer rows than ``n_centroids`` there is one centroid per row, so an empty table yields none.
    """
    if not 1 <= n_centroids <= 256:
        raise ValueError("a byte can index 1 to 256 entries")
    vectors = quantize_embeddings(embeddings, scale).select("vec_id", "embedding")
    vectors = materialize(vectors, longest=F.max(F.size("embedding")))
    subvector_dim = max(
        1, -(-(get_observed_metrics(vectors)["longest"] or 0) // n_subvectors)
    )
    seeds = (
        vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(n_centroids)
        .toArrow()
    )
    entries = _split_subvectors(seeds["embedding"], n_subvectors, subvector_dim)
    for _ in range(rounds):
        entries = _update_centroids(vectors.select("embedding"), entries)
    return Codebooks(entries, scale)


def encode_vectors(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Replace ``embedding`` with its ``code`` (one byte per subvector) and squared ``error``.

    Rows whose vector is null, or has a null or non-finite component, are dropped; an empty vector
    is treated as all zeros. Ties go to the lower index, and duplicate rows get identical codes. Other
    columns are preserved unless they share a name with an output column. No shuffle is needed.
    """
    entries = codebooks.entries
    n_subvectors, _, subvector_dim = entries.shape

    @F.arrow_udf("code binary, error bigint")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searchers = list(map(OrchardSearch, entries))
        for vectors in batches:
            subvectors = _split_subvectors(vectors, n_subvectors, subvector_dim)
            indices, errors = zip(*map(OrchardSearch.nearest, searchers, subvectors))
            codes = np.column_stack(indices).astype(np.uint8).ravel()
            binary_codes = to_binary_array(
                codes, n_subvectors * np.arange(len(vectors) + 1)
            ).cast(pa.binary())
            yield pa.StructArray.from_arrays(
                [binary_codes, pa.array(sum(errors))], ["code", "error"]
            )

    encoded = encode("embedding")
    output_columns = {"code": encoded["code"], "error": encoded["error"]}
    return (
        quantize_embeddings(embeddings, codebooks.scale)
        .withColumns(output_columns)
        .drop("embedding")
    )


def decode_vectors(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the ``embedding`` reconstructed from each ``code``; a null code gives a null vector."""
    entries = codebooks.entries / codebooks.scale
    n_subvectors, _, subvector_dim = entries.shape

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        indices, offsets = text_bytes(codes.fill_null(b""))
        values = entries[np.arange(len(indices)) % n_subvectors, indices].ravel()
        return pa.ListArray.from_arrays(
            offsets * subvector_dim, values, mask=codes.is_null()
        )

    return encoded.withColumn("embedding", decode("code"))


class OrchardSearch:
    """Exact nearest-centroid search over one codebook, using neighbor lists sorted by distance.

    Each neighbor list is stored as the rank of every centroid in it, so a range of the list can be
    combined with the visited mask using operations on rows of bytes.
    """

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        norms = _squared_norms(entries)
        squared_distances = norms[:, None] + norms - 2 * entries @ entries.T
        neighbors = np.argsort(squared_distances)
        self._places = np.empty(squared_distances.shape, np.uint8)
        np.put_along_axis(self._places, neighbors, np.arange(len(entries)), 1)
        # A neighbor is pruned once the squared error is below a quarter of its squared distance
        # from the current centroid.
        self._least_errors = (
            np.take_along_axis(squared_distances, neighbors, 1) + 3
        ) // 4
        self._by_sum = np.argsort(entries.sum(axis=1))
        self.n_distances = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index (the lowest on ties) and squared error."""
        dtype = select_exact_dtype(
            (max_norm_bound(points) + max_norm_bound(self._entries)) ** 2
        )
        # Any centroid works as the initial guess; one with a similar component sum is often close.
        sums = self._entries.sum(axis=1)[self._by_sum]
        best = self._by_sum[np.searchsorted(sums[:-1], points.sum(axis=1))]
        errors = np.empty(len(points), np.int64)
        for start in range(0, len(points), _SEARCHED_AT_ONCE):
            batch = slice(start, start + _SEARCHED_AT_ONCE)
            self._search(points[batch].astype(dtype), best[batch], errors[batch])
        return best, errors

    def _search(self, points: np.ndarray, best: np.ndarray, errors: np.ndarray) -> None:
        """Update ``best`` and ``errors`` in place. Index pairs are packed as ``point << 8 | centroid``."""
        entries = self._entries.astype(points.dtype)
        active = np.arange(len(points))
        errors[:] = _squared_norms(points - entries[best])
        visited = np.ones((len(points), 256), bool)
        visited[:, : len(entries)] = np.arange(len(entries)) == best[:, None]
        scanned_rank = np.zeros(len(points), np.int64)
        max_rank = self._last_in_reach(best, errors)
        while len(active := active[scanned_rank[active] < max_rank[active]]):
            next_rank = np.maximum(scanned_rank[active] * _STRIDE_GROWTH, _FIRST_STRIDE)
            scanned_rank[active] = np.minimum(next_rank, max_rank[active])
            to_visit = ~visited[active]
            to_visit[:, : len(entries)] &= self._places[best[active]] <= np.uint8(
                scanned_rank[active, None]
            )
            visited[active] |= to_visit
            pairs = np.flatnonzero(to_visit)
            self.n_distances += len(pairs)

            distances = _pair_distances(points[active], entries, pairs)
            pair_rows = pairs >> 8
            min_errors = errors[active].astype(points.dtype)
            selected = np.flatnonzero(distances <= min_errors.take(pair_rows))
            np.minimum.at(min_errors, pair_rows[selected], distances[selected])
            selected = selected[distances[selected] == min_errors[pair_rows[selected]]]
            selected = selected[np.diff(pair_rows[selected], prepend=-1) > 0]
            point_indices = active[pair_rows[selected]]
            candidates = pairs[selected] & 0xFF
            new_errors = distances[selected]
            is_better = (new_errors < errors[point_indices]) | (
                candidates < best[point_indices]
            )
            updated = point_indices[is_better]
            best[updated], errors[updated], scanned_rank[updated] = (
                candidates[is_better],
                new_errors[is_better],
                0,
            )
            max_rank[updated] = self._last_in_reach(best[updated], errors[updated])

    def _last_in_reach(self, best: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Binary-search each neighbor list for the last rank within twice the point's distance."""
        max_rank = np.zeros(len(best), np.int64)
        n_centroids = len(self._entries)
        for step in 1 << np.arange(7, -1, -1):
            probe = np.minimum(max_rank + step, n_centroids - 1)
            max_rank = np.where(
                self._least_errors.take(best * n_centroids + probe) <= errors,
                probe,
                max_rank,
            )
        return max_rank


def _update_centroids(vectors: DataFrame, entries: np.ndarray) -> np.ndarray:
    n_subvectors, n_centroids, subvector_dim = entries.shape

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        searchers = list(map(OrchardSearch, entries))
        sums, counts = np.zeros((2, *entries.shape), np.int64)
        for batch in batches:
            for subspace, points in enumerate(
                _split_subvectors(batch["embedding"], n_subvectors, subvector_dim)
            ):
                indices, _ = searchers[subspace].nearest(points)
                np.add.at(sums[subspace], indices, points)
                counts[subspace] += np.bincount(indices, minlength=n_centroids)[:, None]
        nonempty_cells = np.flatnonzero(counts)
        yield {
            "cell": nonempty_cells,
            "total": sums.flat[nonempty_cells],
            "n": counts.flat[nonempty_cells],
        }

    partial_sums = map_partitions(
        vectors, compute_partial_sums, "cell bigint, total bigint, n bigint"
    )
    floor_mean_expr = "(sum(total) - pmod(sum(total), sum(n))) div sum(n) AS mean"
    means = partial_sums.groupBy("cell").agg(F.expr(floor_mean_expr)).toArrow()
    updated = entries.copy()
    updated.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return updated


def _split_subvectors(
    vectors: pa.Array | pa.ChunkedArray, n_subvectors: int, subvector_dim: int
) -> np.ndarray:
    """Split vectors into an array of shape ``(n_subvectors, len(vectors), subvector_dim)``."""
    return (
        to_matrix(vectors, n_subvectors * subvector_dim)
        .reshape(-1, n_subvectors, subvector_dim)
        .swapaxes(0, 1)
    )


def _pair_distances(
    points: np.ndarray, entries: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(pairs), points.dtype)
    ones = np.ones(points.shape[1], points.dtype)
    # Reuse two buffers across batches, since allocation costs more than the arithmetic.
    buffers = np.empty((2, min(len(pairs), _MEASURED_AT_ONCE), len(ones)), points.dtype)
    for start in range(0, len(pairs), _MEASURED_AT_ONCE):
        batch = pairs[start : start + _MEASURED_AT_ONCE]
        differences, candidates = buffers[:, : len(batch)]
        points.take(batch >> 8, 0, differences, "clip")
        differences -= entries.take(batch & 0xFF, 0, candidates, "clip")
        distances[start : start + len(batch)] = (
            np.square(differences, out=differences) @ ones
        )
    return distances


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
