"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and Golay-code keys.

Each fingerprint is split into three segments. If two fingerprints differ in at most three bits,
then by the pigeonhole principle either one segment is equal and another differs in at most one bit,
or each differs in exactly one. Segments within Hamming distance one share a Golay codeword index.
Blocking keys combine either an exact segment with an index of another, or indices of all three, so
there are no false negatives. At 33 bits or more, the keys also produce few false positives.
Fingerprints that share a key are verified by exact Hamming distance.
"""

from collections.abc import Iterator
from itertools import permutations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from glycotrace.llm import golay
from glycotrace.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_batches,
    map_partitions,
    materialize_in_small_batches,
)
from glycotrace.llm.components import connected_components
from glycotrace.llm.corpus import document_key, text_or_empty, replicate_documents
from glycotrace.operators.kernels import spread
from glycotrace.storage.scratch import materialize, get_observed_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BLOCK_SIZE = 512

_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_SHINGLES_PER_BATCH = 0xFFFF
_FINGERPRINTS_PER_BATCH = 2048


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` for each row of ``documents``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest ``doc_id`` in the connected component, and ``is_first`` flags that document. Null
    ids sort last. Texts with no words, including nulls, have fingerprint zero and are matched like
    any other. Long texts are not truncated. Duplicate rows get identical results, other columns
    are ignored, and empty input returns no rows.
    """
    fingerprints = materialize_in_small_batches(
        fingerprint_documents(documents, shingle_words)
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("has_no_id"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), max_distance, block_size
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = materialize(distinct.join(roots, "fingerprint", "left"))
    matched = with_roots.filter(F.isnotnull("root"))
    canonical = materialize(matched.groupBy("root").agg(F.min("first").alias("first")))
    labels = (
        matched.drop("first")
        .join(canonical, "root")
        .unionByName(with_roots.filter(F.isnull("root")))
    )
    return fingerprints.join(labels, "fingerprint").selectExpr(
        "key.doc_id",
        "fingerprint",
        "first.key.doc_id AS component_id",
        "first.key = key AS is_first",
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one copy of the first document in each group from ``find_near_duplicate_groups``.

    All columns are preserved.
    """
    canonical = find_near_duplicate_groups(
        documents, shingle_words, max_distance
    ).filter("is_first")
    keys_to_keep = canonical.select("key").distinct().withColumn("copies", F.lit(1))
    return replicate_documents(documents, document_key(), keys_to_keep)


def fingerprint_documents(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``key`` and its text's ``fingerprint`` as a signed 64-bit integer."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        hashes = [simhash(text, shingle_words) for text in batch["text"].to_pylist()]
        return {
            "key": batch["key"],
            "fingerprint": np.array(hashes, np.uint64).view(np.int64),
        }

    texts = documents.select(
        document_key().alias("key"), text_or_empty("text").cast("binary").alias("text")
    )
    return map_batches(
        texts, fingerprint_batch, texts.select("key").schema.add("fingerprint", "long")
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the text's shingle hashes, after ASCII lowercasing.

    Tied bits are zero. A text shorter than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        end = min(start + _SHINGLES_PER_BATCH, n_shingles)
        shingles = map(
            b" ".join, zip(*(words[start + i : end + i] for i in range(width)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", end - start
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "little")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return a sparse set of near-duplicate edges between distinct fingerprints.

    The edges give the same connected components as the full set of near-duplicate pairs. A hot key
    with more than ``block_size`` fingerprints is split into blocks, and each block pair is compared
    in its own task. No candidates are dropped, and no task holds more than about two blocks.
    """
    if not 0 <= max_distance <= len(_SEGMENTS):
        raise ValueError(
            f"the keys guarantee distances from 0 to {len(_SEGMENTS)} only"
        )
    fingerprints = spread(fingerprints, "fingerprint")
    keyed = map_partitions(fingerprints, _keys, "key bigint, fingerprint bigint")
    block_pairs = assign_block_pairs(keyed, block_size).groupBy("meeting")
    return map_batches(
        block_pairs.agg(F.collect_list("fingerprint").alias("members")).select(
            "members"
        ),
        lambda batch: _verify_candidate_edges(batch["members"], max_distance),
        "fingerprint bigint, other bigint",
    )


def assign_block_pairs(keyed: DataFrame, block_size: int) -> DataFrame:
    """Emit each ``fingerprint`` with a shared ``key`` once per block pair (``meeting``) it is in."""
    shared_keys = materialize(
        keyed.groupBy("key").count().filter("count > 1"), most=F.max("count")
    )
    n_blocks = F.ceil(F.col("count") / block_size)
    block_id = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    members = keyed.join(shared_keys, "key").withColumn("own", block_id)
    if (get_observed_metrics(shared_keys)["most"] or 0) > block_size:
        # The join puts each key in one partition; repartition before the explode to avoid skew.
        members = spread(members, "key", "own")
    block_pair_id = F.xxhash64(
        "key", F.least("own", "other"), F.greatest("own", "other")
    )
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    return replicated.select(block_pair_id.alias("meeting"), "fingerprint")


def fuzzy_keys(fingerprints: np.ndarray, error_table: np.ndarray) -> np.ndarray:
    """Return a row of about 50 blocking keys per fingerprint; negative entries are padding."""
    segments = [fingerprints >> shift & (1 << width) - 1 for shift, width in _SEGMENTS]
    indices = [golay.fuzzy_indices(segment, error_table) for segment in segments]

    def extend_keys(keys: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        return (keys[:, :, None] << golay.INDEX_BITS | suffixes[:, None, :]).reshape(
            len(keys), -1
        )

    families = [
        extend_keys(segments[i][:, None], indices[j])
        for i, j in permutations(range(3), 2)
    ]
    families.append(extend_keys(extend_keys(indices[0], indices[1]), indices[2]))
    return np.hstack(
        [keys * len(families) + family_id for family_id, keys in enumerate(families)]
    )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    error_table = golay.build_error_table()
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
            fingerprints = (
                batch["fingerprint"].slice(start, _FINGERPRINTS_PER_BATCH).to_numpy()
            )
            keys = fuzzy_keys(fingerprints, error_table)
            yield {
                "key": keys[keys >= 0],
                "fingerprint": fingerprints[np.nonzero(keys >= 0)[0]],
            }


def _verify_candidate_edges(groups: pa.Array, max_distance: int) -> Columns:
    """Compare fingerprints within each group and link each to the smallest in its component.

    Groups are concatenated, largest first, and the array is compared with itself at increasing
    offsets. A match across two groups is still a valid edge, so no boundary check is needed.
    """
    sizes = pc.list_value_length(groups).to_numpy()
    by_size = np.argsort(-sizes)
    sizes = sizes[by_size]
    members = groups.take(by_size).flatten().to_numpy()
    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = members.view(np.uint64)
    shifts = np.arange(1, sizes[0])
    for shift, end in zip(
        shifts, lengths_to_offsets(sizes)[np.searchsorted(-sizes, -shifts)]
    ):
        distances = np.bitwise_count(bits[: end - shift] ^ bits[shift:end])
        matches = np.flatnonzero(distances <= max_distance)
        roots = _union_components(roots, node_ids[matches], node_ids[matches + shift])
    non_root = roots != np.arange(len(nodes))
    return {"fingerprint": nodes[non_root], "other": nodes[roots[non_root]]}


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
