"""Tests for SimHash near-duplicate grouping, checked against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from glycotrace.llm import golay, simhash
from glycotrace.llm.components import connected_components
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_multiset,
    generate_prose,
)
from tests.support import create_df, max_partition_fraction, to_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(
    fingerprints: set[int], max_distance: int = 3
) -> dict[int, set[int]]:
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return groups


def test_golay_code_is_perfect():
    errors = golay.build_error_table()
    assert Counter(np.bitwise_count(errors[:, 0]).tolist()) == {
        0: 1,
        1: 23,
        2: 253,
        3: 1771,
    }
    assert Counter((errors >= 0).sum(axis=1).tolist()) == {1: 277, 6: 1771}


@pytest.mark.parametrize(
    "fingerprint", [0, -1, 0x1F2E3D4C5B6A7988, -0x6543210FEDCBA987]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(fingerprint):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    neighbours = np.array(flip_masks, np.uint64).view(np.int64) ^ fingerprint
    keys = simhash.fuzzy_keys(neighbours, golay.build_error_table())
    assert np.isin(keys, keys[0][keys[0] >= 0]).any(axis=1).all()


def test_random_fingerprints_rarely_share_a_key():
    fingerprints = np.random.default_rng(3).integers(-(2**63), 2**63, 5000)
    keys = simhash.fuzzy_keys(fingerprints, golay.build_error_table())
    assert (keys >= 0).sum() - len(np.unique(keys[keys >= 0])) <= 5


@pytest.mark.parametrize("max_distance, block_size", [(3, 8), (1, 512)])
def test_hot_key_components_match_reference(spark, max_distance, block_size):
    rng = random.Random(4)
    flipped_bits = (rng.sample(range(0, 63, 2), rng.randint(2, 6)) for _ in range(400))
    fingerprints = {-12345 ^ sum(1 << bit for bit in bits) for bits in flipped_bits}
    df = create_df(spark, zip(fingerprints), "fingerprint bigint")
    components_df = connected_components(
        simhash.find_near_duplicate_edges(df, max_distance, block_size)
    )
    groups = reference_groups(fingerprints, max_distance)
    near_duplicates = sorted(fp for fp in fingerprints if len(groups[fp]) > 1)
    assert to_sorted_tuples(components_df) == [
        (fp, min(groups[fp])) for fp in near_duplicates
    ]


def test_connected_components_on_long_shuffled_path(spark):
    nodes = random.Random(5).sample(range(300), 300)
    edges_df = create_df(
        spark, [*zip(nodes, nodes[1:]), (900, 901), (7, 7)], "a bigint, b bigint"
    )
    expected = [*((node, 0) for node in range(300)), (900, 900), (901, 900)]
    assert to_sorted_tuples(connected_components(edges_df)) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    near_duplicates = [
        (30 + i, f"{generate_prose(30, 3000)} ending{i}") for i in range(5)
    ]
    df = documents(
        spark,
        [*EDGE_CASE_ROWS, *near_duplicates, (None, generate_prose(6).upper())],
        clashing=True,
    )
    deduplicated = to_multiset(simhash.drop_near_duplicates(df))
    assert set(deduplicated) <= set(to_multiset(df))
    ids = Counter(row[0] for row in deduplicated.elements())
    assert ids == Counter([1, 4, 5, 6, 6, None, -(2**62), 2**62, 30])


def test_deduplication_is_independent_of_input_order(spark):
    rows = [(1, generate_prose(1), "en", source) for source in ("web", "books", "wiki")]
    for ordered_rows in (rows, rows[::-1]):
        input_df = documents(spark, ordered_rows).selectExpr(
            "*", "map('from', source) AS `a.map`"
        )
        deduplicated_df = simhash.drop_near_duplicates(input_df)
        assert deduplicated_df.dtypes == input_df.dtypes and to_sorted_tuples(
            deduplicated_df, "source"
        ) == [("books",)]


def test_hot_key_is_replicated_to_block_pairs_across_partitions(spark, no_broadcasts):
    keyed_df = spark.range(4000).selectExpr("id % 1 AS key", "id AS fingerprint")
    replicated_df = simhash.assign_block_pairs(keyed_df, 20)
    assert (
        replicated_df.count() == 4000 * 200
        and max_partition_fraction(replicated_df) < 0.3
    )
