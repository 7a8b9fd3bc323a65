"""Tests for source mixing: reference water-filling and sample inclusion probabilities."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from glycotrace.llm import mixing
from glycotrace.llm.corpus import document_key, replicate_documents
from glycotrace.llm.ordering import with_prefix_sums
from glycotrace.storage.scratch import materialize
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, to_multiset
from tests.support import max_partition_fraction, session_setting, to_sorted_tuples


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = sizes.total() - sum(capped.values())
        targets = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        if not (
            over_cap := [
                source for source in targets if targets[source] > 3 * sizes[source]
            ]
        ):
            return capped | targets
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def test_sample_has_fixed_size_and_is_weighted_by_priority(spark):
    df = documents(spark, [(doc_id, "a b c") for doc_id in range(6000)])
    options = dict(
        weights=mixing.cyclic_weights([1]), priority=1 + F.col("doc_id") % 3, budget=0.4
    )
    sampled_ids = {
        i
        for (i,) in to_sorted_tuples(
            mixing.plan_mix(df, **options).filter("copies = 1"), "doc_id"
        )
    }
    assert len(sampled_ids) == 2400
    sampling_rates = [
        sum(doc_id % 3 == group for doc_id in sampled_ids) / 2000 for group in range(3)
    ]
    assert sampling_rates == pytest.approx([0.2, 0.4, 0.6], abs=0.03)

    def resample(**overrides) -> set[int]:
        plan_df = mixing.plan_mix(df.repartition(5), **options, **overrides)
        return {
            doc_id
            for (doc_id,) in to_sorted_tuples(plan_df.filter("copies = 1"), "doc_id")
        }

    assert resample() == sampled_ids != resample(seed=1)


def test_sample_matches_reference_pareto_sampling_with_capped_probabilities(spark):
    df = documents(spark, [(doc_id, "a b c") for doc_id in range(1000)])
    priority = F.expr("if(doc_id < 100, 100, if(doc_id < 200, 9, 1 + doc_id % 3))")
    plan_df = mixing.plan_mix(
        df, mixing.cyclic_weights([1]), priority, budget=0.5, seed=3
    )
    actual = to_sorted_tuples(
        plan_df, "doc_id", priority, F.xxhash64(F.lit(3), "key"), "inclusion", "copies"
    )
    _, priorities, hashes, inclusion, copies = map(np.array, zip(*actual))

    probs = np.zeros(1000)
    is_capped = np.zeros(1000, bool)
    while probs.sum() == 0 or probs.max() > 1:
        is_capped |= probs > 1
        scale = (500 - is_capped.sum()) / priorities[~is_capped].sum()
        probs = np.where(is_capped, 1, scale * priorities)
    assert inclusion == pytest.approx(probs) and is_capped.sum() == 200
    assert inclusion.sum() == pytest.approx(500)

    uniform = ((hashes.view(np.uint64) >> 12) + 0.5) / 2**52
    ranking = np.argsort(uniform / (1 - uniform) * (1 - probs) / probs)
    assert set(np.flatnonzero(copies)) == set(ranking[:500])


def test_apply_mix_replicates_and_drops_whole_rows(spark):
    df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    plan_df = mixing.plan_mix(df, mixing.named_weights({"web": 1, None: 2}))
    expected = df.filter(
        r"source IS DISTINCT FROM 'books' AND source IS DISTINCT FROM 'é'"
    )
    expected = to_multiset(expected.filter(F.col("text").rlike(r"\S")))
    assert to_multiset(mixing.apply_mix(df, plan_df)) == {
        row: 3 * n for row, n in expected.items()
    }


def test_skewed_group_of_tied_rows_is_ranked_across_partitions(spark, unmerged_tasks):
    df = spark.range(0, 4000, 1, 16).selectExpr(
        "if(id % 100 = 0, id % 3, NULL) AS k", "1 AS tie"
    )
    ranked_df = with_prefix_sums(df, ["k"], ["tie"], rank=F.lit(1))
    sizes = Counter(key for (key,) in to_sorted_tuples(df, "k"))
    assert set(to_sorted_tuples(ranked_df, "k", "rank")) == {
        (k, i) for k, n in sizes.items() for i in range(n)
    }
    assert (
        ranked_df.columns == ["k", "tie", "rank"]
        and max_partition_fraction(ranked_df) < 0.5
    )


def test_replicate_documents_shuffles_each_join_side_once(spark, capsys):
    df = materialize(documents(spark, EDGE_CASE_ROWS[:8]))
    copies_df = materialize(
        df.select(document_key().alias("key"), F.lit(2).alias("copies"))
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        replicate_documents(df, document_key(), copies_df).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
