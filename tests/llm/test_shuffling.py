"""Tests for the two-pass shuffle: reference parity, shard balance and permutation uniformity."""

import struct
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from glycotrace.llm.shuffling import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, to_multiset
from tests.support import create_df, max_partition_fraction, to_sorted_tuples


def spark_hash(*values: bytes) -> int:
    result = 42
    for value in values:
        result = xxh64_intdigest(value, result)
    return result - (result >> 63 << 64)


def pack_int(value: int) -> bytes:
    return struct.pack("<i", value)


def pack_long(value: int) -> bytes:
    return struct.pack("<q", value)


def reference_fisher_yates(items: list, *seed: bytes) -> list:
    for i in reversed(range(len(items))):
        j = spark_hash(*seed, pack_int(i)) % (i + 1)
        items[i], items[j] = items[j], items[i]
    return items


def test_fisher_yates_matches_reference(spark):
    sizes_df = spark.range(300).selectExpr(
        "id", "int(if(id < 297, id % 40 + 1, 9 * id)) AS size"
    )
    for seed, size, permutation in to_sorted_tuples(
        sizes_df.select("*", fisher_yates(F.col("size"), F.col("id")))
    ):
        assert permutation == reference_fisher_yates(list(range(size)), pack_long(seed))


def test_permutations_are_uniformly_distributed(spark):
    counts_df = spark.range(24_000).groupBy(fisher_yates(F.lit(4), F.col("id"))).count()
    observed = [count for _, count in to_sorted_tuples(counts_df)]
    # The 99.9th percentile of chi-squared with 23 degrees of freedom is 49.7.
    assert (
        len(observed) == 24
        and sum((count - 1000) ** 2 / 1000 for count in observed) < 49.7
    )


def test_two_pass_shuffle_matches_reference_for_any_partitioning(spark):
    rows = [(i % 400, f"text {i % 7}") for i in range(500)] + [(3, "text 3")] * 50
    buckets = defaultdict(list)
    for (doc_id, text), copies in Counter(rows).items():
        key = spark_hash(text.encode(), f"{{{doc_id}, false}}".encode())
        for copy in range(copies):
            bucket = spark_hash(pack_int(9), pack_long(key), pack_long(copy)) % 5
            buckets[bucket].append((key, copy, doc_id, text))
    expected = [
        record[2:]
        for bucket in range(5)
        for record in reference_fisher_yates(
            sorted(buckets[bucket]), pack_int(9), pack_long(bucket)
        )
    ]
    df = create_df(spark, rows, "doc_id bigint, text string")
    for input_df in (df, df.repartition(7)):
        actual = to_sorted_tuples(
            shuffle_into_shards(input_df, 5, seed=9), "shard", "slot", "doc_id", "text"
        )
        assert actual == [
            (*divmod(position, 110), *row) for position, row in enumerate(expected)
        ]


def test_write_shards_preserves_rows_in_slot_order(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "long " * 10**6),
        *((i, f"text {i}") for i in range(100, 400)),
    ]
    input_df = documents(spark, rows, clashing=True).withColumns(
        {
            "SHARD": F.lit("mine"),
            "position": F.lit("mine"),
            "a.b": F.expr("map('k', doc_id)"),
        }
    )
    written_df = write_shards(
        input_df, str(tmp_path / "shards"), 3, bucket_bytes=100_000
    )

    def normalize_rows(df):
        return to_multiset(
            df.withColumn("a.b", F.to_json("`a.b`")).drop("shard", "slot")
        )

    assert normalize_rows(written_df) == normalize_rows(input_df)
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_binary_and_string_payloads_shuffle_identically(spark):
    text_df = documents(
        spark, [*EDGE_CASE_ROWS, *((i, f"text {i % 9}") for i in range(100, 200))]
    )
    binary_df = text_df.withColumn("text", F.col("text").cast("binary"))
    actual_df = shuffle_into_shards(
        binary_df.withColumnRenamed("text", "ids"), 3, payload="ids"
    )
    expected_df = shuffle_into_shards(text_df, 3)
    assert to_multiset(
        actual_df.withColumn("ids", F.col("ids").cast("string"))
    ) == to_multiset(expected_df)


def test_heavily_duplicated_row_is_spread_evenly_across_shards(spark, unmerged_tasks):
    df = spark.range(0, 6000, 1, 8).selectExpr(
        "if(id % 3 = 0, id, 1) AS doc_id", "'a' AS text"
    )
    shuffled_df = shuffle_into_shards(df, 8)
    assert max_partition_fraction(shuffled_df) < 0.2
    shard_counts = to_sorted_tuples(
        shuffled_df.filter("doc_id = 1").groupBy("shard").count(), "count"
    )
    assert [count for (count,) in shard_counts] == pytest.approx([500] * 8, abs=50)


def test_plan_shuffles_payload_once_without_python_udfs(spark, sample_corpus, capsys):
    df = spark.read.parquet(f"{sample_corpus.dir}/documents.parquet")
    shuffle_into_shards(df).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert not any("Python" in node or "Arrow" in node for node in plan_nodes)
    exchanges = [node for node in plan_nodes if ") Exchange" in node]
    assert sum("record#" in node or "row#" in node for node in exchanges) == 1
