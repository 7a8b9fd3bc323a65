"""Shuffle a corpus into equal-sized shards in two passes, using only Spark built-ins.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second loads
each bucket, applies a Fisher-Yates shuffle and writes it. The result is a uniform random permutation
(Rao, 1961). Shards are equal contiguous ranges of it, and the text goes through one Spark shuffle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycotrace.functions.values import integer_divide
from glycotrace.llm.corpus import let
from glycotrace.llm.ordering import with_prefix_sums
from glycotrace.operators.lookups import fits_broadcast
from glycotrace.storage.scratch import count_rows, materialize, get_observed_metrics

N_SHARDS = 24
BUCKET_BYTES = 8 << 20
BUCKETS_PER_TASK = 8

# Per-record memory overhead, excluding the values themselves.
_RECORD_BYTES = 256


def write_shards(
    documents: DataFrame,
    folder: str,
    n_shards: int = N_SHARDS,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    payload: str = "text",
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` as Parquet to a new ``folder`` and read it back.

    Reading the files in ``shard=<number>`` in name order yields that shard's rows in ``slot`` order.
    """
    sharded = shuffle_into_shards(documents, n_shards, seed, bucket_bytes, payload)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(folder)


def shuffle_into_shards(
    documents: DataFrame,
    n_shards: int = N_SHARDS,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    payload: str = "text",
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. The order depends only on row contents and the
    arguments, not on the input's ordering or partitioning. ``payload`` names the large string or
    binary column, such as the text or a sequence's token ids.

    All rows are preserved unchanged, including those with null or empty values; only existing
    ``shard`` and ``slot`` columns are overwritten. Duplicate texts and rows are shuffled like any
    others. Buckets average ``bucket_bytes``, and larger texts are not split. Empty input returns
    no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be a shard")
    row = F.col("row")
    text = row[payload]
    metadata = row.withField(payload, F.isnull(text)).cast("string")
    size = F.zeroifnull(F.octet_length(text)) + F.octet_length(metadata) + _RECORD_BYTES
    records = documents.select(F.struct("*").alias("row"))
    records = records.withColumn("key", F.xxhash64(text, metadata))
    keys = materialize(records.select("key", size.alias("size")), n_bytes=F.sum("size"))
    duplicate_keys = materialize(
        keys.groupBy("key").count().filter("count > 1").select("key")
    )

    n_rows = max(count_rows(keys), 1)
    n_bytes = get_observed_metrics(keys)["n_bytes"] or 0
    n_buckets = max(n_shards, math.ceil(n_bytes / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "key", "copy"), F.lit(n_buckets)).alias(
        "bucket"
    )
    bucket_counts = materialize(
        _with_copy_index(keys, duplicate_keys).groupBy(bucket).count()
    )
    offsets = with_prefix_sums(
        bucket_counts, [], ["bucket"], start=F.col("count")
    ).drop("count")
    bucketed = _with_copy_index(records, duplicate_keys).select(
        bucket,
        F.struct(F.struct("key", "copy").alias("arrival"), "row").alias("record"),
    )

    shard = integer_divide(F.col("position") * n_shards, n_rows)
    slot = F.col("position") - integer_divide(shard * n_rows + n_shards - 1, n_shards)
    output_row = row.withField("shard", shard.cast("int")).withField("slot", slot)
    shuffled = _shuffle_buckets(bucketed, offsets, n_buckets, seed)
    return shuffled.select(output_row.alias("row")).select("row.*")


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return a Fisher-Yates permutation of 0 to ``size - 1``; ``size`` must be positive.

    From the last index down, step ``i`` swaps index ``i`` with ``xxhash64(seed, i) mod (i + 1)``.
    Spark arrays are immutable, so each swap would copy the array. Instead, the dependencies between
    swaps are resolved (following Shun et al., 2015): a step reads the value written by the previous
    step with the same target, which is the value held at that step's own index. This takes two
    sorts.
    """

    def make_event(index: Column, step: Column, is_own: bool) -> Column:
        return F.struct(
            index.alias("place"), step.alias("step"), F.lit(is_own).alias("is_own")
        )

    def find_dependency(event: Column, prev_event: Column) -> Column:
        source = F.when(prev_event.place == event.place, prev_event.step).alias(
            "source"
        )
        return F.struct(event.is_own, event.step, event.place.alias("place"), source)

    def build_dependencies(events: Column) -> Column:
        return F.sort_array(
            F.zip_with(events, F.slice(events, 2, 2 * size), find_dependency)
        )

    def jump_pointers(pointers: Column, _: Column) -> Column:
        return F.transform(pointers, lambda pointer: pointers[pointer])

    def resolve_permutation(deps: Column) -> Column:
        target_deps = F.slice(deps, 1, size)
        own_deps = F.slice(deps, size + 1, size)
        pointers = F.transform(own_deps, lambda dep: F.coalesce(dep.source, dep.place))
        roots = F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(size))), pointers, jump_pointers
        )
        return let(
            roots,
            lambda roots: F.transform(
                target_deps, lambda dep: F.nvl(roots[dep.source], dep.place)
            ),
        )

    def make_swap_events(step: Column) -> Column:
        target = F.pmod(F.xxhash64(seed, step), step + 1).cast("int")
        return F.array(make_event(target, step, False), make_event(step, step, True))

    events = F.flatten(F.transform(F.sequence(F.lit(0), size - 1), make_swap_events))
    return let(let(F.sort_array(events), build_dependencies), resolve_permutation)


def _with_copy_index(records: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add a ``copy`` index within each key so that duplicates hash to buckets independently."""
    if not count_rows(duplicate_keys):
        return records.withColumn("copy", F.lit(0).cast("long"))
    duplicate_keys = (
        F.broadcast(duplicate_keys)
        if fits_broadcast(duplicate_keys)
        else duplicate_keys
    )
    unique, duplicates = (
        records.join(duplicate_keys, "key", how) for how in ("left_anti", "left_semi")
    )
    indexed = with_prefix_sums(duplicates, ["key"], ["key"], copy=F.lit(1))
    return indexed.unionByName(unique.withColumn("copy", F.lit(0)))


def _shuffle_buckets(
    bucketed: DataFrame, offsets: DataFrame, n_buckets: int, seed: int
) -> DataFrame:
    """Shuffle within each bucket and return each record's ``row`` and global ``position``.

    Bucket offsets are unioned with the records, so both go through the same Spark shuffle.
    """
    shuffle_partitions = int(
        bucketed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_tasks = max(
        math.ceil(n_buckets / BUCKETS_PER_TASK), min(n_buckets, shuffle_partitions)
    )
    buckets = (
        bucketed.unionByName(offsets, allowMissingColumns=True)
        .withColumn(
            "task", integer_divide(F.col("bucket") * n_tasks, n_buckets).cast("int")
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", "bucket")
        .agg(F.max("start").alias("start"), F.collect_list("record").alias("records"))
    )

    def compare_records(left: Column, right: Column) -> Column:
        return F.when(left.arrival < right.arrival, -1).otherwise(1)

    def shuffle(records: Column) -> Column:
        permutation = fisher_yates(F.size(records), F.struct(F.lit(seed), "bucket"))
        return F.transform(permutation, lambda index: records[index].row)

    # collect_list order is nondeterministic, so sort first to make task retries reproducible.
    rows = F.posexplode(let(F.array_sort("records", compare_records), shuffle)).alias(
        "place", "row"
    )
    return buckets.select("start", rows).selectExpr("row", "start + place AS position")
