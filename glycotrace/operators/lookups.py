"""Skew-aware joins against lookup tables that have one row per key.

A shuffle join on ``subject_id`` puts all of a participant's rows in one partition. Spark then
reuses that partitioning for every later window or aggregation whose key includes ``subject_id``.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from glycotrace.storage.scratch import materialize, get_observed_metrics

BROADCAST_SETTING = "spark.glycotrace.broadcastBytes"
BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 10_000
SALTS_PER_PARTITION = 8

_ROW_BYTES, _FIELD_BYTES = 16, 8
_NESTED_TYPES = (ArrayType, MapType, StructType)
_VARIABLE_TYPES = (StringType, BinaryType, *_NESTED_TYPES)


def fits_broadcast(lookup: DataFrame, count: int | None = None) -> bool:
    """Return whether a table, including its variable-width data, fits the broadcast limit.

    Estimating the size triggers a Spark job, unless the table is flat and comes directly from
    ``materialize``, or all its columns are fixed-width and its row ``count`` is given.
    """
    max_bytes = int(
        lookup.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    )
    fixed_row_bytes = _ROW_BYTES + _FIELD_BYTES * len(lookup.columns)
    is_flat = not any(
        isinstance(field.dataType, _NESTED_TYPES) for field in lookup.schema
    )
    if is_flat and (metrics := get_observed_metrics(lookup)):
        return metrics["n_rows"] * fixed_row_bytes + metrics["text_bytes"] <= max_bytes
    variable_sizes = [
        F.zeroifnull(F.octet_length(lookup[field.name].cast("string")))
        for field in lookup.schema
        if isinstance(field.dataType, _VARIABLE_TYPES)
    ]
    if count is not None and not variable_sizes:
        return count * fixed_row_bytes <= max_bytes
    return (
        lookup.agg(
            F.zeroifnull(F.sum(sum(variable_sizes, F.lit(fixed_row_bytes))))
        ).first()[0]
        <= max_bytes
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str] = ("subject_id",),
    how: Literal["inner", "left", "left_semi", "left_anti"] = "left",
    small: bool | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup`` table using a broadcast or salted join.

    A small lookup is broadcast. Otherwise each hot key gets salt buckets in proportion to its
    row count, and its lookup rows are replicated to every bucket. Pass the result of
    ``fits_broadcast`` as ``small`` if it is already known.
    """
    keys = list(keys)
    if fits_broadcast(lookup) if small is None else small:
        return df.join(F.broadcast(lookup), keys, how)

    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    n_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = df.groupBy(key_hash.alias("_busy")).count().orderBy(F.desc("count"))
    salt_count_sql = f"ceil({n_salts} * count / sum(count) OVER ()) AS _salts"
    hot_keys = F.broadcast(
        materialize(key_counts.limit(MAX_HOT_KEYS).selectExpr("_busy", salt_count_sql))
    )
    salts_per_key = F.coalesce("_salts", F.lit(1))

    def add_salt(input_df: DataFrame, salt) -> DataFrame:
        with_salt_counts = input_df.withColumn("_busy", key_hash).join(
            hot_keys, "_busy", "left"
        )
        return with_salt_counts.select(*input_df.columns, salt.alias("_salt"))

    salted_lookup = add_salt(
        lookup, F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    ).hint("merge")
    salted_df = add_salt(df, F.pmod(F.xxhash64(*df.columns), salts_per_key))
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
