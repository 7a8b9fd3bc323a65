"""Row filtering, cohort selection, unions and deduplication."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glycotrace.functions.times import timestamp_ntz_literal
from glycotrace.functions.values import ColumnOrName
from glycotrace.operators.lookups import lookup_join
from glycotrace.storage.scratch import count_rows

TimeBound = datetime | date | str


def filter_time_range(
    df: DataFrame,
    start: TimeBound | None = None,
    end: TimeBound | None = None,
    closed: Literal["both", "left", "right", "neither"] = "both",
    time_col: str = "ts",
) -> DataFrame:
    """Filter rows to a time range. None leaves that side unbounded; a date covers the whole day."""
    if closed not in ("both", "left", "right", "neither"):
        raise ValueError(f"closed must be both, left, right or neither, not {closed!r}")
    ts = F.col(time_col)
    if start is not None:
        first, last = _to_time_bounds(start)
        df = df.filter(ts >= first if closed in ("both", "left") else ts > last)
    if end is not None:
        first, last = _to_time_bounds(end)
        df = df.filter(ts <= last if closed in ("both", "right") else ts < first)
    return df


def _to_time_bounds(bound: TimeBound) -> tuple[Column, Column]:
    """Return the first and last timestamps of a date; for a datetime, both equal the input."""
    if isinstance(bound, str):
        is_date = len(bound) == len("yyyy-MM-dd")
        bound = date.fromisoformat(bound) if is_date else datetime.fromisoformat(bound)
    if isinstance(bound, datetime):
        return timestamp_ntz_literal(bound), timestamp_ntz_literal(bound)
    first, last = (
        datetime.combine(bound, limit.time()) for limit in (datetime.min, datetime.max)
    )
    return timestamp_ntz_literal(first), timestamp_ntz_literal(last)


def slice_by_position(
    indexed_df: DataFrame, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Slice each series to positions ``[start, stop)``; negative indices count from the end."""

    def resolve_index(index: int) -> str:
        return f"n + {index}" if index < 0 else str(index)

    df = indexed_df.filter(f"pos >= {resolve_index(start)}")
    return df if stop is None else df.filter(f"pos < {resolve_index(stop)}")


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit within each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all), allowing predicate pushdown."""
    return df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns or df.columns)
    )


def filter_within_limits(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Keep rows at or below each column's limit, ignoring floating-point summation error."""
    return df.filter(
        " AND ".join(f"round({name}, 6) <= {limit}" for name, limit in limits.items())
    )


def select_cohort(df: DataFrame, cohort: DataFrame | Iterable[int]) -> DataFrame:
    """Keep rows for the participants in ``cohort``, a DataFrame or an iterable of subject IDs."""
    if isinstance(cohort, DataFrame):
        return lookup_join(df, cohort.select("subject_id"), how="left_semi")
    return df.filter(F.col("subject_id").isin(list(cohort)))


def join_subject_attributes(
    df: DataFrame, participants: DataFrame, *attributes: str
) -> DataFrame:
    """Left join participant attributes; subjects missing from ``participants`` get nulls."""
    return lookup_join(df, participants.select("subject_id", *attributes))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[str | int, DataFrame], tag_col: str) -> DataFrame:
    """Apply ``union_all``, adding each DataFrame's mapping key as a leading ``tag_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def split_into_batches(df: DataFrame, key: str, batch_size: int) -> list[DataFrame]:
    """Split ``df`` by a hash of ``key`` into batches of roughly ``batch_size`` rows."""
    n_batches = math.ceil(count_rows(df) / batch_size)
    return [
        df.filter(f"pmod(xxhash64({key}), {n_batches}) = {i}") for i in range(n_batches)
    ]


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], *precedence: ColumnOrName
) -> DataFrame:
    """Keep the row with the highest ``precedence`` for each key; nulls rank lowest.

    Uses an aggregation rather than a window so that duplicates are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    top_row = F.max_by(F.struct(*value_cols), F.struct(*precedence)).alias("_winner")
    return df.groupBy(*keys).agg(top_row).select(*keys, "_winner.*")
