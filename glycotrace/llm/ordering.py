"""Prefix sums and ranks over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glycotrace.llm.corpus import unique_column_name
from glycotrace.storage.scratch import materialize


def with_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **value_cols: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each keyword argument, grouped by ``keys``.

    Summing a constant one gives a zero-based row number. Rows are range-partitioned into blocks and
    summed within each, so a large group spans many tasks even if its sort keys tie. Only the first
    group in a block can have preceding rows in other blocks, so the broadcast holds at most one row
    per block. ``rows`` is scanned twice and should be materialized or cheap to recompute.
    """
    origin_col, block_col, carry_col = (
        unique_column_name(rows, name) for name in ("origin", "block", "carry")
    )
    partitioned = rows.withColumn(
        origin_col, F.spark_partition_id()
    ).repartitionByRange(*keys, *order, origin_col)
    blocks = materialize(
        partitioned.drop(origin_col).withColumn(block_col, F.spark_partition_id())
    )
    join_key = F.struct(block_col, *keys)

    def build_preceding_window(
        partition_by: Sequence[str | Column], order_by: Sequence[str | Column]
    ):
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    block_window = build_preceding_window(keys, [block_col])
    totals = blocks.groupBy(block_col, *keys).agg(
        *(F.sum(v).alias(k) for k, v in value_cols.items())
    )
    block_offsets = totals.select(
        F.struct(
            join_key.alias("place"),
            F.count("*").over(block_window).alias("n_blocks"),
            F.struct(*(F.sum(k).over(block_window).alias(k) for k in value_cols)).alias(
                "sums"
            ),
        ).alias(carry_col)
    ).filter(F.col(carry_col).n_blocks > 0)

    row_window = build_preceding_window([block_col, *keys], order)
    prefix_sums = {
        name: F.coalesce(F.sum(value).over(row_window), F.lit(0))
        + F.coalesce(F.col(carry_col).sums[name], F.lit(0))
        for name, value in value_cols.items()
    }
    joined = blocks.join(
        F.broadcast(block_offsets), join_key == F.col(carry_col).place, "left"
    )
    return joined.withColumns(prefix_sums).drop(carry_col, block_col)
