"""Run NumPy kernels on bounded-size groups, for recurrences and small linear systems."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glycotrace.operators.bundles import BUNDLE, unbundle_to_arrow

Arrays = dict[str, np.ndarray]
KernelOutput = Iterable[Mapping[str, object]]

_PACKED_PREFIX = "_all_"


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Arrays], KernelOutput],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` to each group's columns as NumPy arrays, sorted by ``order``.

    The kernel yields mappings with the columns in ``schema``; the key columns are prepended.
    Scalars are repeated for every row and NaN becomes null. A vector counts as a scalar for an
    array column, as do bytes or a matrix (see ``unpack_matrices``) for a binary column. Packed
    and bundled rows are unpacked before the kernel is called.
    """
    output_schema = schema_with_keys(df, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(key, table):
        return _to_table(kernel(_to_arrays(table, order)), key, arrow_schema)

    return df.groupBy(*keys).applyInArrow(apply_kernel, output_schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[Arrays, Arrays], KernelOutput],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``kernel`` as in ``map_groups`` to each cogroup that has rows on both sides."""
    output_schema = schema_with_keys(left_df, keys, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(key, left, right):
        if not left.num_rows or not right.num_rows:
            return arrow_schema.empty_table()
        return _to_table(
            kernel(_to_arrays(left, order), _to_arrays(right)), key, arrow_schema
        )

    # Re-alias the columns to avoid ambiguous references if the right side derives from the left.
    right_df = right_df.toDF(*right_df.columns)
    return (
        left_df.groupBy(*keys)
        .cogroup(right_df.groupBy(*keys))
        .applyInArrow(apply_kernel, output_schema)
    )


def map_bundles(
    bundles: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``kernel`` to each unbundled group as an Arrow table, keeping null and NaN distinct."""
    output_cols = schema.names

    def apply_kernel(table):
        return kernel(unbundle_to_arrow(table)).select(output_cols)

    return bundles.groupBy(*keys).applyInArrow(apply_kernel, schema.toNullable())


def pack_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each group into one row of arrays for use as kernel input. Groups must be small.

    Shuffles, sorts and serialization to Python have per-row overhead, so thousands of packed
    samples cost little more than one. The arrays are collected from the same rows in the same
    order, so they stay aligned as long as no value is null.
    """
    value_cols = [name for name in df.columns if name not in keys]
    # Spark sorts fastest when the leading key is the most selective.
    grouped = df.groupBy(*reversed(keys))
    return grouped.agg(
        *(
            F.expr(f"collect_list({name}) AS {_PACKED_PREFIX}{name}")
            for name in value_cols
        )
    )


def unpack_matrices(blobs: Iterable[bytes], n_cols: int) -> np.ndarray:
    """Deserialize the matrices a kernel wrote to a binary column and stack them row-wise."""
    return np.frombuffer(b"".join(blobs)).reshape(-1, n_cols)


def spread(df: DataFrame, *keys: str, least_tasks: int = 1) -> DataFrame:
    """Repartition across all cores so Spark does not coalesce expensive work into one task."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions, least_tasks
    )
    return df.repartition(n_partitions, *keys)


def records(arrays: Arrays) -> list[dict]:
    """Convert a small group's column arrays to one dict per row."""
    return [dict(zip(arrays, values)) for values in zip(*arrays.values())]


def schema_with_keys(df: DataFrame, keys: Sequence[str], schema: str) -> StructType:
    """Build a nullable schema from the key columns of ``df`` followed by those of a DDL string."""
    fields = [*(df.schema[key] for key in keys), *StructType.fromDDL(schema)]
    return StructType(fields).toNullable()


def _to_arrays(table: pa.Table, order: Sequence[str] = ()) -> Arrays:
    if BUNDLE in table.column_names:
        table = unbundle_to_arrow(table)
    columns = dict(zip(table.column_names, table.columns))
    if packed_cols := [name for name in columns if name.startswith(_PACKED_PREFIX)]:
        parent_indices = pc.list_parent_indices(table[packed_cols[0]])
        flat = {
            name.removeprefix(_PACKED_PREFIX): pc.list_flatten(columns.pop(name))
            for name in packed_cols
        }
        # Building a table validates that all columns have the same length.
        table = pa.table(
            {
                **flat,
                **{
                    name: column.take(parent_indices)
                    for name, column in columns.items()
                },
            }
        )
    arrays = {name: table[name].to_numpy() for name in table.column_names}
    if not order:
        return arrays
    sort_indices = np.lexsort([arrays[name] for name in reversed(order)])
    return {name: values[sort_indices] for name, values in arrays.items()}


def _to_table(
    outputs: KernelOutput, key: Sequence[pa.Scalar], arrow_schema: pa.Schema
) -> pa.Table:
    fields = list(arrow_schema)[len(key) :]
    primitive_cols = [
        field.name for field in fields if not _is_list_or_binary(field.type)
    ]
    # Suppress floating-point warnings: a diverging model is a valid result to report.
    with np.errstate(all="ignore"):
        outputs = list(outputs)
    batches = []
    for output in outputs:
        n_rows = next(
            (len(output[name]) for name in primitive_cols if np.ndim(output[name])), 1
        )
        columns = [pa.repeat(value, n_rows) for value in key]
        columns += [
            _to_column(output[field.name], field.type, n_rows) for field in fields
        ]
        batches.append(pa.record_batch(columns, schema=arrow_schema))
    return pa.Table.from_batches(batches, arrow_schema).combine_chunks()


def _is_list_or_binary(dtype: pa.DataType) -> bool:
    return pa.types.is_list(dtype) or pa.types.is_binary(dtype)


def _to_column(values, dtype: pa.DataType, n_rows: int) -> pa.Array:
    if values is None:
        return pa.nulls(n_rows, dtype)
    if _is_list_or_binary(dtype) and not isinstance(values, bytes):
        cell = (
            np.ravel(values)
            if pa.types.is_list(dtype)
            else np.asarray(values, float).tobytes()
        )
        return pa.repeat(pa.array([cell], dtype)[0], n_rows)
    if np.ndim(values):
        return pa.array(values, dtype, from_pandas=True)
    return pa.repeat(pa.scalar(values, dtype, from_pandas=True), n_rows)
