"""Grouped aggregation that combines built-in Spark aggregates with custom Python functions.

Unskewed groups are collected into arrays in the same aggregation that computes the built-in
results, then sorted and evaluated with one Arrow call per batch. Skewed groups are sorted across
tasks instead, and are collected only for functions without a distributed implementation.
"""

import pickle
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycotrace.operators.bundles import factorize_values
from glycotrace.operators.kernels import Arrays, KernelOutput, map_groups, spread
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.series import BLOCK, sort_into_blocks
from glycotrace.storage.scratch import count_rows, materialize

MAX_GROUP_ROWS = 100_000

State = TypeVar("State")

DistributedAggregate = Callable[[DataFrame, Sequence[str]], DataFrame]
"""Takes the rows of skewed groups and their key columns, and returns the keys with a ``result``.
Each row has a ``value``, a ``place`` (sort position in its group) and a ``piece`` (ID of a bounded
chunk of consecutive rows)."""


@dataclass(frozen=True)
class OnValues:
    """A custom Python aggregate whose ``function`` reduces a group's ordered values to a number.

    The function receives its own NumPy array, and a result of None or NaN becomes null. ``crowded``
    is an equivalent distributed implementation for skewed groups. Without it, a skewed group is
    passed to the function in full, at 8 bytes per value.
    """

    function: Callable[[np.ndarray], float | None]
    crowded: DistributedAggregate | None = None

    @classmethod
    def in_pieces(
        cls,
        partial_agg: Callable[[np.ndarray], State],
        final_agg: Callable[[list[State]], float | None],
    ) -> "OnValues":
        """Create a two-phase aggregate that merges partial states of consecutive chunks in order."""
        return cls(
            lambda values: final_agg([partial_agg(values)]),
            _make_two_phase_aggregate(partial_agg, final_agg),
        )


Aggregate = str | Callable[[Column], Column] | OnValues
"""A Spark aggregate name, a column function such as a pandas UDF, or a custom Python aggregate."""


def runs_in_jvm(aggregate: Aggregate, df: DataFrame, value_col: str) -> bool:
    """Return whether an aggregate runs without Python. Column functions must be planned to tell."""
    if not callable(aggregate):
        return isinstance(aggregate, str)
    probe_df = df.agg(F.count("*"), apply_aggregate(aggregate, value_col))
    try:
        probe_df._jdf.queryExecution().sparkPlan()
    except AnalysisException as error:
        if error.getCondition() != "INVALID_PANDAS_UDF_PLACEMENT":
            raise
        return False
    return True


def apply_aggregate(
    aggregate: str | Callable[[Column], Column], value_col: str
) -> Column:
    column = F.col(value_col)
    return (
        F.call_function(aggregate, column)
        if isinstance(aggregate, str)
        else aggregate(column)
    )


def aggregate_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    aggregates: Mapping[str, Aggregate],
    group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Aggregate ``value_col`` to one row per group, with a column for each of the ``aggregates``.

    ``df`` should be materialized and must not have nulls in the named columns. Python and pandas
    aggregates receive the values sorted by ``order_by``, with ties broken by value.
    """
    keys = list(keys)
    order_by = [*order_by, value_col]
    python_aggs = {}
    jvm_aggs = [F.count("*")]
    pandas_aggs = []
    for name, agg in aggregates.items():
        if isinstance(agg, OnValues):
            python_aggs[name] = agg
        else:
            column = apply_aggregate(agg, value_col).alias(name)
            (jvm_aggs if runs_in_jvm(agg, df, value_col) else pandas_aggs).append(
                column
            )

    if python_aggs:
        result = _aggregate_with_python(
            df, keys, order_by, jvm_aggs, python_aggs, group_rows
        )
    else:
        result = df.groupBy(*keys).agg(*jvm_aggs)
    # Pandas aggregates do not support partial aggregation and must run in a separate aggregation.
    for column in pandas_aggs:
        sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
        result = result.join(sorted_df.groupBy(*keys).agg(column), keys)
    return result.select(*keys, *aggregates)


def evaluate_complete_groups(
    table: pa.Table,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    functions: Iterable[Callable[[np.ndarray], float | None]],
) -> list[pa.Array]:
    """Return one array per function with each row's group result. Groups must be complete."""
    codes = np.stack([factorize_values(table[key].combine_chunks()) for key in keys])
    columns = [table[name].to_numpy() for name in (value_col, *reversed(order_by))]
    sort_indices = np.lexsort([*columns, *codes])
    values = columns[0][sort_indices]
    is_group_start = np.diff(codes[:, sort_indices], prepend=-1).any(axis=0)
    bounds = list(pairwise([*np.flatnonzero(is_group_start), len(values)]))
    group_ids = np.empty_like(sort_indices)
    group_ids[sort_indices] = is_group_start.cumsum() - 1
    results = (
        np.array(
            [function(values[start:end].astype(float)) for start, end in bounds], float
        )
        for function in functions
    )
    return [
        pa.array(group_results[group_ids], from_pandas=True)
        for group_results in results
    ]


def _aggregate_with_python(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    jvm_aggs: list[Column],
    python_aggs: Mapping[str, OnValues],
    group_rows: int,
) -> DataFrame:
    skewed_keys = materialize(
        df.groupBy(*keys).count().where(f"count > {group_rows}").select(*keys)
    )
    if not count_rows(skewed_keys):
        return _aggregate_collected(df, keys, order_by, jvm_aggs, python_aggs)

    unskewed_df, skewed_df = (
        lookup_join(df, skewed_keys, keys, how) for how in ("left_anti", "left_semi")
    )
    blocks, ordering = sort_into_blocks(skewed_df, keys, order_by, group_rows)
    position = F.col(BLOCK) * group_rows + F.row_number().over(ordering.in_block())
    chunks = blocks.select(
        *keys,
        F.col(BLOCK).alias("piece"),
        position.alias("place"),
        F.col(order_by[-1]).cast("double").alias("value"),
    )
    result = blocks.groupBy(*keys).agg(*jvm_aggs)
    for name, agg in python_aggs.items():
        agg_df = (agg.crowded or _make_full_group_aggregate(agg.function))(chunks, keys)
        result = result.join(
            agg_df.select(*keys, F.col("result").alias(name)), keys, "left"
        )
    return _aggregate_collected(
        unskewed_df, keys, order_by, jvm_aggs, python_aggs
    ).unionByName(result)


def _aggregate_collected(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    jvm_aggs: list[Column],
    python_aggs: Mapping[str, OnValues],
) -> DataFrame:
    functions = {name: agg.function for name, agg in python_aggs.items()}

    @F.arrow_udf(", ".join(f"`{name}` double" for name in python_aggs))
    def evaluate(*list_arrays: pa.Array) -> pa.Array:
        columns = [pc.list_flatten(array).to_numpy() for array in reversed(list_arrays)]
        group_ids = pc.list_parent_indices(list_arrays[0]).to_numpy()
        values = columns[0][np.lexsort([*columns, group_ids])]
        bounds = list(
            pairwise(np.searchsorted(group_ids, np.arange(len(list_arrays[0]) + 1)))
        )
        results = (
            np.array(
                [function(values[start:end].astype(float)) for start, end in bounds],
                float,
            )
            for function in functions.values()
        )
        return pa.StructArray.from_arrays(
            [pa.array(group_results, from_pandas=True) for group_results in results],
            list(functions),
        )

    # The arrays are collected from the same rows in the same order, so they stay aligned.
    list_aggs = {f"_all_{name}": F.collect_list(name) for name in order_by}
    groups = df.groupBy(*keys).agg(
        *jvm_aggs, *(column.alias(n) for n, column in list_aggs.items())
    )
    return (
        groups.withColumn("_own", evaluate(*list_aggs))
        .select("*", "_own.*")
        .drop("_own", *list_aggs)
    )


def _make_full_group_aggregate(
    function: Callable[[np.ndarray], float | None],
) -> DistributedAggregate:
    return _make_two_phase_aggregate(
        np.asarray, lambda chunks: function(np.concatenate(chunks))
    )


def _make_two_phase_aggregate(
    partial_agg: Callable[[np.ndarray], State],
    final_agg: Callable[[list[State]], float | None],
) -> DistributedAggregate:
    def compute_partial_state(chunk: Arrays) -> KernelOutput:
        yield {"state": cloudpickle.dumps(partial_agg(chunk["value"]))}

    def merge_states(group: Arrays) -> KernelOutput:
        yield {"result": np.float64(final_agg(list(map(pickle.loads, group["state"]))))}

    def aggregate_chunks(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
        states = map_groups(
            chunks,
            [*keys, "piece"],
            compute_partial_state,
            "state binary",
            order=["place"],
        )
        return map_groups(
            spread(states, *keys), keys, merge_states, "result double", order=["piece"]
        )

    return aggregate_chunks
