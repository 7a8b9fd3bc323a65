"""Two variability measures that Spark lacks, which also serve as examples of custom aggregates."""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from glycotrace.operators.aggregates import OnValues
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.percentiles import exact_percentiles
from glycotrace.storage.scratch import materialize


class _RmssdPartial(NamedTuple):
    size: int
    first: float
    last: float
    squared_steps: float


def _compute_rmssd_partial(values: np.ndarray) -> _RmssdPartial:
    diffs = values[1:] - values[:-1]
    return _RmssdPartial(len(values), values[0], values[-1], diffs @ diffs)


def _merge_rmssd_partials(stretches: list[_RmssdPartial]) -> float | None:
    n_diffs = sum(partial.size for partial in stretches) - 1
    within_sum_sq = sum(partial.squared_steps for partial in stretches)
    boundary_sum_sq = sum(
        (curr.first - prev.last) ** 2 for prev, curr in pairwise(stretches)
    )
    return math.sqrt((within_sum_sq + boundary_sum_sq) / n_diffs) if n_diffs else None


def _median(values: np.ndarray) -> float:
    """Compute the median without ``np.median``, whose overhead would dominate on short arrays."""
    sorted_values = np.sort(values)
    return (
        sorted_values[(len(values) - 1) // 2] / 2 + sorted_values[len(values) // 2] / 2
    )


def _median_abs_deviation(values: np.ndarray) -> float:
    return _median(np.abs(values - _median(values)))


def _distributed_median_abs_deviation(
    rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    def compute_medians(values: DataFrame) -> DataFrame:
        return exact_percentiles(values, keys, "value", [50]).selectExpr(
            *keys, "p50 AS result"
        )

    with_median = lookup_join(rows, materialize(compute_medians(rows)), keys)
    return compute_medians(
        with_median.selectExpr(*keys, "abs(value - result) AS value")
    )


RMSSD = OnValues.in_pieces(_compute_rmssd_partial, _merge_rmssd_partials)
"""The root mean square of successive differences, null for a single value. Applied to inter-beat
intervals, this is the standard measure of heart-rate variability."""

MEDIAN = OnValues(_median)
"""The exact median, for groups that are already held in a single task."""

MEDIAN_ABS_DEVIATION = OnValues(
    _median_abs_deviation, _distributed_median_abs_deviation
)
"""The median absolute deviation from the median, a measure of spread that is robust to outliers."""
