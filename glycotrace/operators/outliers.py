"""Detect sensor faults by their deviation from an exact, centred rolling median.

A window holds thousands of samples, so a self-join is avoided. Each recording is split into time
chunks that overlap by the window radius, and all medians in a chunk are selected together, one
bit of their rank at a time. A skewed chunk, e.g. from a stuck device clock, is further split into
value bands: each band counts its samples per window, then the bands containing the middle ranks
select the median.
"""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glycotrace.functions.times import HOUR, MICROSECOND, epoch_micros
from glycotrace.operators.kernels import Arrays, KernelOutput, map_cogroups, map_groups
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.series import (
    BLOCK,
    CHUNK,
    CHUNK_KEY,
    preceding_frame,
    sort_into_blocks,
)
from glycotrace.storage.scratch import count_rows, materialize

MAX_TASK_ROWS = 1 << 20

_RADII_PER_CHUNK = 16
_COUNTS = "ts timestamp_ntz, inside bigint"
_HALVES = "ts timestamp_ntz, half double"


def flag_outliers(
    samples: DataFrame, value_col: str, radius: timedelta, threshold: float
) -> DataFrame:
    """Add ``local_median`` and a ``status`` of 'outlier' or 'ok'.

    A sample is an outlier if it deviates from the median by more than ``threshold``. The deviation
    is rounded to six decimals so that floating-point error does not affect the result.
    """
    is_outlier = F.round(F.abs(F.col(value_col) - F.col("local_median")), 6) > threshold
    status = F.when(is_outlier, "outlier").otherwise("ok")
    return with_local_median(samples, value_col, radius).withColumn("status", status)


def with_local_median(
    samples: DataFrame,
    value_col: str,
    radius: timedelta,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Add ``local_median``, the participant's median value within ``radius`` of each sample.

    ``samples`` is scanned twice and must have non-null ``subject_id``, ``row_no`` and ``ts``
    columns and a finite, non-null ``value_col``. The window includes both bounds, the sample
    itself and any duplicates.
    """
    if radius < timedelta(0):
        raise ValueError("the reach cannot be negative")
    chunk_width = max(_RADII_PER_CHUNK * radius, HOUR)
    span = np.timedelta64(radius // MICROSECOND, "us")

    def compute_medians(chunk: Arrays) -> KernelOutput:
        owned = {
            name: chunk[name][chunk["_owned"]] for name in ("row_no", "ts", value_col)
        }
        starts, ends = _window_bounds(chunk["ts"], owned["ts"], span)
        ranks = np.stack([(ends - starts - 1) // 2, (ends - starts) // 2])
        middle_values = _select_kth_in_ranges(
            chunk[value_col], np.ones(len(chunk["ts"]), int), starts, ends, ranks
        )
        yield {**owned, "local_median": (middle_values / 2).sum(axis=0)}

    def get_chunk_start(offset: timedelta) -> Column:
        micros = epoch_micros("ts") + offset // MICROSECOND
        return micros - F.pmod(micros, F.lit(chunk_width // MICROSECOND))

    chunks = (
        samples.select("subject_id", "row_no", "ts", value_col)
        .withColumn(
            CHUNK,
            F.explode(
                F.array_distinct(
                    F.array(get_chunk_start(-radius), get_chunk_start(radius))
                )
            ),
        )
        .withColumn("_owned", F.col(CHUNK) == get_chunk_start(timedelta(0)))
    )

    def add_medians_by_chunk(df: DataFrame) -> DataFrame:
        schema = (
            f"row_no bigint, ts timestamp_ntz, {value_col} double, local_median double"
        )
        return map_groups(df, CHUNK_KEY, compute_medians, schema, order=["ts"]).drop(
            CHUNK
        )

    skewed_keys = materialize(
        chunks.groupBy(*CHUNK_KEY).count().filter(f"count > {max_task_rows}")
    )
    if not count_rows(skewed_keys):
        return add_medians_by_chunk(chunks)
    skewed_chunks = lookup_join(chunks, skewed_keys, CHUNK_KEY, "left_semi")
    medians = materialize(
        _medians_by_bands(skewed_chunks, value_col, span, max_task_rows)
    )
    owned = skewed_chunks.filter("_owned").drop(CHUNK, "_owned")
    skewed_result = lookup_join(owned, medians, ["subject_id", "ts"])
    return add_medians_by_chunk(
        lookup_join(chunks, skewed_keys, CHUNK_KEY, "left_anti")
    ).unionByName(skewed_result)


def _medians_by_bands(
    chunks: DataFrame, value_col: str, span: np.timedelta64, max_task_rows: int
) -> DataFrame:
    """Compute ``local_median`` at each distinct timestamp.

    Each task holds one value band and one batch of timestamps.
    """

    def count_in_windows(band: Arrays, queries: Arrays) -> KernelOutput:
        starts, ends = _window_bounds(band["ts"], queries["ts"], span)
        prefix_counts = _prefix_sums(band["count"])
        yield {
            "ts": queries["ts"],
            "inside": prefix_counts[ends] - prefix_counts[starts],
        }

    def select_median_halves(band: Arrays, queries: Arrays) -> KernelOutput:
        bounds = _window_bounds(band["ts"], queries["ts"], span)
        middle_values = _select_kth_in_ranges(
            band[value_col], band["count"], *bounds, queries["rank"]
        )
        yield {"ts": queries["ts"], "half": middle_values / 2}

    def assign_blocks(df: DataFrame, block_col: str, *order: str) -> DataFrame:
        return sort_into_blocks(df, CHUNK_KEY, order, max_task_rows)[
            0
        ].withColumnRenamed(BLOCK, block_col)

    bands = assign_blocks(
        chunks.groupBy(*CHUNK_KEY, "ts", value_col).count(), "band", value_col, "ts"
    )
    timestamps = assign_blocks(
        chunks.filter("_owned").select(*CHUNK_KEY, "ts").distinct(), "batch", "ts"
    )
    band_key = [*CHUNK_KEY, "band"]
    batch_key = [*CHUNK_KEY, "batch"]
    tiles = (
        bands.select(*band_key)
        .distinct()
        .join(timestamps.select(*batch_key).distinct(), list(CHUNK_KEY))
    )
    tiles = materialize(tiles)
    bands = lookup_join(bands, tiles, band_key, "inner")
    timestamps = lookup_join(timestamps, tiles, batch_key)

    window = Window.partitionBy("subject_id", "ts")
    rank_offset = F.zeroifnull(
        F.sum("inside").over(preceding_frame(window.orderBy("band")))
    )
    rank_queries = (
        materialize(
            map_cogroups(
                bands,
                timestamps,
                tiles.columns,
                count_in_windows,
                _COUNTS,
                order=["ts"],
            )
        )
        .withColumns({"below": rank_offset, "n": F.sum("inside").over(window)})
        .withColumn(
            "rank", F.expr("explode(array((n - 1) div 2 - below, n div 2 - below))")
        )
        .filter("rank >= 0 AND rank < inside")
    )
    median_halves = map_cogroups(
        bands, rank_queries, tiles.columns, select_median_halves, _HALVES, order=["ts"]
    )
    return median_halves.groupBy("subject_id", "ts").agg(
        F.sum("half").alias("local_median")
    )


def _window_bounds(
    timestamps: np.ndarray, centres: np.ndarray, span: np.timedelta64
) -> tuple[np.ndarray, np.ndarray]:
    return np.searchsorted(timestamps, centres - span), np.searchsorted(
        timestamps, centres + span, "right"
    )


def _select_kth_in_ranges(
    values: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """Return the k-th smallest value (zero-based) in each range, with ``weights`` as frequencies.

    Traverses a wavelet matrix (Claude and Navarro, 2012) without storing it. The values are stably
    partitioned on each bit, and every range descends into the partition that contains its rank.
    """
    unique_values, codes = np.unique(values, return_inverse=True)
    result_codes = np.zeros_like(ranks)
    for bit in reversed(range((len(unique_values) - 1).bit_length())):
        is_low = codes >> bit & 1 == 0
        low_offsets, low_weight_sums = _prefix_sums(is_low), _prefix_sums(
            weights * is_low
        )
        n_low = low_weight_sums[ends] - low_weight_sums[starts]
        is_high = ranks >= n_low
        result_codes = 2 * result_codes + is_high
        ranks = ranks - n_low * is_high
        high_offsets = low_offsets[-1] + np.arange(len(low_offsets)) - low_offsets
        starts, ends = (
            np.where(is_high, high_offsets[bound], low_offsets[bound])
            for bound in (starts, ends)
        )
        partition_order = np.argsort(~is_low, kind="stable")
        codes = codes[partition_order]
        weights = weights[partition_order]
    return unique_values[result_codes]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])
