"""Linear filters over evenly sampled series of any length.

A stable filter's impulse response decays, so samples beyond its effective length do not affect the
output at double precision. A series is therefore split into chunks that overlap by that length, and
each chunk is filtered independently with the same result as one pass over the whole series.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycotrace.functions.times import MINUTE
from glycotrace.operators.bundles import bundle_rows
from glycotrace.operators.kernels import Arrays, KernelOutput, map_groups, spread
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.series import (
    BLOCK,
    CELL,
    CELL_KEY,
    CHUNK,
    CHUNK_KEY,
    SUBJECT_KEY,
    Ordering,
    cluster_by_series,
    assign_time_cells,
    running_sums,
    sort_into_blocks,
)
from glycotrace.storage.scratch import materialize, get_observed_metrics

SAMPLES_PER_CHUNK = 65_536
TIME_ORDER = ("ts", "row_no")
FILE_ORDER = ("row_no",)

_DECAY_TOLERANCE = 1e-16


def convolve(values: np.ndarray, response: np.ndarray) -> np.ndarray:
    """Convolve the last axis with an impulse response via FFT, assuming zero initial state."""
    n_samples = values.shape[-1]
    response = response[..., :n_samples]
    min_size = n_samples + response.shape[-1]
    # A small multiple of a power of two keeps the FFT fast with little padding.
    size_step = 1 << max(min_size.bit_length() - 3, 0)
    n_fft = size_step * math.ceil(min_size / size_step)
    return np.fft.irfft(
        np.fft.rfft(values, n_fft) * np.fft.rfft(response, n_fft), n_fft
    )[..., :n_samples]


@dataclass(frozen=True)
class HighPass:
    """A high-pass filter defined by its impulse response.

    With ``padding`` it is zero-phase: each end is extended by that many samples of odd reflection
    and the filter runs forward and then backward.
    """

    response: np.ndarray
    padding: int = 0

    @classmethod
    def butterworth(
        cls, cutoff_hz: float, rate_hz: float, order: int = 4
    ) -> "HighPass":
        """Create a zero-phase Butterworth filter. A single pass has half power at the cutoff."""
        _check_cutoff(cutoff_hz, rate_hz)
        angles = np.pi * (2 * np.arange(order) + order + 1) / (2 * order)
        analog_poles = math.tan(math.pi * cutoff_hz / rate_hz) * np.exp(1j * angles)
        poles = (1 + analog_poles) / (1 - analog_poles)
        length = _impulse_response_length(np.abs(poles).max()) + order
        delay = np.exp(-2j * np.pi * np.fft.rfftfreq(2 * length))
        gain = np.prod(
            [(1 + pole) / 2 * (1 - delay) / (1 - pole * delay) for pole in poles], 0
        )
        return cls(np.fft.irfft(gain)[:length], padding=3 * (order + 1))

    @classmethod
    def single_pole(cls, cutoff_hz: float, rate_hz: float) -> "HighPass":
        """Create a causal, inverting first-order filter: a step up gives a negative output."""
        decay, gain = single_pole_constants(cutoff_hz, rate_hz)
        step_response = -gain * decay ** np.arange(_impulse_response_length(decay))
        return cls(np.diff(step_response, prepend=0.0))

    @property
    def reach(self) -> tuple[int, int]:
        """The number of preceding and following samples that affect each output sample."""
        overlap = len(self.response) + self.padding
        return overlap, overlap if self.padding else 0

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Filter each row of a matrix. Rows too short to be padded give NaN."""
        if not self.padding:
            return self._one_pass(values)
        if values.shape[1] <= self.padding:
            return np.full_like(values, np.nan)
        pad_widths = [(0, 0), (self.padding, self.padding)]
        forward = self._one_pass(
            np.pad(values, pad_widths, "reflect", reflect_type="odd")
        )
        return self._one_pass(forward[:, ::-1])[:, ::-1][
            :, self.padding : -self.padding
        ]

    def _one_pass(self, values: np.ndarray) -> np.ndarray:
        # A high-pass rejects DC offset, so subtracting the first value starts it in steady state.
        return convolve(values - values[:, :1], self.response)


def single_pole_constants(cutoff_hz: float, rate_hz: float) -> tuple[float, float]:
    """Return ``decay`` and ``gain`` for ``y[n] = decay * y[n-1] + gain * (x[n-1] - x[n])``."""
    _check_cutoff(cutoff_hz, rate_hz)
    decay = math.exp(-2 * math.pi * cutoff_hz / rate_hz)
    return decay, (1 + decay) / 2


def _check_cutoff(cutoff_hz: float, rate_hz: float) -> None:
    if not 0 < cutoff_hz < rate_hz / 2:
        raise ValueError(
            f"the cutoff must lie between 0 and {rate_hz / 2} Hz, not {cutoff_hz}"
        )


def _impulse_response_length(pole_radius: float) -> int:
    return math.ceil(math.log(_DECAY_TOLERANCE) / math.log(pole_radius)) + 1


def apply_filters(
    samples: DataFrame,
    columns: Sequence[str],
    filters: Mapping[str, HighPass | None],
    order_by: Sequence[str] = TIME_ORDER,
    chunk_rows: int = SAMPLES_PER_CHUNK,
    as_length: bool = False,
    convert: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Filter ``columns`` along each participant's series, in ``TIME_ORDER`` or ``FILE_ORDER``.

    ``filters`` maps an output column prefix to a filter, or to None for the unfiltered values. With
    ``as_length``, the prefix names a single column holding the magnitude of the filtered vector.
    ``subject_id``, ``row_no`` and ``ts`` are preserved. The input must not contain nulls.
    ``convert`` applies a unit conversion after the shuffle, since raw counts are more compact.
    """
    overlaps = [high_pass.reach for high_pass in filters.values() if high_pass]
    rows_before, rows_after = (max(side) for side in zip(*overlaps))
    suffixes = [""] if as_length else columns

    def filter_chunk(chunk: Arrays) -> KernelOutput:
        offset = chunk[CHUNK][0] * chunk_rows - chunk["_start"].min()
        output_slice = slice(offset, offset + chunk_rows)
        values = convert(np.stack([chunk[name] for name in columns]))
        result = {
            "row_no": chunk["row_no"][output_slice],
            "ts": chunk["ts"][output_slice],
        }
        for prefix, high_pass in filters.items():
            filtered = high_pass.apply(values) if high_pass else values
            if as_length:
                filtered = np.linalg.norm(filtered, axis=0, keepdims=True)
            result.update(
                {
                    prefix + suffix: axis[output_slice]
                    for suffix, axis in zip(suffixes, filtered)
                }
            )
        yield result

    samples = cluster_by_series(samples.select("subject_id", "row_no", "ts", *columns))
    chunks = _route_to_chunks(samples, order_by, rows_before, rows_after, chunk_rows)
    output_fields = ", ".join(
        f"{prefix}{suffix} double" for prefix in filters for suffix in suffixes
    )
    schema = f"row_no bigint, ts timestamp_ntz, {output_fields}"
    return map_groups(chunks, CHUNK_KEY, filter_chunk, schema, order_by).drop(CHUNK)


def _route_to_chunks(
    samples: DataFrame,
    order_by: Sequence[str],
    rows_before: int,
    rows_after: int,
    chunk_rows: int,
) -> DataFrame:
    """Assign samples to overlapping chunks without sorting or numbering them first.

    Row counts per cell (a short segment of a series) determine the positions each cell covers.
    Whole cells are bundled and shuffled to every chunk they overlap, with ``_start`` holding their
    start position. Each route covers a range of cells and single-chunk series need no route, so the
    routing table can still be broadcast when a per-cell table would be far too large.
    """
    cells, cell_counts, cell_ordering = _count_cells(samples, order_by, chunk_rows)
    first_chunk = f"greatest(_start - {rows_after}, 0) div {chunk_rows}"
    last_chunk = (
        f"least(_rows_so_far - 1 + {rows_before}, _rows_total - 1) div {chunk_rows}"
    )
    routes = (
        running_sums(cell_counts, cell_ordering, "_rows")
        .filter(f"_rows_total > {chunk_rows}")
        .withColumns(
            {"_start": F.expr("_rows_so_far - _rows"), BLOCK: cell_ordering.block}
        )
        .withColumn(CHUNK, F.expr(f"explode(sequence({first_chunk}, {last_chunk}))"))
        .groupBy(*CHUNK_KEY, BLOCK)
        .agg(
            F.min("_start").alias("_start"),
            F.min(CELL).alias("_from"),
            F.max(CELL).alias("_to"),
        )
    )
    bundles = (
        bundle_rows(cells, CELL_KEY)
        .dropna(subset=CELL_KEY)
        .withColumn(BLOCK, cell_ordering.block)
    )
    routed = (
        lookup_join(bundles, materialize(routes), [*SUBJECT_KEY, BLOCK])
        .filter(f"{CHUNK} IS NULL OR {CELL} BETWEEN _from AND _to")
        .fillna(0, [CHUNK, "_start"])
    )
    return spread(routed.drop(CELL, BLOCK, "_from", "_to"), *CHUNK_KEY)


def _count_cells(
    samples: DataFrame, order_by: Sequence[str], chunk_rows: int
) -> tuple[DataFrame, DataFrame, Ordering]:
    """Return the samples with their ``CELL``, the ``_rows`` count per cell, and the cell ordering."""
    cell_rows = max(chunk_rows // 32, 1)
    if tuple(order_by) == FILE_ORDER:
        cells = samples.withColumn(CELL, F.expr(f"row_no div {cell_rows}"))
    else:
        cells, cell_counts = assign_time_cells(samples, chunk_rows // 4, MINUTE)
        if get_observed_metrics(cell_counts)["most"] <= chunk_rows // 4:
            return cells, cell_counts, Ordering.by_time(CELL)
        # A stuck clock skews samples into a single minute, which only a sort can split up.
        sorted_blocks, _ = sort_into_blocks(samples, SUBJECT_KEY, order_by, cell_rows)
        cells = sorted_blocks.withColumnRenamed(BLOCK, CELL)
    cell_counts = cells.groupBy(*CELL_KEY).agg(F.expr("count(*) AS _rows"))
    return cells, cell_counts, Ordering(SUBJECT_KEY, [CELL], F.expr(f"{CELL} div 1024"))
