"""Window functions over series of any length.

A plain ``Window.partitionBy("subject_id")`` sorts a participant's whole recording in one task. The
operators here split each series into blocks of consecutive rows instead. Windows run within a
block, and values needed across block boundaries come from a summary with one row per block.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from glycotrace.functions.times import DAY, add_micros, floor_time, micros_between
from glycotrace.functions.values import ColumnOrName, integer_divide
from glycotrace.operators.bundles import batch_number, bundle_rows, unbundle_rows
from glycotrace.operators.kernels import map_bundles, spread
from glycotrace.storage.scratch import materialize, get_observed_metrics

SUBJECT_KEY = ("subject_id",)
BLOCK = "_block"
CELL = "_cell"
CELL_KEY = (*SUBJECT_KEY, CELL)
CHUNK = "_chunk"
CHUNK_KEY = (*SUBJECT_KEY, CHUNK)
CHUNK_ROWS = 8_192
# A time block with more rows than this is treated as skewed and split across tasks.
SKEW_THRESHOLD_ROWS = 250_000
# At the glucose monitor's sampling rate, a block of this width holds about one chunk of readings.
READINGS_BLOCK_WIDTH = 28 * DAY
# Participant-days are hashed into this many buckets, so that any set of them can be broadcast.
DAY_SLOTS = 1 << 20
# Approximate number of rows each task sorts when fragmented recordings are clustered.
MAX_COLLECTED_ROWS = 2_000_000

# A run is _RUN_ROWS consecutive lines of a file. Runs count as fragmented if their fragments
# average fewer than _PIECE_ROWS rows.
_RUN_ROWS, _PIECE_ROWS = 1_024, 64


@dataclass(frozen=True)
class Ordering:
    """Partitioning and sort order: ``keys`` identify a series and ``order`` sorts it without ties.

    ``block`` must be non-decreasing in that order. None of the three may be null.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    block: Column

    @classmethod
    def by_time(
        cls,
        time_col: str = "ts",
        keys: Sequence[str] = SUBJECT_KEY,
        width: timedelta = DAY,
    ) -> "Ordering":
        """Create an ordering for series with unique timestamps."""
        return cls(keys, [time_col], floor_time(time_col, width))

    @classmethod
    def by_row_no(
        cls, keys: Sequence[str] = SUBJECT_KEY, block_rows: int = CHUNK_ROWS
    ) -> "Ordering":
        """Create an ordering for series in file order."""
        return cls(keys, ["row_no"], integer_divide("row_no", block_rows))

    def in_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK).orderBy(*self.order)

    def over_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sort_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block_rows: int = CHUNK_ROWS,
) -> tuple[DataFrame, Ordering]:
    """Sort rows into blocks of bounded size, for sort keys with arbitrary skew such as scores.

    The sort samples its range bounds, so the result is materialized to keep the blocks stable.
    """
    block_id = integer_divide(F.monotonically_increasing_id(), block_rows)
    blocked = materialize(df.sort(*keys, *order).withColumn(BLOCK, block_id))
    return blocked, Ordering(keys, order, F.col(BLOCK))


def cluster_by_series(
    df: DataFrame,
    keys: Sequence[str] = SUBJECT_KEY,
    rows_per_task: int = MAX_COLLECTED_ROWS,
) -> DataFrame:
    """Co-locate consecutive rows of each series. Checking for fragmentation costs one count.

    Bundling needs this locality: in an unordered table, bundles shrink to single rows as the table
    grows. Such a table is repartitioned by chunks of ``row_no``, sorted and materialized. During
    the shuffle, a bundle holds rows of any series that have the same target partition.
    """
    run_id = F.xxhash64(*keys, integer_divide("row_no", _RUN_ROWS))
    n_rows, n_runs, n_fragments = (
        df.select(
            run_id.alias("run"), F.xxhash64(run_id, batch_number()).alias("piece")
        )
        .agg(
            F.count("*"),
            F.approx_count_distinct("run"),
            F.approx_count_distinct("piece"),
        )
        .first()
    )
    if n_rows >= _PIECE_ROWS * n_fragments or n_fragments <= 2 * n_runs:
        return df
    n_tasks = max(
        math.ceil(n_rows / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    task_id = F.pmod(
        F.hash(*keys, integer_divide("row_no", CHUNK_ROWS)), F.lit(n_tasks)
    )
    bundles = bundle_rows(df.withColumn("_task", task_id), ["_task"]).repartitionById(
        n_tasks, "_task"
    )
    return materialize(
        unbundle_rows(bundles, df.schema).sortWithinPartitions(*keys, "ts", "row_no")
    )


def partition_by_time(
    df: DataFrame, skew_threshold: int = SKEW_THRESHOLD_ROWS, width: timedelta = DAY
) -> tuple[DataFrame, Ordering]:
    """Split series with unique ``ts`` into time bins, or sorted ranges if any bin is skewed."""
    ordering = Ordering.by_time(width=width)
    bin_counts = (
        df.withColumn(BLOCK, ordering.block).groupBy(*ordering.keys, BLOCK).count()
    )
    if bin_counts.filter(f"count > {skew_threshold}").isEmpty():
        return df, ordering
    return sort_into_blocks(df, ordering.keys, ordering.order)


def assign_time_cells(
    df: DataFrame, max_day_rows: int, fine_width: timedelta, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Add ``CELL``: the start of the row's day or, on a skewed day, of its ``fine_width`` bin.

    Also returns a materialized summary with each cell's ``_rows`` and any ``aggregates``. Its
    observed metric ``most`` is the largest cell size. A day counts as skewed if it has more than
    ``max_day_rows`` rows, or shares a hash bucket with such a day. Rows with a null ``ts`` are
    dropped.
    """

    def summarize_cells(cells: DataFrame) -> DataFrame:
        cell_stats = cells.groupBy(*CELL_KEY).agg(
            F.expr("count(*) AS _rows"), *aggregates
        )
        return materialize(cell_stats, most=F.expr("coalesce(max(_rows), 0)"))

    daily_cells = df.withColumn(CELL, floor_time("ts", DAY))
    cell_stats = summarize_cells(daily_cells)
    if get_observed_metrics(cell_stats)["most"] <= max_day_rows:
        return daily_cells, cell_stats
    bucket = F.pmod(F.xxhash64(*CELL_KEY), F.lit(DAY_SLOTS))
    skewed = (
        cell_stats.filter(f"_rows > {max_day_rows}")
        .select(bucket.alias("_slot"))
        .distinct()
    )
    cells = (
        daily_cells.withColumn("_finer", floor_time("ts", fine_width))
        .join(F.broadcast(skewed), bucket == F.col("_slot"), "left")
        .withColumn(CELL, F.expr(f"nvl2(_slot, _finer, {CELL})"))
        .drop("_slot", "_finer")
    )
    return cells, summarize_cells(cells)


def number_rows(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Add each row's consecutive zero-based position ``pos`` and the length ``n`` of its series."""
    blocked = df.withColumn(BLOCK, ordering.block)
    return (
        blocked.join(
            _compute_block_offsets(blocked, ordering), [*ordering.keys, BLOCK], "left"
        )
        .withColumn(
            "pos", F.expr("_start - 1") + F.row_number().over(ordering.in_block())
        )
        .drop(BLOCK, "_start")
    )


def _compute_block_offsets(blocked: DataFrame, ordering: Ordering) -> DataFrame:
    """Return each block's starting position ``_start`` and the length ``n`` of its series."""
    block_key = [*ordering.keys, BLOCK]
    block_counts = blocked.groupBy(*block_key).count()
    return block_counts.select(
        *block_key,
        F.zeroifnull(
            F.sum("count").over(preceding_frame(ordering.over_blocks()))
        ).alias("_start"),
        F.sum("count").over(Window.partitionBy(*ordering.keys)).alias("n"),
    )


def number_by_time(df: DataFrame, bundled: bool = False) -> DataFrame:
    """Apply ``number_rows`` to each participant's rows, ordered by ``ts``.

    ``bundled`` shuffles bundles, which is faster for numeric rows already clustered by series.
    It also co-locates weeks of a series, so that later steps can aggregate them locally.
    """
    df, ordering = partition_by_time(df, width=READINGS_BLOCK_WIDTH if bundled else DAY)
    numbered = number_rows(df, ordering)
    if not bundled:
        return numbered

    def add_positions(block: pa.Table) -> pa.Table:
        block = block.sort_by("ts")
        return block.append_column(
            "pos", pc.add(block["_start"], np.arange(block.num_rows))
        )

    block_key = [*ordering.keys, BLOCK]
    blocked = df.withColumn(BLOCK, ordering.block)
    offsets = _compute_block_offsets(blocked, ordering).hint("shuffle_hash")
    bundles = spread(bundle_rows(blocked, block_key), *block_key).join(
        offsets, block_key, "left"
    )
    return map_bundles(bundles, block_key, add_positions, numbered.schema)


def running_sums(df: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Add the inclusive running sum ``<column>_so_far`` and ``<column>_total`` for each column."""
    block_key = [*ordering.keys, BLOCK]
    blocked = df.withColumn(BLOCK, ordering.block)
    block_sums = blocked.groupBy(*block_key).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    earlier_blocks = preceding_frame(ordering.over_blocks())
    series_window = Window.partitionBy(*ordering.keys)
    offsets = block_sums.select(
        *block_key,
        *(
            F.zeroifnull(F.sum(name).over(earlier_blocks)).alias(f"{name}_so_far")
            for name in columns
        ),
        *(F.sum(name).over(series_window).alias(f"{name}_total") for name in columns),
    )
    block_window = cumulative_frame(ordering.in_block())
    sum_exprs = {
        f"{c}_so_far": F.col(f"{c}_so_far") + F.sum(c).over(block_window)
        for c in columns
    }
    return blocked.join(offsets, block_key, "left").withColumns(sum_exprs).drop(BLOCK)


def with_previous(df: DataFrame, ordering: Ordering, **sources: str) -> DataFrame:
    """Add columns that hold the previous row's values, as in ``previous_ts="ts"``."""
    return _with_neighbour(df, ordering, sources, F.max_by, F.lag)


def with_next(df: DataFrame, ordering: Ordering, **sources: str) -> DataFrame:
    """Add columns that hold the next row's values, as in ``next_ts="ts"``."""
    return _with_neighbour(df, ordering, sources, F.min_by, F.lead)


def _with_neighbour(df, ordering, sources, boundary_agg, shift_fn) -> DataFrame:
    block_key = [*ordering.keys, BLOCK]
    sort_key = (
        ordering.order[0] if len(ordering.order) == 1 else F.struct(*ordering.order)
    )
    blocked = df.withColumn(BLOCK, ordering.block)
    boundaries = (
        blocked.groupBy(*block_key)
        .agg(
            *(
                boundary_agg(source, sort_key).alias(name)
                for name, source in sources.items()
            )
        )
        .withColumns(
            {name: shift_fn(name).over(ordering.over_blocks()) for name in sources}
        )
    )
    block_window = ordering.in_block()
    is_boundary = F.isnull(shift_fn(BLOCK).over(block_window))
    neighbours = {
        name: F.when(is_boundary, F.col(name)).otherwise(
            shift_fn(source).over(block_window)
        )
        for name, source in sources.items()
    }
    return (
        blocked.join(boundaries, block_key, "left").withColumns(neighbours).drop(BLOCK)
    )


def overlapping_chunks(
    numbered: DataFrame,
    lookback: int | str,
    lookahead: int = 0,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Assign numbered rows to chunks, duplicating the rows each chunk needs from its neighbours.

    Chunk ``c`` owns the rows with ``pos div chunk_rows = c``. ``lookback`` may be a SQL expression
    over ``n``.
    """
    first_chunk = f"greatest(pos - {lookahead}, 0) div {chunk_rows}"
    last_chunk = f"least(pos + {lookback}, n - 1) div {chunk_rows}"
    return numbered.withColumn(
        CHUNK, F.expr(f"explode(sequence({first_chunk}, {last_chunk}))")
    )


def chunk_window(keys: Sequence[str] = SUBJECT_KEY) -> WindowSpec:
    return Window.partitionBy(*keys, CHUNK).orderBy("pos")


def drop_overlap_rows(chunks: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Drop the duplicate rows added by ``overlapping_chunks``."""
    return chunks.filter(f"pos div {chunk_rows} = {CHUNK}").drop(CHUNK)


def with_lags(
    numbered: DataFrame,
    lags: Mapping[str, Sequence[int]],
    keys: Sequence[str] = SUBJECT_KEY,
    chunk_rows: int = CHUNK_ROWS,
    bundled: bool = False,
) -> DataFrame:
    """Add ``<column>_lag_<k>``, the value ``k`` positions back, for each column and its lags.

    ``bundled`` shuffles bundles, which is faster for numeric rows already clustered by series.
    """
    lag_specs = {
        f"{name}_lag_{k}": (name, k) for name, offsets in lags.items() for k in offsets
    }

    def add_lags(chunk: pa.Table) -> pa.Table:
        chunk, indices = chunk.sort_by("pos"), np.arange(chunk.num_rows)
        for alias, (name, k) in lag_specs.items():
            lag_indices = pa.array(
                indices - k, mask=(indices < k) | (indices - k >= len(indices))
            )
            chunk = chunk.append_column(alias, chunk[name].take(lag_indices))
        return chunk

    window = chunk_window(keys)
    chunk_key = [*keys, CHUNK]
    max_lag = max(max(offsets) for offsets in lags.values())
    chunks = overlapping_chunks(numbered, max_lag, chunk_rows=chunk_rows)
    lagged = chunks.withColumns(
        {alias: F.lag(*spec).over(window) for alias, spec in lag_specs.items()}
    )
    if bundled:
        bundles = spread(bundle_rows(chunks.drop(*lag_specs), chunk_key), *chunk_key)
        lagged = map_bundles(bundles, chunk_key, add_lags, lagged.schema)
    return drop_overlap_rows(lagged, chunk_rows)


def interpolate(df: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Fill nulls in numeric or timestamp columns by linear interpolation over row position.

    Trailing nulls are forward-filled and leading nulls stay null.
    """
    block_key = [*ordering.keys, BLOCK]
    block_window = ordering.in_block()
    blocked = df.withColumn(BLOCK, ordering.block).withColumn(
        "pos", F.row_number().over(block_window)
    )
    known = {
        c: F.when(F.isnotnull(c), F.struct("pos", F.col(c).alias("value")))
        for c in columns
    }
    earlier_blocks = preceding_frame(ordering.over_blocks())
    boundaries = (
        blocked.groupBy(*block_key)
        .agg(
            F.expr("count(*) AS _rows"),
            F.first(F.struct(*block_key)).alias("_key"),
            *(F.max(known[name]).alias(f"_{name}_before") for name in columns),
            *(F.min(known[name]).alias(f"_{name}_after") for name in columns),
        )
        .withColumn("_start", F.zeroifnull(F.sum("_rows").over(earlier_blocks)))
    )

    def add_block_offset(point_col: str) -> Column:
        return F.col(point_col).withField("pos", F.expr(f"_start + {point_col}.pos"))

    # Growing frames in descending order take linear time; shrinking frames would be quadratic.
    later_blocks = preceding_frame(
        Window.partitionBy(*ordering.keys).orderBy(F.desc(BLOCK))
    )
    reverse_window = cumulative_frame(
        Window.partitionBy(*block_key).orderBy(F.desc("pos"))
    )
    cross_block, nearest, filled = {}, {}, {}
    for name in columns:
        before = f"_{name}_before"
        after = f"_{name}_after"
        cross_block[before] = F.max(add_block_offset(before)).over(earlier_blocks)
        cross_block[after] = F.min(add_block_offset(after)).over(later_blocks)
        nearest[before] = F.greatest(
            before, F.max(known[name]).over(cumulative_frame(block_window))
        )
        nearest[after] = F.least(after, F.min(known[name]).over(reverse_window))
        is_timestamp = isinstance(df.schema[name].dataType, TimestampNTZType)
        filled[name] = F.coalesce(
            name, _interpolate_between(before, after, is_timestamp), f"{before}.value"
        )
    # A join pushes null checks on grouping columns down to the scan, on this side only. Taking the
    # keys from an aggregate blocks that pushdown, so both sides reuse the same input shuffles.
    boundaries = boundaries.withColumns(cross_block).withColumns(
        {key: F.col("_key")[key] for key in block_key}
    )
    return (
        blocked.join(boundaries, block_key, "left")
        .withColumn("pos", F.expr("_start + pos"))
        .withColumns(nearest)
        .withColumns(filled)
        .select(*df.columns)
    )


def _interpolate_between(before: str, after: str, is_timestamp: bool) -> Column:
    """Interpolate linearly at ``pos`` between two points, flooring timestamps to a microsecond."""
    start = F.col(f"{before}.value")
    end = F.col(f"{after}.value")
    offset = F.expr(f"pos - {before}.pos")
    span = F.expr(f"nullif({after}.pos - {before}.pos, 0)")
    if not is_timestamp:
        return start + (end - start) * offset / span
    scaled = micros_between(start, end).cast("decimal(19)") * offset
    return add_micros(start, integer_divide(scaled - F.pmod(scaled, span), span))
