"""Align high-frequency signals and diary entries to the glucose monitor's sparse, irregular readings.

A reading's bucket spans from the previous reading (exclusive) to its own timestamp (inclusive). The
first bucket starts one reading interval before the first reading.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import timedelta
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from glycotrace.functions.times import MINUTE, SECOND, floor_time, round_time
from glycotrace.functions.units import READING_INTERVAL
from glycotrace.functions.values import finite_or_null
from glycotrace.operators.aggregates import (
    MAX_GROUP_ROWS,
    Aggregate,
    OnValues,
    aggregate_groups,
    apply_aggregate,
    evaluate_complete_groups,
    runs_in_jvm,
)
from glycotrace.operators.bundles import (
    bundle_rows,
    bundled_lookup_join,
    non_placeholder_columns,
    unbundle_to_arrow,
    unbundle_rows,
)
from glycotrace.operators.kernels import spread
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.percentiles import exact_percentiles
from glycotrace.operators.selection import union_all
from glycotrace.operators.series import (
    CELL,
    CELL_KEY,
    DAY_SLOTS,
    preceding_frame,
    assign_time_cells,
)
from glycotrace.operators.temporal_joins import asof_join
from glycotrace.operators.variability import MEDIAN
from glycotrace.sources.tables import AXES, FOOD_MEASURES, SENSORS
from glycotrace.storage.scratch import count_rows, materialize, get_observed_metrics

_READING_KEY = ["subject_id", "ts"]
_SAMPLE_ORDER = ["sample_ts", "row_no"]
# With all wristband signals at full rate, this interval holds just under ``MAX_GROUP_ROWS`` samples.
_SKEWED_CELL_WIDTH = 15 * MINUTE
_STATISTICS = {
    "n_samples": "count",
    "min_value": "min",
    "max_value": "max",
    "median_value": MEDIAN,
    "std_value": "stddev_samp",
}


class TimeGrid(NamedTuple):
    """The default grid resolution (``tick``) and the days that need a ``finer`` one, if any."""

    tick: timedelta
    finer: DataFrame | None


def build_time_grid(
    events: DataFrame,
    time_col: str,
    resolution: timedelta,
    window: timedelta = timedelta(0),
) -> TimeGrid:
    """Build a time grid that includes every event timestamp and window end.

    ``resolution`` is a minute or a second. An off-grid event refines only that participant's day,
    to seconds or microseconds. Days are hashed into a bounded number of slots so that they can
    always be broadcast; a hash collision only makes pre-aggregation less effective.
    """
    timestamps = (
        F.explode(F.array(time_col, F.col(time_col) + F.lit(window)))
        if window
        else F.col(time_col)
    )
    off_grid_df = (
        events.select("subject_id", timestamps.alias("ts"))
        .withColumn("_tick", floor_time("ts", resolution))
        .where("ts > _tick")
        .withColumn("_second", floor_time("ts", SECOND))
    )
    if off_grid_df.isEmpty():
        return TimeGrid(resolution, None)
    day_slots = off_grid_df.groupBy(_day_slot().alias("_slot"))
    return TimeGrid(
        resolution,
        materialize(day_slots.agg(F.expr("bool_and(ts = _second) AS _on_seconds"))),
    )


def _day_slot() -> Column:
    return F.pmod(F.xxhash64("subject_id", F.to_date("ts")), F.lit(DAY_SLOTS))


def preaggregate_samples(
    samples: DataFrame,
    columns: Sequence[str],
    grid: TimeGrid,
    *keys: str,
    in_place: bool = False,
) -> DataFrame:
    """Pre-aggregate samples to ``rows``, ``<column>_sum`` and ``<column>_count`` per grid interval.

    Samples exactly on a grid point are grouped separately from those inside the interval. An output
    row therefore compares with any grid point as its samples do, so joins on grid points need only
    the pre-aggregated rows. ``in_place`` aggregates per Arrow batch to avoid a shuffle; an interval
    that spans several batches then produces several rows.
    """
    binned_df = samples.withColumn("_tick", floor_time("ts", grid.tick))
    if grid.finer is not None:
        refined_tick_sql = (
            "CASE _on_seconds WHEN true THEN _second WHEN false THEN ts ELSE _tick END"
        )
        binned_df = (
            binned_df.withColumns(
                {"_slot": _day_slot(), "_second": floor_time("ts", SECOND)}
            )
            .join(F.broadcast(grid.finer), "_slot", "left")
            .withColumn("_tick", F.expr(refined_tick_sql))
        )
    sums = [f"sum({name}) AS {name}_sum" for name in columns]
    counts = [f"count({name}) AS {name}_count" for name in columns]
    group_keys = ["subject_id", *keys, "_tick", "_inside"]
    binned_df = binned_df.withColumn("_inside", F.expr("ts > _tick")).select(
        *group_keys, "ts", *columns
    )
    aggregated_df = (
        binned_df.groupBy(*group_keys)
        .agg(*map(F.expr, ["min(ts) AS ts", "count(*) AS rows", *sums, *counts]))
        .drop("_tick", "_inside")
    )
    if not in_place:
        return aggregated_df
    arrow_aggs = [("ts", "min"), ([], "count_all"), *product(columns, ("sum", "count"))]
    output_cols = aggregated_df.columns
    sort_keys = [("subject_id", "ascending"), ("ts", "ascending")]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partials = (
                pa.table(batch)
                .group_by(group_keys, use_threads=False)
                .aggregate(arrow_aggs)
            )
            partials = partials.rename_columns(
                {"ts_min": "ts", "count_all": "rows"}
            ).select(output_cols)
            yield from partials.sort_by(sort_keys).to_batches()

    return binned_df.mapInArrow(aggregate_batches, aggregated_df.schema.toNullable())


def pivot_metrics(signals: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Reshape samples to one column per metric, replacing non-finite values with null."""
    return (
        signals.where(F.col("metric").isin(*metrics))
        .withColumn("sample_value", finite_or_null("sample_value"))
        .selectExpr(
            "subject_id",
            "ts",
            *(f"if(metric = '{m}', sample_value, NULL) AS {m}" for m in metrics),
        )
    )


def preaggregated_mean_sql(name: str) -> str:
    """Return SQL for the mean of pre-aggregated samples, which is null if there are none."""
    return f"try_divide(sum({name}_sum), sum({name}_count))"


def assign_to_readings(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Replace ``ts`` with the timestamp of its bucket's reading, dropping rows outside all buckets."""
    unskewed_df, skewed_df = _assign_to_buckets(df, readings)
    return unskewed_df.union(skewed_df) if skewed_df else unskewed_df


def sum_per_reading(
    df: DataFrame,
    readings: DataFrame,
    cell_rows: int = MAX_GROUP_ROWS,
    in_order: bool = False,
) -> DataFrame:
    """Add the bucket sum of each value column in ``df`` to every reading, as a double (0 if empty).

    ``in_order`` hints that the readings are clustered by participant and time, which makes bundling
    them for the shuffle worthwhile. It does not affect the result.
    """
    value_cols = df.drop(*_READING_KEY).columns
    schema = _schema_with_doubles(readings, value_cols)
    arrow_schema = to_arrow_schema(schema)

    def sum_buckets(table: pa.Table, cell_readings: pa.Table) -> pa.Table:
        bucket_ends = cell_readings["ts"].to_numpy()
        sums = [pa.array(np.zeros(len(bucket_ends)))] * len(value_cols)
        if table.num_rows:
            row_buckets = np.searchsorted(bucket_ends, table["ts"].to_numpy())
            reading_buckets = np.searchsorted(bucket_ends, bucket_ends)
            values = (table[name].fill_null(0).to_numpy() for name in value_cols)
            sums = [
                np.bincount(row_buckets, column, len(bucket_ends))[reading_buckets]
                for column in values
            ]
        return pa.table([*cell_readings.columns, *sums], schema=arrow_schema)

    unskewed_df, skewed_df, skewed_readings = _map_buckets(
        df, readings, sum_buckets, schema, cell_rows, in_order
    )
    if not skewed_df:
        return unskewed_df
    totals = skewed_df.groupBy(*_READING_KEY).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    zero_filled = {name: F.zeroifnull(name).cast("double") for name in value_cols}
    return unskewed_df.unionByName(
        skewed_readings.join(totals, _READING_KEY, "left").withColumns(zero_filled)
    )


def _schema_with_doubles(df: DataFrame, names: Sequence[str]) -> StructType:
    return StructType(
        [*df.schema, *(StructField(n, DoubleType()) for n in names)]
    ).toNullable()


def _assign_to_buckets(
    df: DataFrame,
    readings: DataFrame,
    cell_rows: int = MAX_GROUP_ROWS,
    derived_cols: Sequence[str] = (),
    compute: Callable[[pa.Table], list[pa.Array]] | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Assign rows as in ``assign_to_readings``, returning unskewed and any skewed cells separately.

    ``compute`` produces the double columns ``derived_cols`` from complete unskewed buckets.
    """
    schema = _schema_with_doubles(df, derived_cols)
    arrow_schema = to_arrow_schema(schema)

    def add_derived_columns(table: pa.Table, _: pa.Table) -> pa.Table:
        if not table.num_rows:
            return arrow_schema.empty_table()
        return pa.table(
            [*table.columns, *(compute(table) if derived_cols else ())],
            arrow_schema.names,
        )

    return _map_buckets(
        df, readings.select(*_READING_KEY), add_derived_columns, schema, cell_rows
    )[:2]


def _map_buckets(
    df: DataFrame,
    readings: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    cell_rows: int,
    in_order: bool = False,
) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
    """Apply ``kernel`` to the rows and sorted readings of the buckets that end in each cell.

    Each row's ``ts`` is set to its reading's timestamp. Skewed cells are skipped; if there are any,
    their bucket rows and readings are returned separately, distributed across tasks.
    """
    input_cols = df.columns
    reading_cols = readings.columns
    empty_input, empty_result = (
        to_arrow_schema(s).empty_table() for s in (df.schema, schema)
    )
    samples, boundaries, routes, skewed_cells = _assign_cells_and_boundaries(
        df, readings, cell_rows
    )
    local_bundles, forwarded_bundles = _shuffle_to_closing_cells(
        samples, routes, cell_rows
    )
    forwarded_cols = non_placeholder_columns(forwarded_bundles)
    # Bundling unordered readings would only increase the shuffle size.
    boundary_payload = bundle_rows(boundaries, CELL_KEY) if in_order else boundaries
    incoming_df = union_all(
        [boundary_payload, forwarded_bundles.select(forwarded_cols)]
    )
    boundary_cols = boundary_payload.columns

    def process_cell(bundles: pa.Table, incoming: pa.Table) -> pa.Table:
        if not (
            n_boundary_rows := incoming.num_rows - incoming["_is_reading"].null_count
        ):
            return empty_result
        incoming = incoming.sort_by("_is_reading")
        table = empty_input
        cell_boundaries = incoming[:n_boundary_rows].select(boundary_cols)
        forwarded = incoming[n_boundary_rows:]
        cell_boundaries = (
            unbundle_to_arrow(cell_boundaries) if in_order else cell_boundaries
        ).sort_by("ts")
        if forwarded.num_rows:
            bundles = pa.concat_tables(
                [bundles, forwarded.select(forwarded_cols)], promote_options="default"
            )
        if bundles.num_rows:
            table = unbundle_to_arrow(bundles).select(input_cols)
            bucket_ends = cell_boundaries["ts"].to_numpy()
            row_buckets = np.searchsorted(bucket_ends, table["ts"].to_numpy())
            in_bucket = np.append(cell_boundaries["_is_reading"].to_numpy(), False)[
                row_buckets
            ]
            reading_ts = pa.array(bucket_ends[row_buckets[in_bucket]])
            table = table.filter(in_bucket).set_column(
                input_cols.index("ts"), "ts", reading_ts
            )
        return kernel(
            table,
            cell_boundaries.select(reading_cols).filter(cell_boundaries["_is_reading"]),
        )

    skewed_df = skewed_readings = None
    if count_rows(skewed_cells):
        routed_samples = (
            bundled_lookup_join(samples, routes, CELL_KEY)
            .withColumn(CELL, F.expr(f"if(ts <= _last, {CELL}, _next)"))
            .where(f"ts > _opens AND {CELL} IS NOT NULL")
            .select(samples.columns)
        )
        skewed_samples = lookup_join(
            routed_samples, skewed_cells, CELL_KEY, "left_semi"
        ).select(input_cols)
        reading_times = readings.selectExpr("subject_id", "ts AS reading_ts")
        skewed_df = (
            asof_join(
                skewed_samples,
                reading_times,
                "reading_ts",
                forward=True,
                lead_in=READING_INTERVAL,
            )
            .where("reading_ts IS NOT NULL")
            .withColumn("ts", F.col("reading_ts"))
            .drop("reading_ts")
        )
        skewed_readings = lookup_join(boundaries, skewed_cells, CELL_KEY, "left_semi")
        skewed_readings = skewed_readings.where("_is_reading").select(reading_cols)
        incoming_df = lookup_join(incoming_df, skewed_cells, CELL_KEY, "left_anti")
    cells = local_bundles.groupBy(*CELL_KEY).cogroup(
        spread(incoming_df, *CELL_KEY).groupBy(*CELL_KEY)
    )
    return cells.applyInArrow(process_cell, schema), skewed_df, skewed_readings


def _shuffle_to_closing_cells(
    samples: DataFrame, routes: DataFrame, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return sample bundles partitioned by cell, and bundles to forward to a later cell.

    Samples are shuffled by their own cell, which needs no lookup regardless of the cell count. Only
    those after a cell's last reading are copied and shuffled again, to the next cell with a reading.
    """
    if get_observed_metrics(routes)["most"] > 2 * cell_rows:
        oversized_cells = materialize(
            routes.where(f"_rows > {2 * cell_rows}").select(*CELL_KEY)
        )
        samples = lookup_join(samples, oversized_cells, CELL_KEY, "left_anti")
    # The join below implies this filter. Applying it here lets both branches reuse one shuffle.
    bundles = bundle_rows(samples, CELL_KEY).where(
        f"subject_id IS NOT NULL AND {CELL} IS NOT NULL"
    )
    local_bundles = spread(bundles, *CELL_KEY)
    forward_routes = (
        routes.withColumn("_after", F.greatest("_last", "_opens"))
        .where("_latest > _after AND _next IS NOT NULL")
        .select(*CELL_KEY, "_after", "_next")
    )
    routed_bundles = local_bundles.join(
        forward_routes.hint("shuffle_hash"), list(CELL_KEY)
    )
    trailing_samples = unbundle_rows(
        routed_bundles.withColumn(CELL, F.col("_next")),
        samples.schema,
        lambda table: pc.greater(table["ts"], table["_after"]),
    )
    return local_bundles, bundle_rows(trailing_samples, CELL_KEY)


def _assign_cells_and_boundaries(
    df: DataFrame, readings: DataFrame, cell_rows: int
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return the input rows and the bucket boundaries, each with a ``CELL`` assigned.

    A boundary is a reading or the start of a participant's first bucket. Also returns the
    materialized routes from each cell to the ``_next`` one with a reading, and the skewed cells,
    whose buckets may hold more than twice ``cell_rows`` rows.
    """
    combined_df = union_all([df, readings.withColumn("_is_reading", F.lit(True))])
    cells, cell_stats = assign_time_cells(
        combined_df,
        cell_rows,
        _SKEWED_CELL_WIDTH,
        F.expr("min(if(_is_reading, ts, NULL)) AS _first"),
        F.expr("max(if(_is_reading, ts, NULL)) AS _last"),
        F.expr("max(ts) AS _latest"),
        F.expr("count(_is_reading) AS _readings"),
    )
    subject_window = Window.partitionBy("subject_id")
    later_cells_window = preceding_frame(subject_window.orderBy(F.desc(CELL)))
    cell_stats = cell_stats.withColumns(
        {
            "_next": F.expr(f"min(nvl2(_last, {CELL}, NULL))").over(later_cells_window),
            "_opens": F.min("_first").over(subject_window) - F.lit(READING_INTERVAL),
            "_is_first": F.min("_first").over(subject_window) == F.col("_first"),
        }
    )
    skewed_cells = (
        cell_stats.withColumn(
            CELL, F.expr(f"explode(array(nvl2(_last, {CELL}, NULL), _next))")
        )
        .groupBy(*CELL_KEY)
        .agg(F.expr("sum(_rows) AS _rows"))
        .where(
            f"subject_id IS NOT NULL AND {CELL} IS NOT NULL AND _rows > {2 * cell_rows}"
        )
        .select(*CELL_KEY)
    )
    routes = materialize(
        cell_stats.where("_rows > _readings OR _is_first").drop("_first", "_readings"),
        most=F.expr("coalesce(max(_rows), 0)"),
    )
    first_bucket_starts = routes.where("_is_first").selectExpr(
        *CELL_KEY, "_opens ts", "false _is_reading"
    )
    bucket_ends = cells.where("_is_reading").select(
        *readings.columns, CELL, "_is_reading"
    )
    samples = cells.where("_is_reading IS NULL").select(*df.columns, CELL)
    return (
        samples,
        union_all([bucket_ends, first_bucket_starts]),
        routes,
        materialize(skewed_cells),
    )


def align_signal(
    readings: DataFrame,
    samples: DataFrame,
    value_col: str,
    extra: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Add the ``bucket_statistics`` of one signal to every reading, named after ``value_col``.

    An empty bucket has a sample count of 0 and null statistics.
    """
    # Dropping the metric makes the grouping key match the join key, which avoids a second shuffle.
    signal = samples.withColumn("sample_value", F.expr(value_col)).drop("metric")
    renames = {
        f"{stat}_value": f"{stat}_{value_col}"
        for stat in ("min", "max", "median", "std")
    }
    bucket_stats = bucket_statistics(readings, signal, extra).withColumnsRenamed(
        renames
    )
    return readings.join(bucket_stats, ["subject_id", "ts"], "left").fillna(
        0, "n_samples"
    )


def align_series(
    readings: DataFrame, sensors: DataFrame, food: DataFrame, in_order: bool = False
) -> DataFrame:
    """Return one row per reading with the sensor means and food totals of its bucket.

    ``sensors`` and ``food`` are materialized outputs of ``preaggregate_samples`` on the readings'
    grid from ``build_time_grid``. A bucket without samples has null means, and one without food has
    zero totals. See ``sum_per_reading`` for ``in_order``.
    """
    food_sums = food.select(
        "subject_id", "ts", *(f"{name}_sum" for name in FOOD_MEASURES), "gi_count"
    )
    preaggregated_df = union_all([sensors.drop("rows"), food_sums])
    totals = {name: F.col(f"{name}_sum") for name in FOOD_MEASURES}
    means = {
        name: F.try_divide(f"{name}_sum", f"{name}_count") for name in (*SENSORS, "gi")
    }
    return (
        sum_per_reading(
            preaggregated_df,
            readings.select(*_READING_KEY, "glucose"),
            in_order=in_order,
        )
        .withColumns(totals | means)
        .withColumn("ts_rounded", round_time("ts", READING_INTERVAL))
        .fillna(0.0, FOOD_MEASURES)
        .select("subject_id", "ts", "ts_rounded", "glucose", *SENSORS, *FOOD_MEASURES)
    )


def bucket_aggregates(
    readings: DataFrame,
    samples: DataFrame,
    aggregates: Mapping[str, Aggregate],
    bucket_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute the given aggregates of finite ``sample_value`` per bucket and ``metric``.

    Python and pandas aggregates receive values sorted by time, then by ``row_no`` if present.
    """
    unskewed_df, skewed_df = _aggregate_unskewed_buckets(
        readings, samples, aggregates, bucket_rows
    )
    if not skewed_df:
        return unskewed_df
    materialized_df = materialize(skewed_df)
    keys = _bucket_key(samples)
    return unskewed_df.unionByName(
        aggregate_groups(
            materialized_df,
            keys,
            _SAMPLE_ORDER,
            "sample_value",
            aggregates,
            bucket_rows,
        )
    )


def bucket_statistics(
    readings: DataFrame,
    samples: DataFrame,
    extra: Mapping[str, Aggregate] | None = None,
    bucket_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute count, min, max, exact median and stddev of ``sample_value`` per bucket and ``metric``.

    ``extra`` specifies additional aggregates, computed as in ``bucket_aggregates``.
    """
    extra = dict(extra or {})
    unskewed_df, skewed_df = _aggregate_unskewed_buckets(
        readings, samples, _STATISTICS | extra, bucket_rows
    )
    if not skewed_df:
        return unskewed_df
    return unskewed_df.unionByName(
        _distributed_bucket_statistics(skewed_df, extra, bucket_rows)
    )


def _bucket_key(samples: DataFrame) -> list[str]:
    """Return the key columns of a bucket. Samples of a single signal need no ``metric``."""
    return [*_READING_KEY, "metric"] if "metric" in samples.columns else _READING_KEY


def _distributed_bucket_statistics(
    samples: DataFrame, extra: Mapping[str, Aggregate], bucket_rows: int
) -> DataFrame:
    """Compute ``bucket_statistics`` for assigned samples whose buckets may not fit in one task."""
    keys = _bucket_key(samples)
    python_aggs = {
        n: agg
        for n, agg in extra.items()
        if not runs_in_jvm(agg, samples, "sample_value")
    }
    jvm_aggs = [
        apply_aggregate(extra[n], "sample_value").alias(n)
        for n in extra
        if n not in python_aggs
    ]
    assigned_df = materialize(samples if python_aggs else samples.drop(*_SAMPLE_ORDER))

    def summarize(df: DataFrame, median_sql: str) -> DataFrame:
        statistics = df.groupBy(*keys).agg(
            F.expr("count(*) AS n_samples"),
            F.expr("min(sample_value) AS min_value"),
            F.expr("max(sample_value) AS max_value"),
            F.expr(f"{median_sql} AS median_value"),
            F.expr("stddev_samp(sample_value) AS std_value"),
            *jvm_aggs,
        )
        if not python_aggs:
            return statistics
        python_results = aggregate_groups(
            assigned_df, keys, _SAMPLE_ORDER, "sample_value", python_aggs, bucket_rows
        )
        return statistics.join(python_results, keys).select(
            *statistics.drop(*extra).columns, *extra
        )

    # Spark's median buffers a group's distinct values, so a long reading gap could exhaust memory.
    bucket_keys = ["subject_id", "ts"]
    skewed_buckets = materialize(
        assigned_df.groupBy(*bucket_keys).count().where(f"count > {bucket_rows}")
    )
    if not count_rows(skewed_buckets):
        return summarize(assigned_df, "median(sample_value)")
    skewed_samples = lookup_join(assigned_df, skewed_buckets, bucket_keys, "left_semi")
    medians = exact_percentiles(skewed_samples, keys, "sample_value", [50]).select(
        *keys, "p50"
    )
    return summarize(
        lookup_join(assigned_df, materialize(medians), keys),
        "coalesce(max(p50), median(if(p50 IS NULL, sample_value, NULL)))",
    )


def _aggregate_unskewed_buckets(
    readings: DataFrame,
    samples: DataFrame,
    aggregates: Mapping[str, Aggregate],
    bucket_rows: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the aggregates of unskewed buckets and the assigned finite samples of any others.

    Python aggregates run in the task that assigns the buckets, so samples are shuffled only once.
    """
    keys = _bucket_key(samples)
    row_no = F.zeroifnull("row_no") if "row_no" in samples.columns else F.lit(0)
    finite_samples = (
        samples.where(F.isnotnull(finite_or_null("sample_value")))
        .withColumns({"sample_ts": F.col("ts"), "row_no": row_no})
        .select(*keys, *_SAMPLE_ORDER, "sample_value")
    )
    final_aggs = dict(aggregates)
    python_functions = {}
    for name, agg in aggregates.items():
        if isinstance(agg, OnValues):
            column = f"_own_{len(python_functions)}"
            python_functions[column], final_aggs[name] = (
                agg.function,
                lambda _, column=column: F.max(column),
            )

    def evaluate_python_aggs(table: pa.Table) -> list[pa.Array]:
        return evaluate_complete_groups(
            table, keys, _SAMPLE_ORDER, "sample_value", python_functions.values()
        )

    unskewed_df, skewed_df = _assign_to_buckets(
        finite_samples,
        readings,
        bucket_rows,
        list(python_functions),
        evaluate_python_aggs,
    )
    return (
        aggregate_groups(unskewed_df, keys, _SAMPLE_ORDER, "sample_value", final_aggs),
        skewed_df,
    )


def night_posture(
    readings: DataFrame, samples: DataFrame, after_hour: int = 3, before_hour: int = 8
) -> DataFrame:
    """Return each nighttime reading with the mean acceleration since that night's previous reading."""

    def filter_nighttime(df: DataFrame) -> DataFrame:
        time_of_day = "ts - cast(night AS timestamp_ntz)"
        return df.withColumn("night", F.to_date("ts")).where(
            f"{time_of_day} > INTERVAL {after_hour} HOURS AND {time_of_day} < INTERVAL {before_hour} HOURS"
        )

    readings = materialize(filter_nighttime(readings))
    candidates = samples.where(f"hour(ts) BETWEEN {after_hour} AND {before_hour - 1}")
    grid = build_time_grid(readings, "ts", SECOND)
    preaggregated_df = materialize(
        filter_nighttime(preaggregate_samples(candidates, AXES, grid))
    )
    reading_times = readings.selectExpr("subject_id", "night", "ts AS reading_ts")
    means = {axis.replace("acc", "mean"): preaggregated_mean_sql(axis) for axis in AXES}
    postures = (
        asof_join(
            preaggregated_df,
            reading_times,
            "reading_ts",
            forward=True,
            keys=["subject_id", "night"],
        )
        .groupBy("subject_id", F.expr("reading_ts AS ts"))
        .agg(
            F.expr("sum(rows) AS n_samples"),
            *(F.expr(f"{v} AS {k}") for k, v in means.items()),
        )
    )
    return (
        readings.join(postures, ["subject_id", "ts"], "left")
        .fillna(0, "n_samples")
        .select("subject_id", "ts", "glucose", "n_samples", *means)
    )
