"""Resampling of aligned rows to a regular time grid, with interpolation of short gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glycotrace.functions.times import DAY, MICROSECOND, epoch_micros, from_epoch_micros
from glycotrace.functions.units import READING_INTERVAL
from glycotrace.functions.values import integer_divide
from glycotrace.operators.kernels import spread
from glycotrace.operators.series import cumulative_frame
from glycotrace.sources.tables import FOOD_MEASURES, SENSORS
from glycotrace.storage.scratch import count_rows

SIGNALS = ("glucose", *SENSORS)
MAX_TASK_ROWS = 200_000


def fill_gaps(
    aligned: DataFrame, max_gap: timedelta, task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Return one row per participant and ``ts_rounded``, filling gaps of at most ``max_gap``.

    Rows at the same grid point are aggregated: signals and non-zero ``gi`` are averaged, and other
    food measures are summed. Inserted rows have zero food measures. A missing signal is linearly
    interpolated between its nearest non-null values if they are at most ``max_gap`` apart, and is
    never extrapolated.

    Data is partitioned into multi-day blocks, each extended by ``max_gap`` on both sides. After
    aggregation a block has at most one row per grid point, however dense the input is. Tasks
    average at most ``task_rows`` rows. This requires counting ``aligned``, so it should be
    materialized.
    """
    step_micros = READING_INTERVAL // MICROSECOND
    max_steps = max_gap // READING_INTERVAL
    block_size = max(7 * DAY // READING_INTERVAL, max_steps)
    blocks_sql = f"sequence(floor((mark - {max_steps}) / {block_size}), floor((mark + {max_steps}) / {block_size}))"
    indexed = aligned.withColumn(
        "mark", integer_divide(epoch_micros("ts_rounded"), step_micros)
    )
    with_blocks = indexed.withColumn("block", F.explode(F.expr(blocks_sql)))
    n_tasks = -(-count_rows(aligned) // task_rows)
    with_blocks = spread(with_blocks, "subject_id", "block", least_tasks=n_tasks)
    aggregated = with_blocks.groupBy("subject_id", "block", "mark").agg(
        *(F.avg(name).alias(name) for name in SIGNALS),
        *(F.sum(name).alias(name) for name in FOOD_MEASURES if name != "gi"),
        F.expr("zeroifnull(avg(nullifzero(gi))) AS gi"),
    )

    block_window = Window.partitionBy("subject_id", "block")
    slots_sql = (
        f"sequence(mark, if(next_mark - mark <= {max_steps}, next_mark - 1, mark))"
    )
    is_added = F.col("is_added")
    resampled = (
        aggregated.withColumn(
            "next_mark", F.lead("mark").over(block_window.orderBy("mark"))
        )
        .withColumn("slot", F.explode(F.expr(slots_sql)))
        .withColumn("is_added", F.expr("slot > mark"))
        .withColumns(
            {
                name: F.when(~is_added, F.col(name))
                for name in (*SIGNALS, *FOOD_MEASURES)
            }
        )
        .fillna(0.0, FOOD_MEASURES)
    )

    # Add the nearest non-null values as columns so that all signals share one sort per direction.
    observed = {
        c: F.when(F.isnotnull(c), F.struct("slot", F.col(c).alias("value")))
        for c in SIGNALS
    }
    for side, order in (("before", F.asc("slot")), ("after", F.desc("slot"))):
        fill_window = cumulative_frame(block_window.orderBy(order))
        resampled = resampled.withColumns(
            {
                f"{c}_{side}": F.last(observed[c], ignorenulls=True).over(fill_window)
                for c in SIGNALS
            }
        )

    def interpolate(name: str) -> Column:
        before = F.col(f"{name}_before")
        after = F.col(f"{name}_after")
        fraction = F.try_divide(F.col("slot") - before.slot, after.slot - before.slot)
        interpolated = before.value + (after.value - before.value) * fraction
        return F.coalesce(
            name, F.when(after.slot - before.slot <= max_steps, interpolated)
        )

    return (
        resampled.withColumns({name: interpolate(name) for name in SIGNALS})
        .filter(f"floor(slot / {block_size}) = block")
        .withColumn("ts_rounded", from_epoch_micros(F.col("slot") * step_micros))
        .select("subject_id", "ts_rounded", "is_added", *SIGNALS, *FOOD_MEASURES)
    )
