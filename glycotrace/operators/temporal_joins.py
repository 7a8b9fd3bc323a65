"""Range and as-of joins that avoid a per-participant cross join of events and samples."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glycotrace.functions.times import DAY, MICROSECOND, floor_time
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.series import (
    BLOCK,
    SKEW_THRESHOLD_ROWS,
    SUBJECT_KEY,
    preceding_frame,
    cumulative_frame,
)
from glycotrace.storage.scratch import materialize, get_observed_metrics


def window_join(
    events: DataFrame,
    samples: DataFrame,
    duration: timedelta,
    event_time: str = "time_begin",
    time: str = "ts",
    keys: Sequence[str] = SUBJECT_KEY,
) -> DataFrame:
    """Join each event to the samples from its timestamp to ``duration`` later, inclusive.

    Timestamps are bucketed into bins as wide as the window, so a window spans two bins and the
    range condition becomes an equi-join on the bin.
    """
    bin_width = max(duration, MICROSECOND)
    event_windows = (
        events.withColumn("_bin", floor_time(event_time, bin_width))
        .withColumn("_end", F.col(event_time) + F.lit(duration))
        .withColumn(
            "_bin", F.explode(F.array("_bin", F.col("_bin") + F.lit(bin_width)))
        )
    )
    return (
        samples.withColumn("_bin", floor_time(time, bin_width))
        .join(event_windows, [*keys, "_bin"])
        .filter(f"{time} BETWEEN {event_time} AND _end")
        .drop("_bin", "_end")
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    event_time: str,
    *,
    forward: bool,
    time: str = "ts",
    keys: Sequence[str] = SUBJECT_KEY,
    lead_in: timedelta | None = None,
    slice_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add the nearest ``event_time`` at or after each row if ``forward``, else at or before it.

    It is null if there is no such event, or if the row is ``lead_in`` or more before the first
    event of its series. Rows with a null timestamp are dropped. Both inputs are read twice.

    Rows and events are unioned and sorted within each day. Rows with no match that day fall back
    to a summary of the other days. A day with more than ``slice_rows`` rows is salted by row hash,
    and its events are replicated to every salt value.
    """
    nearest_agg, sort_order = (F.min, F.desc) if forward else (F.max, F.asc)
    block_key = [*keys, BLOCK]
    event_rows = events.select(*keys, event_time, F.col(event_time).alias(time))
    combined = df.unionByName(event_rows, allowMissingColumns=True)
    combined = combined.withColumn(BLOCK, floor_time(time, DAY))

    series_window = Window.partitionBy(*keys)
    cross_day_window = preceding_frame(series_window.orderBy(sort_order(BLOCK)))
    daily_summary = materialize(
        combined.groupBy(*block_key)
        .agg(
            nearest_agg(event_time).alias("_carried"),
            F.expr(f"min({event_time}) AS _opens"),
            F.expr(
                f"ceil(count(*) / greatest(count({event_time}), {slice_rows})) AS _slices"
            ),
        )
        .withColumn("_carried", nearest_agg("_carried").over(cross_day_window))
        .withColumn(
            "_opens",
            F.min("_opens").over(series_window) - F.lit(lead_in or timedelta(0)),
        ),
        is_crowded=F.max("_slices") > 1,
    )
    combined = lookup_join(combined, daily_summary, block_key)

    is_left_row = F.isnull(event_time)
    if get_observed_metrics(daily_summary)["is_crowded"]:
        row_salt = F.array(F.pmod(F.xxhash64(*df.columns), "_slices"))
        salts = F.when(is_left_row, row_salt).otherwise(
            F.expr("sequence(0L, _slices - 1)")
        )
        block_key.append("_slice")
        combined = combined.withColumn("_slice", F.explode(salts)).repartition(
            *block_key
        )
    block_window = Window.partitionBy(*block_key).orderBy(
        sort_order(time), F.desc_nulls_last(event_time)
    )
    match_time = F.coalesce(
        nearest_agg(event_time).over(cumulative_frame(block_window)), "_carried"
    )
    if lead_in is not None:
        match_time = F.when(F.expr(f"{time} > _opens"), match_time)
    matched = combined.withColumn("_found", match_time).filter(is_left_row)
    return matched.select(*df.columns, F.expr(f"_found AS {event_time}"))
