"""Post-meal glucose curves, and timelines that combine glucose readings with meals."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glycotrace.functions.times import HOUR, MINUTE, minutes_between, steps_between
from glycotrace.functions.units import READING_INTERVAL
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.meals import MEAL_KEY
from glycotrace.operators.selection import union_tagged
from glycotrace.operators.series import partition_by_time, with_previous
from glycotrace.operators.temporal_joins import window_join
from glycotrace.storage.scratch import materialize

CURVE_SPAN = 3 * HOUR
# Half-width of a timeline's band around the midpoint, as a fraction of the value range.
BAND_FRACTION = 0.6

_STEP_MINUTES = READING_INTERVAL // MINUTE


def elapsed_minutes(start: Column | str, time_col: str = "ts") -> Column:
    """Return minutes since ``start``, rounded to the reading interval to remove clock jitter."""
    return steps_between(start, time_col, READING_INTERVAL) * _STEP_MINUTES


def meal_curves(
    meals: DataFrame, readings: DataFrame, span: timedelta = CURVE_SPAN
) -> DataFrame:
    """Return the readings within ``span`` of each meal, relative to the curve's first reading.

    A meal without readings produces one row of nulls.
    """
    points = window_join(meals, readings.select("subject_id", "ts", "glucose"), span)
    meal_window = Window.partitionBy(*MEAL_KEY).orderBy("ts")
    return meals.join(points, MEAL_KEY, "left").select(
        *MEAL_KEY,
        (F.row_number().over(meal_window) - 1).alias("point_no"),
        "ts",
        elapsed_minutes(F.first("ts").over(meal_window))
        .cast("int")
        .alias("offset_minutes"),
        "glucose",
        (F.col("glucose") - F.first("glucose").over(meal_window)).alias(
            "glucose_change"
        ),
    )


def curve_matrix(curves: DataFrame, span: timedelta = CURVE_SPAN) -> DataFrame:
    """Collect and average the glucose changes of all meals per participant and offset."""
    offsets_sql = f"sequence(0, {span // MINUTE + _STEP_MINUTES}, {_STEP_MINUTES})"
    changes_by_offset = (
        curves.groupBy(
            *MEAL_KEY, F.expr("coalesce(offset_minutes, 0) AS offset_minutes")
        )
        .agg(F.expr("min_by(glucose_change, point_no) AS change"))
        .groupBy(*MEAL_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list((offset_minutes, change))) AS changes"
            )
        )
        .withColumn("offset_minutes", F.expr(f"explode({offsets_sql})"))
        .withColumn("change", F.try_element_at("changes", "offset_minutes"))
    )
    return (
        changes_by_offset.groupBy("subject_id", "offset_minutes")
        .agg(
            F.expr(
                "sort_array(collect_list((time_begin, change))).change AS glucose_changes"
            ),
            F.expr("count(change) AS n_curves"),
            F.expr("avg(change) AS mean_change"),
        )
        .filter("n_curves > 0")
    )


def curve_shapes(
    meals: DataFrame, readings: DataFrame, span: timedelta = CURVE_SPAN
) -> DataFrame:
    """Compute each curve's peak glucose and the minutes to rise, peak and return to baseline."""
    meal_window = Window.partitionBy(*MEAL_KEY)
    reference_cols = {
        "start_glucose": F.min_by("glucose", "ts").over(meal_window),
        "peak_ts": F.expr("min_by(ts, (-glucose, ts))").over(meal_window),
    }
    rise_ts = F.expr("max(ts) FILTER (WHERE ts < peak_ts AND glucose <= start_glucose)")
    return_ts = F.expr(
        "min(ts) FILTER (WHERE ts > peak_ts AND glucose <= start_glucose)"
    )
    has_risen = F.expr("max(glucose) > start_glucose")
    return (
        window_join(meals, readings, span)
        .withColumns(reference_cols)
        .groupBy(*MEAL_KEY, "start_glucose", "peak_ts")
        .agg(
            F.expr("max(glucose) AS peak_glucose"),
            minutes_between("time_begin", "peak_ts").alias("minutes_to_peak"),
            minutes_between("time_begin", rise_ts).alias("minutes_to_rise"),
            minutes_between("time_begin", F.when(has_risen, return_ts)).alias(
                "minutes_to_return"
            ),
        )
        .drop("peak_ts")
    )


def build_timeline(
    readings: DataFrame,
    meals: DataFrame,
    first_day: int | date | str,
    last_day: int | date | str,
) -> DataFrame:
    """Combine readings, their differences, meal markers and value bands over a range of full days.

    Each day is either a date or an offset in days from the participant's first reading.
    """

    def get_day_start(day: int | date | str, offset_days: int) -> Column:
        day = (
            F.expr(f"date(min(ts)) + {day}")
            if isinstance(day, int)
            else F.lit(day).cast("date")
        )
        return F.date_add(day, offset_days).cast("timestamp_ntz")

    def get_band_bounds(value_col: str, prefix: str) -> list[Column]:
        midpoint = f"(max({value_col}) + min({value_col})) / 2"
        half_width = f"{BAND_FRACTION} * (max({value_col}) - min({value_col}))"
        return [
            F.expr(f"{midpoint} - {half_width} AS {prefix}_low"),
            F.expr(f"{midpoint} + {half_width} AS {prefix}_high"),
        ]

    time_ranges = materialize(
        readings.groupBy("subject_id").agg(
            get_day_start(first_day, 0).alias("opens"),
            get_day_start(last_day, 1).alias("closes"),
        )
    )
    readings_in_range = lookup_join(readings, time_ranges).filter(
        "ts >= opens AND ts < closes"
    )
    points = materialize(
        with_previous(
            *partition_by_time(readings_in_range), previous="glucose"
        ).selectExpr(
            "subject_id", "ts", "glucose", "glucose - previous AS glucose_diff"
        )
    )
    meal_markers = (
        lookup_join(meals, time_ranges)
        .filter("time_begin BETWEEN opens AND closes")
        .selectExpr("subject_id", "time_begin AS ts")
    )
    bands = points.groupBy("subject_id").agg(
        *get_band_bounds("glucose", "band"),
        *get_band_bounds("glucose_diff", "diff_band"),
    )
    timeline = union_tagged({"reading": points, "meal": meal_markers}, "kind")
    return lookup_join(timeline, materialize(bands))
