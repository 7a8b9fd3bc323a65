"""Glucose monitor export validation, and differences, gaps and episodes derived from readings."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycotrace.functions.times import floor_time, micros_between, steps_between
from glycotrace.functions.units import READING_INTERVAL
from glycotrace.functions.values import UNSIGNED_DECIMAL, regexp_full_match
from glycotrace.operators.bundles import bundle_rows
from glycotrace.operators.kernels import map_bundles, spread
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.series import (
    BLOCK,
    SKEW_THRESHOLD_ROWS,
    READINGS_BLOCK_WIDTH,
    cluster_by_series,
    partition_by_time,
    number_by_time,
    running_sums,
    with_lags,
    with_previous,
)
from glycotrace.storage.scratch import count_rows, materialize

# The event type of a sensor reading; other rows are calibrations, notes and the preamble.
SENSOR_EVENT = "EGV"

_IS_SENSOR_ROW = f"event_type = '{SENSOR_EVENT}'"
_NUMBER_PATTERN = f" *{UNSIGNED_DECIMAL} *"


def filter_valid_sensor_rows(export: DataFrame) -> DataFrame:
    """Return the sensor rows that have a timestamp and a numeric glucose value."""
    return (
        export.filter(f"{_IS_SENSOR_ROW} AND ts IS NOT NULL")
        .filter(regexp_full_match("glucose_text", _NUMBER_PATTERN))
        .selectExpr(
            "subject_id", "ts", "try_cast(glucose_text AS double) AS glucose", "row_no"
        )
    )


def valid_readings(
    export: DataFrame,
    sort_by_time: bool = False,
    skew_threshold_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return valid readings, deduplicated by participant and timestamp.

    ``sort_by_time`` costs two extra counts up front. Readings are then shuffled in bundles and
    returned as time-sorted runs, which compress far better in later writes and shuffles.
    """
    readings = filter_valid_sensor_rows(export)
    return (
        _deduplicate_by_block(cluster_by_series(readings), skew_threshold_rows)
        if sort_by_time
        else deduplicate_readings(readings)
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the first reading in file order for each participant and timestamp."""
    return readings.groupBy("subject_id", "ts").agg(
        F.expr("min_by(glucose, row_no) AS glucose"), F.expr("min(row_no) AS row_no")
    )


def _deduplicate_by_block(readings: DataFrame, skew_threshold_rows: int) -> DataFrame:
    """Deduplicate each time block using the same rule as ``deduplicate_readings``.

    Skewed blocks fall back to a distributed aggregation instead of running in a single task.
    """
    block_key = ["subject_id", BLOCK]

    def keep_first(block: pa.Table) -> pa.Table:
        block = block.sort_by([("ts", "ascending"), ("row_no", "ascending")])
        timestamps = block["ts"].to_numpy()
        first_rows = block.filter(np.append(True, timestamps[1:] != timestamps[:-1]))
        # Match min_by, which never takes its value from a row with a null row_no.
        glucose = pc.if_else(
            first_rows["row_no"].is_valid(), first_rows["glucose"], None
        )
        return first_rows.drop_columns("glucose").append_column("glucose", glucose)

    def deduplicate_in_bundles(df: DataFrame) -> DataFrame:
        return map_bundles(
            spread(bundle_rows(df, block_key), *block_key),
            block_key,
            keep_first,
            readings.schema,
        )

    with_blocks = readings.withColumn(BLOCK, floor_time("ts", READINGS_BLOCK_WIDTH))
    skewed_keys = materialize(
        with_blocks.groupBy(*block_key).count().filter(f"count > {skew_threshold_rows}")
    )
    if not count_rows(skewed_keys):
        return deduplicate_in_bundles(with_blocks)
    non_skewed, skewed = (
        lookup_join(with_blocks, skewed_keys, block_key, how)
        for how in ("left_anti", "left_semi")
    )
    return deduplicate_in_bundles(non_skewed).unionByName(
        deduplicate_readings(skewed).sort("subject_id", "ts")
    )


def rejected_readings(export: DataFrame) -> DataFrame:
    """Return the sensor rows that ``valid_readings`` rejects as invalid, each with a ``reason``."""
    reason = (
        F.when(F.isnull("ts"), "missing time")
        .when(F.expr("coalesce(trim(glucose_text), '') = ''"), "missing value")
        .when(
            F.expr("trim(glucose_text) IN ('Low', 'High')"),
            "outside the sensor's range",
        )
        .when(~regexp_full_match("glucose_text", _NUMBER_PATTERN), "not a number")
    )
    return (
        export.filter(_IS_SENSOR_ROW)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )


def add_differences(readings: DataFrame, *lags: int) -> DataFrame:
    """Add ``diff_<k>``, the glucose change over ``k`` readings, regardless of elapsed time."""
    lagged = with_lags(number_by_time(readings), {"glucose": lags})
    diff_exprs = [f"glucose - glucose_lag_{k} AS diff_{k}" for k in lags]
    return lagged.selectExpr(*readings.columns, *diff_exprs)


def gaps(readings: DataFrame, interval: timedelta = READING_INTERVAL) -> DataFrame:
    """Find gaps between consecutive readings where at least one reading is missing."""
    return (
        with_previous(*partition_by_time(readings), gap_start="ts")
        .select(
            "subject_id",
            "gap_start",
            F.expr("ts AS gap_end"),
            (micros_between("gap_start", "ts") / 1e6).alias("gap_seconds"),
            (steps_between("gap_start", "ts", interval) - 1).alias("n_missing"),
        )
        .filter("n_missing > 0")
    )


def find_episodes(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive readings at or above each participant's ``threshold``.

    Uses gaps-and-islands grouping: the running count of below-threshold readings is constant within
    a run, so it serves as the group key.
    """
    flagged = lookup_join(readings, thresholds).selectExpr(
        "subject_id", "ts", "glucose", "int(glucose < threshold) AS below"
    )
    return (
        running_sums(*partition_by_time(flagged), "below")
        .filter("below = 0")
        .groupBy("subject_id", "below_so_far")
        .agg(
            F.expr("min(ts) AS start_ts"),
            F.expr("max(ts) AS end_ts"),
            F.expr("count(*) AS n_readings"),
            F.expr("max(glucose) AS peak_glucose"),
        )
        .drop("below_so_far")
    )
