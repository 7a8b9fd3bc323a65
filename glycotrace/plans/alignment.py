"""Jobs that align wrist signals and food intake to the timestamps of glucose readings."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.functions.times import SECOND
from glycotrace.operators import alignment
from glycotrace.operators.aggregates import Aggregate, OnValues
from glycotrace.operators.curves import elapsed_minutes
from glycotrace.operators.gaps import fill_gaps
from glycotrace.operators.glucose import filter_valid_sensor_rows
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.selection import union_all
from glycotrace.operators.variability import MEDIAN_ABS_DEVIATION, RMSSD
from glycotrace.operators.wrist import acceleration_samples
from glycotrace.plans.study import ACTIVITY, ITEMS, READINGS, Stage, Study, Subjects
from glycotrace.sources.tables import FOOD_MEASURES, SENSORS, WRIST_METRICS
from glycotrace.storage.scratch import materialize, run_once

ALIGNED = Stage(
    "aligned_series", (*READINGS.inputs, *ITEMS.inputs, "wrist_acc", "wrist_signals")
)

COUNT_AND_MEAN = {"n_samples": "count", "mean_value": "avg"}
VARIABILITY = {"rmssd": RMSSD, "mad_value": MEDIAN_ABS_DEVIATION}


def aligned_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    subjects: Subjects = None,
) -> DataFrame:
    """Store each glucose reading with the wrist means and food intake since the previous one."""
    study = Study(spark, data_dir, output_dir, subjects)
    return _ensure_aligned_series(study)


def aligned_series_zero_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    subjects: Subjects = None,
) -> DataFrame:
    """Rebase the aligned series to elapsed time to compare recordings from different dates."""
    study = Study(spark, data_dir, output_dir, subjects)
    aligned = _ensure_aligned_series(study)
    start_times = aligned.groupBy("subject_id").agg(F.expr("min(ts) AS first_ts"))
    rebased = lookup_join(aligned, materialize(start_times)).select(
        "subject_id",
        "ts",
        elapsed_minutes("first_ts").alias("elapsed_minutes"),
        "glucose",
        *SENSORS,
        *FOOD_MEASURES,
    )
    return study.report("aligned_series_zero_start", rebased)


def gap_filled_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_minutes: int = 30,
    subjects: Subjects = None,
) -> DataFrame:
    """Return the aligned series with one row per five minutes and short gaps interpolated.

    Within a segment with no longer gaps, a fixed row lag then corresponds to a fixed time lag.
    """
    study = Study(spark, data_dir, output_dir, subjects)
    filled = fill_gaps(_ensure_aligned_series(study), timedelta(minutes=max_minutes))
    return study.report("gap_filled_series", filled)


def align_activity_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    extra: Mapping[str, Aggregate] | None = None,
    subjects: Subjects = None,
) -> DataFrame:
    """Summarise movement intensity per glucose reading by count, min, max, median and spread.

    Readings without samples are kept. ``extra`` adds aggregates, as in ``{"total": "sum"}``.
    """
    study = Study(spark, data_dir, output_dir, subjects)
    readings, samples = study.together(
        study.stored_readings, lambda: study.ensure(ACTIVITY, study.activity)
    )
    statistics = alignment.align_signal(readings.drop("glucose"), samples, "acc", extra)
    return study.report("align_activity_statistics", statistics)


def align_signal_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    extra: Mapping[str, Aggregate] | None = None,
    subjects: Subjects = None,
) -> DataFrame:
    """Summarise every wrist signal per glucose reading by count, min, max, median and spread.

    ``extra`` adds aggregates, as in ``{"total": "sum"}``, ``{"skew": F.skewness}`` or
    ``{"range": OnValues(np.ptp)}``; a pandas aggregate function works too.
    """
    study = Study(spark, data_dir, output_dir, subjects)
    readings, samples = study.together(study.stored_readings, study.signals_in_runs)
    statistics = alignment.bucket_statistics(readings, samples, extra)
    return study.report("align_signal_statistics", statistics)


def align_caller_aggregates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    standard: Mapping[str, Aggregate] = COUNT_AND_MEAN,
    own: Mapping[str, OnValues | Callable[[np.ndarray], float | None]] = VARIABILITY,
    subjects: Subjects = None,
) -> DataFrame:
    """Summarise wrist signals and movement per glucose reading with custom Python aggregates.

    Each aggregate in ``own`` reduces the time-ordered values since the previous reading to a
    number. The defaults are RMSSD and median absolute deviation. ``standard`` specifies Spark
    aggregates to compute alongside them. Empty buckets produce no row.
    """
    study = Study(spark, data_dir, output_dir, subjects)
    readings, signals, activity = study.together(
        study.stored_readings,
        study.signals_in_runs,
        lambda: study.ensure(ACTIVITY, study.activity),
    )
    samples = signals.where(F.col("metric").isin(*WRIST_METRICS)).unionByName(
        activity.selectExpr(
            "subject_id", "'acc' AS metric", "row_no", "ts", "acc AS sample_value"
        )
    )
    custom_aggs = {
        name: OnValues(agg) if callable(agg) else agg for name, agg in own.items()
    }
    summaries = alignment.bucket_aggregates(
        readings, samples, {**standard, **custom_aggs}
    )
    return study.report("align_caller_aggregates", summaries)


def overnight_posture(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    after_hour: int = 3,
    before_hour: int = 8,
    subjects: Subjects = None,
) -> DataFrame:
    """Join night-time glucose with wrist orientation; lying on the sensor causes false lows."""
    study = Study(spark, data_dir, output_dir, subjects)
    samples = acceleration_samples(study.raw("wrist_acc"))
    postures = alignment.night_posture(
        study.readings(), samples, after_hour, before_hour
    )
    return study.report("overnight_posture", postures)


def _ensure_aligned_series(study: Study) -> DataFrame:
    return study.ensure(ALIGNED, lambda: build_aligned_series(study))


def build_aligned_series(study: Study) -> DataFrame:
    """Build the DataFrame that ``aligned_series`` stores."""
    sensor_rows = filter_valid_sensor_rows(study.raw("glucose_export"))
    metrics = ["hr", "eda", "temp"]
    get_time_grid = run_once(
        lambda: alignment.build_time_grid(sensor_rows, "ts", SECOND)
    )

    def preaggregate(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
        partials = alignment.preaggregate_samples(
            samples, columns, get_time_grid(), in_place=True
        )
        return materialize(partials.drop("rows"))

    def pivot_signals() -> DataFrame:
        return alignment.pivot_metrics(study.signals_in_runs(*metrics), metrics)

    _, *sensors, food, readings = study.together(
        get_time_grid,
        lambda: preaggregate(study.activity(), ["acc"]),
        lambda: preaggregate(pivot_signals(), metrics),
        lambda: preaggregate(
            study.items().withColumnRenamed("time_begin", "ts"), FOOD_MEASURES
        ),
        lambda: study.stored_readings(in_order=True),
    )
    # A readings table stored by an earlier job is not sorted.
    is_sorted = study.stored(READINGS) is None
    return alignment.align_series(readings, union_all(sensors), food, is_sorted)
