"""Jobs that turn the raw recordings into validated tables and filtered signals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.functions.times import calendar_features
from glycotrace.functions.units import ACC_RATE_HZ
from glycotrace.functions.values import finite_or_null
from glycotrace.operators import wrist
from glycotrace.operators.diary import validate_items_preserved
from glycotrace.operators.filters import HighPass, apply_filters
from glycotrace.operators.glucose import rejected_readings, valid_readings
from glycotrace.operators.outliers import flag_outliers
from glycotrace.operators.selection import TimeBound, filter_time_range, union_all
from glycotrace.operators.wrist import GRAVITY_CUTOFF_HZ
from glycotrace.plans.study import (
    ACTIVITY,
    ITEMS,
    READINGS,
    SCREENED_SIGNALS,
    Study,
    Subjects,
    tidy,
)
from glycotrace.sources.tables import AXES, read_table
from glycotrace.storage.scratch import materialize


def glucose_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    subjects: Subjects = None,
) -> DataFrame:
    """Write validated glucose readings, deduplicated by participant and timestamp.

    Sensor rows without a timestamp or a numeric value are quarantined with a rejection reason.
    """
    study = Study(spark, data_dir, output_dir, subjects)
    export = study.raw("glucose_export")
    readings, _ = study.together(
        lambda: study.ensure(READINGS, lambda: valid_readings(export)),
        lambda: study.publish("glucose_readings_quarantine", rejected_readings(export)),
    )
    return readings


def clean_food_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    subjects: Subjects = None,
) -> DataFrame:
    """Write the diary with corrected timestamps and each item's glycemic index and load.

    Nothing is published if cleaning dropped or duplicated an item.
    """
    study = Study(spark, data_dir, output_dir, subjects)

    def build_validated_items() -> DataFrame:
        items = materialize(study.items())
        validate_items_preserved(study.raw("food_log"), items)
        return items

    return study.ensure(ITEMS, build_validated_items)


def hr_timestamp_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    subjects: Subjects = None,
) -> DataFrame:
    """Evenly space heart rate samples with minute-precision timestamps and fill missing values."""
    study = Study(spark, data_dir, output_dir, subjects)
    return study.report(
        "hr_timestamp_repair", wrist.metric_samples(study.repaired_signals(), "hr")
    )


def activity_magnitude(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    subjects: Subjects = None,
) -> DataFrame:
    """Write the magnitude of every accelerometer sample after removing gravity."""
    study = Study(spark, data_dir, output_dir, subjects)
    return study.ensure(ACTIVITY, study.activity)


def acc_butterworth_highpass(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_hz: float = GRAVITY_CUTOFF_HZ,
    start: TimeBound | None = None,
    end: TimeBound | None = None,
    subjects: Subjects = None,
) -> DataFrame:
    """Remove gravity from each accelerometer axis with a zero-phase Butterworth filter."""
    study = Study(spark, data_dir, output_dir, subjects)
    gravity_filter = HighPass.butterworth(cutoff_hz, ACC_RATE_HZ)
    filtered = _filtered_axes(study, gravity_filter, start, end)
    return study.report("acc_butterworth_highpass", filtered)


def acc_single_pole_highpass(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_hz: float = GRAVITY_CUTOFF_HZ,
    start: TimeBound | None = None,
    end: TimeBound | None = None,
    subjects: Subjects = None,
) -> DataFrame:
    """Remove gravity from each accelerometer axis with a causal single-pole filter."""
    study = Study(spark, data_dir, output_dir, subjects)
    gravity_filter = HighPass.single_pole(cutoff_hz, ACC_RATE_HZ)
    filtered = _filtered_axes(study, gravity_filter, start, end)
    return study.report("acc_single_pole_highpass", filtered)


def highpass_filter_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_hz: float = GRAVITY_CUTOFF_HZ,
    subjects: Subjects = None,
) -> DataFrame:
    """Measure the agreement between the two gravity filters per participant and axis."""
    study = Study(spark, data_dir, output_dir, subjects)
    comparison = wrist.compare_filters(study.raw("wrist_acc"), cutoff_hz)
    return study.report("highpass_filter_comparison", comparison)


def temperature_calendar_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    subjects: Subjects = None,
) -> DataFrame:
    """Add the hour, weekday and other calendar features to every skin temperature sample."""
    study = Study(spark, data_dir, output_dir, subjects)
    samples = wrist.metric_samples(study.raw("wrist_signals"), "temp")
    features = samples.withColumns(calendar_features("ts"))
    return study.report("temperature_calendar_features", features)


@tidy
def temperature_outlier_removal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    metric: str = "temp",
    minutes: float = 15,
    limit: float = 5.0,
) -> DataFrame:
    """Remove outliers caused by sensor faults from skin temperature or another wrist signal.

    A sample is an 'outlier' if it deviates by more than ``limit`` from the rolling median over
    ``minutes`` on either side, and 'missing' if it lacks a timestamp or a finite value. Outliers
    are written to ``wrist_signals_quarantine`` and all other rows to ``wrist_signals``. Batch jobs
    with the same ``output_dir`` read that output instead of the source table until the source
    changes. A run overwrites previous results for ``metric`` and preserves those for other signals.
    """
    study = Study(spark, data_dir, output_dir)
    fingerprint = study.fingerprint(SCREENED_SIGNALS)
    previous = study.stored(SCREENED_SIGNALS)
    raw_signals = read_table(spark, data_dir, "wrist_signals")
    is_target_metric = F.col("metric").eqNullSafe(metric)
    is_complete = F.isnotnull("ts") & F.isnotnull(finite_or_null("sample_value"))

    samples = raw_signals.filter(is_target_metric)
    half_window = timedelta(minutes=minutes)
    complete = flag_outliers(
        samples.filter(is_complete), "sample_value", half_window, limit
    )
    missing = samples.filter(~is_complete).withColumn("status", F.lit("missing"))
    flagged = materialize(
        union_all([complete, missing]).withColumn("metric", F.lit(metric))
    )

    quarantine = study.output("wrist_signals_quarantine")
    outliers = flagged.filter("status = 'outlier'").select(
        *raw_signals.columns, "local_median"
    )
    quarantine.replace(
        outliers.union(quarantine.read().filter(~is_target_metric))
        if previous
        else outliers
    )
    non_outliers = flagged.filter("status != 'outlier'").select(*raw_signals.columns)
    screened = (previous or raw_signals).filter(~is_target_metric).union(non_outliers)
    value_col = finite_or_null("sample_value").alias(metric)
    report = flagged.select(
        "subject_id", "row_no", "ts", value_col, "local_median", "status"
    )
    return study.together(
        lambda: study.publish("temperature_outlier_removal", report),
        lambda: study.output(SCREENED_SIGNALS.name).replace(screened, fingerprint),
    )[0]


def _filtered_axes(
    study: Study,
    gravity_filter: HighPass,
    start: TimeBound | None,
    end: TimeBound | None,
) -> DataFrame:
    samples = wrist.acceleration_samples(
        filter_time_range(study.raw("wrist_acc"), start, end)
    )
    return apply_filters(samples, AXES, {"": gravity_filter})
