"""Cleaning the wristband's signals and deriving movement intensity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycotrace.functions.units import ACC_RATE_HZ, acceleration
from glycotrace.functions.values import finite_or_null
from glycotrace.operators.filters import HighPass, apply_filters
from glycotrace.operators.lookups import fits_broadcast, lookup_join
from glycotrace.operators.series import Ordering, interpolate
from glycotrace.sources.tables import AXES
from glycotrace.storage.scratch import materialize

# Acceleration below this frequency is treated as gravity.
GRAVITY_CUTOFF_HZ = 0.5


def metric_samples(signals: DataFrame, metric: str) -> DataFrame:
    """Select one signal's samples into a column named after it; non-finite values become null."""
    return signals.filter(F.col("metric") == metric).select(
        "subject_id", "row_no", "ts", finite_or_null("sample_value").alias(metric)
    )


def repair_heart_rate(signals: DataFrame, participants: DataFrame) -> DataFrame:
    """Return the wrist signals, interpolating heart rate where timestamps have minute resolution.

    Non-finite values become null in all signals.
    """
    signals = signals.withColumn("sample_value", finite_or_null("sample_value"))
    repair_keys = participants.filter("hr_minute_stamps").selectExpr(
        "subject_id", "true AS _is_hr"
    )
    n_subjects = repair_keys.count()
    if not n_subjects:
        return signals
    flagged = signals.withColumn("_is_hr", F.expr("metric = 'hr'"))
    can_broadcast = fits_broadcast(repair_keys, n_subjects)
    affected, unaffected = (
        lookup_join(flagged, repair_keys, repair_keys.columns, how, can_broadcast).drop(
            "_is_hr"
        )
        for how in ("left_semi", "left_anti")
    )
    repaired = interpolate_duplicate_timestamps(
        materialize(affected.drop("metric")), "sample_value"
    )
    return unaffected.unionByName(repaired.withColumn("metric", F.lit("hr")))


def interpolate_duplicate_timestamps(
    samples: DataFrame, value_col: str, ordering: Ordering | None = None
) -> DataFrame:
    """Spread rows that repeat a time evenly up to the next new time, and fill missing values."""
    anchors = (
        samples.filter("ts IS NOT NULL")
        .groupBy("subject_id", "ts")
        .agg(F.expr("min(row_no) AS row_no"))
    )
    anchored = samples.drop("ts").join(anchors, ["subject_id", "row_no"], "left")
    filled = interpolate(anchored, ordering or Ordering.by_row_no(), "ts", value_col)
    return filled.select(*samples.columns)


def acceleration_samples(raw: DataFrame) -> DataFrame:
    """Return the accelerometer samples that have a timestamp and three finite axes, in m/s^2."""
    return _filter_complete_samples(raw).withColumns(
        {axis: acceleration(axis) for axis in AXES}
    )


def _filter_complete_samples(raw: DataFrame) -> DataFrame:
    all_axes_finite = " AND ".join(f"abs({axis}) < double('inf')" for axis in AXES)
    return raw.filter(f"ts IS NOT NULL AND {all_axes_finite}")


def activity(raw: DataFrame, cutoff_hz: float = GRAVITY_CUTOFF_HZ) -> DataFrame:
    """Compute movement intensity ``acc``: the acceleration magnitude with gravity filtered out."""
    filters = {"acc": HighPass.butterworth(cutoff_hz, ACC_RATE_HZ)}
    valid_samples = _filter_complete_samples(raw)
    return apply_filters(
        valid_samples, AXES, filters, as_length=True, convert=acceleration
    )


def compare_filters(raw: DataFrame, cutoff_hz: float = GRAVITY_CUTOFF_HZ) -> DataFrame:
    """Compute the RMS and correlation of both filters' outputs per participant and axis."""
    filters = {
        "raw_": None,
        "butterworth_": HighPass.butterworth(cutoff_hz, ACC_RATE_HZ),
        "single_pole_": HighPass.single_pole(cutoff_hz, ACC_RATE_HZ),
    }

    def build_stats_sql(axis: str) -> str:
        butterworth = f"butterworth_{axis}"
        single_pole = f"single_pole_{axis}"
        rms_exprs = (
            f"sqrt(avg({prefix}{axis} * {prefix}{axis})) AS {prefix}rms"
            for prefix in filters
        )
        stddev_product = f"stddev_pop({butterworth}) * stddev_pop({single_pole})"
        return f"""struct(
            '{axis}' AS axis, count(*) AS n_samples, {", ".join(rms_exprs)},
            CASE WHEN min(raw_{axis}) < max(raw_{axis})
                THEN try_divide(covar_pop({butterworth}, {single_pole}), {stddev_product}) END AS correlation)"""

    return (
        apply_filters(acceleration_samples(raw), AXES, filters)
        .filter(f"butterworth_{AXES[0]} IS NOT NULL")
        .groupBy("subject_id")
        .agg(F.array(*(F.expr(build_stats_sql(axis)) for axis in AXES)).alias("axes"))
        .select("subject_id", F.inline("axes"))
    )
