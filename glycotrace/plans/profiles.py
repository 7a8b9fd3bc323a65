"""Jobs that profile the cohort and each participant's glucose series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.functions.values import finite_or_null
from glycotrace.operators import diagnostics, glucose, profiles
from glycotrace.operators.percentiles import approximate_percentiles
from glycotrace.operators.selection import (
    join_subject_attributes,
    union_all,
    union_tagged,
)
from glycotrace.operators.series import number_by_time
from glycotrace.plans.study import Study, Subjects, glucose_thresholds
from glycotrace.sources.tables import WRIST_METRICS


def demographic_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the participants by gender and by HbA1c value."""
    study = Study(spark, data_dir, output_dir)
    participants = study.raw("participants").withColumn(
        "hba1c", finite_or_null("hba1c")
    )
    counts = {
        attribute: profiles.value_counts(participants, attribute, "n_participants")
        for attribute in ("gender", "hba1c")
    }
    result = union_tagged(counts, "attribute").select(
        "attribute", *counts, "n_participants"
    )
    return study.report("demographic_counts", result)


def glucose_percentiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentiles: Sequence[int] = (5, 80, 90, 95),
    subjects: Subjects = None,
) -> DataFrame:
    """Compute each participant's exact glucose percentiles, used as personal thresholds."""
    study = Study(spark, data_dir, output_dir, subjects)
    readings = study.readings()
    thresholds = glucose_thresholds(readings, percentiles).selectExpr(
        "subject_id",
        "n AS n_readings",
        *(f"p{percentile:02d}" for percentile in percentiles),
    )
    return study.report("glucose_percentiles", thresholds)


def glucose_range_histogram(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    edges: Sequence[int] = profiles.GLUCOSE_RANGE_EDGES,
    subjects: Subjects = None,
) -> DataFrame:
    """Compute the proportion of each participant's readings in each glucose range."""
    study = Study(spark, data_dir, output_dir, subjects)
    readings = study.readings()
    return study.report(
        "glucose_range_histogram", profiles.range_histogram(readings, edges)
    )


def glucose_series_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    subjects: Subjects = None,
) -> DataFrame:
    """Summarise each participant's glucose series and join their gender and HbA1c."""
    study = Study(spark, data_dir, output_dir, subjects)
    summary = profiles.series_summary(study.readings())
    result = join_subject_attributes(
        summary, study.raw("participants"), "gender", "hba1c"
    ).select(
        "subject_id",
        "gender",
        finite_or_null("hba1c").alias("hba1c"),
        *summary.columns[1:],
    )
    return study.report("glucose_series_summary", result)


def glucose_differences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    subjects: Subjects = None,
) -> DataFrame:
    """Compute glucose differences over one and two readings to quantify spikes."""
    study = Study(spark, data_dir, output_dir, subjects)
    diffs = glucose.add_differences(study.stored_readings(), 1, 2)
    return study.report(
        "glucose_differences", diffs.withColumn("rate_2", F.expr("diff_2 / 2"))
    )


def glucose_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    subjects: Subjects = None,
) -> DataFrame:
    """Find gaps in the glucose monitor's five-minute sampling."""
    study = Study(spark, data_dir, output_dir, subjects)
    return study.report("glucose_gaps", glucose.gaps(study.stored_readings()))


def glucose_autocorrelation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_lag: int = 150,
    subjects: Subjects = None,
) -> DataFrame:
    """Compute each participant's glucose autocorrelation with 95% confidence bands."""
    study = Study(spark, data_dir, output_dir, subjects)
    series = number_by_time(study.stored_readings())
    acf = diagnostics.autocorrelation(series, "glucose", max_lag).drop("n")
    return study.report("glucose_autocorrelation", acf)


def glucose_partial_autocorrelation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_lag: int = 15,
    subjects: Subjects = None,
) -> DataFrame:
    """Compute each participant's partial autocorrelation for autoregressive order selection.

    Series that are constant or have fewer than two readings per reported lag produce no rows.
    """
    study = Study(spark, data_dir, output_dir, subjects)
    series = number_by_time(study.stored_readings())
    acf = diagnostics.autocorrelation(series, "glucose", max_lag)
    pacf = diagnostics.partial_autocorrelation(acf.filter(f"n >= {2 * (max_lag + 1)}"))
    return study.report("glucose_partial_autocorrelation", pacf)


def glucose_seasonal_decomposition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period: int = diagnostics.READINGS_PER_DAY,
    subjects: Subjects = None,
) -> DataFrame:
    """Decompose each participant's glucose series into trend, seasonal and residual components."""
    study = Study(spark, data_dir, output_dir, subjects)
    series = number_by_time(study.stored_readings())
    components = diagnostics.seasonal_decomposition(series, "glucose", period).drop(
        "pos", "n"
    )
    return study.report("glucose_seasonal_decomposition", components)


def signal_percentiles_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentiles: Sequence[int] = (5, 50, 95),
) -> DataFrame:
    """Estimate percentiles of glucose and each wrist signal without sorting any series."""
    study = Study(spark, data_dir, output_dir)
    readings = study.readings()
    samples = study.raw("wrist_signals").filter(F.col("metric").isin(*WRIST_METRICS))
    values = union_all(
        [
            readings.selectExpr("subject_id", "'glu' AS metric", "glucose AS value"),
            samples.select(
                "subject_id", "metric", finite_or_null("sample_value").alias("value")
            ),
        ]
    )
    estimates = approximate_percentiles(
        values, ["subject_id", "metric"], "value", percentiles
    )
    return study.report(
        "signal_percentiles_approx", estimates.withColumnRenamed("n", "n_values")
    )


def distinct_foods_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and overall distinct food name and meal counts to size the matching job."""
    study = Study(spark, data_dir, output_dir)
    return study.report(
        "distinct_foods_approx", profiles.monthly_variety(study.raw("food_log"))
    )
