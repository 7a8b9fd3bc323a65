"""Data quality jobs that check a study's tables for completeness and consistency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.functions.values import finite_or_null
from glycotrace.operators.diary import rating_alignment
from glycotrace.operators.profiles import null_profile, time_coverage, value_counts
from glycotrace.operators.selection import first_n_per_group, union_tagged
from glycotrace.plans.meals import build_meal_response
from glycotrace.plans.study import Study

RECORDING_TABLES = (
    "glucose_export",
    "wrist_acc",
    "wrist_signals",
    "food_log",
    "diary_gi",
)


def unknown_subjects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows in each table whose ``subject_id`` is missing from ``participants``."""
    study = Study(spark, data_dir, output_dir)
    counts = {
        t: value_counts(study.raw(t), "subject_id", "n_rows") for t in RECORDING_TABLES
    }
    unmatched_counts = (
        union_tagged(counts, "table_name")
        .join(study.raw("participants"), "subject_id", "left_anti")
        .select("table_name", "subject_id", "n_rows")
    )
    return study.report("unknown_subjects", unmatched_counts)


def gi_position_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that each participant's glycemic index ratings align with their diary rows."""
    study = Study(spark, data_dir, output_dir)
    counts = rating_alignment(study.raw("food_log"), study.raw("diary_gi"))
    return study.report("gi_position_check", counts)


def signal_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each signal's time range and whether it overlaps the glucose recording."""
    study = Study(spark, data_dir, output_dir)

    def glucose_sql(column: str) -> str:
        return f"max(if(metric = 'glu', {column}, NULL)) OVER (PARTITION BY subject_id)"

    overlap_sql = (
        f"first_ts <= {glucose_sql('last_ts')} AND last_ts >= {glucose_sql('first_ts')}"
    )
    coverage = time_coverage(study.signals(), ["subject_id", "metric"])
    result = coverage.withColumn(
        "overlaps_glucose", F.expr(f"coalesce({overlap_sql}, false)")
    )
    return study.report("signal_coverage", result)


def signal_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, rows: int = 3
) -> DataFrame:
    """Return the first rows of each participant's eight signals to sanity-check a load."""
    study = Study(spark, data_dir, output_dir)
    signal_key = ["subject_id", "metric"]
    preview = first_n_per_group(study.signals(), signal_key, ["row_no"], rows).select(
        *signal_key,
        "place",
        "row_no",
        "ts",
        finite_or_null("value").alias("shown_value"),
    )
    return study.report("signal_preview", preview)


def meal_null_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing values in each double column of the cleaned diary and the meal dataset."""
    study = Study(spark, data_dir, output_dir)
    datasets = {
        "clean_food_log": study.items(),
        "meal_response": build_meal_response(study),
    }
    profiles = {
        name: null_profile(
            df, [column for column, dtype in df.dtypes if dtype == "double"]
        )
        for name, df in datasets.items()
    }
    return study.report("meal_null_profile", union_tagged(profiles, "data_set"))
