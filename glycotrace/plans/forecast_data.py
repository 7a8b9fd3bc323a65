"""Jobs that split each participant's time series chronologically and prepare it for forecasting."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from glycotrace.operators import splits
from glycotrace.operators.selection import (
    drop_null_rows,
    slice_by_position,
    select_cohort,
    union_all,
)
from glycotrace.operators.series import number_by_time, with_lags
from glycotrace.operators.splits import TEST_FRACTION
from glycotrace.plans.alignment import ALIGNED, build_aligned_series
from glycotrace.plans.study import Stage, Study, Subjects, tidy
from glycotrace.sources.tables import FOOD_MEASURES, SENSORS
from glycotrace.storage.scratch import materialize

TRAINING_DAYS = 5

COMPLETE_SERIES = Stage("complete_series", ALIGNED.inputs)


def glucose_split_by_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Split each participant's glucose by date and add the training mean as a baseline forecast."""
    study = Study(spark, data_dir, output_dir)
    readings = splits.split_by_time(study.stored_readings(), training_days)
    return study.report(
        "glucose_split_by_time", splits.with_training_mean(readings, "glucose")
    )


@tidy
def signal_split_by_fraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_share: float = 0.8,
) -> DataFrame:
    """Split every raw signal into train and test sets in row order and return the split points.

    Each table is written as ``split_<table>``, partitioned by ``split`` and ``metric``.
    """
    study = Study(spark, data_dir, output_dir)
    signal_keys = ["subject_id", "metric"]
    tables = study.signal_tables()
    tables["glucose_readings"] = materialize(tables["glucose_readings"])
    row_numbers = union_all(df.select(*signal_keys, "row_no") for df in tables.values())
    split_points = splits.find_split_points(row_numbers, signal_keys, train_share)
    split_points = study.publish("signal_split_by_fraction", split_points)

    def write_splits(name: str, df: DataFrame) -> None:
        table = study.output(f"split_{name}", partition_by=["split", "metric"])
        table.replace(splits.apply_split_points(df, split_points, signal_keys))

    study.together(*(partial(write_splits, name, df) for name, df in tables.items()))
    return split_points


def forecast_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
    subjects: Subjects = None,
) -> DataFrame:
    """Write eligible participants' complete aligned rows, numbered and split chronologically."""
    study = Study(spark, data_dir, output_dir, subjects)
    dataset = splits.split_by_position(complete_series(study), test_share).select(
        "subject_id", "pos", "ts", "split", "glucose", *SENSORS, *FOOD_MEASURES
    )
    return study.publish("forecast_dataset", dataset)


def forecast_lag_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    predictors: Sequence[str] = ("gi", "gl", *SENSORS),
    p: int = 1,
    q: int = 3,
    subjects: Subjects = None,
) -> DataFrame:
    """Write the terms of a distributed-lag model as feature columns for use with other models."""
    study = Study(spark, data_dir, output_dir, subjects)
    lags = {"glucose": range(1, p + 1), **{name: range(q + 1) for name in predictors}}
    series = splits.split_by_position(complete_series(study))
    series = series.select(
        *dict.fromkeys(["subject_id", "pos", "n", "ts", "split", *lags])
    )
    lagged = slice_by_position(with_lags(series, lags, bundled=True), start=max(p, q))
    lag_cols = [name for name in lagged.columns if name not in series.columns]
    features = lagged.select("subject_id", "pos", "ts", "split", "glucose", *lag_cols)
    return study.publish("forecast_lag_features", features)


def expanding_folds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folds: int = 10,
) -> DataFrame:
    """Build expanding-window folds that each train on all rows before their validation block."""
    study = Study(spark, data_dir, output_dir)
    return study.publish(
        "expanding_folds", splits.expanding_folds(complete_series(study), folds)
    )


def complete_series(study: Study) -> DataFrame:
    """Return the aligned rows with values for all four sensors, numbered in time order.

    The result is persisted and shared by jobs with the same output directory.
    """

    def build() -> DataFrame:
        cohort = study.raw("participants").filter("forecast_excluded IS NOT TRUE")
        aligned = (study.stored(ALIGNED) or build_aligned_series(study)).drop(
            "ts_rounded"
        )
        complete_rows = materialize(
            select_cohort(drop_null_rows(aligned, SENSORS), cohort)
        )
        return number_by_time(complete_rows, bundled=True)

    return study.ensure(COMPLETE_SERIES, build)
