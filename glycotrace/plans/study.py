"""Input and output handling for a job run, and the base datasets shared across jobs."""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import wraps
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace import __version__
from glycotrace.operators import diary, meals, wrist
from glycotrace.operators.glucose import valid_readings
from glycotrace.operators.percentiles import exact_percentiles
from glycotrace.operators.selection import select_cohort, union_all
from glycotrace.operators.series import SUBJECT_KEY, cluster_by_series
from glycotrace.sources.lines import CsvFolder, FileSource, UploadTable
from glycotrace.sources.tables import SCHEMAS, WRIST_METRICS, read_table, table_path
from glycotrace.storage import files
from glycotrace.storage.scratch import (
    run_concurrently,
    materialize,
    scratch_scope,
    shared_folder,
)
from glycotrace.storage.table import Table

# Bucket width in mg/dL used to rank glucose values for exact percentiles.
_GLUCOSE_BLOCK_WIDTH = 4.0


class Stage(NamedTuple):
    """An output table used by downstream jobs, and the raw tables it is derived from."""

    name: str
    inputs: tuple[str, ...]


READINGS = Stage("glucose_readings", ("glucose_export",))
ITEMS = Stage("clean_food_log", ("food_log", "diary_gi", "participants"))
ACTIVITY = Stage("activity_magnitude", ("wrist_acc",))

# These tables may not exist until catalog pages have been crawled or foods have been assessed.
OPTIONAL_TABLES = ("catalog_pages", "food_matches", "food_guesses")
RATINGS = Stage("diary_ratings", ("food_log", "gi_catalog", *OPTIONAL_TABLES))
SCREENED_SIGNALS = Stage("wrist_signals", ("wrist_signals",))

# Output tables that override an input table as long as they are up to date.
_SUBSTITUTE_STAGES = {"diary_gi": RATINGS, "wrist_signals": SCREENED_SIGNALS}

Subjects = Sequence[int] | None
"""The participant IDs to process, or None for all participants."""


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to clean up its scratch data. Its result must read only output tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


class Study:
    """Access to the input tables in ``data_dir`` and to a job's output tables.

    If ``subjects`` is set, inputs are filtered to those participants and outputs are written to a
    subdirectory so that they never overwrite those of a full run.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        subjects: Subjects = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.output_dir = str(
            output_dir or f"{shared_folder(spark)}/output/{uuid.uuid4().hex}"
        )
        self._keeps_reports = output_dir is not None
        self._subjects = None if subjects is None else sorted(set(subjects))
        self._everyone = self
        if subjects is not None:
            self._everyone = Study(spark, data_dir, self.output_dir)
            self.output_dir += f"/subjects-{_digest(self._subjects)[:12]}"

    def raw(self, name: str) -> DataFrame:
        """Read an input table, substituting ``RATINGS`` or ``SCREENED_SIGNALS`` if up to date."""
        if name in OPTIONAL_TABLES:
            return self.optional(name)
        override = (
            self._everyone.stored(_SUBSTITUTE_STAGES[name])
            if name in _SUBSTITUTE_STAGES
            else None
        )
        df = override or read_table(self.spark, self.data_dir, name)
        should_filter = self._subjects is not None and "subject_id" in df.columns
        return select_cohort(df, self._subjects) if should_filter else df

    def optional(self, name: str) -> DataFrame:
        """Read an unfiltered input table, or return an empty DataFrame if it does not exist."""
        if files.exists(self.spark, table_path(self.data_dir, name)):
            return read_table(self.spark, self.data_dir, name)
        return self.spark.createDataFrame([], SCHEMAS[name]).limit(0)

    def uploads(self, csv_dir: str | None = None, tolerant: bool = False) -> FileSource:
        """Return a file source for ``csv_dir`` if given, else for the ``upload_files`` table."""
        if csv_dir:
            return CsvFolder(self.spark, csv_dir, tolerant)
        return UploadTable(self.raw("upload_files"))

    def output(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, f"{self.output_dir}/{name}", key, partition_by)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output table with ``df`` and return the stored rows."""
        return self.output(name).replace(df)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` if the caller set an output directory; otherwise return it unchanged."""
        return self.publish(name, df) if self._keeps_reports else df

    def new_export_folder(self, name: str) -> str:
        """Return the next unused numbered directory for file exports, keeping earlier exports."""
        export_dirs = files.glob(self.spark, f"{self.output_dir}/{name}/export-[0-9]*")
        next_index = int(export_dirs[-1].rpartition("-")[2]) + 1 if export_dirs else 0
        return f"{self.output_dir}/{name}/export-{next_index:06d}"

    def stored(self, stage: Stage, *settings: object) -> DataFrame | None:
        """Read a stage's table if it matches the current inputs and settings, else return None."""
        table = self.output(stage.name)
        is_current = table.exists() and table.label() == self.fingerprint(
            stage, *settings
        )
        return table.read() if is_current else None

    def ensure(
        self, stage: Stage, build: Callable[[], DataFrame], *settings: object
    ) -> DataFrame:
        """Return a stage's table, building and writing it first if it is missing or stale."""
        if (df := self.stored(stage, *settings)) is not None:
            return df
        # Fingerprint before reading the inputs, so a change during the build invalidates the table.
        fingerprint = self.fingerprint(stage, *settings)
        with scratch_scope(self.spark):
            return self.output(stage.name).replace(build(), fingerprint)

    def fingerprint(self, stage: Stage, *settings: object) -> str:
        """Return a hash of the package version and a stage's input signatures and settings."""
        input_names = list(stage.inputs)
        if "diary_gi" in input_names and self._everyone.stored(RATINGS):
            input_names += RATINGS.inputs
        paths = [table_path(self.data_dir, name) for name in input_names]
        signatures = {
            path: files.get_path_signature(self.spark, path) for path in paths
        }
        if "wrist_signals" in input_names and stage != SCREENED_SIGNALS:
            settings += tuple(
                self._everyone.output(SCREENED_SIGNALS.name).versions()[-1:]
            )
        return _digest((__version__, signatures, settings))

    def together(self, *steps: Callable[[], object]) -> list:
        """Run independent steps concurrently and return their results."""
        return run_concurrently(self.spark, *steps)

    def readings(self, in_order: bool = False) -> DataFrame:
        """Return one valid glucose value per participant and timestamp; see ``valid_readings``."""
        readings = self.stored(READINGS) or valid_readings(
            self.raw("glucose_export"), in_order
        )
        return readings.drop("row_no")

    def stored_readings(self, in_order: bool = False) -> DataFrame:
        """Return materialized readings, for jobs that read them repeatedly."""
        return (self.stored(READINGS) or materialize(self.readings(in_order))).drop(
            "row_no"
        )

    def items(self) -> DataFrame:
        """Return the cleaned diary items with their glycemic index ratings."""
        return self.stored(ITEMS) or diary.clean_items(*map(self.raw, ITEMS.inputs))

    def unrated_items(self) -> DataFrame:
        """Return the diary's shifted start times, food names and nutrients, without ratings."""
        items = diary.nullify_non_finite_nutrients(self.raw("food_log")).drop(
            "time_end"
        )
        return diary.shift_clock(items, self.raw("participants"), "time_begin")

    def meal_times(self) -> DataFrame:
        return materialize(meals.meal_times(self.unrated_items()))

    def isolated_meals(
        self, rated: bool = False, radius: timedelta = meals.RESPONSE_SPAN
    ) -> DataFrame:
        """Return materialized totals for isolated meals; ``rated`` adds ``gi`` and ``gl``."""
        totals = meals.meal_totals(
            self.items() if rated else self.unrated_items()
        ).drop("n_items")
        return materialize(meals.isolated_meals(totals, radius))

    def repaired_signals(self) -> DataFrame:
        """Return the wrist signals with finite values and repaired heart rate."""
        return wrist.repair_heart_rate(
            self.raw("wrist_signals"), self.raw("participants")
        )

    def signals_in_runs(self, *metrics: str) -> DataFrame:
        """Return ``repaired_signals`` for ``metrics`` (default: all), clustered for batching."""
        signals = self.raw("wrist_signals")
        if metrics:
            signals = signals.filter(F.col("metric").isin(*metrics))
        signals = cluster_by_series(signals, [*SUBJECT_KEY, "metric"])
        return wrist.repair_heart_rate(signals, self.raw("participants"))

    def activity(self) -> DataFrame:
        """Return the activity magnitude of each accelerometer sample."""
        return self.stored(ACTIVITY) or wrist.activity(self.raw("wrist_acc"))

    def signal_tables(self) -> dict[str, DataFrame]:
        """Return the eight signals keyed by table name, each row tagged with its ``metric``."""
        readings = self.stored(READINGS) or valid_readings(self.raw("glucose_export"))
        return {
            "glucose_readings": readings.withColumn("metric", F.lit("glu")),
            "wrist_acc": self.raw("wrist_acc").withColumn("metric", F.lit("acc")),
            "wrist_signals": self.raw("wrist_signals").filter(
                F.col("metric").isin(*WRIST_METRICS)
            ),
            "food_log": self.raw("food_log").withColumn("metric", F.lit("food")),
        }

    def signals(self) -> DataFrame:
        """Union all eight signals, each with a ``ts`` and one representative ``value`` column."""
        projections = {
            "glucose_readings": ("ts", "glucose AS value"),
            "wrist_acc": ("ts", "acc_x AS value"),
            "wrist_signals": ("ts", "sample_value AS value"),
            "food_log": ("time_begin AS ts", "total_carb AS value"),
        }
        return union_all(
            df.selectExpr("subject_id", "metric", "row_no", *projections[name])
            for name, df in self.signal_tables().items()
        )


def glucose_thresholds(readings: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute each participant's exact glucose percentiles; see ``exact_percentiles``."""
    return exact_percentiles(
        readings, SUBJECT_KEY, "glucose", percentiles, _GLUCOSE_BLOCK_WIDTH
    )


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()
