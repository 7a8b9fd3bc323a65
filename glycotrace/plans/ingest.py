"""Jobs that incrementally load uploaded CSV files.

Jobs read the ``upload_files`` table, or the files under ``csv_dir`` if provided. Invalid lines are
written to ``<table>_quarantine`` with their file, position and rejection reason. When rerun with
the same ``output_dir``, a job completes any interrupted load and then loads only new files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.operators.selection import union_all
from glycotrace.operators.upserts import upsert_latest
from glycotrace.plans.study import Study, tidy
from glycotrace.sources.layouts import (
    DEMOGRAPHICS,
    DIARY,
    MONITOR,
    RATINGS,
    WRIST,
    Layout,
    bad_lines,
)
from glycotrace.sources.lines import get_latest_files
from glycotrace.storage.scratch import materialize


@tidy
def ingest_wrist_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load the six wristband file types into one sample table, partitioned by signal."""
    study = Study(spark, data_dir, output_dir)
    samples = _load_incremental(
        study, csv_dir, WRIST, "uploaded_samples", partition_by=["metric"]
    )
    return samples.select(
        "file_id", "row_no", "channel", "subject_id", "ts", "sample_value"
    )


@tidy
def ingest_glucose_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load sensor readings from glucose monitor exports, regardless of column order."""
    study = Study(spark, data_dir, output_dir)
    return _load_incremental(study, csv_dir, MONITOR, "uploaded_readings").drop(
        "received_at", "metric"
    )


@tidy
def ingest_food_log_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load food diaries in all three layouts into one table, preserving source row positions."""
    study = Study(spark, data_dir, output_dir)
    return _load_incremental(study, csv_dir, DIARY, "uploaded_items").drop(
        "received_at", "metric"
    )


@tidy
def ingest_gi_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load glycemic index files, keeping the row positions used to join ratings to diary items."""
    study = Study(spark, data_dir, output_dir)
    return _load_incremental(study, csv_dir, RATINGS, "uploaded_ratings").drop(
        "received_at", "metric"
    )


@tidy
def demographics_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert each participant's latest gender and HbA1c into a copy of the participants table."""
    study = Study(spark, data_dir, output_dir)
    participants = study.raw("participants").withColumn(
        "hba1c", F.expr("nanvl(hba1c, NULL)")
    )
    merged = upsert_latest(
        study.output("participants", key=["subject_id"]),
        participants,
        _load_incremental(study, csv_dir, DEMOGRAPHICS, "uploaded_demographics").drop(
            "metric"
        ),
        values=["gender", "hba1c"],
        precedence=["received_at", "file_id", "row_no"],
    )
    return merged.select(*participants.columns, "merge_action")


@tidy
def glucose_upload_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert uploaded monitor exports into existing readings; the latest file takes precedence."""
    study = Study(spark, data_dir, output_dir)
    uploaded = _load_incremental(study, csv_dir, MONITOR, "uploaded_readings")
    merged = upsert_latest(
        study.output("merged_readings", key=["subject_id", "ts"]),
        study.readings(),
        uploaded.filter("glucose IS NOT NULL").drop("metric"),
        values=["glucose"],
        precedence=["received_at", "file_id", -F.col("row_no")],
    )
    return merged.select("subject_id", "ts", "glucose", "file_id", "merge_action")


@tidy
def upload_load_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Report the load status of the latest file per signal for each participant with uploads.

    ``status`` is 'missing', 'empty' (including zero-byte files), 'damaged' (has invalid lines),
    or 'ok'. A file in ``csv_dir`` that cannot be fully read is marked 'unreadable' and does not
    fail the audit.
    """
    study = Study(spark, data_dir, output_dir)
    layouts = (WRIST, MONITOR, DIARY)
    source = study.uploads(csv_dir, tolerant=True)
    metrics = [metric for layout in layouts for metric in layout.metrics]
    latest_files = get_latest_files(source, metrics)
    line_counts = (
        union_all(
            layout.parse(source.lines(layout.metrics, only=latest_files))
            for layout in layouts
        )
        .groupBy("file_id")
        .agg(F.expr("count(*) AS n_lines"), F.expr("count(reason) AS n_bad"))
    )
    failed_files = source.unreadable(metrics).withColumn("failed", F.lit(True))
    file_stats = latest_files.join(line_counts, "file_id", "left").join(
        failed_files, "file_id", "left"
    )
    status_expr = """CASE WHEN n_files = 0 THEN 'missing' WHEN failed THEN 'unreadable'
        WHEN n_lines = 0 THEN 'empty' WHEN n_bad > 0 THEN 'damaged' ELSE 'ok' END AS status"""
    audit = (
        latest_files.select("subject_id")
        .distinct()
        .withColumn("metric", F.explode(F.lit(metrics)))
        .join(file_stats, ["subject_id", "metric"], "left")
        .fillna(0, ["n_files", "n_lines", "n_bad"])
        .selectExpr(
            "subject_id",
            "metric",
            "n_files",
            "file_id",
            "n_lines",
            "n_bad",
            status_expr,
        )
    )
    return study.publish("upload_load_audit", audit)


def _load_incremental(
    study: Study,
    csv_dir: str | None,
    layout: Layout,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append files that have not been loaded yet and return the full table.

    A manifest records the files in each load before any are parsed. The table and its quarantine
    are written under the manifest's version, so each write is atomic and idempotent.
    """
    source = study.uploads(csv_dir)
    table = study.output(name, partition_by=partition_by)
    quarantine = study.output(f"{name}_quarantine")
    manifest = study.output(f"{name}_files")

    files = source.files(layout.metrics)
    if not manifest.exists():
        manifest.append(files)
    elif not (
        new_files := files.join(manifest.read(), "file_id", "left_anti")
    ).isEmpty():
        manifest.append(new_files)

    for version in sorted(set(manifest.versions()) - set(table.versions())):
        lines = source.lines(layout.metrics, only=manifest.read_version(version))
        parsed = materialize(layout.parse(lines))
        quarantine.append(bad_lines(parsed), version)
        table.append(layout.accepted(parsed), version)
    return table.read()
