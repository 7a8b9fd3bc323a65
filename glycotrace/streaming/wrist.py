"""Streaming jobs over the wristband's files and signals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.functions.times import MINUTE, SECOND, floor_time
from glycotrace.functions.units import ACC_RATE_HZ, magnitude
from glycotrace.operators import alignment
from glycotrace.operators.filters import (
    FILE_ORDER,
    HighPass,
    apply_filters,
    single_pole_constants,
)
from glycotrace.operators.selection import deduplicate_by_precedence, select_cohort
from glycotrace.operators.wrist import GRAVITY_CUTOFF_HZ, acceleration_samples
from glycotrace.plans.study import Study
from glycotrace.sources.layouts import WRIST, bad_lines
from glycotrace.sources.lines import UploadTable
from glycotrace.sources.tables import AXES
from glycotrace.storage.scratch import materialize
from glycotrace.streaming.runner import StreamJob, merge_partial_aggregates

_MIN_ROW_NO = -(2**63)


def stream_upload_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest wristband files as they arrive, and summarise each channel of the current files.

    The ``samples`` table holds the latest file per participant and signal. A re-uploaded file
    supersedes its earlier version regardless of arrival order.
    """
    study = Study(spark, data_dir, output_dir)
    job = StreamJob(study, "stream_upload_ingest", files_per_batch, interval)
    signal_key = ["subject_id", "metric"]
    files_table = job.output("current_files", key=signal_key)
    quarantine_table = job.output("quarantine")
    samples_table = job.output("samples", key=signal_key, partition_by=["metric"])
    summaries_table = job.output("summaries", key=signal_key)

    def get_latest_files(files: DataFrame) -> DataFrame:
        return deduplicate_by_precedence(files, signal_key, "received_at", "file_id")

    def process_batch(uploads: DataFrame, batch_id: int) -> None:
        source = UploadTable(uploads)
        files = source.files(WRIST.metrics).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        current_files, parsed_lines = job.together(
            lambda: files_table.merge(
                get_latest_files(files), get_latest_files, batch_id
            ),
            lambda: materialize(WRIST.parse(source.lines(WRIST.metrics))),
        )
        updated_files = current_files.filter(f"batch_id = {batch_id}")
        samples = WRIST.accepted(
            parsed_lines.join(updated_files, "file_id", "left_semi")
        )
        summary = samples.groupBy("file_id", "channel", *signal_key).agg(
            F.expr("count(*) AS n_samples"),
            F.expr("count_if(sample_value IS NULL) AS n_null"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
            F.expr("avg(sample_value) AS mean_value"),
        )
        job.together(
            lambda: quarantine_table.append(bad_lines(parsed_lines), batch_id),
            lambda: samples_table.replace_keys(updated_files, samples, batch_id),
            lambda: summaries_table.replace_keys(updated_files, summary, batch_id),
        )

    job.run(job.arriving("upload_files"), process_batch)
    return summaries_table.read().drop("metric")


def stream_sensor_alignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate incoming skin conductance and temperature samples per stored glucose reading."""
    study = Study(spark, data_dir, output_dir)
    job = StreamJob(study, "stream_sensor_alignment", files_per_batch, interval)
    buckets_table = job.output("buckets", key=["subject_id", "ts"])
    metrics = ("eda", "temp")
    readings = job.stored_readings()
    time_grid = alignment.build_time_grid(readings, "ts", SECOND)
    agg_columns = [
        f"{metric}_{stat}" for metric in metrics for stat in ("sum", "count")
    ]

    def process_batch(signals: DataFrame, batch_id: int) -> None:
        samples = alignment.pivot_metrics(signals, metrics).dropna(
            how="all", subset=metrics
        )
        preaggregated_df = materialize(
            alignment.preaggregate_samples(samples, metrics, time_grid)
        )
        cohort_readings = select_cohort(
            readings, preaggregated_df.select("subject_id").distinct()
        )
        partial_aggregates = (
            alignment.assign_to_readings(preaggregated_df, cohort_readings)
            .groupBy(*buckets_table.key)
            .agg(*(F.expr(f"sum({name}) AS {name}") for name in agg_columns))
        )
        merge_partial_aggregates(buckets_table, partial_aggregates, batch_id)

    job.run(
        job.arriving("wrist_signals").filter(F.col("metric").isin(*metrics)),
        process_batch,
    )
    return buckets_table.read().selectExpr(
        *buckets_table.key,
        *(f"{metric}_count AS n_{metric}" for metric in metrics),
        *(
            f"try_divide({metric}_sum, {metric}_count) AS {metric}"
            for metric in metrics
        ),
    )


def stream_activity_minutes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_hz: float = GRAVITY_CUTOFF_HZ,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track movement intensity per minute with the causal gravity filter.

    Each participant's samples must arrive in ``row_no`` order across batches. The filter state is
    stored as a single synthetic sample, which is prepended to the next batch so that the filter
    resumes exactly where it left off.
    """
    study = Study(spark, data_dir, output_dir)
    job = StreamJob(study, "stream_activity_minutes", files_per_batch, interval)
    minutes_table = job.output("minutes", key=["subject_id", "minute_ts"])
    state_table = job.output("filter_memory", key=["subject_id"])
    filters = {"": HighPass.single_pole(cutoff_hz, ACC_RATE_HZ), "raw_": None}
    decay, gain = single_pole_constants(cutoff_hz, ACC_RATE_HZ)
    sample_columns = ("row_no", "ts", *AXES)
    last_sample_exprs = [
        F.expr(f"max_by({name}, row_no) AS {name}") for name in sample_columns
    ]

    def process_batch(samples: DataFrame, batch_id: int) -> None:
        if state_table.exists():
            state_df = state_table.read_within(
                materialize(samples.select("subject_id").distinct())
            )
            seed_samples = state_df.withColumn("row_no", F.lit(_MIN_ROW_NO))
            samples = samples.unionByName(materialize(seed_samples))
        minute_aggregates = materialize(
            apply_filters(samples, AXES, filters, FILE_ORDER)
            .filter(f"row_no != {_MIN_ROW_NO}")
            .withColumns(
                {"minute_ts": floor_time("ts", MINUTE), "acc": magnitude(*AXES)}
            )
            .withColumns({a: F.col(f"raw_{a}") + decay / gain * F.col(a) for a in AXES})
            .groupBy(*minutes_table.key)
            .agg(
                F.expr("count(*) AS n_samples"),
                F.expr("sum(acc) AS sum_acc"),
                F.expr("max(acc) AS max_acc"),
                *last_sample_exprs,
            )
        )
        # Write the filter state last: once it advances, the batch can no longer be recomputed.
        merge_partial_aggregates(
            minutes_table,
            minute_aggregates.drop(*sample_columns),
            batch_id,
            {"max_acc": "max"},
        )
        state_table.append(
            minute_aggregates.groupBy("subject_id").agg(*last_sample_exprs), batch_id
        )

    job.run(acceleration_samples(job.arriving("wrist_acc")), process_batch)
    return minutes_table.read().selectExpr(
        *minutes_table.key, "n_samples", "sum_acc / n_samples AS mean_acc", "max_acc"
    )
