"""Streaming jobs over the glucose monitor export."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glycotrace.functions.units import HIGH_GLUCOSE
from glycotrace.operators.glucose import deduplicate_readings, valid_readings
from glycotrace.operators.series import partition_by_time, with_previous
from glycotrace.plans.study import Study
from glycotrace.storage.scratch import materialize
from glycotrace.streaming.runner import StreamJob

DAY_KEY = ["subject_id", "reading_date"]


class ReadingStore:
    """Deduplicated readings. A late row replaces a stored one if it is earlier in file order."""

    def __init__(self, job: StreamJob):
        self._table = job.output("readings", key=[*DAY_KEY, "ts"])

    def add(self, export_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch of export rows and return the current readings for the affected keys."""

        def with_reading_date(readings: DataFrame) -> DataFrame:
            return readings.withColumn("reading_date", F.to_date("ts"))

        new_readings = with_reading_date(valid_readings(export_df))
        return self._table.merge(
            new_readings,
            lambda df: with_reading_date(deduplicate_readings(df)),
            batch_id,
        )

    def on_days(self, days: DataFrame) -> DataFrame:
        """Return all readings for the given participants and dates."""
        return self._table.read_within(days.select(*DAY_KEY))


def stream_glucose_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = HIGH_GLUCOSE,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each participant's daily glucose summary, handling late and duplicate rows."""
    study = Study(spark, data_dir, output_dir)
    job = StreamJob(study, "stream_glucose_daily", files_per_batch, interval)
    reading_store = ReadingStore(job)
    summaries_table = job.output("days", key=DAY_KEY)

    def process_batch(export_df: DataFrame, batch_id: int) -> None:
        updated_days = materialize(
            reading_store.add(export_df, batch_id).select(*DAY_KEY).distinct()
        )
        daily_summaries = (
            reading_store.on_days(updated_days)
            .groupBy(*DAY_KEY)
            .agg(
                F.expr("count(*) AS n_readings"),
                F.expr("avg(glucose) AS mean_glucose"),
                F.expr("min(glucose) AS min_glucose"),
                F.expr("max(glucose) AS max_glucose"),
                F.expr(f"count_if(glucose >= {threshold}) AS n_high"),
            )
        )
        summaries_table.append(daily_summaries, batch_id)

    job.run(job.arriving("glucose_export"), process_batch)
    return summaries_table.read()


def stream_high_glucose_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = HIGH_GLUCOSE,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert each time glucose rises to ``threshold`` or above; late rows may retract it.

    A new reading can change the alerts of its own day and of the next day that has readings.
    """
    study = Study(spark, data_dir, output_dir)
    job = StreamJob(study, "stream_high_glucose_alerts", files_per_batch, interval)
    reading_store = ReadingStore(job)
    day_ends_table = job.output("day_ends", key=DAY_KEY)
    alerts_table = job.output("alerts", key=DAY_KEY)
    date_window = Window.partitionBy("subject_id").orderBy("reading_date")

    def process_batch(export_df: DataFrame, batch_id: int) -> None:
        updated_days = materialize(
            reading_store.add(export_df, batch_id).select(*DAY_KEY).distinct()
        )
        last_reading = F.expr(
            "struct(max(ts) AS ts, max_by(glucose, ts) AS glucose) AS last"
        )
        day_ends = (
            reading_store.on_days(updated_days).groupBy(*DAY_KEY).agg(last_reading)
        )
        day_ends_table.append(
            day_ends.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

        is_updated = F.col("batch_id") == batch_id
        affected_days = materialize(
            day_ends_table.read_within(updated_days.select("subject_id"))
            .withColumn("carried", F.lag("last").over(date_window))
            .withColumn("affected", is_updated | F.lag(is_updated).over(date_window))
            .filter("affected")
            .select(*DAY_KEY, "carried")
        )
        readings = materialize(reading_store.on_days(affected_days)).withColumn(
            "own", F.struct("ts", "glucose")
        )
        # Unaffected days may fall between two rows. In that case "carried" (the last reading of
        # the preceding day with data) is more recent than the previous row.
        crossings = (
            with_previous(*partition_by_time(readings), previous="own")
            .filter(f"glucose >= {threshold}")
            .join(affected_days, DAY_KEY, "left")
            .withColumn("previous", F.greatest("previous", "carried"))
            .filter(f"(previous.glucose < {threshold}) IS NOT FALSE")
            .selectExpr(
                *DAY_KEY,
                "ts",
                "glucose",
                "previous.ts AS previous_ts",
                "previous.glucose AS previous_glucose",
            )
        )
        alerts_table.replace_keys(affected_days, crossings, batch_id)

    job.run(job.arriving("glucose_export"), process_batch)
    return alerts_table.read().drop("reading_date")
