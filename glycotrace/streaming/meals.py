"""Streaming jobs over the food diary."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.functions.times import DAY
from glycotrace.functions.units import HIGH_GLUCOSE, glycemic_load
from glycotrace.functions.values import finite_or_null, meets_threshold, total
from glycotrace.operators import diary
from glycotrace.operators.matching import distinct_names
from glycotrace.operators.meals import (
    MEAL_KEY,
    isolated_meals,
    meal_totals,
    with_glucose_response,
)
from glycotrace.operators.selection import union_tagged
from glycotrace.plans.study import Study
from glycotrace.storage.scratch import materialize
from glycotrace.streaming.glucose import DAY_KEY, ReadingStore
from glycotrace.streaming.runner import StreamJob, merge_partial_aggregates


def stream_meal_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = HIGH_GLUCOSE,
    hours: float = 2,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the glucose response of isolated meals as diary and monitor rows arrive.

    Each batch recomputes the days within ``hours`` of its rows, and deletes responses for meals on
    those days that are no longer isolated. Either stream may run ahead of the other.
    """
    study = Study(spark, data_dir, output_dir)
    job = StreamJob(study, "stream_meal_response", files_per_batch, interval)
    response_window = timedelta(hours=hours)
    reading_store = ReadingStore(job)
    meals_table = job.output("meals", key=[*DAY_KEY, "time_begin"])
    responses_table = job.output("responses", key=DAY_KEY)

    def get_days_in_range(
        df: DataFrame, time_col: str, before: timedelta, after: timedelta
    ) -> DataFrame:
        start_date = F.to_date(F.col(time_col) - F.lit(before))
        end_date = F.to_date(F.col(time_col) + F.lit(after))
        date_ranges = df.select(
            "subject_id", start_date.alias("first"), end_date.alias("last")
        ).distinct()
        return date_ranges.selectExpr(
            "subject_id", "explode(sequence(first, last)) AS reading_date"
        )

    def upsert_meals(items: DataFrame, batch_id: int) -> DataFrame:
        items = items.select(
            *MEAL_KEY, finite_or_null("total_carb").alias("total_carb")
        )
        totals = meal_totals(
            diary.shift_clock(items, job.raw("participants"), "time_begin")
        )
        merge_partial_aggregates(
            meals_table,
            totals.withColumn("reading_date", F.to_date("time_begin")),
            batch_id,
        )
        return meals_table.read_version(batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_meals, new_readings = job.together(
            lambda: upsert_meals(batch_df.filter("source = 'food_log'"), batch_id),
            lambda: reading_store.add(
                batch_df.filter("source = 'glucose_export'"), batch_id
            ),
        )
        affected_days = materialize(
            get_days_in_range(new_meals, "time_begin", response_window, response_window)
            .union(get_days_in_range(new_readings, "ts", response_window, timedelta(0)))
            .distinct()
        )
        margin_days = math.ceil(response_window / DAY)
        date_range_sql = f"explode(sequence(reading_date - {margin_days}, reading_date + {margin_days}))"
        context_days = affected_days.withColumn("reading_date", F.expr(date_range_sql))
        isolated_df = isolated_meals(
            meals_table.read_within(context_days), response_window
        )
        responses = with_glucose_response(
            materialize(isolated_df.join(affected_days, DAY_KEY, "left_semi")),
            reading_store.on_days(context_days).drop("reading_date"),
            response_window,
        )
        labelled_df = responses.withColumn(
            "high_glucose", meets_threshold("max_glucose", threshold)
        )
        responses_table.replace_keys(
            affected_days, labelled_df.drop("n_items", "recent_meals"), batch_id
        )

    sources = {table: job.arriving(table) for table in ("food_log", "glucose_export")}
    job.run(union_tagged(sources, "source"), process_batch)
    return responses_table.read().drop("reading_date")


def stream_meal_glycemic_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Resolve the glycemic index of incoming diary items and update each meal's glycemic load.

    Food names with neither a match nor a guess are deduplicated and queued in ``unknown_foods``.
    """
    study = Study(spark, data_dir, output_dir)
    job = StreamJob(study, "stream_meal_glycemic_load", files_per_batch, interval)
    meals_table = job.output("meals", key=MEAL_KEY)
    unknown_foods_table = job.output("unknown_foods", key=["searched_food"])

    def process_batch(items: DataFrame, batch_id: int) -> None:
        items = items.select(
            *MEAL_KEY, "searched_food", finite_or_null("total_carb").alias("total_carb")
        )
        items_with_gi = diary.resolve_gi(
            items, job.raw("food_matches"), job.raw("food_guesses")
        )
        partial_aggregates = (
            diary.shift_clock(items_with_gi, job.raw("participants"), "time_begin")
            .filter("time_begin IS NOT NULL")
            .withColumn("gi", finite_or_null("gi"))
            .groupBy(*MEAL_KEY)
            .agg(
                F.expr("count(*) AS n_items"),
                F.expr("count_if(gi_source = 'default') AS n_default"),
                total("total_carb").alias("total_carb"),
                F.expr("sum(gi) AS gi_sum"),
                F.expr("count(gi) AS gi_count"),
                total(finite_or_null(glycemic_load("total_carb", "gi"))).alias("gl"),
            )
        )
        unknown_foods = distinct_names(items_with_gi.filter("gi_source = 'default'"))
        if unknown_foods_table.exists():
            unknown_foods = unknown_foods.join(
                unknown_foods_table.read(), "searched_food", "left_anti"
            )
        job.together(
            lambda: merge_partial_aggregates(meals_table, partial_aggregates, batch_id),
            lambda: unknown_foods_table.append(unknown_foods, batch_id),
        )

    job.run(job.arriving("food_log"), process_batch)
    return meals_table.read().selectExpr(
        *MEAL_KEY,
        "n_items",
        "n_default",
        "total_carb",
        "try_divide(gi_sum, gi_count) AS gi",
        "gl",
    )
