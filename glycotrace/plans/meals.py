"""Jobs that analyse the post-meal glucose response."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.functions.times import MINUTE
from glycotrace.functions.units import HIGH_GLUCOSE
from glycotrace.functions.values import meets_threshold
from glycotrace.operators import curves, meals
from glycotrace.operators.alignment import build_time_grid
from glycotrace.operators.glucose import find_episodes
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.meals import MEAL_KEY
from glycotrace.operators.temporal_joins import asof_join
from glycotrace.plans.study import Study, Subjects, glucose_thresholds, tidy
from glycotrace.storage.scratch import materialize, run_once

PERSONAL_PERCENTILES = (80, 90, 95)
SENSOR_MEANS = ("mean_temp", "mean_hr", "mean_acc", "mean_eda")


def meal_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hours: float = 2,
    subjects: Subjects = None,
) -> DataFrame:
    """Aggregate diary items into meals and flag those with no other meal within ``hours``."""
    study = Study(spark, data_dir, output_dir, subjects)
    totals = materialize(meals.meal_totals(study.items()))
    counts = meals.count_nearby_meals(totals, timedelta(hours=hours))
    return study.report(
        "meal_totals", counts.withColumn("isolated", F.expr("recent_meals = 1"))
    )


@tidy
def meal_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = HIGH_GLUCOSE,
    hours: float = 2,
    sensor_hours: float = 2,
    subjects: Subjects = None,
) -> DataFrame:
    """Write each isolated meal with its nutrients, glucose response, wrist sensor means and label.

    ``hours`` sets both the minimum gap to other meals and the length of the response window.
    """
    study = Study(spark, data_dir, output_dir, subjects)
    responses = build_meal_response(study, threshold, hours, sensor_hours)
    return study.publish("meal_response", responses)


@tidy
def between_meal_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = HIGH_GLUCOSE,
    hours: float = 2,
    sensor_hours: float = 2,
    subjects: Subjects = None,
) -> DataFrame:
    """Write each isolated meal with its glucose response up to the next isolated meal.

    A meal is isolated if no other meal is within ``hours``. Wrist sensor means are null for meals
    without glucose readings.
    """
    study = Study(spark, data_dir, output_dir, subjects)
    has_readings = F.isnotnull("max_glu_post_meal")
    responses = (
        _build_meal_dataset(study, meals.with_glucose_until_next, hours, sensor_hours)
        .withColumns({name: F.when(has_readings, F.col(name)) for name in SENSOR_MEANS})
        .withColumn("high_glucose", meets_threshold("max_glu_post_meal", threshold))
    )
    return study.publish("between_meal_response", responses)


def single_food_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hours: float = 3,
    subjects: Subjects = None,
) -> DataFrame:
    """Aggregate the glucose rise per food across the cohort's isolated single-item meals.

    The rise is the peak within ``hours`` minus the first reading. Meals with another meal within
    ``hours`` are excluded. The output includes each food's mean glycemic index and load.
    """
    study = Study(spark, data_dir, output_dir, subjects)
    span = timedelta(hours=hours)
    single_item_meals = materialize(
        meals.isolated_single_item_meals(study.items(), span)
    )
    food_stats = (
        meals.with_glucose_response(single_item_meals, study.readings(), span)
        .filter("diff_glucose IS NOT NULL")
        .groupBy("searched_food")
        .agg(
            F.expr("count(*) AS n_meals"),
            F.expr("count(DISTINCT subject_id) AS n_subjects"),
            F.expr("avg(diff_glucose) AS mean_rise"),
            F.expr("stddev_samp(diff_glucose) AS std_rise"),
            F.expr("avg(total_carb) AS mean_carb"),
            F.expr("avg(gi) AS mean_gi"),
            F.expr("avg(gl) AS mean_gl"),
        )
    )
    return study.report("single_food_response", food_stats)


def personal_threshold_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentiles: Sequence[int] = PERSONAL_PERCENTILES,
    subjects: Subjects = None,
) -> DataFrame:
    """Label isolated meals by whether peak glucose reached the participant's own percentiles."""
    study = Study(spark, data_dir, output_dir, subjects)
    thresholds = [f"p{p:02d}" for p in percentiles]
    labels = [f"high_{p}" for p in percentiles]
    labelled_meals = personally_labelled_meals(study, percentiles)
    result = labelled_meals.select(*MEAL_KEY, "max_glucose", *thresholds, *labels)
    return study.report("personal_threshold_labels", result)


def meal_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hours: float = 3,
    subjects: Subjects = None,
) -> DataFrame:
    """Return the glucose curve after each logged meal, raw and relative to its first reading."""
    study = Study(spark, data_dir, output_dir, subjects)
    points = curves.meal_curves(
        study.meal_times(), study.readings(), timedelta(hours=hours)
    )
    return study.report("meal_curves", points)


def standard_meal_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hours: float = 3,
    foods: Sequence[str] = meals.STANDARD_FOODS,
    subjects: Subjects = None,
) -> DataFrame:
    """Return the glucose curve after each standard breakfast, a meal common to all participants."""
    study = Study(spark, data_dir, output_dir, subjects)
    breakfasts = meals.meal_times(
        meals.standard_meal_items(study.unrated_items(), foods)
    )
    points = curves.meal_curves(
        materialize(breakfasts), study.readings(), timedelta(hours=hours)
    )
    return study.report("standard_meal_curves", points)


def meal_curve_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hours: float = 3,
    subjects: Subjects = None,
) -> DataFrame:
    """Align each participant's meal curves by time offset, with the mean response per offset."""
    study = Study(spark, data_dir, output_dir, subjects)
    span = timedelta(hours=hours)
    points = curves.meal_curves(study.meal_times(), study.readings(), span)
    return study.report("meal_curve_matrix", curves.curve_matrix(points, span))


def meal_curve_shape(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hours: float = 3,
    subjects: Subjects = None,
) -> DataFrame:
    """Compute each meal curve's peak value and its rise, peak and return times."""
    study = Study(spark, data_dir, output_dir, subjects)
    shapes = curves.curve_shapes(
        study.meal_times(), study.readings(), timedelta(hours=hours)
    )
    return study.report("meal_curve_shape", shapes)


def glucose_meal_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: int | date | str = 3,
    last_day: int | date | str = 4,
    subjects: Subjects = None,
) -> DataFrame:
    """Build each participant's timeline of glucose readings, differences and meal markers.

    ``first_day`` and ``last_day`` are dates or day offsets from the participant's first reading.
    """
    study = Study(spark, data_dir, output_dir, subjects)
    meal_times, readings = study.together(study.meal_times, study.stored_readings)
    timeline = curves.build_timeline(readings, meal_times, first_day, last_day)
    return study.report("glucose_meal_timeline", timeline)


def high_glucose_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentile: int = 95,
    hours: float = 2,
    subjects: Subjects = None,
) -> DataFrame:
    """Find each participant's high-glucose episodes and join each one to the preceding meal."""
    study = Study(spark, data_dir, output_dir, subjects)
    meal_times, readings = study.together(study.meal_times, study.stored_readings)
    thresholds = glucose_thresholds(readings, [percentile]).selectExpr(
        "subject_id", f"from_p{percentile:02d} AS threshold"
    )
    episodes = materialize(find_episodes(readings, materialize(thresholds)))
    candidate_meals = meal_times.withColumnRenamed("time_begin", "last_meal")
    joined = asof_join(
        episodes, candidate_meals, "last_meal", forward=False, time="start_ts"
    )
    lookback_start = F.col("start_ts") - F.lit(timedelta(hours=hours))
    result = joined.withColumn(
        "after_meal", meets_threshold("last_meal", lookback_start)
    )
    return study.report("high_glucose_episodes", result)


def build_meal_response(
    study: Study,
    threshold: float = HIGH_GLUCOSE,
    hours: float = 2,
    sensor_hours: float = 2,
) -> DataFrame:
    """Build the ``meal_response`` dataset without publishing it."""
    add_glucose = partial(meals.with_glucose_response, span=timedelta(hours=hours))
    responses = _build_meal_dataset(study, add_glucose, hours, sensor_hours)
    return responses.withColumn(
        "high_glucose", meets_threshold("max_glucose", threshold)
    )


def personally_labelled_meals(
    study: Study, percentiles: Sequence[int], rated: bool = False
) -> DataFrame:
    """Return isolated meal responses with each percentile (``p95``) and its label (``high_95``)."""

    def load_readings_and_thresholds() -> tuple[DataFrame, DataFrame]:
        readings = study.stored_readings()
        return readings, materialize(glucose_thresholds(readings, percentiles))

    isolated_meals, (readings, thresholds) = study.together(
        lambda: study.isolated_meals(rated), load_readings_and_thresholds
    )
    labels = {
        f"high_{p}": meets_threshold("max_glucose", F.col(f"from_p{p:02d}"))
        for p in percentiles
    }
    responses = meals.with_glucose_response(isolated_meals, readings)
    return lookup_join(responses, thresholds).withColumns(labels)


def _build_meal_dataset(
    study: Study,
    add_glucose: Callable[[DataFrame, DataFrame], DataFrame],
    hours: float,
    sensor_hours: float,
) -> DataFrame:
    """Aggregate glucose and wrist sensor means separately per isolated meal, then join them."""
    acc_exprs = ("subject_id", "ts", "'acc' AS metric", "acc AS sample_value")
    span = timedelta(hours=sensor_hours)
    get_meals = run_once(
        lambda: study.isolated_meals(rated=True, radius=timedelta(hours=hours))
    )
    get_time_grid = run_once(
        lambda: build_time_grid(get_meals(), "time_begin", MINUTE, span)
    )

    def compute_sensor_means(samples: DataFrame, *metrics: str) -> DataFrame:
        return materialize(
            meals.sensor_means(get_meals(), samples, metrics, span, get_time_grid())
        )

    def compute_responses(readings: DataFrame) -> DataFrame:
        return materialize(add_glucose(get_meals(), readings))

    _, acc_means, signal_means, responses = study.together(
        get_time_grid,
        lambda: compute_sensor_means(study.activity().selectExpr(*acc_exprs), "acc"),
        lambda: compute_sensor_means(study.repaired_signals(), "hr", "eda", "temp"),
        lambda: compute_responses(study.stored_readings()),
    )
    joined = responses.join(signal_means, MEAL_KEY, "left").join(
        acc_means, MEAL_KEY, "left"
    )
    return joined.select(*responses.columns, *SENSOR_MEANS)
