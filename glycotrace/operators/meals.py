"""Aggregate food log items into meals and compute post-meal responses."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glycotrace.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    add_micros,
    floor_time,
    micros_between,
)
from glycotrace.operators.alignment import TimeGrid, preaggregate_samples
from glycotrace.operators.series import (
    SKEW_THRESHOLD_ROWS,
    SUBJECT_KEY,
    Ordering,
    running_sums,
    sort_into_blocks,
    with_next,
)
from glycotrace.operators.temporal_joins import asof_join, window_join
from glycotrace.sources.tables import FOOD_MEASURES

MEAL_KEY = ["subject_id", "time_begin"]
RESPONSE_SPAN = 2 * HOUR

# Foods in the study's standard breakfast.
STANDARD_FOODS = ("Partly Skimmed Milk", "Frosted Flakes")


def meal_totals(items: DataFrame, empty_sum: float | None = 0.0) -> DataFrame:
    """Aggregate items by participant and time into ``n_items`` and the available food measures.

    ``gi`` is an unweighted mean. The other measures are summed and default to ``empty_sum`` when
    all values are null.
    """
    measures = [name for name in FOOD_MEASURES if name in items.columns]
    agg_exprs = [
        f"{'avg' if name == 'gi' else 'sum'}({name}) AS {name}" for name in measures
    ]
    meals = (
        items.filter("time_begin IS NOT NULL")
        .groupBy(*MEAL_KEY)
        .agg(*map(F.expr, ["count(*) AS n_items", *agg_exprs]))
    )
    sum_cols = [name for name in measures if name != "gi"]
    return meals if empty_sum is None else meals.fillna(empty_sum, sum_cols)


def meal_times(items: DataFrame) -> DataFrame:
    return items.filter("time_begin IS NOT NULL").select(*MEAL_KEY).distinct()


def standard_meal_items(
    items: DataFrame, foods: Sequence[str] = STANDARD_FOODS
) -> DataFrame:
    """Keep items whose ``searched_food`` contains any of ``foods`` as a literal substring."""
    food_name = F.col("searched_food")
    return items.filter(
        F.exists(F.lit(list(foods)), lambda food: food_name.contains(food))
    )


def count_nearby_meals(
    meals: DataFrame,
    radius: timedelta = RESPONSE_SPAN,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add ``recent_meals``, the count of meals less than ``radius`` away, including this one.

    ``meals`` is scanned more than once and should be materialized.
    """
    radius_micros = _radius_to_micros(radius)
    block_width = max(DAY, radius)
    block_counts = meals.groupBy(
        "subject_id", floor_time("time_begin", block_width)
    ).count()
    if block_counts.filter(f"count > {crowded_rows}").isEmpty():
        return _count_in_blocks(meals, radius_micros, block_width // MICROSECOND)
    return _count_by_rank(meals, radius_micros)


def _radius_to_micros(radius: timedelta) -> int:
    if radius <= timedelta(0):
        raise ValueError("the radius must be positive")
    return radius // MICROSECOND


def _count_by_rank(meals: DataFrame, radius_micros: int) -> DataFrame:
    """Count nearby meals as the difference between the running counts at the window bounds."""
    stack_sql = f"stack(3, {-radius_micros}L, 0, -1, 0L, 1, 0, {radius_micros - 1}L, 0, 1) AS (shift, is_meal, sign)"
    events = meals.selectExpr(*MEAL_KEY, stack_sql)
    order = [add_micros(F.col("time_begin"), F.col("shift")), F.desc("is_meal"), "sign"]
    ranked = running_sums(*sort_into_blocks(events, SUBJECT_KEY, order), "is_meal")
    counts = ranked.groupBy(*MEAL_KEY).agg(
        F.expr("sum(sign * is_meal_so_far) AS recent_meals")
    )
    return meals.join(counts, MEAL_KEY)


def _count_in_blocks(
    meals: DataFrame, radius_micros: int, block_micros: int
) -> DataFrame:
    """Count nearby meals per time block, replicating those near a boundary to adjacent blocks."""
    steps_sql = f"sequence(-int(_offset < {radius_micros}), int(_offset > {block_micros - radius_micros}))"
    block_window = Window.partitionBy("subject_id", "_block").orderBy("_offset")

    def count_up_to(offset: int):
        return F.count("*").over(
            block_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    return (
        meals.withColumn("_block", floor_time("time_begin", block_micros * MICROSECOND))
        .withColumn("_offset", micros_between("_block", "time_begin"))
        .withColumn("_step", F.expr(f"explode({steps_sql})"))
        .withColumns(
            {
                "_block": F.expr(
                    f"_block + INTERVAL {block_micros} MICROSECONDS * _step"
                ),
                "_offset": F.expr(f"_offset - {block_micros} * _step"),
            }
        )
        # Two expanding frames run in linear time; a sliding frame is recomputed for every row.
        .withColumn(
            "recent_meals", count_up_to(radius_micros - 1) - count_up_to(-radius_micros)
        )
        .filter("_step = 0")
        .drop("_block", "_offset", "_step")
    )


def isolated_meals(meals: DataFrame, radius: timedelta = RESPONSE_SPAN) -> DataFrame:
    """Keep meals with no other meal less than ``radius`` away, so ``recent_meals`` is always 1.

    Meals are binned by ``radius``. An isolated meal is the only one in its bin and is at least
    ``radius`` from the nearest meals in both adjacent bins. This needs a single aggregation and
    no window function, regardless of the number of meals per day.
    """
    interval_sql = f"INTERVAL {_radius_to_micros(radius)} MICROSECONDS"
    value_cols = [name for name in meals.columns if name != "subject_id"]
    bins = (
        meals.filter("time_begin IS NOT NULL")
        .withColumn("_step", F.expr("explode(array(-1, 0, 1))"))
        .groupBy(
            "subject_id",
            floor_time("time_begin", radius) + F.expr(f"{interval_sql} * _step"),
        )
        .agg(
            F.expr("count_if(_step = 0) AS recent_meals"),
            F.expr("max(time_begin) FILTER (WHERE _step = 1) AS _before"),
            F.expr("min(time_begin) FILTER (WHERE _step = -1) AS _after"),
            *(
                F.expr(f"any_value({name}) FILTER (WHERE _step = 0) AS {name}")
                for name in value_cols
            ),
        )
    )
    has_neighbour = (
        f"_before > time_begin - {interval_sql} OR _after < time_begin + {interval_sql}"
    )
    isolated = bins.filter(f"recent_meals = 1 AND ({has_neighbour}) IS NOT TRUE")
    return isolated.select(*meals.columns, "recent_meals")


def with_glucose_response(
    meals: DataFrame, readings: DataFrame, span: timedelta = RESPONSE_SPAN
) -> DataFrame:
    """Add the maximum and first readings within ``span`` of each meal, and their difference."""
    responses = (
        window_join(meals.select(*MEAL_KEY), readings, span)
        .groupBy(*MEAL_KEY)
        .agg(
            F.expr("max(glucose) AS max_glucose"),
            F.expr("min_by(glucose, ts) AS start_glucose"),
        )
        .withColumn("diff_glucose", F.expr("max_glucose - start_glucose"))
    )
    return meals.join(responses, MEAL_KEY, "left")


def with_glucose_until_next(meals: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the first, last and maximum readings between each meal and the next, inclusive."""
    meal_keys = meals.select(*MEAL_KEY)
    readings = readings.select("subject_id", "ts", "glucose")
    matched_readings = asof_join(readings, meal_keys, "time_begin", forward=False)
    # A reading exactly at a meal's timestamp matches that meal but also ends the previous interval.
    interval_ends = with_next(
        meal_keys, Ordering.by_time("time_begin", width=7 * DAY), ts="time_begin"
    )
    responses = (
        matched_readings.unionByName(interval_ends.join(readings, ["subject_id", "ts"]))
        .groupBy(*MEAL_KEY)
        .agg(
            F.expr("min_by(glucose, ts) AS glu_at_first_meal"),
            F.expr("max_by(glucose, ts) AS glu_at_next_meal"),
            F.expr("max(glucose) AS max_glu_post_meal"),
        )
        .withColumn("diff_glucose", F.expr("max_glu_post_meal - glu_at_first_meal"))
    )
    return meals.join(responses, MEAL_KEY, "left")


def isolated_single_item_meals(items: DataFrame, radius: timedelta) -> DataFrame:
    """Return single-item meals with a food name and no other meal less than ``radius`` away."""
    value_cols = ("searched_food", "total_carb", "gi", "gl")
    meals = items.groupBy(*MEAL_KEY).agg(
        F.expr("count(*) AS n_items"), *(F.max(name).alias(name) for name in value_cols)
    )
    isolated = isolated_meals(meals, radius).filter(
        "n_items = 1 AND searched_food != ''"
    )
    return isolated.select(*MEAL_KEY, *value_cols)


def sensor_means(
    meals: DataFrame,
    samples: DataFrame,
    metrics: Sequence[str],
    span: timedelta,
    grid: TimeGrid,
) -> DataFrame:
    """Compute ``mean_<metric>`` within ``span`` of each meal, omitting meals with no samples.

    ``samples`` must have ``metric`` and ``sample_value`` columns. Any null value makes the
    corresponding mean null. ``grid`` comes from ``build_time_grid`` for the same meals and span.
    """
    samples = samples.filter(F.col("metric").isin(*metrics))
    preaggregated = preaggregate_samples(samples, ["sample_value"], grid, "metric")

    def build_strict_mean_sql(metric: str) -> str:
        row_count, non_null_count, total = (
            f"sum({column}) FILTER (WHERE metric = '{metric}')"
            for column in ("rows", "sample_value_count", "sample_value_sum")
        )
        return f"if({non_null_count} = {row_count}, {total} / {row_count}, NULL)"

    return (
        window_join(meals.select(*MEAL_KEY), preaggregated, span)
        .groupBy(*MEAL_KEY)
        .agg(
            *(
                F.expr(f"{build_strict_mean_sql(metric)} AS mean_{metric}")
                for metric in metrics
            )
        )
    )
