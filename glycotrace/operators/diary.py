"""Food diary cleaning and enrichment with glycemic index (GI) ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycotrace.functions.times import DIARY_END_TIME_PATTERN, parse_time
from glycotrace.functions.units import (
    DEFAULT_GI_CLASS,
    GI_BY_CLASS,
    gi_for_class,
    glycemic_load,
)
from glycotrace.functions.values import finite_or_null
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.selection import join_subject_attributes
from glycotrace.sources.tables import FOOD_MEASURES, NUTRIENTS
from glycotrace.storage.scratch import materialize

_TEXT_COLUMNS = ("logged_food", "amount", "unit", "searched_food")


def clean_items(
    food_log: DataFrame, ratings: DataFrame, participants: DataFrame
) -> DataFrame:
    """Parse diary end times, add glycemic index and load, and align times to the device clock.

    Ratings use the original diary timestamps, so they are joined before the clock is shifted.
    """
    items = attach_ratings(
        fill_meal_ends(nullify_non_finite_nutrients(food_log)), ratings
    )
    return (
        shift_clock(items, participants, "time_begin", "time_end")
        .fillna("", "searched_food")
        .select(
            "subject_id",
            "row_no",
            "time_begin",
            "time_end",
            *_TEXT_COLUMNS,
            *FOOD_MEASURES,
        )
    )


def nullify_non_finite_nutrients(food_log: DataFrame) -> DataFrame:
    return food_log.withColumns({name: finite_or_null(name) for name in NUTRIENTS})


def fill_meal_ends(food_log: DataFrame) -> DataFrame:
    """Parse ``time_end`` using the item's date and fill nulls with the meal's earliest end time."""
    end_time_text = F.expr("concat(log_date, ' ', time_end)")
    items = food_log.withColumn(
        "time_end", parse_time(end_time_text, DIARY_END_TIME_PATTERN)
    )
    # Items without a start time belong to no meal; salt their join key with row_no to avoid skew.
    items = items.withColumn("_untimed", F.expr("nvl2(time_begin, 0, row_no)"))
    meal_key = ["subject_id", "time_begin", "_untimed"]
    items_with_end = items.filter("time_end IS NOT NULL")
    earliest_ends = items_with_end.groupBy(*meal_key).agg(
        F.expr("min(time_end) AS meal_end")
    )
    return (
        items.join(earliest_ends, meal_key, "left")
        .withColumn("time_end", F.coalesce("time_end", "meal_end"))
        .drop("meal_end", "_untimed")
    )


def attach_ratings(items: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``gi`` and ``gl`` from the rating with the same ``row_no``, if the timestamps match."""
    ratings = ratings.selectExpr(
        "subject_id", "row_no", "time_begin AS rated_time", "gi"
    )
    return (
        items.join(ratings, ["subject_id", "row_no"], "left")
        .withColumn(
            "gi", F.when(F.expr("time_begin <=> rated_time"), finite_or_null("gi"))
        )
        .withColumn("gl", finite_or_null(glycemic_load("total_carb", "gi")))
        .drop("rated_time")
    )


def shift_clock(df: DataFrame, participants: DataFrame, *time_cols: str) -> DataFrame:
    """Shift ``time_cols`` forward by each participant's ``diary_shift_days``."""
    offsets = participants.filter("diary_shift_days != 0")
    shifted_cols = {
        c: F.expr(f"{c} + make_dt_interval(coalesce(diary_shift_days, 0))")
        for c in time_cols
    }
    df = join_subject_attributes(df, offsets, "diary_shift_days")
    return df.withColumns(shifted_cols).drop("diary_shift_days")


def validate_items_preserved(source: DataFrame, cleaned: DataFrame) -> None:
    """Raise ``ValueError`` if any item's row count differs between ``source`` and ``cleaned``."""
    item_key = ["subject_id", "row_no"]
    mismatches = (
        source.selectExpr(*item_key, "-1 AS surplus")
        .union(cleaned.selectExpr(*item_key, "1 AS surplus"))
        .groupBy(*item_key)
        .agg(F.expr("sum(surplus) AS surplus"))
        .filter("surplus != 0")
        .take(3)
    )
    if mismatches:
        raise ValueError(
            f"cleaning lost or multiplied diary items, such as {mismatches}"
        )


def rating_alignment(food_log: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join diary items to ratings by ``row_no`` and count matches and mismatches per participant."""
    join_key = ["subject_id", "row_no"]
    items = food_log.selectExpr(*join_key, "time_begin AS item_time", "true AS item")
    ratings = ratings.selectExpr(
        *join_key, "time_begin AS rated_time", "true AS rating"
    )
    return (
        items.join(ratings, join_key, "full")
        .groupBy("subject_id")
        .agg(
            F.expr("count(item) AS n_items"),
            F.expr("count(rating) AS n_ratings"),
            F.expr("count_if(item AND rating AND item_time <=> rated_time) AS n_agree"),
            F.expr(
                "count_if(item AND rating AND NOT item_time <=> rated_time) AS n_time_differs"
            ),
            F.expr("count_if(rating IS NULL) AS n_unrated"),
            F.expr("count_if(item IS NULL) AS n_extra"),
        )
        .withColumn("lined_up", F.expr("n_time_differs + n_unrated + n_extra = 0"))
    )


def resolve_gi(items: DataFrame, matches: DataFrame, guesses: DataFrame) -> DataFrame:
    """Add ``gi_food``, ``gi`` and ``gi_source`` to each item.

    A stored match takes precedence, then a guessed class, then the default class (High). The source
    is 'match', 'guess' or 'default', unless the lookup table has its own ``gi_source`` column.
    """

    def select_ratings(
        df: DataFrame, food_col: str, gi: Column, default_source: str
    ) -> DataFrame:
        gi_source = (
            F.col("gi_source") if "gi_source" in df.columns else F.lit(default_source)
        )
        rating_cols = (
            F.col(food_col).alias("gi_food"),
            gi.alias("gi"),
            gi_source.alias("gi_source"),
        )
        return df.filter("searched_food != ''").select("searched_food", *rating_cols)

    valid_guesses = guesses.filter(F.col("gi_class").isin(*GI_BY_CLASS))
    matched = select_ratings(matches, "food_name", F.expr("nanvl(gi, NULL)"), "match")
    guessed = select_ratings(
        valid_guesses, "gi_class", gi_for_class("gi_class"), "guess"
    )
    gi_lookup = materialize(
        matched.union(guessed.join(matched, "searched_food", "left_anti"))
    )
    gi = F.nvl2("gi_source", "gi", gi_for_class(F.lit(DEFAULT_GI_CLASS)))
    return (
        lookup_join(items, gi_lookup, ["searched_food"])
        .select(*items.columns, "gi_food", gi.alias("gi"), "gi_source")
        .withColumn("gi_food", F.nvl2("gi_source", "gi_food", F.lit(DEFAULT_GI_CLASS)))
        .fillna("default", "gi_source")
    )
