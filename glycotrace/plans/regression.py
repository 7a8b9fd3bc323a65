"""Jobs that fit linear models of the post-meal glucose response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.functions.values import meets_threshold
from glycotrace.models import least_squares
from glycotrace.operators.meals import (
    MEAL_KEY,
    with_glucose_response,
    with_glucose_until_next,
)
from glycotrace.operators.selection import drop_null_rows, union_tagged
from glycotrace.operators.series import SUBJECT_KEY
from glycotrace.plans.study import Study
from glycotrace.storage.scratch import materialize

# Features for predicting the post-meal rise, the peak before the next meal, and a high response.
RISE_FEATURES = ("calorie", "total_carb", "protein")
PEAK_FEATURES = ("glu_at_first_meal", "calorie", "total_carb", "sugar", "protein")
PROBABILITY_FEATURES = ("total_carb", "sugar", "protein")

_RISE, _PEAK = "diff_glucose", "max_glu_post_meal"


def meal_simple_regressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress glucose rise on carbohydrates and peak on starting glucose, per participant."""
    study = Study(spark, data_dir, output_dir)
    rises, peaks = _build_meal_responses(study)
    models = {
        "rise_on_carbs": least_squares.fit_lines(
            rises, SUBJECT_KEY, "total_carb", _RISE
        ),
        "peak_on_start": least_squares.fit_lines(
            peaks, SUBJECT_KEY, "glu_at_first_meal", _PEAK
        ),
    }
    fits = union_tagged(models, "model").selectExpr(
        "subject_id", "model", "n_rows AS n_meals", "slope", "intercept"
    )
    return study.report("meal_simple_regressions", fits)


def meal_multiple_regressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit multiple regressions of glucose rise and peak on meal features, per participant."""
    study = Study(spark, data_dir, output_dir)

    def fit_coefficients(
        meals: DataFrame, features: tuple[str, ...], target: str
    ) -> DataFrame:
        fits = least_squares.fit_linear(meals, SUBJECT_KEY, features, target)
        return least_squares.explode_coefficients(fits, features)

    rises, peaks = _build_meal_responses(study)
    models = {
        "rise": fit_coefficients(rises, RISE_FEATURES, _RISE),
        "peak": fit_coefficients(peaks, PEAK_FEATURES, _PEAK),
    }
    terms = union_tagged(models, "model").selectExpr(
        "subject_id", "model", "term", "n_rows AS n_meals", "coefficient"
    )
    return study.report("meal_multiple_regressions", terms)


def peak_regression_residuals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each meal with its participant's peak model and return residuals for diagnostics."""
    study = Study(spark, data_dir, output_dir)
    peaks = with_glucose_until_next(
        *study.together(study.isolated_meals, study.stored_readings)
    )
    peaks = materialize(drop_null_rows(peaks.select(*MEAL_KEY, *PEAK_FEATURES, _PEAK)))
    fits = least_squares.fit_linear(peaks, SUBJECT_KEY, PEAK_FEATURES, _PEAK)
    predictions = least_squares.with_predictions(
        peaks, fits, SUBJECT_KEY, PEAK_FEATURES, _PEAK
    )
    return study.report("peak_regression_residuals", predictions.drop(*PEAK_FEATURES))


def pooled_linear_probability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = 130
) -> DataFrame:
    """Fit a cohort-wide linear probability model of post-meal glucose reaching ``threshold``."""
    study = Study(spark, data_dir, output_dir)
    rises = with_glucose_response(study.isolated_meals(), study.readings())
    pooled = rises.withColumns(
        {"pool": F.lit(0), "reached": meets_threshold("max_glucose", threshold)}
    )
    # A global aggregate always returns one row, so every term is reported even with no meals.
    fit = least_squares.fit_linear(
        pooled, ["pool"], PROBABILITY_FEATURES, "reached"
    ).selectExpr(
        "coalesce(first(n_rows), 0) AS n_meals",
        "first(coefficients) AS coefficients",
        "first(`unique`) AS `unique`",
    )
    terms = least_squares.explode_coefficients(fit, PROBABILITY_FEATURES)
    return study.report(
        "pooled_linear_probability", terms.select("term", "coefficient", "n_meals")
    )


def _build_meal_responses(study: Study) -> tuple[DataFrame, DataFrame]:
    """Return isolated meals' two-hour responses and their responses up to the next such meal."""
    meals, readings = study.together(study.isolated_meals, study.stored_readings)
    return with_glucose_response(meals, readings), with_glucose_until_next(
        meals, readings
    )
