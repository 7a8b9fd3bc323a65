"""Tests for linear models, compared against in-memory NumPy fits for each group."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from glycotrace.models import least_squares
from glycotrace.operators.splits import assign_contiguous_folds
from glycotrace.plans import regression
from tests.brute_force import (
    column_values,
    fit_linear_regression,
    to_matrix,
    add_intercept,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    group_rows,
    records,
    session_setting,
    to_sorted_tuples,
)

RISE_MODEL_SPEC = (
    "glucose_after_meals",
    "diff_glucose",
    ["calorie", "total_carb", "protein"],
)
PEAK_MODEL_SPEC = (
    "glucose_between_meals",
    "max_glu_post_meal",
    ["glu_at_first_meal", "calorie", "total_carb", "sugar", "protein"],
)


def meals_by_subject(study, source: str, target: str) -> dict:
    return group_rows(
        (m for m in study.expected(source) if m[target] is not None), "subject_id"
    )


def terms(rows: list[dict], features: list[str], target: np.ndarray) -> list[dict]:
    x = to_matrix(rows, features)
    is_full_rank = np.linalg.matrix_rank(add_intercept(x)) == len(features) + 1
    return [
        {
            "term": term,
            "n_meals": len(rows),
            "coefficient": value if is_full_rank else None,
        }
        for term, value in zip(
            ["intercept", *features], fit_linear_regression(x, target).tolist()
        )
    ]


def test_multiple_regressions(spark, study):
    expected = [
        {"subject_id": subject, "model": model, **term}
        for model, (source, target, features) in {
            "rise": RISE_MODEL_SPEC,
            "peak": PEAK_MODEL_SPEC,
        }.items()
        for subject, meals in meals_by_subject(study, source, target).items()
        for term in terms(meals, features, column_values(meals, target))
    ]
    assert_rows_equal(
        regression.meal_multiple_regressions(spark, study.dir), expected, abs_tol=1e-7
    )


def test_peak_residuals(spark, study):
    source, target, features = PEAK_MODEL_SPEC
    expected = []
    for meals in meals_by_subject(study, source, target).values():
        x = to_matrix(meals, features)
        for meal, predicted in zip(
            meals,
            add_intercept(x) @ fit_linear_regression(x, column_values(meals, target)),
        ):
            base_row = {
                name: meal[name] for name in ("subject_id", "time_begin", target)
            }
            expected.append(
                {
                    **base_row,
                    "predicted": predicted,
                    "residual": meal[target] - predicted,
                }
            )
    assert_rows_equal(
        regression.peak_regression_residuals(spark, study.dir), expected, abs_tol=1e-7
    )


def test_pooled_linear_probability(spark, study):
    meals = study.expected("glucose_after_meals")
    high_glucose = (column_values(meals, "max_glucose") >= 130).astype(float)
    expected = terms(meals, ["total_carb", "sugar", "protein"], high_glucose)
    assert_rows_equal(regression.pooled_linear_probability(spark, study.dir), expected)


def test_fit_recovers_known_coefficients_across_batches_and_detects_collinearity(spark):
    points = np.random.default_rng(3).normal(1000, 1, (300, 2)).tolist()
    rows = [(1, a, b, 5 + 2 * a - 3 * b) for a, b in points] + [(1, None, 1.0, 1.0)]
    rows += [(2, a, 2 * a, 5 * a) for a, _ in points] + [
        (n, 0.1, 0.1, 7.0) for n in range(3, 30)
    ]
    df = create_df(
        spark, rows, "subject_id bigint, a double, b double, y double"
    ).repartition(3)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        fits = group_rows(
            records(least_squares.fit_linear(df, ["subject_id"], "ab", "y")),
            "subject_id",
        )
    actual = [
        (fits[n][0]["n_rows"], fits[n][0]["unique"], fits[n][0]["coefficients"])
        for n in (1, 2, 3)
    ]
    assert actual == [
        (300, True, pytest.approx([5, 2, -3])),
        (300, False, pytest.approx([0, 1, 2], abs=1e-6)),
        (1, False, pytest.approx([7, 0, 0])),
    ]


def test_infinite_value_in_one_group_does_not_affect_other_groups(spark):
    rows = [
        (1, 0.0, 1.0),
        (1, 1.0, 3.0),
        (2, 0.0, 1.0),
        (2, np.inf, 3.0),
        (2, 2.0, 3.0),
    ]
    df = create_df(spark, rows, "subject_id bigint, x double, y double")
    fits_df = least_squares.fit_linear(df, ["subject_id"], ["x"], "y")
    coefficients = to_sorted_tuples(
        least_squares.explode_coefficients(fits_df, ["x"]),
        "subject_id",
        "term",
        "coefficient",
    )
    assert [value for *_, value in coefficients] == [
        pytest.approx(1),
        pytest.approx(2),
        None,
        None,
    ]


def test_cross_validate_accepts_custom_model(spark):
    def predict_training_mean(train_df, validation_df):
        means_df = train_df.groupBy("subject_id", "fold").agg(
            F.avg("y").alias("predicted")
        )
        return validation_df.join(means_df, ["subject_id", "fold"])

    rows = [(1, pos, 12, float(pos * pos)) for pos in range(12)]
    folds_df = assign_contiguous_folds(
        create_df(spark, rows, "subject_id bigint, pos bigint, n bigint, y double"), 5
    )
    scores_df = least_squares.cross_validate(
        folds_df, 5, "y", {"built_in": [], "own": predict_training_mean}
    )
    built_in_df, custom_df = (
        scores_df.filter(f"model = '{name}'").drop("model")
        for name in ("built_in", "own")
    )
    assert custom_df.count() == 5
    assert_rows_equal(custom_df, built_in_df)
