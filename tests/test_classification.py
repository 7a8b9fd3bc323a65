"""Test the high-response classifiers against NumPy reference fits and brute-force counts."""

import math
import shutil
from fractions import Fraction

import numpy as np
import pytest

from glycotrace.models import logistic, metrics
from glycotrace.operators.meals import RESPONSE_SPAN
from glycotrace.plans import classification
from glycotrace.storage.table import Table
from tests.brute_force import (
    auc,
    column_values,
    log_loss,
    fit_logistic_regression,
    to_matrix,
    sigmoid,
    add_intercept,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    group_rows,
    records,
    to_sorted_tuples,
)

MODELS = [
    ["total_carb"],
    ["total_carb", "gi"],
    ["total_carb", "sugar", "protein", "total_fat"],
    ["total_carb", "gi", "start_glucose"],
]
CUTOFFS = [0.42, 0.35, 0.30, 0.44]


@pytest.fixture(scope="session")
def scores(spark, study) -> list[dict]:
    return records(classification.high_response_scores(spark, study.dir))


def training_meals(study) -> list[dict]:
    return [
        meal for meal in study.expected("high_response_dataset") if not meal["held_out"]
    ]


def index_by_meal(rows) -> dict:
    return {(row["subject_id"], row["time_begin"]): row for row in rows}


def fit_meal_classifier(
    meals: list[dict], features: list[str], label_col: str = "high_glucose"
) -> np.ndarray:
    return fit_logistic_regression(
        to_matrix(meals, features), column_values(meals, label_col)
    )


def test_stratified_split_has_exact_sizes_and_is_consistent_across_jobs(
    spark, study, shared_output, scores
):
    split_rows = records(
        classification.stratified_split(spark, study.dir, shared_output)
    )
    meals = training_meals(study)
    test_rows = [row for row in split_rows if row["split"] == "test"]
    positive_rate = Fraction(sum(meal["high_glucose"] for meal in meals), len(meals))

    assert (
        index_by_meal(split_rows).keys()
        == index_by_meal(study.expected("high_response_dataset")).keys()
    )
    assert all(row["held_out"] == (row["split"] == "held_out") for row in split_rows)
    assert len(test_rows) == math.ceil(len(meals) / 5)
    assert sum(row["high_glucose"] for row in test_rows) == int(
        len(test_rows) * positive_rate + Fraction(1, 2)
    )
    assert all(
        row["split"] == index_by_meal(split_rows)[key]["split"]
        for key, row in index_by_meal(scores).items()
    )


def test_scores_match_reference_fit_on_training_meals(study, scores):
    features = index_by_meal(study.expected("high_response_dataset"))
    assert len(scores) == len(MODELS) * len(features)
    for model_no, rows in group_rows(scores, "model_no").items():
        meals = [features[key] | row for key, row in index_by_meal(rows).items()]
        coefficients = fit_meal_classifier(
            [meal for meal in meals if meal["split"] == "train"], MODELS[model_no]
        )
        probs = sigmoid(
            add_intercept(to_matrix(meals, MODELS[model_no])) @ coefficients
        )
        assert column_values(meals, "probability") == pytest.approx(probs, abs=1e-7)
        assert all(
            m["predicted_high"] == (m["probability"] >= CUTOFFS[model_no])
            for m in meals
        )


def test_confusion_matrix_matches_scores(spark, study, scores, tmp_path):
    expected = []
    for (model_no, split), rows in group_rows(scores, ["model_no", "split"]).items():
        outcomes = [2 * row["high_glucose"] + row["predicted_high"] for row in rows]
        tn, fp, fn, tp = map(outcomes.count, range(4))
        expected.append(
            {
                "model_no": model_no,
                "split": split,
                "cutoff": CUTOFFS[model_no],
                "n_meals": len(rows),
            }
            | {"n_high": tp + fn, "tn": tn, "fp": fp, "fn": fn, "tp": tp}
            | {
                "sensitivity": (
                    float(round(Fraction(tp, tp + fn), 4)) if tp + fn else None
                )
            }
            | {
                "specificity": (
                    float(round(Fraction(tn, tn + fp), 4)) if tn + fp else None
                )
            }
        )
    assert_rows_equal(
        classification.high_response_classifier(spark, study.dir, tmp_path), expected
    )
    assert Table(spark, tmp_path / "high_response_coefficients").read().count() == 14


def test_roc_curves_match_scores(spark, study, shared_output, scores):
    expected = []
    for (model_no, split), rows in group_rows(scores, ["model_no", "split"]).items():
        probs, is_high = (
            column_values(rows, "probability"),
            column_values(rows, "high_glucose") == 1,
        )
        cutoffs = (
            [math.inf, *sorted(set(probs), reverse=True)]
            if 0 < is_high.mean() < 1
            else []
        )
        counts = [
            (sum(probs[is_high] >= c), sum(probs[~is_high] >= c)) for c in cutoffs
        ]
        youden_scores = [tp * sum(~is_high) - fp * sum(is_high) for tp, fp in counts]
        expected += [
            {
                "model_no": model_no,
                "split": split,
                "point_no": n,
                "cutoff": cutoffs[n] if n else None,
            }
            | {"tp": tp, "fp": fp, "tpr": tp / sum(is_high), "fpr": fp / sum(~is_high)}
            | {"is_best": n == np.argmax(youden_scores)}
            for n, (tp, fp) in enumerate(counts)
        ]
    assert_rows_equal(
        classification.high_response_roc(spark, study.dir, shared_output), expected
    )


def test_pooled_fit(spark, study, shared_output):
    meals, expected = training_meals(study), []
    for model_no, features in enumerate(MODELS):
        coefficients = fit_meal_classifier(meals, features)
        loss = log_loss(
            add_intercept(to_matrix(meals, features)) @ coefficients,
            column_values(meals, "high_glucose"),
        )
        expected += [
            {"model_no": model_no, "term": term, "coefficient": value}
            | {"n_meals": len(meals), "log_loss": loss}
            for term, value in zip(["intercept", *features], coefficients)
        ]
    assert_rows_equal(
        classification.pooled_logistic_fit(spark, study.dir, shared_output),
        expected,
        abs_tol=1e-7,
    )


def test_carb_risk_curve(spark, study, shared_output):
    intercept, slope = fit_meal_classifier(training_meals(study), ["total_carb"])
    expected = [
        {
            "point_no": n,
            "total_carb": grams,
            "probability": sigmoid(intercept + slope * grams),
        }
        for n, grams in enumerate(np.linspace(0, 300, 1000))
    ]
    assert_rows_equal(
        classification.carb_risk_curve(spark, study.dir, shared_output),
        expected,
        abs_tol=1e-7,
    )


def test_percentile_sweep(spark, study):
    labels = index_by_meal(study.expected("personal_threshold_labels"))
    meals = [
        m | labels[key]
        for key, m in index_by_meal(study.expected("high_response_dataset")).items()
    ]
    groups = group_rows(meals, "held_out")
    expected = []
    for percentile in (80, 90, 95):
        for model_no, features in enumerate(MODELS):
            coefficients = fit_meal_classifier(
                groups[False], features, f"high_{percentile}"
            )
            for held_out, rows in groups.items():
                logits = add_intercept(to_matrix(rows, features)) @ coefficients
                is_high = column_values(rows, f"high_{percentile}")
                expected.append(
                    {
                        "pct": percentile,
                        "model_no": model_no,
                        "held_out": held_out,
                        "n_meals": len(rows),
                    }
                    | {
                        "n_high": is_high.sum(),
                        "log_loss": log_loss(logits, is_high),
                        "auc": auc(logits, is_high),
                    }
                )
    assert_rows_equal(
        classification.threshold_percentile_sweep(spark, study.dir),
        expected,
        abs_tol=1e-7,
    )


def test_per_subject_fits(spark, study):
    labels = index_by_meal(study.expected("personal_threshold_labels"))
    meals = [
        m | labels[key]
        for key, m in index_by_meal(study.expected("glucose_after_meals")).items()
    ]
    expected = []
    for subject, rows in group_rows(
        (m for m in meals if m["max_glucose"]), "subject_id"
    ).items():
        carbs = column_values(rows, "total_carb").round(6)
        is_high = column_values(rows, "high_80") == 1
        margins = carbs[is_high][:, None] - carbs[~is_high]
        has_overlap = (margins > 0).any() and (margins < 0).any()
        status = "ok" if has_overlap else "separated" if margins.size else "one_class"
        coefficients = (
            fit_logistic_regression(carbs[:, None], is_high * 1.0)
            if has_overlap
            else (None, None)
        )
        expected.append(
            {
                "subject_id": subject,
                "n_meals": len(rows),
                "n_high": is_high.sum(),
                "status": status,
            }
            | {"intercept": coefficients[0], "slope": coefficients[1]}
        )
    assert_rows_equal(
        classification.personal_logistic_fit(spark, study.dir), expected, abs_tol=1e-7
    )


def test_distributed_fit_matches_single_task_fit_for_large_subjects(spark):
    rng = np.random.default_rng(4)
    rows = [
        (subject, x, bool(rng.random() < sigmoid(0.05 * x - 2)))
        for subject, count in ((1, 400), (2**40, 300), (3, 40))
        for x in rng.uniform(0, 100, count).round().tolist()
    ]
    meals_df = create_df(spark, rows, "subject_id bigint, x double, y boolean")
    distributed_df = logistic.fit_logistic_per_subject(meals_df, "x", "y", task_rows=50)
    assert distributed_df.dropna().count() == 3
    assert_rows_equal(
        distributed_df, logistic.fit_logistic_per_subject(meals_df, "x", "y")
    )


def test_fit_logistic_handles_collinear_and_non_converging_models_in_one_batch(spark):
    rows = [(float(x), 2.0 * x, 7.0, x % 3 == 0, x > 9, True) for x in range(20)]
    schema = "x double, twice double, fixed double, mixed boolean, apart boolean, same boolean"
    models = [
        (["x"], "mixed"),
        (["x", "twice", "fixed"], "mixed"),
        (["x"], "apart"),
        (["x"], "same"),
    ]
    df = create_df(spark, rows, schema)
    fits = logistic.fit_logistic(df, models)
    assert [fit.converged for fit in fits] == [True, True, False, False]
    logits = np.array(
        to_sorted_tuples(df.selectExpr("x", *(fit.logit() for fit in fits)))
    )
    assert logits[:, 1] == pytest.approx(logits[:, 2])
    assert ((logits[:, 3] > 0) == (logits[:, 0] > 9)).all() and (logits[:, 4] > 0).all()


def test_best_roc_point_is_origin_for_worse_than_random_scores(spark):
    rows = [
        (1, 0.9, False),
        (1, 0.5, False),
        (1, 0.5, True),
        (1, 0.1, True),
        (2, 0.3, True),
    ]
    scored_df = create_df(spark, rows, "model int, score double, label boolean")
    curve_df = metrics.roc_curve(scored_df, ["model"], "score", "label")
    assert to_sorted_tuples(curve_df, "point_no", "cutoff", "tp", "fp", "is_best") == [
        (0, None, 0, 0, True),
        (1, 0.9, 0, 1, False),
        (2, 0.5, 1, 2, False),
        (3, 0.1, 2, 2, False),
    ]
    summary_df = metrics.roc_summary(scored_df, ["model"], "score", "label")
    assert to_sorted_tuples(summary_df, "cutoff", "auc") == [(0.1, 0.125)]


def test_scores_both_isolated_and_non_isolated_meals(spark, study, shared_output):
    scores = records(classification.meal_risk_scores(spark, study.dir, shared_output))
    totals = index_by_meal(study.expected("meal_totals"))
    first_points = index_by_meal(
        row for row in study.expected("meal_curves") if not row["point_no"]
    )
    start_glucose = {
        key: point["glucose"]
        for key, point in first_points.items()
        if point["ts"] and point["ts"] - point["time_begin"] <= RESPONSE_SPAN
    }
    assert len(scores) == len(MODELS) * len(totals)
    for model_no, rows in group_rows(scores, "model_no").items():
        meals = [
            totals[key] | row | {"start_glucose": start_glucose.get(key)}
            for key, row in index_by_meal(rows).items()
        ]
        assert any(meal["probability"] and not meal["isolated"] for meal in meals)
        coefficients = fit_meal_classifier(training_meals(study), MODELS[model_no])
        probs = sigmoid(
            add_intercept(to_matrix(meals, MODELS[model_no])) @ coefficients
        )
        assert column_values(meals, "probability") == pytest.approx(
            probs, abs=1e-7, nan_ok=True
        )


def test_scoring_refits_stale_model_unless_model_dir_is_given(
    spark, made_up_study, tmp_path
):
    other_dir = shutil.copytree(made_up_study.dir, tmp_path / "other")
    output_dir = tmp_path / "output"

    def score_and_count_fits(data_dir, **options) -> int:
        classification.meal_risk_scores(spark, data_dir, output_dir, **options)
        return len(Table(spark, output_dir / "pooled_logistic_fit").versions())

    assert (
        score_and_count_fits(made_up_study.dir)
        == score_and_count_fits(made_up_study.dir)
        == 1
    )
    assert score_and_count_fits(other_dir, model_dir=output_dir) == 1
    assert score_and_count_fits(other_dir) == 2
    assert score_and_count_fits(other_dir, percentile=80) == 3
