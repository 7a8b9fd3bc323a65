"""Jobs that predict which meals cause a high glucose response, using per-participant thresholds."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.models import metrics
from glycotrace.models.logistic import (
    LogisticFit,
    fit_logistic,
    fit_logistic_per_subject,
    log_loss,
    probability,
    score_with_coefficients,
)
from glycotrace.operators import splits
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.meals import MEAL_KEY, meal_totals, with_glucose_response
from glycotrace.operators.profiles import pair_profile
from glycotrace.operators.selection import drop_null_rows, filter_within_limits
from glycotrace.plans.meals import PERSONAL_PERCENTILES, personally_labelled_meals
from glycotrace.plans.study import ITEMS, READINGS, Stage, Study, tidy
from glycotrace.storage.scratch import materialize

FEATURES = ("total_carb", "sugar", "protein", "total_fat", "gi", "start_glucose")
LABEL = "high_glucose"


class Classifier(NamedTuple):
    """A model's feature columns and its probability cutoff for predicting a high response."""

    features: tuple[str, ...]
    cutoff: float


# The classifiers to compare, indexed by model number.
CLASSIFIERS = (
    Classifier(("total_carb",), 0.42),
    Classifier(("total_carb", "gi"), 0.35),
    Classifier(("total_carb", "sugar", "protein", "total_fat"), 0.30),
    Classifier(("total_carb", "gi", "start_glucose"), 0.44),
)
# Upper limits in grams per meal; larger amounts are treated as data entry errors.
MAX_PLAUSIBLE_GRAMS = {"total_carb": 400, "total_fat": 200}
HIGH_PERCENTILE = 95
SPLIT_SEED = 435

LABELLED_MEALS = Stage("high_response_dataset", (*READINGS.inputs, *ITEMS.inputs))
POOLED_FIT = Stage("pooled_logistic_fit", LABELLED_MEALS.inputs)


def high_response_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentile: int = HIGH_PERCENTILE,
) -> DataFrame:
    """Write the labelled, plausible meals used to train and test the classifiers."""
    study = Study(spark, data_dir, output_dir)
    return _ensure_labelled_meals(study, percentile)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentile: int = HIGH_PERCENTILE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Split the meals 80/20, stratified by label; held-out participants form a separate split."""
    study = Study(spark, data_dir, output_dir)
    meals = _split_meals(study, percentile, seed)
    return study.report(
        "stratified_split", meals.select(*MEAL_KEY, LABEL, "held_out", "split")
    )


def feature_pair_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentile: int = HIGH_PERCENTILE,
) -> DataFrame:
    """Compare every pair of meal features between high and normal responses."""
    study = Study(spark, data_dir, output_dir)
    meals = _ensure_labelled_meals(study, percentile).filter("NOT held_out")
    pairs = pair_profile(meals, FEATURES, LABEL).withColumnRenamed("n", "n_meals")
    return study.report("feature_pair_profile", pairs)


def feature_best_cutoffs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentile: int = HIGH_PERCENTILE,
) -> DataFrame:
    """Find each feature's best cutoff for detecting high responses, as a univariate baseline."""
    study = Study(spark, data_dir, output_dir)
    meals = _ensure_labelled_meals(study, percentile).filter("NOT held_out")
    feature_values = meals.unpivot(LABEL, list(FEATURES), "feature", "value")
    cutoffs = metrics.roc_summary(feature_values, ["feature"], "round(value, 6)", LABEL)
    return study.report("feature_best_cutoffs", cutoffs)


@tidy
def high_response_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentile: int = HIGH_PERCENTILE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Train the four classifiers and write their confusion matrices for each split.

    The fitted coefficients are written to ``high_response_coefficients``.
    """
    study = Study(spark, data_dir, output_dir)
    fits, scores = _train_and_score(study, percentile, seed)
    counts = metrics.confusion_matrix(
        scores, ["model_no", "split", "cutoff"], "predicted_high", LABEL
    )
    report = counts.withColumnsRenamed({"n_rows": "n_meals", "n_true": "n_high"})
    published_report, _ = study.together(
        lambda: study.publish("high_response_classifier", report),
        lambda: study.publish(
            "high_response_coefficients", _coefficient_table(spark, fits)
        ),
    )
    return published_report


def high_response_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentile: int = HIGH_PERCENTILE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Score every labelled meal with each of the four trained classifiers."""
    study = Study(spark, data_dir, output_dir)
    _, scores = _train_and_score(study, percentile, seed)
    report = scores.select(
        "model_no", *MEAL_KEY, "split", LABEL, "probability", "predicted_high"
    )
    return study.report("high_response_scores", report)


def high_response_roc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentile: int = HIGH_PERCENTILE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Compute each classifier's ROC curve per split and flag its best cutoff."""
    study = Study(spark, data_dir, output_dir)
    _, scores = _train_and_score(study, percentile, seed)
    roc_points = metrics.roc_curve(scores, ["model_no", "split"], "probability", LABEL)
    return study.report("high_response_roc", roc_points)


def pooled_logistic_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentile: int = HIGH_PERCENTILE,
) -> DataFrame:
    """Fit the four models on all meals of the training participants and write the coefficients."""
    study = Study(spark, data_dir, output_dir)
    return _ensure_pooled_coefficients(study, percentile)


@tidy
def meal_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentile: int = HIGH_PERCENTILE,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each pooled model's high-response probability for every logged meal, isolated or not.

    Uses the ``pooled_logistic_fit`` models for this data and percentile, refitting them if either
    has changed. To use models from another study, pass its output directory as ``model_dir``.
    The probability is null when a meal is missing any of the model's features.
    """
    study = Study(spark, data_dir, output_dir)
    if model_dir is None:
        coefficients = _ensure_pooled_coefficients(study, percentile)
    else:
        coefficients = Study(spark, data_dir, model_dir).output(POOLED_FIT.name).read()
    meals = with_glucose_response(
        materialize(meal_totals(study.items())), study.readings()
    )
    return study.publish(
        "meal_risk_scores",
        score_with_coefficients(meals, MEAL_KEY, FEATURES, coefficients),
    )


def carb_risk_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentile: int = HIGH_PERCENTILE,
    max_grams: float = 300,
    points: int = 1000,
) -> DataFrame:
    """Compute the fitted high-response probability at evenly spaced carbohydrate amounts."""
    study = Study(spark, data_dir, output_dir)
    meals = _ensure_labelled_meals(study, percentile).filter("NOT held_out")
    (fit,) = fit_logistic(meals, [(["total_carb"], LABEL)])
    curve = (
        spark.range(points, numPartitions=1)
        .selectExpr(
            "int(id) AS point_no", f"{max_grams}D * id / {points - 1} AS total_carb"
        )
        .selectExpr(
            "*", f"if({fit.converged}, {probability(fit.logit())}, NULL) AS probability"
        )
    )
    return study.report("carb_risk_curve", curve)


def personal_logistic_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentile: int = 80,
) -> DataFrame:
    """Fit a carbohydrate-only model per participant for reaching their own glucose percentile."""
    study = Study(spark, data_dir, output_dir)
    labelled_meals = personally_labelled_meals(study, [percentile])
    meals = drop_null_rows(labelled_meals, ["max_glucose"])
    fits = fit_logistic_per_subject(meals, "round(total_carb, 6)", f"high_{percentile}")
    return study.report(
        "personal_logistic_fit", fits.withColumnRenamed("n_rows", "n_meals")
    )


def threshold_percentile_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percentiles: Sequence[int] = PERSONAL_PERCENTILES,
) -> DataFrame:
    """Refit the four models per percentile and evaluate on training and held-out participants."""
    study = Study(spark, data_dir, output_dir)
    meals = materialize(_select_eligible_meals(study, percentiles))
    grid = list(product(percentiles, range(len(CLASSIFIERS))))
    model_specs = [
        (CLASSIFIERS[model_no].features, f"high_{pct}") for pct, model_no in grid
    ]
    score_structs = ", ".join(
        f"struct({pct} pct, {model_no} model_no, high_{pct} high, {fit.logit()} logit)"
        for (pct, model_no), fit in zip(
            grid, fit_logistic(meals.filter("NOT held_out"), model_specs)
        )
    )
    scores = meals.selectExpr("held_out", f"inline(array({score_structs}))")
    group_keys = ["pct", "model_no", "held_out"]
    losses = scores.groupBy(*group_keys).agg(
        F.expr("count(*) AS n_meals"),
        F.expr("count_if(high) AS n_high"),
        F.expr(f"avg({log_loss('logit', 'high')}) AS log_loss"),
    )
    auc_scores = metrics.roc_summary(scores, group_keys, "logit", "high").select(
        *group_keys, "auc"
    )
    return study.report(
        "threshold_percentile_sweep", losses.join(auc_scores, group_keys, "left")
    )


def _select_eligible_meals(study: Study, percentiles: Sequence[int]) -> DataFrame:
    """Return enrolled participants' isolated meals with glucose, a GI and plausible amounts."""
    meals = personally_labelled_meals(study, percentiles, rated=True)
    participants = study.raw("participants").selectExpr(
        "subject_id", "held_out IS TRUE AS held_out"
    )
    complete_meals = drop_null_rows(meals, ["max_glucose", "gi"])
    return lookup_join(
        filter_within_limits(complete_meals, MAX_PLAUSIBLE_GRAMS),
        participants,
        how="inner",
    )


def _ensure_labelled_meals(study: Study, percentile: int) -> DataFrame:
    def build() -> DataFrame:
        return _select_eligible_meals(study, [percentile]).selectExpr(
            *MEAL_KEY,
            *FEATURES,
            "max_glucose",
            f"p{percentile:02d} AS threshold",
            f"high_{percentile} AS {LABEL}",
            "held_out",
        )

    return study.ensure(LABELLED_MEALS, build, percentile)


def _ensure_pooled_coefficients(study: Study, percentile: int) -> DataFrame:
    def build() -> DataFrame:
        meals = _ensure_labelled_meals(study, percentile).filter("NOT held_out")
        fits = fit_logistic(meals, [(model.features, LABEL) for model in CLASSIFIERS])
        return _coefficient_table(study.spark, fits)

    return study.ensure(POOLED_FIT, build, percentile)


def _split_meals(study: Study, percentile: int, seed: int) -> DataFrame:
    meals = _ensure_labelled_meals(study, percentile)
    train_test = splits.stratified_split(
        meals.filter("NOT held_out"), MEAL_KEY, LABEL, seed
    )
    return train_test.unionByName(
        meals.filter("held_out").withColumn("split", F.lit("held_out"))
    )


def _train_and_score(
    study: Study, percentile: int, seed: int
) -> tuple[list[LogisticFit], DataFrame]:
    meals = materialize(_split_meals(study, percentile, seed))
    model_specs = [(model.features, LABEL) for model in CLASSIFIERS]
    fits = fit_logistic(meals.filter("split = 'train'"), model_specs)
    score_structs = ", ".join(
        f"struct({model_no} model_no, {model.cutoff}D cutoff, {probability(fit.logit())} probability)"
        for model_no, (fit, model) in enumerate(zip(fits, CLASSIFIERS))
    )
    scores = meals.selectExpr(
        *MEAL_KEY, "split", LABEL, f"inline(array({score_structs}))"
    )
    return fits, scores.withColumn("predicted_high", F.expr("probability >= cutoff"))


def _coefficient_table(spark: SparkSession, fits: Sequence[LogisticFit]) -> DataFrame:
    """Return one row per model and term, with null estimates for models that did not converge."""
    rows = [
        {
            "model_no": model_no,
            "term": term,
            "coefficient": coefficient if fit.converged else None,
            "n_meals": fit.n_rows,
            "log_loss": fit.total_loss / fit.n_rows if fit.converged else None,
        }
        for model_no, fit in enumerate(fits)
        for term, coefficient in zip(["intercept", *fit.features], fit.coefficients)
    ]
    schema = (
        "model_no int, term string, coefficient double, n_meals bigint, log_loss double"
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema).coalesce(1)
