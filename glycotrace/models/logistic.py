"""Unpenalised logistic regression by Newton's method.

One Spark aggregation per iteration computes the loss, gradient and Hessian of every model at once.
Fitting reaches full precision in about seven passes, regardless of the number of models.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycotrace.operators.kernels import Arrays, KernelOutput, map_groups
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.selection import split_into_batches, select_cohort, union_all
from glycotrace.operators.series import CHUNK_ROWS, SUBJECT_KEY
from glycotrace.storage.scratch import materialize

_MAX_STEPS = 100
_FITS_PER_PASS = 500

Derivatives = tuple[float, float, np.ndarray, np.ndarray]
"""A model's row count, total loss, negative gradient and Hessian."""


def log_loss(logit: str, label: str) -> str:
    """Return SQL for the negative log-likelihood of a boolean label, stable for any logit."""
    return f"(greatest(if({label}, -{logit}, {logit}), 0) + log1p(exp(-abs({logit}))))"


def probability(logit: str) -> str:
    """Return SQL for the sigmoid, which converts a logit to a probability."""
    return f"(1 / (1 + exp(-{logit})))"


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model; ``coefficients`` start with the intercept.

    ``converged`` is false under perfect separation, including single-class data. The coefficients
    then classify the training rows correctly but are not valid estimates.
    """

    features: Sequence[str]
    coefficients: Sequence[float]
    n_rows: int
    total_loss: float
    converged: bool

    def logit(self) -> str:
        """Return SQL for a row's log-odds.

        Features are floating-point sums whose last digits depend on summation order. They are
        rounded so that identical meals get identical scores on every run.
        """
        values = ["1", *(f"round({name}, 9)" for name in self.features)]
        return (
            "("
            + " + ".join(f"{c!r}D * {v}" for c, v in zip(self.coefficients, values))
            + ")"
        )


def _fit_newton_raphson(
    evaluate: Callable[[np.ndarray], Sequence[Derivatives]],
    features: Sequence[Sequence[str]],
) -> list[LogisticFit]:
    """Fit several models simultaneously. ``evaluate`` takes one row of coefficients per model."""
    best = np.zeros((len(features), 1 + max(map(len, features))))
    steps = np.zeros_like(best)
    losses = np.full(len(best), np.inf)
    converged, active = set(), set(range(len(best)))
    for _ in range(_MAX_STEPS):
        derivatives = evaluate(best + steps)
        for i in sorted(active):
            _, loss, neg_gradient, hessian = derivatives[i]
            if not loss <= losses[i] * (1 + 1e-12):
                steps[i] /= 2
                continue
            best[i], losses[i] = best[i] + steps[i], loss
            # A total loss below log(2), the loss of one row at p = 0.5, implies perfect separation.
            if loss < math.log(2) or not np.isfinite(hessian).all():
                active.remove(i)
                continue
            scale = np.sqrt(np.where(np.diagonal(hessian) > 0, np.diagonal(hessian), 1))
            scaled_hessian = hessian / np.outer(scale, scale)
            steps[i] = (
                np.linalg.lstsq(scaled_hessian, neg_gradient / scale, rcond=1e-12)[0]
                / scale
            )
            if neg_gradient @ steps[i] < 1e-12 * loss:
                best[i] += steps[i]
                converged.add(i)
                active.remove(i)
        if not active:
            break
    # Round for reproducibility, as further digits only reflect task completion order.
    rounded = [
        [float(f"{c:.9e}") for c in row[: len(f) + 1]] for row, f in zip(best, features)
    ]
    return [
        LogisticFit(
            names, rounded[i], int(derivatives[i][0]), losses[i], i in converged
        )
        for i, names in enumerate(features)
    ]


def _fit_distributed(
    examples: DataFrame, features: Sequence[Sequence[str]]
) -> list[LogisticFit]:
    """Fit from rows with ``fit`` (the model's index), ``label``, ``weight`` and ``x1`` onwards."""
    width = 1 + max(map(len, features))
    terms = ["1", *(f"x{i}" for i in range(1, width))]
    logit = " + ".join(
        f"beta[fit * {width} + {i}] * {term}" for i, term in enumerate(terms)
    )
    upper_indices = np.triu_indices(width)
    summands = [
        "1",
        log_loss("logit", "label"),
        *(f"(int(label) - chance) * {term}" for term in terms),
        *(
            f"chance * (1 - chance) * {terms[i]} * {terms[j]}"
            for i, j in zip(*upper_indices)
        ),
    ]
    totals_expr = F.expr(
        "array(" + ", ".join(f"sum(weight * {value})" for value in summands) + ")"
    )

    def evaluate(coefficients: np.ndarray) -> list[Derivatives]:
        beta = ", ".join(
            f"double('{value}')" for value in coefficients.ravel().tolist()
        )
        totals = np.zeros((len(features), len(summands)))
        scored = (
            examples.selectExpr("*", f"array({beta}) AS beta")
            .selectExpr("*", f"{logit} AS logit")
            .selectExpr("*", f"{probability('logit')} AS chance")
        )
        for model_index, values in scored.groupBy("fit").agg(totals_expr).collect():
            totals[model_index] = values
        hessians = np.empty((len(totals), width, width))
        hessians[:, *upper_indices] = hessians[:, *upper_indices[::-1]] = totals[
            :, width + 2 :
        ]
        return list(zip(totals[:, 0], totals[:, 1], totals[:, 2 : width + 2], hessians))

    return _fit_newton_raphson(evaluate, features)


def fit_logistic(
    df: DataFrame, models: Sequence[tuple[Sequence[str], str]]
) -> list[LogisticFit]:
    """Fit one model per (features, boolean label) pair on all of ``df``, which must have no nulls.

    ``df`` is scanned once per iteration, so it should be materialized.
    """
    max_features = max(len(features) for features, _ in models)

    def build_example_sql(model_index: int, features: Sequence[str], label: str) -> str:
        values = [*features, *["0"] * (max_features - len(features))]
        columns = "".join(
            f", double({value}) AS x{i}" for i, value in enumerate(values, 1)
        )
        return f"struct({model_index} AS fit, {label} AS label, 1D AS weight{columns})"

    example_structs = ", ".join(
        build_example_sql(i, *model) for i, model in enumerate(models)
    )
    examples = df.selectExpr(f"inline(array({example_structs}))")
    return _fit_distributed(examples, [features for features, _ in models])


def score_with_coefficients(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], coefficients: DataFrame
) -> DataFrame:
    """Compute each row's ``probability`` from coefficients keyed by ``model_no`` and ``term``.

    The probability is null if any of the model's features or coefficients is null.
    """
    terms = ["intercept", *features]
    term_values = df.withColumn("intercept", F.lit(1.0)).unpivot(
        list(keys), terms, "term", "value"
    )
    logit = "if(count(value * coefficient) = count(*), sum(value * coefficient), NULL)"
    return (
        lookup_join(term_values, coefficients, ["term"], "inner")
        .groupBy(*keys, "model_no")
        .agg(F.expr(f"{probability(logit)} AS probability"))
    )


def fit_logistic_per_subject(
    df: DataFrame, feature: str, label: str, task_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Fit a single-feature logistic regression on a boolean label for each participant.

    ``status`` is 'one_class' or 'separated' if no estimate exists, 'not_converged' if the solver
    did not converge, and 'ok' otherwise. Participants with up to ``task_rows`` distinct examples
    are fitted within one task; the others use the distributed solver.
    """
    examples = materialize(
        df.groupBy(
            "subject_id", F.expr(f"{feature} AS x1"), F.expr(f"{label} AS label")
        ).agg(F.expr("count(*) AS weight"))
    )
    positive_x = "if(label, x1, NULL)"
    negative_x = "if(label, NULL, x1)"
    subjects = materialize(
        examples.groupBy("subject_id").agg(
            F.expr("sum(weight) AS n_rows"),
            F.expr("sum(if(label, weight, 0)) AS n_high"),
            F.expr(f"""CASE WHEN bool_and(label) OR NOT bool_or(label) THEN 'one_class'
                    WHEN min({positive_x}) >= max({negative_x}) OR max({positive_x}) <= min({negative_x}) THEN 'separated'
                    ELSE 'ok' END AS status"""),
            F.expr(f"count(*) > {task_rows} AS large"),
        )
    )
    eligible_subjects = subjects.filter("status = 'ok'")
    single_task_examples = select_cohort(
        examples, eligible_subjects.filter("NOT large")
    )
    schema = "intercept double, slope double, converged boolean"
    fits = [map_groups(single_task_examples, SUBJECT_KEY, _fit_subject_kernel, schema)]
    for batch in split_into_batches(
        eligible_subjects.filter("large"), "subject_id", _FITS_PER_PASS
    ):
        if subject_ids := [row.subject_id for row in batch.collect()]:
            fits.append(_fit_subjects_distributed(examples, subject_ids))
    return (
        subjects.join(union_all(fits), "subject_id", "left")
        .withColumn("status", F.expr("if(NOT converged, 'not_converged', status)"))
        .drop("large", "converged")
    )


def _fit_subject_kernel(examples: Arrays) -> KernelOutput:
    design = np.column_stack([np.ones(len(examples["x1"])), examples["x1"]])
    label = examples["label"]
    weight = examples["weight"]

    def evaluate(coefficients: np.ndarray) -> list[Derivatives]:
        logit = design @ coefficients[0]
        prob = np.exp(-np.logaddexp(0, -logit))
        loss = weight @ np.logaddexp(0, np.where(label, -logit, logit))
        hessian = (weight * prob * (1 - prob) * design.T) @ design
        return [(weight.sum(), loss, (weight * (label - prob)) @ design, hessian)]

    (fit,) = _fit_newton_raphson(evaluate, [["x1"]])
    yield dict(zip(("intercept", "slope"), fit.coefficients), converged=fit.converged)


def _fit_subjects_distributed(examples: DataFrame, subject_ids: list[int]) -> DataFrame:
    model_index = (
        F.array_position(F.lit(subject_ids), F.col("subject_id")).cast("int") - 1
    )
    batch_examples = examples.filter(F.col("subject_id").isin(subject_ids)).withColumn(
        "fit", model_index
    )
    fits = _fit_distributed(batch_examples, [["x1"]] * len(subject_ids))
    intercepts, slopes = zip(*(fit.coefficients for fit in fits))
    converged = [fit.converged for fit in fits]
    columns = {
        "subject_id": subject_ids,
        "intercept": intercepts,
        "slope": slopes,
        "converged": converged,
    }
    return examples.sparkSession.createDataFrame(pa.table(columns))
