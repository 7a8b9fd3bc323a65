"""Ordinary least squares for any number of groups of any size.

The triangular factor of a QR decomposition is a small matrix with the same least-squares solutions
as the original rows, and stacked factors can be factored again (TSQR). Each task therefore
reduces its rows to one small factor per group, and only factors are shuffled. Unlike the normal
equations, this does not square the condition number.
"""

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycotrace.models.estimators import (
    Learner,
    fold_errors,
    out_of_fold_predictions,
    with_mean_rmse,
)
from glycotrace.operators.kernels import (
    Arrays,
    KernelOutput,
    map_groups,
    schema_with_keys,
    unpack_matrices,
)
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.selection import drop_null_rows, union_all
from glycotrace.operators.series import SUBJECT_KEY
from glycotrace.storage.scratch import materialize

# Singular values below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-10

Predictor = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes training and validation DataFrames, each with ``subject_id`` and ``fold``, and returns the
validation rows with a ``predicted`` column."""

Model = Sequence[str] | Learner | Predictor
"""A linear model's features (empty for intercept-only), a single-node learner or a Spark model."""


def triangular_factor(*matrices: np.ndarray) -> np.ndarray:
    """Return the R factor of the QR decomposition of the stacked matrices."""
    return np.linalg.qr(np.concatenate(matrices), mode="r")


def solve_nested_models(
    system: np.ndarray, sizes: Iterable[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regress the last column on the first ``size`` columns, for each size below the row count.

    Yields the minimum-norm solution and, per term, ``sqrt(RSS * diag(inv(X'X)))``, where RSS is the
    residual sum of squares. The per-term values are NaN if X is rank-deficient. All sizes share one
    factor and one inverse, because their leading blocks are those of the smaller systems.
    """
    factor = triangular_factor(system)
    regressors, target = factor[:, :-1], factor[:, -1]
    pivots = np.abs(np.diagonal(regressors))
    n_independent = np.cumprod(
        pivots > RANK_TOLERANCE * np.maximum.accumulate(pivots)
    ).sum()
    leading_block = regressors[:n_independent, :n_independent]
    inverse = np.linalg.inv(leading_block)
    variances = np.cumsum(np.square(inverse), axis=1)
    # The product of the two norms bounds the condition number, which usually avoids an SVD.
    well_conditioned = (
        np.square(leading_block).sum(axis=0).cumsum() * variances.sum(axis=0)
        < RANK_TOLERANCE**-2
    )
    for size in sizes:
        if size <= n_independent and well_conditioned[size - 1]:
            solution = inverse[:size, :size] @ target[:size]
            rank = size
        else:
            submatrix = regressors[:size, :size]
            solution, _, rank, _ = np.linalg.lstsq(
                submatrix, target[:size], rcond=RANK_TOLERANCE
            )
        if size <= min(rank, n_independent):
            yield solution, np.sqrt(
                target[size:] @ target[size:] * variances[:size, size - 1]
            )
        else:
            yield solution, np.full(size, np.nan)


def _solve_with_intercept(system: np.ndarray) -> tuple[np.ndarray, bool]:
    """Solve (1, features, target) for the intercept and minimum-norm slopes; flag uniqueness."""
    factor = triangular_factor(system)
    if not np.isfinite(factor).all():
        return np.full(system.shape[1] - 1, np.nan), False
    # Dropping the first row leaves the factor of the mean-centered columns.
    features = factor[1:, 1:-1]
    target = factor[1:, -1]
    slopes, rank = np.zeros(features.shape[1]), 0
    if features.size:
        norms = np.linalg.norm(factor[:, 1:-1], axis=0)
        rank = np.linalg.matrix_rank(
            features / np.where(norms > 0, norms, 1), RANK_TOLERANCE
        )
        u, singular_values, vt = np.linalg.svd(features, full_matrices=False)
        slopes = (target @ u[:, :rank] / singular_values[:rank]) @ vt[:rank]
    intercept = (factor[0, -1] - factor[0, 1:-1] @ slopes) / factor[0, 0]
    return np.append(intercept, slopes), rank == len(slopes)


def _partial_factors(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` and the ``factor`` of (1, ``columns``) per partition and group."""
    keys, columns = list(keys), list(columns)

    def to_pandas(groups: dict) -> pd.DataFrame:
        records = [
            (*key, count, factor.tobytes()) for key, (count, factor) in groups.items()
        ]
        return pd.DataFrame(records, columns=[*keys, "n_rows", "factor"])

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = {}
        for batch in batches:
            design = np.column_stack(
                [np.ones(len(batch)), batch[columns].to_numpy(float)]
            )
            for key, row_indices in batch.groupby(keys, sort=False).indices.items():
                key = key if isinstance(key, tuple) else (key,)
                count, factor = groups.get(key, (0, design[:0]))
                groups[key] = count + len(row_indices), triangular_factor(
                    factor, design[row_indices]
                )
            # Flush the factors early to bound memory use in partitions with many groups.
            if len(groups) > len(batch):
                yield to_pandas(groups)
                groups = {}
        if groups:
            yield to_pandas(groups)

    df = drop_null_rows(df.select(*keys, *columns))
    schema = schema_with_keys(df, keys, "n_rows bigint, factor binary")
    return df.mapInPandas(reduce_partition, schema)


def fit_linear(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Fit OLS per group, returning ``n_rows``, ``coefficients`` (intercept first) and ``unique``.

    Rows with nulls are skipped. If the solution is not unique, minimum-norm slopes are returned.
    """
    width = len(features) + 2

    def solve_group(partials: Arrays) -> KernelOutput:
        coefficients, is_unique = _solve_with_intercept(
            unpack_matrices(partials["factor"], width)
        )
        yield {
            "n_rows": partials["n_rows"].sum(),
            "coefficients": coefficients,
            "unique": is_unique,
        }

    factors = _partial_factors(df, keys, [*features, target])
    schema = "n_rows bigint, coefficients array<double>, `unique` boolean"
    return map_groups(factors, keys, solve_group, schema)


def explode_coefficients(fits: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per fit and ``term``; ``coefficient`` is null if the fit is not unique."""
    return (
        fits.select(
            "*", F.posexplode(F.lit(["intercept", *features])).alias("place", "term")
        )
        .withColumn("coefficient", F.expr("if(`unique`, coefficients[place], NULL)"))
        .drop("place", "coefficients", "unique")
    )


def with_predictions(
    df: DataFrame,
    fits: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
) -> DataFrame:
    """Add ``predicted`` and ``residual`` columns using each group's fitted model."""
    terms = (
        F.expr(f"coefficients[{i}] * {name}") for i, name in enumerate(["1", *features])
    )
    return (
        lookup_join(df, materialize(fits.select(*keys, "coefficients")), keys)
        .select(*df.columns, reduce(operator.add, terms).alias("predicted"))
        .withColumn("residual", F.expr(f"{target} - predicted"))
    )


def fit_lines(
    df: DataFrame, keys: Sequence[str], feature: str, target: str
) -> DataFrame:
    """Fit a ``slope`` and ``intercept`` per group; both are null if the feature is constant."""
    has_variance = f"max({feature}) - min({feature}) >= 1e-9"
    slope = f"try_divide(covar_pop({feature}, {target}), var_pop({feature}))"
    return (
        drop_null_rows(df, [feature, target])
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"if({has_variance}, {slope}, NULL) AS slope"),
            F.expr(
                f"if({has_variance}, avg({target}) - {slope} * avg({feature}), NULL) AS intercept"
            ),
        )
    )


def cross_validate(
    df: DataFrame, n_folds: int, target: str, models: Mapping[str, Model]
) -> DataFrame:
    """Compute each model's error per participant and ``fold``, training on their other folds.

    All linear models are fitted and scored from one factor per fold, so the rows are read once.
    """
    linear_models, scores = {}, []
    other_folds = F.expr(f"explode(array_remove(sequence(0, {n_folds - 1}), fold))")
    for name, model in models.items():
        if isinstance(model, Learner):
            predictions = out_of_fold_predictions(df, n_folds, target, model)
        elif callable(model):
            predictions = model(df.withColumn("fold", other_folds), df)
        else:
            linear_models[name] = model
            continue
        scores.append(fold_errors(predictions, target).withColumn("model", F.lit(name)))
    if linear_models:
        scores.append(_score_linear_models(df, target, linear_models))
    errors = union_all(scores).select(
        "subject_id", "model", "fold", "n_validation", "mse"
    )
    return with_mean_rmse(errors, "subject_id", "model")


def _score_linear_models(
    df: DataFrame, target: str, models: Mapping[str, Sequence[str]]
) -> DataFrame:
    features = list(
        dict.fromkeys(name for subset in models.values() for name in subset)
    )
    width = len(features) + 2
    column_indices = {
        m: [0, *(features.index(f) + 1 for f in subset), -1]
        for m, subset in models.items()
    }

    def score_folds(partials: Arrays) -> KernelOutput:
        for fold in np.unique(partials["fold"]):
            is_held_out = partials["fold"] == fold
            training, validation = (
                unpack_matrices(partials["factor"][mask], width)
                for mask in (~is_held_out, is_held_out)
            )
            errors = []
            for columns in column_indices.values():
                coefficients, _ = _solve_with_intercept(training[:, columns])
                errors.append(validation[:, columns] @ np.append(coefficients, -1))
            n_validation = partials["n_rows"][is_held_out].sum()
            mse = np.square(errors).sum(axis=1) / n_validation
            yield {
                "model": list(column_indices),
                "fold": fold,
                "n_validation": n_validation,
                "mse": mse,
            }

    factors = _partial_factors(df, ["subject_id", "fold"], [*features, target])
    schema = "model string, fold int, n_validation bigint, mse double"
    return map_groups(factors, SUBJECT_KEY, score_folds, schema)
