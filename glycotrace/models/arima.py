"""ARIMA models fitted by conditional least squares, one per participant.

A single-chunk series is fitted within one task. For longer series, each optimizer iteration makes
one pass over the chunks and merges their small summaries by propagating residuals from each chunk
to the next. Both paths minimise the same exact sum of squares with the same iterations.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, fields
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycotrace.functions.values import finite_or_null
from glycotrace.models.arma_steps import (
    OVERFLOW,
    SEARCHING,
    Search,
    merge_chunk_summaries,
    search_orders,
    summarize_chunk,
    invert_moving_average,
)
from glycotrace.models.lagged import count_chunks, lag_matrix
from glycotrace.operators.diagnostics import KPSS_CRITICAL, kpss
from glycotrace.operators.kernels import (
    Arrays,
    KernelOutput,
    map_cogroups,
    map_groups,
    pack_groups,
    records,
    spread,
    unpack_matrices,
)
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.selection import deduplicate_by_precedence, union_all
from glycotrace.operators.series import CHUNK, CHUNK_KEY, overlapping_chunks, with_lags
from glycotrace.storage.scratch import materialize

MAX_DIFFERENCES = 2
READINGS_PER_PARAMETER = 3
# Holds over seven months of readings while using only a few megabytes per task.
CHUNK_ROWS = 65_536

_SERIES_KEYS = ["subject_id", "n", "d"]
_MODEL_KEYS = [*_SERIES_KEYS, "p", "q"]
_SEARCH_STATE_SCHEMA = f"{Search.SCHEMA}, history array<double>"
_PERFECT_MSE = 1e-18


@dataclass(frozen=True)
class Arima:
    """A fitted model: differences = constant + ar * lagged differences + ma * lagged residuals."""

    d: int
    constant: float
    ar: np.ndarray
    ma: np.ndarray

    def _level_polynomial(self) -> np.ndarray:
        return np.convolve(np.append(1, -self.ar), np.poly(np.ones(self.d)))

    def errors(self, values: np.ndarray, initial_errors: np.ndarray) -> np.ndarray:
        """Return the one-step residuals after ``initial_errors``, or NaN where lags are missing."""
        polynomial = self._level_polynomial()
        errors = np.full(len(values), np.nan)
        if len(values) >= len(polynomial):
            ar_residuals = np.convolve(values, polynomial, "valid") - self.constant
            filtered = invert_moving_average(self.ma, ar_residuals, initial_errors)
            errors[len(polynomial) - 1 :] = filtered[len(initial_errors) :]
        return errors

    def forecast(
        self, history: np.ndarray, errors: np.ndarray, offset: int, steps: int
    ) -> np.ndarray:
        """Forecast ``steps`` values, skipping ``offset`` steps after ``history`` and ``errors``."""
        level_ar = np.append(-self._level_polynomial()[1:], 0)
        state = np.concatenate([history[::-1][: len(level_ar)], errors[::-1], [1]])
        transition = np.eye(len(state), k=-1)
        transition[[len(level_ar), -1]] = 0
        transition[-1, -1] = 1
        transition[0] = [*level_ar, *self.ma, self.constant]
        state = np.linalg.matrix_power(transition, offset) @ state
        forecasts = np.empty(steps)
        for step in range(steps):
            state = transition @ state
            forecasts[step] = state[0]
        return forecasts


def fit_orders(
    series: DataFrame,
    orders: Sequence[tuple[int, int]],
    target: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Fit every ``(p, q)`` order to each series, using its differencing order ``d``.

    All orders are fitted on the same rows, and ``squares`` is their exact residual sum of squares.
    ``status`` is 'ok', 'step_limit' if the fit was still improving at the last iteration, or
    'overflow' if the values are too large to square, in which case all coefficients are zero.
    """
    max_p = max(p for p, _ in orders)
    lookback = max_p + MAX_DIFFERENCES
    if np.min(orders) < 0 or chunk_rows <= lookback:
        raise ValueError(
            f"orders must not be negative, and chunks must exceed {lookback} rows"
        )

    def build_design(rows: Arrays) -> tuple[np.ndarray, np.ndarray]:
        d = rows["d"][0]
        values = np.pad(rows[target], (lookback, 0), "edge")
        design = np.insert(lag_matrix(np.diff(values, d), max_p), 1, d == 0, axis=1)[
            lookback - d :
        ]
        fit_mask = rows["pos"] >= max(rows[CHUNK][0] * chunk_rows, max_p + d)
        return design[fit_mask], values[-lookback - 1 :]

    def fit_single_chunk(rows: Arrays) -> KernelOutput:
        design, history = build_design(rows)
        for search in search_orders(design, orders):
            yield {**vars(search), "history": history}

    def summarize_trials(rows: Arrays, trials: Arrays) -> KernelOutput:
        design, history = build_design(rows)
        for record in records(trials):
            summary = summarize_chunk(design, record["trial"], record["p"])
            yield {**record, **summary, "history": history}

    chunks = overlapping_chunks(
        series.select(*_SERIES_KEYS, "pos", target), lookback, 0, chunk_rows
    )
    short_series = pack_groups(
        spread(chunks.filter(f"n <= {chunk_rows}"), "subject_id"),
        [*_SERIES_KEYS, CHUNK],
    )
    fits = map_groups(
        short_series,
        _SERIES_KEYS,
        fit_single_chunk,
        f"p int, q int, {_SEARCH_STATE_SCHEMA}",
        ["pos"],
    )
    if count_chunks(series, chunk_rows) > 1:
        long_series = materialize(
            pack_groups(chunks.filter(f"n > {chunk_rows}"), [*_SERIES_KEYS, CHUNK])
        )
        fits = fits.unionByName(
            _search_across_chunks(long_series, orders, summarize_trials, chunk_rows)
        )
    coefficient_exprs = (
        "best[0] AS constant",
        "slice(best, 2, p) AS ar",
        "slice(best, p + 2, q) AS ma",
    )
    diagnostic_columns = ("status", "steps", "squares")
    return fits.selectExpr(
        *_MODEL_KEYS, *diagnostic_columns, *coefficient_exprs, "end_errors", "history"
    )


def _search_across_chunks(
    chunks: DataFrame, orders, summarize_trials, chunk_rows: int
) -> DataFrame:
    """Optimize all multi-chunk series and orders together, materializing one pass per iteration."""

    def init_searches(_: Arrays) -> KernelOutput:
        return ({**vars(Search.start(p, q)), "history": None} for p, q in orders)

    def advance_search(summaries: Arrays, searches: Arrays) -> KernelOutput:
        search = Search(*(searches[field.name][0] for field in fields(Search)))
        width = search.p + 2 + search.q * (search.q + 2)
        serialized = zip(summaries["factor"], summaries["tail"])
        matrices = [
            (unpack_matrices([factor], width), unpack_matrices([tail], width))
            for factor, tail in serialized
        ]
        search.step(*merge_chunk_summaries(matrices, search.p, search.q))
        yield {**vars(search), "history": summaries["history"][-1]}

    long_series = chunks.select(*_SERIES_KEYS).distinct()
    searches = materialize(
        map_groups(
            long_series,
            _SERIES_KEYS,
            init_searches,
            f"p int, q int, {_SEARCH_STATE_SCHEMA}",
        )
    )
    is_active = F.col("status") == SEARCHING
    while not (active := searches.filter(is_active)).isEmpty():
        chunk_index_expr = f"explode(sequence(0L, (n - 1) div {chunk_rows})) AS {CHUNK}"
        trials = active.selectExpr(*_MODEL_KEYS, "trial", chunk_index_expr)
        schema = "p int, q int, factor binary, tail binary, history array<double>"
        summaries = map_cogroups(
            chunks, trials, [*_SERIES_KEYS, CHUNK], summarize_trials, schema, ["pos"]
        )
        updated = map_cogroups(
            summaries,
            active,
            _MODEL_KEYS,
            advance_search,
            _SEARCH_STATE_SCHEMA,
            [CHUNK],
        )
        searches = materialize(searches.filter(~is_active).unionByName(updated))
    return searches


def fit_training_rows(
    series: DataFrame,
    order: tuple[int, int, int],
    target: str = "glucose",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Run ``fit_orders`` for a single order on the first ``n_train`` rows of each series."""
    p, d, q = order
    if not 0 <= d <= MAX_DIFFERENCES:
        raise ValueError(f"d must be 0 to {MAX_DIFFERENCES}")
    training = series.filter("pos < n_train").withColumns(
        {"n": F.col("n_train"), "d": F.lit(d)}
    )
    return fit_orders(training, [(p, q)], target, chunk_rows)


def predict_arima(
    series: DataFrame,
    order: tuple[int, int, int],
    target: str = "glucose",
    chunk_rows: int = CHUNK_ROWS,
    fits: DataFrame | None = None,
) -> DataFrame:
    """Fit on each series' first ``n_train`` rows only, and return ``predicted`` for every row.

    Training rows get one-step predictions and later rows a recursive forecast. ``ar`` and ``ma``
    hold the coefficients. ``series`` needs ``subject_id``, ``pos``, ``n``, ``n_train`` and ``ts``.
    Predictions that overflow a double are null, which only happens with extreme values or training
    data that requires an explosive model. Pass ``fits`` to reuse ``fit_training_rows`` output.
    """
    p, d, q = order

    def predict_chunk(rows: Arrays, fits: Arrays) -> KernelOutput:
        (fit,) = records(fits)
        model = Arima(d, fit["constant"], fit["ar"], fit["ma"])
        train_values = rows[target][rows["pos"] < fit["n"]]
        offset = max(int(rows["pos"][0] - fit["n"]), 0)
        steps = len(rows["pos"]) - len(train_values)
        forecasts = model.forecast(fit["history"], fit["last_errors"], offset, steps)
        predicted = np.concatenate(
            [train_values - model.errors(train_values, fit["first_errors"]), forecasts]
        )
        columns = {"known": rows["pos"] < fit["n"], "predicted": predicted, **rows}
        in_chunk = rows["pos"] // chunk_rows == rows[CHUNK]
        yield {
            **{name: values[in_chunk] for name, values in columns.items()},
            **vars(model),
        }

    chunk_ids = series.filter(f"pos % {chunk_rows} = 0")
    chunk_ids = chunk_ids.selectExpr("subject_id", f"pos div {chunk_rows} AS {CHUNK}")
    boundary_errors = f"concat(array_repeat(0D, {q}), end_errors)"
    fits = (
        (fits or fit_training_rows(series, order, target, chunk_rows))
        .join(chunk_ids, "subject_id")
        .withColumn(
            "first_errors",
            F.expr(f"slice({boundary_errors}, int({CHUNK} * {q} + 1), {q})"),
        )
        .withColumn(
            "last_errors",
            F.expr(f"slice({boundary_errors}, size(end_errors) + 1, {q})"),
        )
        .drop("end_errors")
    )
    chunks = overlapping_chunks(series, p + d, chunk_rows=chunk_rows)
    chunks = pack_groups(chunks.select(*CHUNK_KEY, "pos", "ts", target), CHUNK_KEY)
    schema = f"""ts timestamp_ntz, known boolean, {target} double, predicted double,
        ar array<double>, ma array<double>"""
    return (
        map_cogroups(chunks, fits, CHUNK_KEY, predict_chunk, schema, ["pos"])
        .withColumn("predicted", finite_or_null("predicted"))
        .withColumn("split", F.expr("if(known, 'train', 'test')"))
        .select("subject_id", "ts", "split", target, "predicted", "ar", "ma")
    )


def select_differencing_order(
    series: DataFrame, target: str, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Select the differencing order ``d`` for each series using the KPSS stationarity test."""
    differences = (
        with_lags(series, {target: [1]}, chunk_rows=chunk_rows)
        .filter("pos > 0")
        .selectExpr(
            "subject_id",
            "pos - 1 pos",
            "n - 1 n",
            f"{target} - {target}_lag_1 AS change",
        )
    )
    level_kpss = kpss(series, target, chunk_rows).withColumnRenamed(
        "kpss", "kpss_level"
    )
    difference_kpss = kpss(differences, "change", chunk_rows).withColumnRenamed(
        "kpss", "kpss_change"
    )
    d = f"if(kpss_level > {KPSS_CRITICAL}, if(kpss_change > {KPSS_CRITICAL}, 2, 1), 0)"
    return level_kpss.join(difference_kpss, "subject_id", "left").withColumn(
        "d", F.expr(d)
    )


def select_orders(
    series: DataFrame,
    max_p: int = 5,
    max_q: int = 5,
    target: str = "glucose",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Select each series' ``d`` by the KPSS test, then the ``p`` and ``q`` with the lowest AIC.

    ``aic`` is null for a perfect fit. ``status`` comes from ``fit_orders``, or is 'too_short' with
    fewer than ``READINGS_PER_PARAMETER`` values per parameter of the largest model. Series that are
    too short or overflow still get a row, with null model columns.
    """
    has_enough_rows = F.col("n") >= READINGS_PER_PARAMETER * (max_p + max_q + 2)
    kpss_results = materialize(select_differencing_order(series, target, chunk_rows))
    eligible_series = lookup_join(
        series.filter(has_enough_rows), kpss_results.select("subject_id", "d")
    )
    orders = list(product(range(max_p + 1), range(max_q + 1)))
    fits = materialize(fit_orders(eligible_series, orders, target, chunk_rows))

    n_obs = F.col("n") - max_p - F.col("d")
    variance = F.greatest("mse", F.lit(_PERFECT_MSE))
    aic = n_obs * (F.log(2 * math.pi * variance) + 1) + F.expr(
        "2 * (p + q + int(d = 0) + 1)"
    )
    scored = (
        fits.filter(F.col("status") != OVERFLOW)
        .withColumn("mse", F.col("squares") / n_obs)
        .withColumn("aic", aic)
        .drop("steps", "squares", "end_errors", "history")
    )
    best_fits = deduplicate_by_precedence(
        scored, ["subject_id"], -F.col("aic"), -F.col("p"), -F.col("q")
    )
    results = [
        best_fits.withColumn("aic", F.when(F.col("mse") > _PERFECT_MSE, F.col("aic"))),
        fits.filter(F.col("status") == OVERFLOW)
        .select("subject_id", "n", "status")
        .distinct(),
        series.filter(~has_enough_rows & (F.col("pos") == 0)).selectExpr(
            "subject_id", "n", "'too_short' AS status"
        ),
    ]
    deduplicated = deduplicate_by_precedence(
        union_all(results), ["subject_id"], F.isnotnull("p")
    )
    return deduplicated.join(kpss_results.drop("d"), "subject_id", "left")
