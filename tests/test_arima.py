"""Test autoregressive models and series diagnostics against their definitions and simulated data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from glycotrace.models import arima, arma_steps
from glycotrace.models.least_squares import triangular_factor
from glycotrace.operators import diagnostics
from glycotrace.plans import autoregression, profiles
from glycotrace.storage.table import Table
from tests.brute_force import column_values
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    group_rows,
    records,
    to_sorted_tuples,
)

SERIES_SCHEMA = "subject_id bigint, pos bigint, n bigint, n_train bigint, ts timestamp_ntz, glucose double"


def simulate_arima(ar, ma, d: int, n: int, seed: int = 6) -> np.ndarray:
    shocks, values = np.random.default_rng(seed).normal(size=n), np.zeros(n)
    for t in range(5, n):
        values[t] = shocks[t] + sum(c * values[t - lag] for lag, c in enumerate(ar, 1))
        values[t] += sum(c * shocks[t - lag] for lag, c in enumerate(ma, 1))
    for _ in range(d):
        values = np.cumsum(values)
    return 100 + values


def create_series_df(spark, *subject_series: np.ndarray):
    rows = [
        (
            subject,
            t,
            len(values),
            len(values) * 2 // 3,
            at("00:00").replace(microsecond=t),
            value,
        )
        for subject, values in enumerate(subject_series)
        for t, value in enumerate(values.tolist())
    ]
    return create_df(spark, rows, SERIES_SCHEMA)


def check_arima_412(rows: list[dict], allowance: float = 1) -> None:
    """Assert that predictions follow the ARIMA(4, 1, 2) recursion.

    The training MSE must also be at most ``allowance`` times that of a least-squares AR(4) fit
    to the differenced series.
    """
    n_train = sum(row["split"] == "train" for row in rows)
    actual = column_values(rows, "glucose")
    levels = list(actual[:5])
    errors = [0.0] * 5
    expected = [np.nan] * 5
    for t in range(5, len(rows)):
        delta = np.diff(levels[-5:])[::-1] @ rows[t]["ar"] + np.dot(
            errors[:-3:-1], rows[t]["ma"]
        )
        expected.append(levels[-1] + delta)
        levels.append(actual[t] if t < n_train else expected[-1])
        errors.append(levels[-1] - expected[-1])
    assert column_values(rows, "predicted") == pytest.approx(
        expected, rel=1e-8, nan_ok=True
    )

    lags = np.lib.stride_tricks.sliding_window_view(np.diff(actual[:n_train]), 5)
    ar_errors = lags[:, 4] - lags[:, :4] @ np.linalg.lstsq(lags[:, :4], lags[:, 4])[0]
    assert (
        np.mean(np.square(errors[5:n_train]))
        <= allowance * np.mean(ar_errors**2) + 1e-9
    )


def test_arima_forecast(spark, study):
    forecast_df = autoregression.arima_forecast(spark, study.dir)
    series = group_rows(study.expected("glucose_split_by_time"), "subject_id").values()
    eligible = [
        rows for rows in series if sum(row["split"] == "train" for row in rows) >= 288
    ]
    assert_rows_equal(
        forecast_df.drop("predicted", "ar", "ma"), drop_baseline(eligible)
    )
    for rows in group_rows(records(forecast_df), "subject_id", "ts").values():
        check_arima_412(rows)


def test_stored_fits_match_forecast(spark, study, tmp_path):
    forecast_df = autoregression.arima_forecast(spark, study.dir, tmp_path).filter(
        "split = 'train'"
    )
    train_by_subject = group_rows(records(forecast_df), "subject_id", "ts")
    fits = records(Table(spark, f"{tmp_path}/arima_fits").read())
    assert fits and sorted(fit["subject_id"] for fit in fits) == sorted(
        train_by_subject
    )
    for fit in fits:
        rows = train_by_subject[fit["subject_id"]]
        errors = (column_values(rows, "glucose") - column_values(rows, "predicted"))[5:]
        assert (fit["n_train"], fit["ar"], fit["ma"]) == (
            len(rows),
            rows[0]["ar"],
            rows[0]["ma"],
        )
        assert fit["mse"] == pytest.approx(np.mean(errors**2), abs=1e-9)
        assert fit["status"] == "ok" or fit["steps"] == arma_steps.MAX_STEPS


def test_search_reports_step_limit_when_not_converged(monkeypatch):
    monkeypatch.setattr(arma_steps, "MAX_STEPS", 3)
    design = np.column_stack([simulate_arima([], [-0.9], 0, 500) - 100, np.zeros(500)])
    search = arma_steps.Search.start(0, 1)
    while search.status == arma_steps.SEARCHING:
        system = arma_steps.build_zero_state_system(design, search.trial, 0)
        search.step(triangular_factor(system[1:]), system[-1:, 0])
    assert (search.status, search.steps) == ("step_limit", 3)


def drop_baseline(series) -> list[dict]:
    return [
        {k: v for k, v in row.items() if k != "baseline"}
        for rows in series
        for row in rows
    ]


@pytest.mark.parametrize("chunk_rows", [100, 10_000])
def test_arima_handles_edge_case_series_across_chunk_sizes(spark, chunk_rows):
    steps = np.arange(1500.0)
    noise = simulate_arima([], [], 0, 1500)
    wave = 100 + 20 * np.sin(steps / 9)
    series_df = create_series_df(
        spark, simulate_arima([0.6], [0.4], 1, 1500), noise, wave, 50 + steps, 0 * steps
    )
    predictions = records(
        arima.predict_arima(series_df, (4, 1, 2), chunk_rows=chunk_rows)
    )
    assert len(predictions) == series_df.count()
    for rows in group_rows(predictions, "subject_id", "ts").values():
        check_arima_412(rows)


def test_fit_is_independent_of_test_period_length(spark):
    exponential = (
        0.05 * 1.025 ** np.arange(300) + 0.01 * simulate_arima([], [], 0, 300) + 99
    )
    rows = [
        (n, t, n, 300, at("00:00").replace(microsecond=t), exponential[min(t, 299)])
        for n in (400, 60_300)
        for t in range(n)
    ]
    predictions_df = arima.predict_arima(
        create_df(spark, rows, SERIES_SCHEMA), (4, 1, 2)
    )
    short_rows, long_rows = group_rows(
        records(predictions_df), "subject_id", "ts"
    ).values()
    check_arima_412(short_rows, allowance=1.05)
    assert (
        len(long_rows) == 60_300
        and [row | {"subject_id": 400} for row in long_rows[:400]] == short_rows
    )


def test_slightly_explosive_fit_is_replaced_by_stable_fit(spark):
    values = simulate_arima([1.004], [], 1, 300, seed=3)
    lags = np.lib.stride_tricks.sliding_window_view(np.diff(values), 5)
    ols_coefficients = np.linalg.lstsq(lags[:, :4], lags[:, 4])[0]
    assert np.abs(np.roots([1, *-ols_coefficients[::-1]])).max() > 1.001
    series_df = create_series_df(spark, np.resize(values, 450))
    predictions = records(arima.predict_arima(series_df, (4, 1, 2)).sort("ts"))
    check_arima_412(predictions, allowance=1.05)
    assert np.abs(np.roots([1, *-np.array(predictions[0]["ar"])])).max() < 1 + 1e-8


def test_overflowing_and_short_series_keep_their_rows(spark):
    valid = simulate_arima([0.5], [], 0, 300)
    series_df = create_series_df(
        spark, valid, np.where(np.arange(300) == 150, np.inf, valid), valid[:3]
    )
    assert arima.predict_arima(series_df, (4, 1, 2)).count() == 603
    statuses = to_sorted_tuples(
        arima.select_orders(series_df, 1, 1), "subject_id", "status"
    )
    assert statuses == [(0, "ok"), (1, "overflow"), (2, "too_short")]


def test_recovers_near_unit_root_ma_across_chunk_sizes(spark):
    series_df = create_series_df(
        spark, simulate_arima([], [-0.99], 1, 6000)
    ).withColumn("d", F.lit(1))
    chunked, unchunked = (
        records(
            arima.fit_orders(series_df, [(0, 1)], "glucose", chunk_rows).drop(
                "end_errors"
            )
        )
        for chunk_rows in (100, 6000)
    )
    assert unchunked[0]["ma"] == pytest.approx([-0.99], abs=0.01)
    assert_rows_equal(chunked, unchunked)


@pytest.mark.parametrize("p, q", [(0, 0), (2, 0), (0, 1), (2, 3)])
def test_merged_chunk_summaries_match_full_series_system(p, q):
    rng = np.random.default_rng(7)
    design = rng.normal(size=(200, 4))
    parameters = rng.uniform(-0.3, 0.3, p + q + 1)
    full_system = arma_steps.build_zero_state_system(design, parameters, p)[q:]
    for col_index, delta in enumerate(1e-7 * np.eye(len(parameters)), 1):
        perturbed = arma_steps.build_zero_state_system(design, parameters + delta, p)[
            q:, 0
        ]
        assert (perturbed - full_system[:, 0]) / 1e-7 == pytest.approx(
            full_system[:, col_index], abs=1e-5
        )
    summaries = [
        arma_steps.summarize_chunk(rows, parameters, p)
        for rows in np.split(design, [2, 90])
    ]
    factor, _ = arma_steps.merge_chunk_summaries(
        [tuple(summary.values()) for summary in summaries], p, q
    )
    assert factor.T @ factor == pytest.approx(full_system.T @ full_system)


def test_recovers_simulated_coefficients(spark):
    series_df = create_series_df(spark, simulate_arima([0.7], [0.4], 0, 9000))
    last_row = records(arima.predict_arima(series_df, (1, 0, 1)).sort("ts"))[-1]
    assert last_row["ar"] + last_row["ma"] == pytest.approx([0.7, 0.4], abs=0.04)
    assert last_row["predicted"] == pytest.approx(100, abs=0.3)


def test_recovers_simulated_orders(spark):
    true_models = [([0.5, -0.4], [], 0), ([], [0.6], 1), ([0.5], [], 2)]
    subject_series = [simulate_arima(*model, 3000) for model in true_models]
    orders_df = arima.select_orders(
        create_series_df(spark, *subject_series, np.full(99, 5.5)), 2, 1, chunk_rows=700
    )
    assert to_sorted_tuples(orders_df, "subject_id", "p", "d", "q") == [
        (0, 2, 0, 0),
        (1, 0, 1, 1),
        (2, 1, 2, 0),
        (3, 0, 0, 0),
    ]


def test_order_search_reports_mse_and_aic_of_selected_model(spark, study):
    series = group_rows(study.expected("glucose_readings"), "subject_id", "ts")
    selected = records(autoregression.arima_order_search(spark, study.dir))
    assert {row["subject_id"]: row["status"] == "too_short" for row in selected} == {
        subject: len(rows) < 36 for subject, rows in series.items()
    }
    for row in (row for row in selected if row["status"] != "too_short"):
        diffs = np.diff(column_values(series[row["subject_id"]], "glucose"), row["d"])
        errors = [0.0] * 5
        for t in range(5, len(diffs)):
            ar_term = np.dot(diffs[t - row["p"] : t][::-1], row["ar"])
            ma_term = np.dot(errors[t - row["q"] :][::-1], row["ma"])
            errors.append(diffs[t] - row["constant"] - ar_term - ma_term)
        assert row["mse"] == pytest.approx(
            np.mean(np.square(errors[5:])), rel=1e-8, abs=1e-12
        )
        if row["aic"] is not None:
            deviance = len(errors[5:]) * (
                np.log(2 * np.pi * np.mean(np.square(errors[5:]))) + 1
            )
            n_parameters = row["p"] + row["q"] + (row["d"] == 0) + 1
            assert row["aic"] == pytest.approx(deviance + 2 * n_parameters, rel=1e-8)
        assert (
            row["mse"]
            <= np.mean(np.square(diffs[5:] - diffs.mean() * (not row["d"]))) + 1e-9
        )


def test_ar1_maximizes_exact_likelihood(spark, study):
    def log_likelihood(x, mu, phi):
        y = x - mu
        sum_squares = (1 - phi**2) * y[0] ** 2 + np.sum((y[1:] - phi * y[:-1]) ** 2)
        return np.log(1 - phi**2) - len(x) * np.log(sum_squares)

    forecasts = group_rows(
        records(autoregression.ar1_forecast(spark, study.dir)), "subject_id", "step"
    )
    for subject, rows in group_rows(
        study.expected("glucose_split_by_time"), "subject_id", "ts"
    ).items():
        x = column_values([row for row in rows if row["split"] == "train"], "glucose")
        assert (subject in forecasts) == (len(x) >= 30 and np.ptp(x) > 0)
        if forecast_rows := forecasts.get(subject):
            mu, phi = forecast_rows[0]["mu"], forecast_rows[0]["phi"]
            # Complex-step differentiation gives the derivative without cancellation error.
            gradient = [
                log_likelihood(x, mu + 1e-20j, phi).imag,
                log_likelihood(x, mu, phi + 1e-20j).imag,
            ]
            assert np.abs(gradient).max() / 1e-20 < 1e-6
            assert all(
                log_likelihood(x, mu, phi) >= log_likelihood(x, mu, r / 50)
                for r in range(-49, 50)
            )
            expected = mu + phi ** np.arange(1, 289) * (x[-1] - mu)
            assert column_values(forecast_rows, "forecast") == pytest.approx(expected)
            test_values = [row["glucose"] for row in rows[len(x) :]] + [None] * 288
            assert [row["actual"] for row in forecast_rows] == test_values[:288]


def test_partial_autocorrelation_matches_levinson_recursion(spark, study):
    reading_counts = {
        row["subject_id"]: row["n_readings"]
        for row in study.expected("glucose_percentiles")
    }
    expected = []
    for subject, rows in group_rows(
        study.expected("glucose_autocorrelation"), "subject_id", "lag_no"
    ).items():
        if reading_counts[subject] >= 32 and rows[0]["acf"] is not None:
            acf = column_values(rows, "acf")
            weights = np.zeros(0)
            expected.append(
                {"subject_id": subject, "lag_no": 0, "pacf": 1.0, "band": 0.0}
            )
            for k in range(1, 16):
                pacf = (acf[k] - weights @ acf[1:k][::-1]) / (1 - weights @ acf[1:k])
                weights = np.append(weights - pacf * weights[::-1], pacf)
                band = 1.959964 / np.sqrt(reading_counts[subject])
                expected.append(
                    {"subject_id": subject, "lag_no": k, "pacf": pacf, "band": band}
                )
    assert_rows_equal(
        profiles.glucose_partial_autocorrelation(spark, study.dir), expected
    )


def test_diagnostics_are_independent_of_chunk_size(spark):
    series_df = create_series_df(
        spark, simulate_arima([0.9], [], 0, 300), np.arange(1.0, 6)
    )
    acf_df = diagnostics.autocorrelation(series_df, "glucose", 40, chunk_rows=17)
    assert_rows_equal(acf_df, diagnostics.autocorrelation(series_df, "glucose", 40))
    short_series_acf = to_sorted_tuples(
        acf_df.filter("subject_id = 1"), "lag_no", "acf"
    )
    assert [acf for _, acf in short_series_acf] == pytest.approx(
        [1, 0.4, -0.1, -0.4, -0.4]
    )
    components_df = diagnostics.seasonal_decomposition(
        series_df, "glucose", 24, chunk_rows=7
    )
    assert_rows_equal(
        components_df, diagnostics.seasonal_decomposition(series_df, "glucose", 24)
    )


@pytest.mark.parametrize("pattern", [[3, -1, -2], [5, -1, 0, -4]])
def test_decomposition_separates_trend_and_seasonality(spark, pattern):
    trend = 50 + np.arange(24.0)
    seasonal = np.resize(pattern, 24)
    components_df = diagnostics.seasonal_decomposition(
        create_series_df(spark, trend + seasonal), "glucose", len(pattern)
    )
    rows = records(components_df.sort("pos"))
    half_period = len(pattern) // 2
    trend[:half_period] = trend[-half_period:] = np.nan
    assert column_values(rows, "trend") == pytest.approx(trend, nan_ok=True)
    assert column_values(rows, "seasonal") == pytest.approx(seasonal, abs=1e-9)


def test_kpss_statistic(spark):
    values = simulate_arima([0.8], [], 0, 700)
    deviations = values - values.mean()
    lags = int(4 * 7**0.25)
    long_run_sum = deviations @ deviations + sum(
        2 * (1 - k / (lags + 1)) * deviations[k:] @ deviations[:-k]
        for k in range(1, lags + 1)
    )
    expected = np.sum(np.cumsum(deviations) ** 2) / 700 / long_run_sum
    kpss_df = diagnostics.kpss(
        create_series_df(spark, values), "glucose", chunk_rows=90
    )
    assert to_sorted_tuples(kpss_df) == [(0, pytest.approx(expected))]
