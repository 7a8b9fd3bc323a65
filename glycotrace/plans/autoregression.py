"""Jobs that forecast each participant's glucose with univariate autoregressive models."""

from pyspark.sql import DataFrame, SparkSession

from glycotrace.models import ar1, arima
from glycotrace.operators import splits
from glycotrace.operators.diagnostics import READINGS_PER_DAY
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.series import number_by_time
from glycotrace.plans.forecast_data import TRAINING_DAYS
from glycotrace.plans.study import Study, Subjects
from glycotrace.storage.scratch import materialize


def ar1_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training_days: int = TRAINING_DAYS,
    steps: int = READINGS_PER_DAY,
    subjects: Subjects = None,
) -> DataFrame:
    """Fit an AR(1) model to each participant's training readings and forecast ``steps`` ahead."""
    study = Study(spark, data_dir, output_dir, subjects)
    readings = splits.split_by_time(study.stored_readings(), training_days)
    actuals = (
        number_by_time(readings.filter("split = 'test'"))
        .filter(f"pos < {steps}")
        .selectExpr("subject_id", "int(pos + 1) AS step", "glucose AS actual")
    )
    forecasts = ar1.ar1_forecasts(
        ar1.forecast_ar1(readings.filter("split = 'train'")), steps
    )
    return study.report(
        "ar1_forecast", forecasts.join(actuals, ["subject_id", "step"], "left")
    )


def arima_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    order: tuple[int, int, int] = (4, 1, 2),
    training_days: int = TRAINING_DAYS,
    subjects: Subjects = None,
) -> DataFrame:
    """Fit ARIMA to glucose and return one-step in-sample predictions and a test-period forecast.

    Participants with less than a day's worth of training readings are excluded. The output table
    ``arima_fits`` holds each model with its training error, and a ``status`` that is 'step_limit'
    if the optimizer reached its iteration limit before converging.
    """
    study = Study(spark, data_dir, output_dir, subjects)
    readings = study.stored_readings()
    train_sizes = splits.training_sizes(readings, training_days).filter(
        f"n_train >= {READINGS_PER_DAY}"
    )
    numbered = number_by_time(readings)
    series = materialize(lookup_join(numbered, materialize(train_sizes), how="inner"))
    fits = materialize(arima.fit_training_rows(series, order))
    fit_summary = (
        "n AS n_train",
        "status",
        "steps",
        "try_divide(squares, n - p - d) AS mse",
    )
    study.report(
        "arima_fits",
        fits.selectExpr("subject_id", *fit_summary, "constant", "ar", "ma"),
    )
    return study.report("arima_forecast", arima.predict_arima(series, order, fits=fits))


def arima_order_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_p: int = 5,
    max_q: int = 5,
    subjects: Subjects = None,
) -> DataFrame:
    """Choose each participant's ARIMA order by the KPSS stationarity test and the AIC.

    Returns one row per participant with at least one reading. Its ``status`` indicates whether the
    search converged, or why no model was fitted.
    """
    study = Study(spark, data_dir, output_dir, subjects)
    series = materialize(number_by_time(study.stored_readings()))
    detail_cols = ("aic", "mse", "kpss_level", "kpss_change", "constant", "ar", "ma")
    orders = arima.select_orders(series, max_p, max_q).selectExpr(
        "subject_id", "n AS n_readings", "status", "p", "d", "q", *detail_cols
    )
    return study.report("arima_order_search", orders)
