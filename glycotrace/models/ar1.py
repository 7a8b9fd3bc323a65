"""First-order autoregressive (AR(1)) models fitted by exact maximum likelihood.

The likelihood depends on a series only through six sufficient statistics, so Spark aggregates each
series to one row and the one-dimensional search runs on those rows.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycotrace.operators.series import partition_by_time, with_previous

# Initial search grid for phi, denser near -1 and 1, where the likelihood changes fastest.
_GRID = np.tanh(np.linspace(-16, 16, 257))
_BISECTIONS = 52


def _maximize_likelihood(statistics: pd.DataFrame) -> pd.DataFrame:
    n, mean, total_ss, diff_ss, first, last = statistics.to_numpy(float).T[:, :, None]

    def compute_profile(phi: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each phi's optimal mu, innovation sum of squares (SSE) and d(SSE)/d(phi)."""
        mu = mean + phi * (first + last - 2 * mean) / ((1 - phi) * n + 2 * phi)
        centered_ss = total_ss + n * (mu - mean) ** 2
        endpoint_ss = (first - mu) ** 2 + (last - mu) ** 2
        sse = (
            (1 - phi) ** 2 * centered_ss + phi * diff_ss + phi * (1 - phi) * endpoint_ss
        )
        return (
            mu,
            sse,
            diff_ss - 2 * (1 - phi) * centered_ss + (1 - 2 * phi) * endpoint_ss,
        )

    sse = np.maximum(compute_profile(_GRID)[1], np.finfo(float).tiny)
    best_index = np.argmax(
        np.log1p(-(_GRID**2)) - n * np.log(sse), axis=1, keepdims=True
    )
    low = _GRID.take(best_index - 1, mode="clip")
    high = _GRID.take(best_index + 1, mode="clip")
    for _ in range(_BISECTIONS):
        phi = (low + high) / 2
        mu, sse, sse_derivative = compute_profile(phi)
        is_increasing = n * sse_derivative * (1 - phi**2) + 2 * phi * sse < 0
        low = np.where(is_increasing, phi, low)
        high = np.where(is_increasing, high, phi)
    return pd.DataFrame({"mu": mu.ravel(), "phi": phi.ravel()})


def forecast_ar1(
    series: DataFrame, value_col: str = "glucose", min_rows: int = 30
) -> DataFrame:
    """Fit an AR(1) model to each series and return ``mu``, ``phi`` and the ``last`` value.

    Series that are constant or have fewer than ``min_rows`` rows are skipped.
    """
    statistics = F.expr(
        f"""struct(count(*) AS n, avg({value_col}) AS mean, count(*) * var_pop({value_col}) AS spread,
            sum(pow({value_col} - previous, 2)) AS jumps,
            min_by({value_col}, ts) AS first, max_by({value_col}, ts) AS last) AS statistics"""
    )
    return (
        with_previous(*partition_by_time(series), previous=value_col)
        .groupBy("subject_id")
        .agg(statistics)
        .where(f"statistics.n >= {min_rows} AND statistics.jumps > 0")
        .withColumn(
            "fit",
            F.pandas_udf(_maximize_likelihood, "mu double, phi double")("statistics"),
        )
        .select("subject_id", "fit.*", "statistics.last")
    )


def ar1_forecasts(fits: DataFrame, steps: int) -> DataFrame:
    """Return one row per fit and 1-based ``step``, with a ``forecast`` that decays towards ``mu``."""
    return fits.withColumn("step", F.expr(f"explode(sequence(1, {steps}))")).selectExpr(
        "subject_id",
        "step",
        "mu",
        "phi",
        "mu + pow(phi, step) * (last - mu) AS forecast",
    )
