"""Time series diagnostics: autocorrelation, stationarity and daily seasonality.

The input has ``subject_id``, a value column, and ``pos`` and ``n`` from ``number_rows``. Lags are
measured in rows, regardless of the time between them.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glycotrace.operators.kernels import Arrays, KernelOutput, map_groups, pack_groups
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.series import (
    CHUNK,
    CHUNK_KEY,
    CHUNK_ROWS,
    SUBJECT_KEY,
    chunk_window,
    preceding_frame,
    overlapping_chunks,
    drop_overlap_rows,
    cumulative_frame,
)
from glycotrace.storage.scratch import materialize

# The two-sided 95% critical value of the standard normal distribution.
Z_95 = 1.959964
# A KPSS statistic above this rejects level stationarity at the 5% level.
KPSS_CRITICAL = 0.463
READINGS_PER_DAY = 288


def _lagged_products(values: np.ndarray, n_overlap: int, max_lag: int) -> np.ndarray:
    """Sum ``x[t] * x[t - lag]`` over ``t >= n_overlap`` for each lag from 0 to ``max_lag``."""
    padded = np.concatenate([np.zeros(max_lag), values])[n_overlap:]
    return np.correlate(padded, values[n_overlap:], "valid")[::-1]


def _center_series(series: DataFrame, value_col: str) -> DataFrame:
    """Return each value's ``deviation`` from the series mean, exactly 0 for a constant series."""
    means = series.groupBy("subject_id").agg(
        F.expr(
            f"if(min({value_col}) = max({value_col}), min({value_col}), avg({value_col})) AS _mean"
        )
    )
    return lookup_join(series, materialize(means)).selectExpr(
        "subject_id", "pos", "n", f"{value_col} - _mean AS deviation"
    )


def autocorrelation(
    series: DataFrame, value_col: str, max_lag: int, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Compute ``acf`` and Bartlett's 95% ``band`` half-width per participant and ``lag_no``."""

    def compute_chunk_products(chunk: Arrays) -> KernelOutput:
        n_lags = min(max_lag, chunk["n"][0] - 1)
        n_overlap = chunk[CHUNK][0] * chunk_rows - chunk["pos"][0]
        products = _lagged_products(chunk["deviation"], n_overlap, n_lags)
        yield {"n": chunk["n"][0], "lag_no": np.arange(n_lags + 1), "product": products}

    chunks = overlapping_chunks(
        _center_series(series, value_col), max_lag, chunk_rows=chunk_rows
    )
    schema = "n bigint, lag_no int, product double"
    lag_window = Window.partitionBy("subject_id").orderBy("lag_no")
    return (
        map_groups(
            pack_groups(chunks, CHUNK_KEY),
            CHUNK_KEY,
            compute_chunk_products,
            schema,
            ["pos"],
        )
        .groupBy("subject_id", "n", "lag_no")
        .agg(F.expr("sum(product) AS product"))
        .withColumn("acf", F.try_divide("product", F.first("product").over(lag_window)))
        .withColumn(
            "squares", F.expr("sum(acf * acf)").over(preceding_frame(lag_window))
        )
        .withColumn(
            "variance", F.expr("if(lag_no = 0, 0 * acf, (2 * squares - 1) / n)")
        )
        .selectExpr(
            "subject_id", "n", "lag_no", "acf", f"{Z_95} * sqrt(variance) AS band"
        )
    )


def partial_autocorrelation(correlations: DataFrame) -> DataFrame:
    """Compute ``pacf`` from the output of ``autocorrelation`` using the Yule-Walker equations."""

    def solve_yule_walker(group: Arrays) -> KernelOutput:
        acf, lags = group["acf"], group["lag_no"]
        toeplitz = acf[np.abs(lags[:, None] - lags)]
        pacf = [np.linalg.solve(toeplitz[:k, :k], acf[1 : k + 1])[-1] for k in lags[1:]]
        band = (lags > 0) * Z_95 / np.sqrt(group["n"])
        yield {"lag_no": lags, "pacf": np.array([1.0, *pacf]), "band": band}

    valid_acf = correlations.filter("acf IS NOT NULL").select(
        "subject_id", "n", "lag_no", "acf"
    )
    return map_groups(
        valid_acf,
        SUBJECT_KEY,
        solve_yule_walker,
        "lag_no int, pacf double, band double",
        ["lag_no"],
    )


def kpss(series: DataFrame, value_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Compute the KPSS level-stationarity statistic (Kwiatkowski et al., 1992).

    The result is null for a constant series.
    """

    def compute_partial_sums(chunk: Arrays) -> KernelOutput:
        n = chunk["n"][0]
        n_overlap = chunk[CHUNK][0] * chunk_rows - chunk["pos"][0]
        n_lags = int(4 * (n / 100) ** 0.25)
        products = _lagged_products(chunk["deviation"], n_overlap, n_lags)
        bartlett_weights = 1 - np.arange(n_lags + 1) / (n_lags + 1)
        partial_sums = np.cumsum(chunk["deviation"][n_overlap:])
        yield {
            "rows": len(partial_sums),
            "path_end": partial_sums[-1],
            "path_sum": partial_sums.sum(),
            "path_squares": partial_sums @ partial_sums,
            "long_run": 2 * products @ bartlett_weights - products[0],
        }

    overlap_sql = "ceil(4 * pow(n / 100, 0.25))"
    chunks = overlapping_chunks(
        _center_series(series, value_col), overlap_sql, chunk_rows=chunk_rows
    )
    schema = "rows bigint, path_end double, path_sum double, path_squares double, long_run double"
    preceding_window = preceding_frame(Window.partitionBy("subject_id").orderBy(CHUNK))
    sum_squares_sql = (
        "sum(path_squares + 2 * carried * path_sum + rows * carried * carried)"
    )
    return (
        map_groups(
            pack_groups(chunks, CHUNK_KEY),
            CHUNK_KEY,
            compute_partial_sums,
            schema,
            ["pos"],
        )
        .withColumn("carried", F.zeroifnull(F.sum("path_end").over(preceding_window)))
        .groupBy("subject_id")
        .agg(
            F.expr(f"try_divide({sum_squares_sql}, sum(rows) * sum(long_run)) AS kpss")
        )
    )


def seasonal_decomposition(
    series: DataFrame,
    value_col: str,
    period: int = READINGS_PER_DAY,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Decompose each series into additive ``trend``, ``seasonal`` and ``residual`` columns.

    Series shorter than two periods are dropped. The trend is a centred moving average over one
    period, so it is null near both ends.
    """
    if period < 2:
        raise ValueError("the period must be at least 2")
    half_period, window = period // 2, chunk_window()
    first = F.lag(value_col, half_period).over(window)
    last = F.lead(value_col, half_period).over(window)
    rolling_sum = (
        F.lead("_sum", half_period).over(window)
        - F.lag("_sum", half_period).over(window)
        + first
    )
    # An even period has no middle row, so use period + 1 rows with both endpoints at half weight.
    endpoint_correction = (first + last) / 2 if period % 2 == 0 else 0
    chunks = (
        overlapping_chunks(
            series.filter(f"n >= {2 * period}"), half_period, half_period, chunk_rows
        )
        .withColumn("_sum", F.sum(value_col).over(cumulative_frame(window)))
        .withColumns(
            {
                "trend": (rolling_sum - endpoint_correction) / period,
                "phase": F.expr(f"pos % {period}"),
            }
        )
    )
    with_trend = materialize(drop_overlap_rows(chunks, chunk_rows).drop("_sum"))
    seasonal = (
        with_trend.groupBy("subject_id", "phase")
        .agg(F.expr(f"avg({value_col} - trend) AS seasonal"))
        .withColumn(
            "seasonal",
            F.expr("seasonal - avg(seasonal) OVER (PARTITION BY subject_id)"),
        )
    )
    return with_trend.join(seasonal, ["subject_id", "phase"], "left").selectExpr(
        *series.columns,
        "trend",
        "seasonal",
        f"{value_col} - trend - seasonal AS residual",
    )
