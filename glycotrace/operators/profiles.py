"""Descriptive statistics for tables and time series."""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bin edges for the glucose histogram, in mg/dL.
GLUCOSE_RANGE_EDGES = (0, *range(60, 201, 10))

_SKETCH_BITS = 14


def value_counts(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Count the occurrences of each non-null value."""
    return (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.expr(f"count(*) AS {count_col}"))
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null and non-null values in each column."""
    row_exprs = [
        f"'{name}' AS column_name, count(*) AS n_rows, count({name}) AS n_filled, "
        f"count(*) - count({name}) AS n_null"
        for name in columns
    ]
    return aggregate_to_rows(df, [], row_exprs)


def aggregate_to_rows(
    df: DataFrame, keys: Sequence[str], row_exprs: Sequence[str]
) -> DataFrame:
    """Aggregate ``df`` in a single pass, returning one row per group and entry in ``row_exprs``.

    Each entry is a comma-separated list of SQL aggregate expressions.
    """
    structs_sql = ", ".join(f"struct({row_expr})" for row_expr in row_exprs)
    aggregated = df.groupBy(*keys).agg(F.expr(f"array({structs_sql}) AS report"))
    return aggregated.select(*keys, F.inline("report"))


def time_coverage(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's row count and first and last timestamps, excluding null timestamps."""
    return (
        df.filter("ts IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *map(
                F.expr,
                ["count(*) AS n_rows", "min(ts) AS first_ts", "max(ts) AS last_ts"],
            )
        )
    )


def series_summary(readings: DataFrame) -> DataFrame:
    """Summarize the time coverage, mean and range of each participant's glucose readings."""
    return readings.groupBy("subject_id").agg(
        F.expr("count(*) AS n_readings"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        F.expr("avg(glucose) AS mean_glucose"),
        F.expr("min(glucose) AS min_glucose"),
        F.expr("max(glucose) AS max_glucose"),
        F.expr("max(glucose) - min(glucose) AS glucose_range"),
        F.expr("(max(glucose) + min(glucose)) / 2 AS midpoint"),
    )


def range_histogram(
    readings: DataFrame, edges: Sequence[int] = GLUCOSE_RANGE_EDGES
) -> DataFrame:
    """Compute each participant's count and share of binned readings per ``(low, high]`` bin."""

    def build_count_sql(low: int, high: int) -> str:
        return f"count_if(glucose > {low} AND glucose <= {high})"

    row_exprs = [
        f"{low} AS range_low, {high} AS range_high, {build_count_sql(low, high)} AS n_readings, "
        f"try_divide({build_count_sql(low, high)}, {build_count_sql(edges[0], edges[-1])}) AS share"
        for low, high in pairwise(edges)
    ]
    return aggregate_to_rows(readings, ["subject_id"], row_exprs)


def pair_profile(df: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    """Compute means, standard deviations, covariance and correlation per class and feature pair."""
    row_exprs = [f"""'{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n,
            avg({a}) AS mean_a, avg({b}) AS mean_b, stddev({a}) AS std_a, stddev({b}) AS std_b,
            covar_samp({a}, {b}) AS covariance""" for a, b in combinations(features, 2)]
    correlation_sql = (
        "if(least(std_a, std_b) >= 1e-9, covariance / (std_a * std_b), NULL)"
    )
    return aggregate_to_rows(df, [label_col], row_exprs).withColumn(
        "correlation", F.expr(correlation_sql)
    )


def monthly_variety(food_log: DataFrame) -> DataFrame:
    """Estimate distinct foods and meals per month, and overall by merging monthly HLL sketches."""

    def build_sketch(value_sql: str) -> Column:
        return F.hll_sketch_agg(F.expr(value_sql), _SKETCH_BITS)

    def estimate_counts(sketches: DataFrame, *keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.expr("coalesce(sum(items), 0) AS n_items"),
            F.expr("hll_sketch_estimate(hll_union_agg(foods)) AS n_foods"),
            F.expr("hll_sketch_estimate(hll_union_agg(meals)) AS n_meals"),
        )

    month_sql = (
        "format_string('%04d-%02d', year(time_begin), month(time_begin)) AS log_month"
    )
    monthly_sketches = (
        food_log.filter("time_begin IS NOT NULL")
        .groupBy(F.expr(month_sql))
        .agg(
            F.expr("count(*) AS items"),
            build_sketch("nullif(searched_food, '')").alias("foods"),
            build_sketch("xxhash64(subject_id, time_begin)").alias("meals"),
        )
    )
    overall = estimate_counts(monthly_sketches).withColumn("log_month", F.lit("all"))
    return estimate_counts(monthly_sketches, "log_month").unionByName(overall)
