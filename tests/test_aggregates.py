"""Tests for user-defined Python and pandas aggregates, checked against pandas on full buckets."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from glycotrace.functions.times import MINUTE, SECOND
from glycotrace.operators import alignment
from glycotrace.operators.aggregates import MAX_GROUP_ROWS, OnValues, aggregate_groups
from glycotrace.operators.variability import MEDIAN_ABS_DEVIATION, RMSSD
from glycotrace.plans.alignment import align_caller_aggregates
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    readings,
    to_sorted_tuples,
    write_tables,
)

SAMPLES_SCHEMA = "subject_id bigint, metric string, row_no bigint, ts timestamp_ntz, sample_value double"
TIMES = [at("08:00"), at("08:05"), at("09:00")]


@pytest.fixture(scope="module")
def recording(spark):
    """Return readings, unordered samples (three per timestamp) and their pandas groups by bucket."""
    rng = np.random.default_rng(2)
    rows = [
        (
            1,
            "ibi",
            int(row_no),
            at("07:59") + i // 3 * 20 * SECOND,
            round(rng.normal(), 1),
        )
        for i, row_no in enumerate(rng.permutation(400))
    ]
    rows += [(1, "hr", 0, at("08:01"), 70.0), (1, "hr", 1, at("08:02"), np.inf)]
    samples_df = create_df(spark, rows, SAMPLES_SCHEMA).repartition(3)
    samples_pdf = pd.DataFrame(rows[:-1], columns=samples_df.columns).sort_values(
        ["ts", "row_no"]
    )
    samples_pdf["ts"] = pd.cut(
        samples_pdf["ts"], [TIMES[0] - 5 * MINUTE, *TIMES], labels=TIMES
    )
    readings_df = create_df(
        spark, [(1, ts) for ts in TIMES], "subject_id bigint, ts timestamp_ntz"
    )
    return (
        readings_df,
        samples_df,
        samples_pdf.groupby(["subject_id", "ts", "metric"], observed=True).sample_value,
    )


def as_records(pdf: pd.DataFrame) -> list[dict]:
    return pdf.reset_index().replace({np.nan: None}).to_dict("records")


@pytest.mark.parametrize("bucket_rows", [MAX_GROUP_ROWS, 20])
def test_all_aggregate_types_match_pandas(recording, bucket_rows):
    def index_weighted_sum(values) -> float:
        return np.arange(len(values)) @ values

    def mutate_input(values):
        values[:] = 0

    readings_df, samples_df, buckets = recording
    aggregates = {
        "nothing": OnValues(mutate_input),
        "n": "count",
        "rmssd": RMSSD,
        "highest": F.max,
        "mad": MEDIAN_ABS_DEVIATION,
        "moment": OnValues(index_weighted_sum),
    }
    expected_pdf = buckets.agg(
        nothing=lambda values: np.nan,
        n="count",
        rmssd=lambda values: (values.diff() ** 2).mean() ** 0.5,
        highest="max",
        mad=lambda values: (values - values.median()).abs().median(),
        moment=index_weighted_sum,
    )
    actual_df = alignment.bucket_aggregates(
        readings_df, samples_df, aggregates, bucket_rows
    )
    assert actual_df.columns[3:] == list(aggregates)
    assert_rows_equal(actual_df, as_records(expected_pdf))


def test_pandas_udfs_combine_with_standard_statistics(recording):
    @F.pandas_udf("double")
    def net_change(values: pd.Series) -> float:
        return values.iloc[-1] - values.iloc[0]

    readings_df, samples_df, buckets = recording
    extra_aggregates = {
        "rise": net_change,
        "total": "sum",
        "fall": lambda values: -net_change(values),
    }
    expected_pdf = buckets.agg(
        median_sample_value="median",
        rise=net_change.func,
        total="sum",
        fall=lambda values: -net_change.func(values),
    ).xs("ibi", level="metric")
    actual_df = alignment.align_signal(
        readings_df,
        samples_df.where("metric = 'ibi'"),
        "sample_value",
        extra_aggregates,
    )
    assert actual_df.columns[-3:] == list(extra_aggregates)
    assert_rows_equal(
        actual_df.select("subject_id", "ts", *expected_pdf.columns),
        as_records(expected_pdf),
    )


def test_oversized_group_is_passed_to_python_in_chunks(spark):
    df = spark.range(5000).selectExpr("int(id > 9) AS key", "id", "1.0D AS x")
    aggregates = {
        "n": OnValues.in_pieces(len, sum),
        "longest": OnValues.in_pieces(len, max),
    }
    actual_df = aggregate_groups(df, ["key"], ["id"], "x", aggregates, group_rows=100)
    assert to_sorted_tuples(actual_df) == [(0, 10, 10), (1, 4990, 100)]


def test_job_accepts_plain_python_functions(spark, tmp_path):
    ibi_rows = [
        (1, "ibi", 9 - i, at(f"07:5{6 + i}"), v)
        for i, v in enumerate([0.5, 1.0, 2.0, 0.75])
    ]
    data_dir = write_tables(
        tmp_path, glucose_export=readings(("08:00", 99)), wrist_signals=ibi_rows
    )
    custom_aggregates = {"last": lambda values: values[-1], "mad": MEDIAN_ABS_DEVIATION}
    actual_df = align_caller_aggregates(
        spark, data_dir, standard={"total": "sum"}, own=custom_aggregates
    )
    assert to_sorted_tuples(actual_df) == [(1, at("08:00"), "ibi", 4.25, 0.75, 0.25)]
