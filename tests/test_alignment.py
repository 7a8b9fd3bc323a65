"""Tests for sample-to-reading alignment across days, gaps and skew, against a brute-force search."""

import random

import pandas as pd
import pytest

from glycotrace.functions.times import MINUTE, SECOND
from glycotrace.operators import alignment
from glycotrace.operators.aggregates import OnValues
from glycotrace.operators.bundles import BUNDLE
from glycotrace.storage.scratch import materialize
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    records,
    collect_shuffle_writes,
)

SAMPLES_SCHEMA = "subject_id bigint, metric string, row_no bigint, ts timestamp_ntz, sample_value double"
READING_TIMES = [
    at("00:00") + n * MINUTE for n in (2, 7, 600, 1435, 1440, 1447, 5000, 5005)
]


@pytest.fixture(scope="module")
def recording(spark):
    """Return readings, unordered samples and time-ordered samples with their reading's timestamp."""
    rng = random.Random(3)
    minutes = [-3, -2, 2, 1440, 1441, 5005, 5006, *rng.choices(range(-20, 6000), k=400)]
    rows = [
        (
            1 + row_no // 400,
            rng.choice("ab"),
            row_no,
            at("00:00") + minute * MINUTE,
            rng.random(),
        )
        for row_no, minute in enumerate(minutes)
    ]
    samples_df = create_df(spark, rows, SAMPLES_SCHEMA)
    assigned_rows = [
        row | {"ts": min(ts for ts in READING_TIMES if ts >= row["ts"])}
        for row in records(samples_df.sort("ts", "row_no"))
        if row["subject_id"] == 1
        and READING_TIMES[0] - 5 * MINUTE < row["ts"] <= READING_TIMES[-1]
    ]
    readings_df = create_df(
        spark, [(1, ts) for ts in READING_TIMES], "subject_id bigint, ts timestamp_ntz"
    )
    return readings_df, samples_df, assigned_rows


def test_assigns_samples_to_readings_without_broadcast_joins(recording, no_broadcasts):
    readings_df, samples_df, assigned_rows = recording
    assert_rows_equal(
        alignment.assign_to_readings(samples_df, readings_df), assigned_rows
    )


def test_map_side_preaggregation_avoids_shuffle(spark, capsys):
    ts_expr = "TIMESTAMP_NTZ '2021-01-01' + INTERVAL 0.25 SECONDS * id AS ts"
    samples_df = spark.range(0, 40, 1, 1).selectExpr(
        "1L subject_id", ts_expr, "if(id > 9, 1D, NULL) x"
    )
    args = samples_df, ["x"], alignment.TimeGrid(SECOND, None)
    preaggregated_df = alignment.preaggregate_samples(*args, in_place=True)
    preaggregated_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_rows_equal(preaggregated_df, alignment.preaggregate_samples(*args))


@pytest.mark.parametrize("bucket_rows", [1000, 80])
def test_bucket_statistics_match_pandas_with_multi_day_and_oversized_buckets(
    recording, bucket_rows
):
    readings_df, samples_df, assigned_rows = recording
    buckets = (
        pd.DataFrame(assigned_rows).groupby(["subject_id", "ts", "metric"]).sample_value
    )
    expected_pdf = buckets.agg(
        n_samples="count", median_value="median", opening="first"
    ).reset_index()
    extra_aggregates = {"opening": OnValues(lambda values: values[0])}
    actual_df = alignment.bucket_statistics(
        readings_df, samples_df, extra_aggregates, bucket_rows
    )
    assert_rows_equal(
        actual_df.select(*expected_pdf.columns), expected_pdf.to_dict("records")
    )


@pytest.mark.parametrize(
    "summarize", [alignment.bucket_aggregates, alignment.bucket_statistics]
)
def test_normal_sized_buckets_are_not_regrouped(recording, capsys, summarize):
    readings_df, samples_df, _ = recording
    summarize(readings_df, samples_df, {"size": OnValues(len)}).explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out


def materialize_random_samples(spark, num_samples: int, interval_seconds: int):
    """Materialize evenly spaced samples for one subject, with incompressible random values."""
    ts_expr = (
        f"TIMESTAMP_NTZ '2021-01-01' + INTERVAL {interval_seconds} SECONDS * id AS ts"
    )
    return materialize(
        spark.range(0, num_samples, 1, 2).selectExpr(
            "1L subject_id", ts_expr, "rand(1) x"
        )
    )


def test_samples_are_shuffled_once_without_broadcast_joins(spark, no_broadcasts):
    assigned_df = alignment.assign_to_readings(
        materialize_random_samples(spark, 30_000, 10),
        materialize_random_samples(spark, 1001, 300),
    )
    shuffle_bytes = sum(
        size
        for columns, size in collect_shuffle_writes(assigned_df)
        if BUNDLE in columns
    )
    assert 6 * 30_000 < shuffle_bytes < 9 * 30_000


def test_constant_timestamp_samples_outside_all_buckets_are_not_shuffled(spark):
    readings_df = create_df(
        spark, [(1, at("00:00", "2020-01-01"))], "subject_id bigint, ts timestamp_ntz"
    )
    sums_df = alignment.sum_per_reading(
        materialize_random_samples(spark, 1000, 0), readings_df, cell_rows=100
    )
    assert sum(size for _, size in collect_shuffle_writes(sums_df)) < 1000
    assert [row["x"] for row in records(sums_df)] == [0]


@pytest.mark.parametrize("cell_rows", [1000, 80, 1])
def test_returns_bucket_sum_for_every_reading(recording, cell_rows):
    readings_df, samples_df, assigned_rows = recording
    expected = [
        reading
        | {
            "x": float(
                sum(
                    r["sample_value"] for r in assigned_rows if r["ts"] == reading["ts"]
                )
            )
        }
        for reading in records(readings_df)
    ]
    values_df = samples_df.selectExpr("subject_id", "ts", "sample_value AS x")
    assert_rows_equal(
        alignment.sum_per_reading(values_df, readings_df, cell_rows), expected
    )


def test_aggregated_statistics_join_to_readings_without_shuffle(spark, no_broadcasts):
    readings_df = materialize_random_samples(spark, 11, 300).drop("x")
    shuffles = collect_shuffle_writes(
        alignment.align_signal(
            readings_df, materialize_random_samples(spark, 300, 10), "x"
        )
    )
    assert shuffles and not any("median_x" in columns for columns, _ in shuffles)


@pytest.mark.parametrize("cell_rows", [1000, 80])
def test_bundled_and_unbundled_readings_produce_same_sums(recording, cell_rows):
    readings_df, samples_df, _ = recording
    values_df = samples_df.selectExpr("subject_id", "ts", "sample_value AS x")
    duplicated_readings_df = readings_df.union(readings_df).selectExpr(
        "*", "nullif(double(minute(ts)), 7) AS glucose"
    )
    actual_df = alignment.sum_per_reading(
        values_df, duplicated_readings_df, cell_rows, in_order=True
    )
    assert_rows_equal(
        actual_df, alignment.sum_per_reading(values_df, duplicated_readings_df)
    )


def test_sorted_readings_shuffle_under_two_bytes_per_row(spark):
    readings_df = materialize_random_samples(spark, 10_000, 300).drop("x")
    sums_df = alignment.sum_per_reading(
        materialize_random_samples(spark, 10, 10), readings_df, in_order=True
    )
    assert 0 < sum(size for _, size in collect_shuffle_writes(sums_df)) < 2 * 10_000
