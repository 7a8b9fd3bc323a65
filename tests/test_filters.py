"""Test the gravity-removal high-pass filters against sample-by-sample recursions on full series."""

import random
from datetime import timedelta
from functools import partial

import numpy as np
import pytest

from glycotrace.operators.filters import FILE_ORDER, TIME_ORDER, HighPass, apply_filters
from glycotrace.operators.wrist import acceleration_samples, activity
from glycotrace.plans import cleaning
from glycotrace.sources.tables import AXES, SCHEMAS
from tests import brute_force
from tests.brute_force import butterworth, column_values, filtered_axes, single_pole
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    group_rows,
    records,
    collect_shuffle_writes,
)


@pytest.mark.parametrize(
    "hz, gain", [(0, 0), (0.1, 2.544e-6), (0.5, 0.5), (4, 0.99999996)]
)
def test_butterworth_gain_and_zero_phase(hz, gain):
    wave = np.cos(2 * np.pi * hz * np.arange(6400) / 32)
    filtered = HighPass.butterworth(0.5, 32).apply(wave[None])[0]
    assert filtered[2000:4400] == pytest.approx(gain * wave[2000:4400], abs=1e-8)


def test_single_pole_step_response_is_negative():
    filtered = HighPass.single_pole(0.5, 32).apply(np.array([[0.0, 1, 1]]))
    assert filtered[0] == pytest.approx([0, -0.953245, -0.864108], abs=1e-6)


@pytest.mark.parametrize("cutoff_hz", [0, 16, -1])
def test_rejects_out_of_range_cutoff(cutoff_hz):
    with pytest.raises(ValueError, match="cutoff"):
        HighPass.butterworth(cutoff_hz, 32)


@pytest.mark.parametrize(
    "order, seconds", [(TIME_ORDER, 3000), (TIME_ORDER, 0), (FILE_ORDER, 3000)], ids=str
)
def test_chunked_filter_matches_reference_with_duplicate_timestamps(
    spark, order, seconds
):
    rng = random.Random(2)
    rows = [
        (subject, 3 * n - 40, at("02:00") + timedelta(seconds=rng.randint(0, seconds)))
        + tuple(float(rng.randint(-128, 127)) for _ in AXES)
        for subject, count in ((1, 4203), (2, 16), (3, 15))
        for n in range(count)
    ]
    raw_df = create_df(spark, rows, SCHEMAS["wrist_acc"])
    filters = {"": HighPass.butterworth(0.5, 32)}
    chunked_df = apply_filters(
        acceleration_samples(raw_df), AXES, filters, order, chunk_rows=600
    )
    assert_rows_equal(chunked_df, filtered_axes(records(raw_df), butterworth, order))


def test_butterworth_job(spark, study):
    assert_rows_equal(
        cleaning.acc_butterworth_highpass(spark, study.dir), study.filtered_axes
    )


def test_single_pole_job(spark, study):
    expected = filtered_axes(study.rows("wrist_acc"), single_pole)
    assert_rows_equal(cleaning.acc_single_pole_highpass(spark, study.dir), expected)


def test_activity_is_magnitude_of_filtered_vector(spark, study):
    expected = brute_force.compute_magnitudes(study.filtered_axes)
    assert_rows_equal(cleaning.activity_magnitude(spark, study.dir), expected)


def test_time_range_is_applied_before_highpass_filter(spark, made_up_study):
    start = at("02:10")
    end = at("00:00", "2021-03-16")
    rows_in_range = [
        r for r in made_up_study.rows("wrist_acc") if r["ts"] and start <= r["ts"] < end
    ]
    filtered_df = cleaning.acc_butterworth_highpass(
        spark,
        made_up_study.dir,
        cutoff_hz=0.1,
        start="2021-03-14 02:10",
        end="2021-03-15",
    )
    assert rows_in_range
    assert_rows_equal(
        filtered_df, filtered_axes(rows_in_range, partial(butterworth, cutoff_hz=0.1))
    )


def test_filter_comparison(spark, study):
    samples = study.rows("wrist_acc")
    variants = [
        filtered_axes(samples, np.copy),
        study.filtered_axes,
        filtered_axes(samples, single_pole),
    ]
    by_subject = [group_rows(rows, "subject_id", "row_no") for rows in variants]
    expected = []
    for subject in (
        subject for subject, rows in by_subject[0].items() if len(rows) > 15
    ):
        for axis in AXES:
            raw, zero_phase, causal = (
                column_values(variant[subject], axis) for variant in by_subject
            )
            rms_values = np.sqrt(
                np.mean(np.square([raw, zero_phase, causal]), axis=1)
            ).tolist()
            expected.append(
                {"subject_id": subject, "axis": axis, "n_samples": len(raw)}
                | dict(
                    zip(("raw_rms", "butterworth_rms", "single_pole_rms"), rms_values)
                )
                | {
                    "correlation": (
                        np.corrcoef(zero_phase, causal)[0, 1] if np.ptp(raw) else None
                    )
                }
            )
    assert_rows_equal(cleaning.highpass_filter_comparison(spark, study.dir), expected)


def test_activity_shuffles_raw_counts_and_matches_converted_samples(spark):
    raw_df = spark.range(0, 3000, 1, 1).selectExpr(
        "1L AS subject_id",
        "id AS row_no",
        "TIMESTAMP_NTZ '2021-01-01' + INTERVAL 5 MINUTES * id AS ts",
        *(f"double(hash(id, '{axis}') % 100) AS {axis}" for axis in AXES),
    )
    filters = {"acc": HighPass.butterworth(0.5, 32)}
    converted_df = apply_filters(
        acceleration_samples(raw_df), AXES, filters, as_length=True
    )
    assert_rows_equal(activity(raw_df), converted_df, rel_tol=0, abs_tol=0)
    raw_bytes, converted_bytes = (
        sum(size for _, size in collect_shuffle_writes(df))
        for df in (activity(raw_df), converted_df)
    )
    assert raw_bytes < 0.9 * converted_bytes
