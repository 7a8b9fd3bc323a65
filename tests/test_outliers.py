"""Tests for rolling medians, compared against a brute-force reference, and outlier removal."""

import math
import random
from datetime import timedelta
from statistics import median

import pytest

from glycotrace.functions.times import MINUTE
from glycotrace.operators.outliers import MAX_TASK_ROWS, with_local_median
from glycotrace.plans.alignment import ALIGNED, align_signal_statistics
from glycotrace.plans.cleaning import temperature_outlier_removal
from glycotrace.plans.study import Study
from tests.support import at, create_df, readings, to_sorted_tuples, write_tables

SAMPLES_SCHEMA = "subject_id bigint, row_no bigint, ts timestamp_ntz, x double"


@pytest.mark.parametrize(
    "minutes, task_rows", [(15, MAX_TASK_ROWS), (0, MAX_TASK_ROWS), (15, 60)]
)
def test_local_median_handles_chunk_boundaries_and_duplicate_timestamps(
    spark, minutes, task_rows
):
    rng = random.Random(4)
    radius = timedelta(minutes=minutes)
    times = [at("00:00") + rng.randrange(600) * MINUTE for _ in range(500)]
    times += [at("03:59")] * 300 + [at("00:00", "1969-12-31"), at("23:00")]
    rows = [
        (1 + (n % 5 == 0), n, time, rng.randrange(200) / 4)
        for n, time in enumerate(times)
    ]
    expected = [
        (
            *row,
            median(
                x
                for subject, _, ts, x in rows
                if subject == row[0] and abs(ts - row[2]) <= radius
            ),
        )
        for row in rows
    ]
    actual_df = with_local_median(
        create_df(spark, rows, SAMPLES_SCHEMA), "x", radius, task_rows
    )
    assert to_sorted_tuples(actual_df) == sorted(expected)


def test_downstream_jobs_exclude_quarantined_outliers(spark, tmp_path):
    temperatures = [32.2, 32.2, 37.2, 80.0, math.nan, 32.2]
    signals = [
        (1, "temp", n, at("07:59"), value) for n, value in enumerate(temperatures)
    ]
    signals += [
        (1, "eda", n, at("07:59"), value) for n, value in enumerate([1.0, 1.0, 3.0])
    ]
    tables = {"glucose_export": readings(("08:00", 99)), "wrist_signals": signals}
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = tmp_path / "output"
    study = Study(spark, data_dir, output_dir)
    fingerprints = {study.fingerprint(ALIGNED)}

    def run_outlier_removal(**options) -> list[tuple]:
        status_df = temperature_outlier_removal(spark, data_dir, output_dir, **options)
        fingerprints.add(study.fingerprint(ALIGNED))
        return to_sorted_tuples(status_df.filter("status != 'ok'"), "row_no", "status")

    def read_quarantine() -> list[tuple]:
        return to_sorted_tuples(
            study.output("wrist_signals_quarantine").read(), "metric", "sample_value"
        )

    assert run_outlier_removal() == [(3, "outlier"), (4, "missing")]
    assert run_outlier_removal(metric="eda", limit=1) == [(2, "outlier")]
    assert read_quarantine() == [("eda", 3), ("temp", 80)]
    max_values = to_sorted_tuples(
        align_signal_statistics(spark, data_dir, output_dir), "metric", "max_value"
    )
    assert max_values == [("eda", 1), ("temp", 37.2)]

    assert run_outlier_removal(limit=50) == [(4, "missing")] and read_quarantine() == [
        ("eda", 3)
    ]
    assert (
        study.raw("wrist_signals").count() == len(signals) - 1
        and len(fingerprints) == 4
    )
    write_tables(data_dir, wrist_signals=signals[-2:])
    assert study.raw("wrist_signals").count() == 2
