"""Tests for operator boundary conditions and options, using inputs that can be checked by hand."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from glycotrace.functions.text import tokenize_food_name
from glycotrace.functions.times import HOUR, MICROSECOND, MINUTE, SECOND, round_time
from glycotrace.operators import alignment, selection, splits
from glycotrace.operators.meals import count_nearby_meals, isolated_meals, meal_totals
from glycotrace.plans import cleaning, forecast_data, meals, profiles
from glycotrace.plans.alignment import aligned_series
from glycotrace.storage.table import Table
from tests.brute_force import column_values
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    group_rows,
    food_log_row,
    max_partition_fraction,
    readings,
    records,
    to_sorted_tuples,
    write_tables,
)

SERIES_SCHEMA = "subject_id bigint, pos bigint, n bigint, ts timestamp_ntz"


def create_series_df(spark, n: int):
    return create_df(
        spark,
        [(1, pos, n, at("00:00") + pos * MINUTE) for pos in range(n)],
        SERIES_SCHEMA,
    )


def make_dexcom_rows(*readings):
    return [
        (1, n, at(time_str), "EGV", str(value))
        for n, (time_str, value) in enumerate(readings)
    ]


def make_diary_tables(*items) -> dict:
    rows = [
        (n, time_str and at(time_str), carbs, gi)
        for n, (time_str, carbs, gi) in enumerate(items)
    ]
    return {
        "food_log": [
            (1, n, None, None, time, *[None] * 6, carbs) for n, time, carbs, _ in rows
        ],
        "diary_gi": [(1, n, time, None, gi) for n, time, _, gi in rows],
    }


@pytest.fixture(scope="module")
def one_day(tmp_path_factory):
    times = ["07:58", "08:03", "09:00", "10:00", "11:00", "13:30", "19:00", "19:05"]
    return write_tables(
        tmp_path_factory.mktemp("day"),
        glucose_export=make_dexcom_rows(
            *zip(times, [90, 100, 170, 180, 120, 200, 95, "Low"])
        ),
        wrist_signals=[
            (1, "hr", 0, at("10:00"), 70.0),
            (1, "hr", 1, at("21:00"), 60.0),
        ],
        **make_diary_tables(
            *[
                ("08:00", 30, 28),
                ("08:00", 20, 62),
                ("10:00", 10, 85),
                ("13:00", 40, 28),
            ],
            *[("14:59", 5, 28), ("20:00", None, 85), (None, 9, 85)],
        ),
    )


def test_meals_two_hours_apart_are_isolated_and_share_boundary_reading(spark, one_day):
    columns = (
        "total_carb",
        "gi",
        "start_glucose",
        "max_glucose",
        "mean_hr",
        "high_glucose",
    )
    assert to_sorted_tuples(
        meals.meal_response(spark, one_day), "time_begin", *columns
    ) == [
        (at("08:00"), 50, 45, 100, 180, 70, True),
        (at("10:00"), 10, 85, 180, 180, 70, True),
        (at("20:00"), 0, 85, None, None, 60, False),
    ]


def test_meal_response_threshold_and_window_are_configurable(spark, one_day):
    responses_df = meals.meal_response(spark, one_day, threshold=190, hours=1)
    actual = to_sorted_tuples(
        responses_df, "time_begin", "max_glucose", "mean_hr", "high_glucose"
    )
    assert actual[0] == (at("08:00"), 170, 70, False) and actual[2] == (
        at("13:00"),
        200,
        None,
        True,
    )


def test_between_meal_interval_ends_at_next_isolated_meal(spark, one_day):
    columns = ("glu_at_first_meal", "glu_at_next_meal", "max_glu_post_meal", "mean_hr")
    assert to_sorted_tuples(
        meals.between_meal_response(spark, one_day), "time_begin", *columns
    ) == [
        (at("08:00"), 100, 180, 180, 70),
        (at("10:00"), 180, 95, 200, 70),
        (at("20:00"), None, None, None, None),
    ]


def test_timeline_filters_by_date_range(spark, one_day):
    timeline_df = meals.glucose_meal_timeline(
        spark, one_day, first_day="2021-03-14", last_day=date(2021, 3, 14)
    )
    assert timeline_df.count() == 7 + 5
    assert to_sorted_tuples(timeline_df.select("band_low", "band_high").distinct()) == [
        (79, 211)
    ]


def test_invalid_sensor_rows_are_quarantined(spark, made_up_study, tmp_path):
    cleaning.glucose_readings(spark, made_up_study.dir, tmp_path)
    quarantine_df = Table(spark, tmp_path / "glucose_readings_quarantine").read()
    reasons = dict(to_sorted_tuples(quarantine_df, "glucose_text", "reason"))
    assert (
        reasons["Low"] == "outside the sensor's range"
        and reasons["1e2"] == "not a number"
    )
    assert reasons["100"] == "missing time" and reasons[None] == "missing value"
    assert "150" not in reasons and "333" not in reasons


@pytest.mark.parametrize("fraction", ["", ".25"])
def test_buckets_are_left_open_and_right_closed(spark, tmp_path, fraction):
    heart_rates = {
        "07:55:01": 1,
        "07:56:00": 60,
        "08:00:01": 70,
        "08:06:00": 80,
        "08:22:29": 100,
    }
    samples = [
        (at(time_str + fraction), value) for time_str, value in heart_rates.items()
    ]
    samples += [(at("08:22:29.5"), 999)]
    write_tables(
        tmp_path,
        glucose_export=make_dexcom_rows(
            *((t + fraction, 99) for t in ("08:00:01", "08:05:01", "08:22:29"))
        ),
        wrist_signals=[
            (1, "hr", row_no, *sample) for row_no, sample in enumerate(samples)
        ],
        **make_diary_tables(("08:03", 30, 62)),
    )
    assert to_sorted_tuples(
        aligned_series(spark, tmp_path), "ts_rounded", "hr", "total_carb", "gi"
    ) == [
        (at("08:00"), 65, 0, 0),
        (at("08:05"), None, 30, 62),
        (at("08:20"), 90, 0, 0),
    ]


@pytest.mark.parametrize(
    "clock, window, n_rows",
    [
        ("08:00", HOUR, 4),
        ("08:00", 90 * SECOND, 240),
        ("08:00:01", HOUR, 240),
        ("08:00:00.5", HOUR, 480),
    ],
)
def test_off_grid_event_refines_grid_only_for_its_participant_and_day(
    spark, clock, window, n_rows
):
    events = [(1, at("07:00")), (1, at(clock))]
    events = create_df(spark, events, "subject_id bigint, ts timestamp_ntz")
    starts = [(1, at("08:00")), (1, at("08:00", "2021-03-15")), (2, at("08:00"))]
    samples = [
        (subject, start + i * SECOND / 4, 1.0)
        for subject, start in starts
        for i in range(480)
    ]
    preaggregated_df = alignment.preaggregate_samples(
        create_df(spark, samples, "subject_id bigint, ts timestamp_ntz, x double"),
        ["x"],
        alignment.build_time_grid(events, "ts", MINUTE, window),
    )
    counts = to_sorted_tuples(
        preaggregated_df.groupBy("subject_id", F.to_date("ts")).count()
    )
    assert [count for *_, count in counts] == [n_rows, 4, 4]


def test_subsecond_reading_and_meal_times_bucket_samples_exactly(spark, tmp_path):
    export = [
        *readings(("08:00:00.5", 90), ("08:05", 95)),
        (2, 0, at("08:00:00.5"), "Calibration"),
    ]
    signals = [(1, "eda", i, at("08:00") + i * SECOND / 4, float(i)) for i in range(4)]
    diary = [food_log_row(0, "08:00:00.4")]
    write_tables(tmp_path, glucose_export=export, wrist_signals=signals, food_log=diary)
    assert to_sorted_tuples(aligned_series(spark, tmp_path), "eda") == [(1,), (3,)]
    assert to_sorted_tuples(meals.meal_response(spark, tmp_path), "mean_eda") == [
        (2.5,)
    ]


def test_skewed_buckets_produce_same_median_and_extra_aggregates(spark):
    readings_df = create_df(
        spark,
        [(1, at("08:00")), (1, at("09:00"))],
        "subject_id bigint, ts timestamp_ntz",
    )
    rows = [(1, at("07:58") + n * MINUTE, "hr", float(n * n % 17)) for n in range(43)]
    samples_df = create_df(
        spark,
        rows,
        "subject_id bigint, ts timestamp_ntz, metric string, sample_value double",
    )
    extra_aggs = {
        "total": "sum",
        "spread": lambda column: F.max(column) - F.min(column),
    }
    stats_df = alignment.bucket_statistics(
        readings_df, samples_df, extra_aggs, bucket_rows=10
    )
    assert_rows_equal(
        stats_df, alignment.bucket_statistics(readings_df, samples_df, extra_aggs)
    )
    assert to_sorted_tuples(stats_df, "ts", "median_value", "total", "spread")[0] == (
        at("08:00"),
        1,
        5,
        4,
    )
    totals_df = alignment.align_signal(
        readings_df, samples_df, "sample_value", {"total": "sum"}
    )
    assert to_sorted_tuples(totals_df, "ts", "total") == to_sorted_tuples(
        stats_df, "ts", "total"
    )


def test_round_time_rounds_half_to_even(spark):
    times = [
        at("02:02:30"),
        at("02:02:30.000001"),
        at("02:07:30"),
        at("23:57:30", "9999-12-30"),
    ]
    df = create_df(spark, [(time,) for time in times], "ts timestamp_ntz")
    rounded = [
        time for (time,) in to_sorted_tuples(df.select(round_time("ts", 5 * MINUTE)))
    ]
    assert rounded == [at("02:00"), at("02:05"), at("02:10"), at("00:00", "9999-12-31")]


def test_nearby_meals_are_counted_across_blocks(spark):
    times = [at("00:00") + timedelta(minutes=40 * n + n % 3) for n in range(800)]
    meals_df = create_df(
        spark,
        [(1, time) for time in times],
        "subject_id bigint, time_begin timestamp_ntz",
    )
    for radius in (2 * HOUR, timedelta(days=8)):
        expected = [
            (time, sum(abs(other - time) < radius for other in times)) for time in times
        ]
        assert (
            to_sorted_tuples(
                count_nearby_meals(meals_df, radius), "time_begin", "recent_meals"
            )
            == expected
        )


@pytest.mark.parametrize("radius", [MICROSECOND, 50 * MINUTE, 2 * HOUR])
def test_nearby_meal_counts_and_isolation_match_pairwise_distances(spark, radius):
    gaps = [
        radius,
        radius + MICROSECOND,
        max(radius - MICROSECOND, MICROSECOND),
        3 * HOUR,
        MINUTE,
    ]
    steps = np.random.default_rng(0).choice(gaps, 200)
    times = [at("00:00", "1969-12-28") + elapsed for elapsed in np.cumsum(steps)]
    rows = [
        (subject, time, f"meal {n}")
        for subject in (1, 2)
        for n, time in enumerate(times)
    ]
    meals_df = create_df(
        spark, rows, "subject_id bigint, time_begin timestamp_ntz, name string"
    )
    expected = [
        (*row, sum(abs(other - row[1]) < radius for other in times)) for row in rows
    ]
    assert to_sorted_tuples(count_nearby_meals(meals_df, radius)) == expected
    assert (
        to_sorted_tuples(count_nearby_meals(meals_df, radius, crowded_rows=0))
        == expected
    )
    assert to_sorted_tuples(isolated_meals(meals_df, radius)) == [
        row for row in expected if row[-1] == 1
    ]


def test_meals_on_skewed_day_are_distributed_across_partitions(spark, unmerged_tasks):
    rows = [(1, at("08:00") + n * SECOND) for n in range(2000)]
    meals_df = create_df(spark, rows, "subject_id bigint, time_begin timestamp_ntz")
    counts_df = count_nearby_meals(meals_df, crowded_rows=500)
    assert set(to_sorted_tuples(counts_df, "recent_meals")) == {(2000,)}
    assert max_partition_fraction(counts_df) < 0.3


def test_all_null_sum_defaults_to_zero_or_optionally_null(spark):
    items_df = create_df(
        spark,
        [(1, at("08:00"))],
        "subject_id bigint, time_begin timestamp_ntz, sugar double",
    )
    assert to_sorted_tuples(meal_totals(items_df), "sugar") == [(0,)]
    assert to_sorted_tuples(meal_totals(items_df, empty_sum=None), "sugar") == [(None,)]


def test_tokenize_food_name(spark):
    names_df = create_df(spark, [("(Mum's) ÉCLAIR\t<> éclair 2%,",)], "name string")
    assert to_sorted_tuples(names_df.select(tokenize_food_name("name"))) == [
        (["mums", "éclair", "2%,"],)
    ]


@pytest.mark.parametrize(
    "start, end, closed, expected",
    [
        ("2021-03-14 00:01", "2021-03-14 00:03", "both", [1, 2, 3]),
        (at("00:01"), at("00:03"), "left", [1, 2]),
        (at("00:01"), at("00:03"), "neither", [2]),
        (at("23:58"), date(2021, 3, 14), "right", [1439]),
        ("2021-03-15", None, "both", [1440]),
    ],
)
def test_filter_time_range(spark, start, end, closed, expected):
    filtered_df = selection.filter_time_range(
        create_series_df(spark, 1441), start, end, closed
    )
    assert [pos for (pos,) in to_sorted_tuples(filtered_df, "pos")] == expected


def test_slice_by_position_and_select_cohort(spark):
    series_df = create_series_df(spark, 6)
    assert to_sorted_tuples(selection.slice_by_position(series_df, 2, -2), "pos") == [
        (2,),
        (3,),
    ]
    assert selection.select_cohort(series_df, [1, 2]).count() == 6
    assert selection.select_cohort(series_df, range(2, 5)).isEmpty()


@pytest.mark.parametrize("n", [4, 5, 12, 14])
def test_contiguous_folds(spark, n):
    expected = [
        fold
        for fold, indices in enumerate(np.array_split(range(n), 5))
        for _ in indices
    ]
    folds = to_sorted_tuples(
        splits.assign_contiguous_folds(create_series_df(spark, n), 5), "pos", "fold"
    )
    assert [fold for _, fold in folds] == (expected if n >= 5 else [])


@pytest.mark.parametrize(
    "n, blocks",
    [(14, [(5, 7), (8, 10), (11, 13)]), (4, [(1, 1), (2, 2), (3, 3)]), (3, [])],
)
def test_expanding_folds(spark, n, blocks):
    folds_df = splits.expanding_folds(create_series_df(spark, n), 3)
    times = to_sorted_tuples(
        folds_df, "train_end_ts", "validation_start_ts", "validation_end_ts"
    )
    assert [[t.minute for t in row] for row in times] == [
        [start - 1, start, end] for start, end in blocks
    ]


@pytest.mark.parametrize(
    "n, share, n_test", [(5, 0.6, 3), (15, 0.2, 3), (16, 0.2, 4), (100, 0.07, 7)]
)
def test_holdout_size_avoids_floating_point_error(spark, n, share, n_test):
    assert (
        splits.split_by_position(create_series_df(spark, n), share)
        .filter("split = 'test'")
        .count()
        == n_test
    )


@pytest.mark.parametrize("cell_rows", [1, 24, 1000])
def test_split_point_can_fall_on_block_boundary(spark, cell_rows):
    df = create_df(
        spark,
        [(1, 3 * n) for n in range(10)] + [(2, -1)],
        "subject_id bigint, row_no bigint",
    )
    split_points_df = splits.find_split_points(df, ["subject_id"], 0.8, cell_rows)
    assert to_sorted_tuples(split_points_df) == [(1, 8, 2, 21, 24), (2, 1, 0, -1, None)]


def test_train_and_test_splits_are_written_for_every_signal(
    spark, made_up_study, tmp_path
):
    split_points_df = forecast_data.signal_split_by_fraction(
        spark, made_up_study.dir, tmp_path, train_share=0.5
    )
    names = ("glucose_readings", "wrist_acc", "wrist_signals", "food_log")
    stored_df = selection.union_all(
        Table(spark, tmp_path / f"split_{name}").read() for name in names
    )
    counts_df = stored_df.groupBy("subject_id", "metric").agg(
        F.expr("count_if(split = 'train') AS n_train"),
        F.expr("count_if(split = 'test') AS n_test"),
    )
    assert_rows_equal(counts_df, split_points_df.select(*counts_df.columns))
    assert split_points_df.filter("abs(n_train - n_test) > 1").isEmpty()


def test_stratified_split_depends_on_seed_not_partitioning(spark):
    labeled_df = create_df(
        spark, [(n, n % 4 == 0) for n in range(1010)], "id bigint, label boolean"
    )

    def collect_test_rows(df, seed):
        split_df = splits.stratified_split(df, ["id"], "label", seed)
        return to_sorted_tuples(split_df.filter("split = 'test'"), "id", "label")

    test_rows = collect_test_rows(labeled_df, 435)
    assert (
        test_rows
        == collect_test_rows(labeled_df.repartition(5), 435)
        != collect_test_rows(labeled_df, 436)
    )
    assert (len(test_rows), sum(label for _, label in test_rows)) == (202, 51)
    assert np.mean([row_id for row_id, _ in test_rows]) == pytest.approx(505, abs=60)


def test_approximate_percentiles_are_within_rank_tolerance(spark, study):
    samples = (
        s for s in study.expected("all_signals") if s["metric"] not in ("acc", "food")
    )
    signals = group_rows(
        (s for s in samples if np.isfinite(np.float64(s["value"]))),
        ["subject_id", "metric"],
    )
    estimates = records(profiles.signal_percentiles_approx(spark, study.dir))
    assert len(estimates) == len(signals)
    for row in estimates:
        values = column_values(signals[row["subject_id"], row["metric"]], "value")
        n = row["n_values"]
        assert n == len(values)
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert (values < row[name]).sum() <= (quantile + 0.005) * n + 1
            assert (values <= row[name]).sum() >= (quantile - 0.005) * n - 1


def test_approximate_distinct_counts_are_within_tolerance(spark, study):
    items = [item for item in study.rows("food_log") if item["time_begin"]]
    items_by_month = group_rows(
        ({**item, "month": f"{item['time_begin']:%Y-%m}"} for item in items), "month"
    )
    expected = [
        {"log_month": month, "n_items": len(rows)}
        | {"n_foods": len({row["searched_food"] for row in rows} - {None, ""})}
        | {"n_meals": len({(row["subject_id"], row["time_begin"]) for row in rows})}
        for month, rows in {**items_by_month, "all": items}.items()
    ]
    estimates = records(
        profiles.distinct_foods_approx(spark, study.dir).sort("log_month")
    )
    assert estimates == [
        row
        | {
            name: pytest.approx(row[name], rel=0.05, abs=2)
            for name in ("n_foods", "n_meals")
        }
        for row in expected
    ]
