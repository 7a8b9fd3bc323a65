"""Tests that jobs sharing an output directory reuse each other's tables unless they are stale."""

import pytest

from glycotrace.operators.diary import validate_items_preserved
from glycotrace.operators.lookups import BROADCAST_SETTING
from glycotrace.plans import alignment, cleaning, meals, profiles
from glycotrace.plans.study import Study
from glycotrace.storage import scratch
from glycotrace.storage.table import Table
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    session_setting,
    to_sorted_tuples,
    write_tables,
)


def test_stored_stages_are_read_instead_of_raw_tables(spark, made_up_study, tmp_path):
    for job in (
        cleaning.glucose_readings,
        cleaning.clean_food_log,
        cleaning.activity_magnitude,
    ):
        job(spark, made_up_study.dir, tmp_path)
    study = Study(spark, made_up_study.dir, tmp_path)
    for df in (study.stored_readings(), study.items(), study.activity()):
        assert {str(tmp_path) in file for file in df.inputFiles()} == {True}
    responses_df = meals.meal_response(spark, made_up_study.dir, tmp_path)
    assert_rows_equal(responses_df, made_up_study.expected("meal_response"))


def test_stage_is_rebuilt_only_when_input_changes(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    export = [(1, 0, at("08:00"), "EGV", "100"), (1, 1, at("08:05"), "EGV", "120")]
    write_tables(data_dir, glucose_export=export[:1])
    for _ in range(2):
        cleaning.glucose_readings(spark, data_dir, output_dir)
    assert Table(spark, output_dir / "glucose_readings").versions() == [0]

    write_tables(data_dir, glucose_export=export)
    assert to_sorted_tuples(
        profiles.glucose_series_summary(spark, data_dir, output_dir), "mean_glucose"
    ) == [(110,)]
    assert cleaning.glucose_readings(spark, data_dir, output_dir).count() == 2


def test_food_log_with_duplicated_or_dropped_items_is_not_published(spark, tmp_path):
    write_tables(
        tmp_path, food_log=[(1, 0)], diary_gi=[(1, 0, None, "a"), (1, 0, None, "b")]
    )
    with pytest.raises(ValueError, match="lost or multiplied"):
        cleaning.clean_food_log(spark, tmp_path, tmp_path)
    assert not Table(spark, tmp_path / "clean_food_log").exists()

    items_df = create_df(spark, [(1, 0), (1, 1)], "subject_id bigint, row_no bigint")
    with pytest.raises(ValueError, match="lost or multiplied"):
        validate_items_preserved(items_df, items_df.filter("row_no = 0"))


def test_results_do_not_depend_on_broadcasts_or_ansi_mode(spark, made_up_study):
    with (
        session_setting(spark, BROADCAST_SETTING, "1"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.ansi.enabled", "false"),
    ):
        responses_df = meals.between_meal_response(spark, made_up_study.dir)
    assert_rows_equal(responses_df, made_up_study.expected("between_meal_response"))


@pytest.mark.parametrize(
    "job",
    [
        meals.meal_response,
        alignment.gap_filled_series,
        alignment.align_activity_statistics,
    ],
)
def test_subject_filtered_run_matches_subset_of_full_run(
    spark, made_up_study, tmp_path, job
):
    expected = [
        row for row in made_up_study.expected(job.__name__) if row["subject_id"] == 2
    ]
    assert expected
    assert_rows_equal(job(spark, made_up_study.dir, tmp_path, subjects=[2]), expected)
    assert not Table(spark, tmp_path / job.__name__).exists()


def test_subject_filter_is_pushed_down_to_scans(spark, made_up_study, capsys):
    Study(spark, made_up_study.dir, subjects=[2, 1]).signals().explain("formatted")
    pushed_filters = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert len(pushed_filters) == 4 and all(
        "In(subject_id, [1,2])" in line for line in pushed_filters
    )


@pytest.mark.parametrize("job", [meals.meal_response, alignment.aligned_series])
def test_job_cleans_up_scratch_after_publishing(
    spark, made_up_study, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{tmp_path}/shared")
    assert job(spark, made_up_study.dir, tmp_path).count() > 0
    assert not list((tmp_path / "shared" / "scratch").iterdir())
