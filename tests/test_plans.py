"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from glycotrace.operators.filters import HighPass, apply_filters
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.series import number_by_time
from glycotrace.operators.temporal_joins import asof_join
from glycotrace.plans import (
    alignment,
    cleaning,
    forecast_data,
    meals,
    profiles,
    quality,
)
from glycotrace.storage.scratch import materialize
from tests.support import max_partition_fraction, collect_shuffle_writes


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def create_single_participant_df(spark, seconds_apart: int) -> DataFrame:
    ts_expr = f"TIMESTAMP_NTZ '2021-01-01' + INTERVAL {seconds_apart} SECONDS * id"
    return spark.range(40_000).selectExpr(
        "1L subject_id", "id row_no", f"{ts_expr} ts", "sin(id) x"
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, made_up_study, plan_of):
    summary_plan = plan_of(profiles.glucose_series_summary(spark, made_up_study.dir))
    assert re.search(r"PushedFilters: .*EqualTo\(event_type,EGV\)", summary_plan)
    highpass_plan = plan_of(
        cleaning.acc_single_pole_highpass(spark, made_up_study.dir, end="2021-03-12")
    )
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(ts,", highpass_plan)
    unknown_subjects_plan = plan_of(quality.unknown_subjects(spark, made_up_study.dir))
    assert set(re.findall("ReadSchema: (.*)", unknown_subjects_plan)) == {
        "struct<subject_id:bigint>"
    }


@pytest.mark.parametrize("job", [meals.meal_curves])
def test_range_and_substring_conditions_become_equi_joins(
    spark, made_up_study, plan_of, job
):
    assert not re.search("NestedLoop|Cartesian", plan_of(job(spark, made_up_study.dir)))


def test_numbering_single_series_is_distributed_across_partitions(
    spark, unmerged_tasks
):
    assert (
        max_partition_fraction(number_by_time(create_single_participant_df(spark, 300)))
        < 0.3
    )


@pytest.mark.parametrize("seconds_apart", [1, 0])
def test_filtering_single_series_is_distributed_across_partitions(
    spark, unmerged_tasks, seconds_apart
):
    filters = {"": HighPass.single_pole(0.5, 32)}
    samples_df = create_single_participant_df(spark, seconds_apart)
    assert (
        max_partition_fraction(
            apply_filters(samples_df, ["x"], filters, chunk_rows=500)
        )
        < 0.3
    )


def test_asof_join_distributes_duplicate_timestamps_across_partitions(
    spark, unmerged_tasks
):
    samples_df = create_single_participant_df(spark, 0)
    events_df = samples_df.filter("row_no = 0").selectExpr("subject_id", "ts AS event")
    assert (
        max_partition_fraction(
            asof_join(samples_df, events_df, "event", forward=True, slice_rows=500)
        )
        < 0.3
    )


def test_chained_non_broadcast_lookups_scan_input_once(spark, no_broadcasts, plan_of):
    df = create_single_participant_df(spark, 1)
    for name in "abc":
        df = lookup_join(
            df, spark.range(9).selectExpr("id AS subject_id", f"id AS {name}")
        )
    assert plan_of(df).count("Range (0, 40000") == 1


def test_expanding_folds_avoid_shuffling_glucose_and_materializing_row_counts(
    spark, made_up_study, monkeypatch
):
    materialized_columns = set()
    shuffled_columns = set()

    def materialize_spy(df: DataFrame) -> DataFrame:
        materialized_columns.update(df.columns)
        if "glucose" in df.columns:
            shuffled_columns.update(
                *(columns for columns, _ in collect_shuffle_writes(df))
            )
        return materialize(df)

    for module in (alignment, forecast_data):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    assert not forecast_data.expanding_folds(spark, made_up_study.dir).isEmpty()
    assert "acc_sum" in materialized_columns and "rows" not in materialized_columns
    assert shuffled_columns and "glucose" not in shuffled_columns
