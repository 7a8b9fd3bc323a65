"""Tests for versioned tables, scratch storage and lookup joins."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from glycotrace.operators.lookups import BROADCAST_SETTING, fits_broadcast, lookup_join
from glycotrace.storage import table as table_module
from glycotrace.storage.scratch import (
    run_concurrently,
    count_rows,
    materialize,
    get_observed_metrics,
    scratch_scope,
    shared_folder,
)
from glycotrace.storage.table import Table
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    session_setting,
    to_sorted_tuples,
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, "day int, id int, value string")


def test_replace_preserves_existing_readers_and_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("mine")
    original_df = Table(spark, tmp_path).replace(rows((1, 1, "old")))
    Table(spark, tmp_path).replace(rows((1, 1, "new")))
    assert to_sorted_tuples(original_df) == [(1, 1, "old")]
    assert to_sorted_tuples(Table(spark, tmp_path).read()) == [(1, 1, "new")]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_uncommitted_write_is_not_visible(spark, tmp_path, rows):
    table = Table(spark, tmp_path)
    rows((9, 9, "half done")).write.parquet(f"{tmp_path}/commit=0000000000-delta-abc")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(rows((1, 1, "whole")), version=0)
    assert to_sorted_tuples(table.read()) == [(1, 1, "whole")]


def test_append_is_idempotent_per_version(spark, tmp_path, rows):
    table = Table(spark, tmp_path)
    table.append(rows((1, 1, "first")), version=4)
    assert to_sorted_tuples(table.append(rows((1, 1, "replayed")), version=4)) == [
        (1, 1, "first")
    ]
    assert to_sorted_tuples(table.read()) == [(1, 1, "first")]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path, rows):
    stored_df = Table(spark, tmp_path, partition_by=["day"]).replace(rows())
    assert stored_df.dtypes == rows().dtypes and stored_df.isEmpty()


@pytest.mark.parametrize("deltas_per_merge", [2, 100])
def test_upserts_and_deletions_with_and_without_compaction(
    spark, tmp_path, rows, monkeypatch, deltas_per_merge
):
    monkeypatch.setattr(table_module, "DELTAS_PER_MERGE", deltas_per_merge)
    table = Table(spark, tmp_path, key=["day"])
    table.append(rows((1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d")))
    table.append(rows((2, 1, None)))
    table.replace_keys(rows((1,), (3,)), rows((1, 2, "B")))
    assert to_sorted_tuples(table.read()) == [(1, 2, "B"), (2, 1, None)]
    assert to_sorted_tuples(table.append(rows((3, 1, "back")))) == [(3, 1, "back")]
    assert to_sorted_tuples(Table(spark, tmp_path).read()) == [
        (1, 2, "B"),
        (2, 1, None),
        (3, 1, "back"),
    ]


def test_compaction_rewrites_only_recent_keys_and_splits_skewed_key_across_files(
    spark, tmp_path, rows, unmerged_tasks
):
    table = Table(spark, tmp_path, key=["day"])
    deltas_per_merge = table_module.DELTAS_PER_MERGE
    table.append(rows(*((0, n, "large") for n in range(2000)), (1, 0, "deleted later")))
    for batch in range(1, 2 * deltas_per_merge - 1):
        table.append(rows((2 + batch % 2, batch, "small")).coalesce(1))
    table.replace_keys(rows((1,)), rows())

    compacted_dirs = sorted(tmp_path.glob("commit=*-delta01-*"))
    first_df, second_df = (spark.read.parquet(str(path)) for path in compacted_dirs)
    rows_per_file_df = first_df.filter("day = 0").groupBy("_metadata.file_name").count()
    assert max(count for _, count in to_sorted_tuples(rows_per_file_df)) < 600
    assert to_sorted_tuples(second_df, "day") == [(1,), (2,), (3,)]
    current_df = Table(spark, tmp_path).read()
    assert len({Path(file).parent for file in current_df.inputFiles()}) == 2
    assert to_sorted_tuples(current_df.groupBy("day").max("id")) == [
        (0, 1999),
        (2, 62),
        (3, 61),
    ]


def test_compaction_cascades_in_unkeyed_table(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(table_module, "DELTAS_PER_MERGE", 2)
    for _ in range(7):
        Table(spark, tmp_path).append(rows((1, 1, "same")))
    stored_df = Table(spark, tmp_path).read()
    assert (
        stored_df.count() == 7
        and len({Path(file).parent for file in stored_df.inputFiles()}) == 3
    )


def test_read_within_preserves_timestamp_ntz_values(spark, tmp_path):
    schema = "id bigint, ts timestamp_ntz"
    table = Table(spark, tmp_path, key=["id", "ts"])
    expected = [(1, at("02:30:00.000001")), (3, at("02:45"))]
    table.append(create_df(spark, [expected[0], (2, at("02:40"))], schema))
    table.append(create_df(spark, [expected[1], (3, at("03:45"))], schema))
    assert (
        to_sorted_tuples(table.read_within(create_df(spark, expected, schema)))
        == expected
    )
    assert table.read_within(create_df(spark, [], schema)).isEmpty()


def test_scratch_scope_cleans_up_only_its_own_files(spark, rows):
    def write_scratch_file() -> Path:
        return Path(urlparse(materialize(rows((1, 1, "a"))).inputFiles()[0]).path)

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)
    assert unscoped_file.is_relative_to(urlparse(shared_folder(spark)).path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared/glycotrace"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_regular_join(spark, rows, how):
    facts_df = rows(
        *((1, n, "busy") for n in range(30)), (2, 0, "a"), (5, 0, "b"), (None, 0, "c")
    )
    lookup_df = create_df(spark, [(1, "x"), (2, "y"), (3, "z")], "day int, name string")
    with session_setting(spark, BROADCAST_SETTING, "1"):
        joined_df = lookup_join(facts_df, lookup_df, ["day"], how)
    assert_rows_equal(joined_df, facts_df.join(lookup_df, "day", how))


def test_broadcast_size_estimate_includes_string_length(spark, rows):
    with session_setting(spark, BROADCAST_SETTING, "1000"):
        assert fits_broadcast(rows((1, 1, "short"), (2, 1, None)))
        assert not fits_broadcast(rows((1, 1, "long" * 250)), count=1)


def test_metrics_of_materialized_df_do_not_trigger_spark_job(spark, monkeypatch):
    df = spark.range(5).selectExpr("id", "if(id > 0, 'é', NULL) AS `odd.``name`")
    materialized_df = materialize(df, highest=F.max("id"))
    assert (
        get_observed_metrics(materialized_df.filter("id > 2")) == {}
        and count_rows(materialized_df.filter("id > 2")) == 2
    )
    for action in ("count", "collect"):
        monkeypatch.setattr(type(materialized_df), action, None)
    assert get_observed_metrics(materialized_df) == {
        "n_rows": 5,
        "text_bytes": 8,
        "highest": 4,
    }
    assert count_rows(materialized_df) == 5 and fits_broadcast(materialized_df)
    with session_setting(spark, BROADCAST_SETTING, str(5 * 32 + 7)):
        assert not fits_broadcast(materialized_df)


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(30) or {}))
    monkeypatch.setattr("glycotrace.storage.scratch.OBSERVATION_SECONDS", 0.01)
    assert get_observed_metrics(materialize(spark.range(3))) == {
        "n_rows": 3,
        "text_bytes": 0,
    }
