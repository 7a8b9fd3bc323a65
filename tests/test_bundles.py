"""Test that samples are shuffled and stored compactly and round-trip without loss."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from glycotrace.operators.bundles import (
    BUNDLE,
    bundle_rows,
    bundled_lookup_join,
    unbundle_to_arrow,
)
from glycotrace.operators.filters import HighPass, apply_filters
from glycotrace.operators.lookups import BROADCAST_SETTING
from glycotrace.storage.scratch import materialize
from glycotrace.storage.table import Table
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    session_setting,
    collect_shuffle_writes,
)


@pytest.fixture
def odd_rows(spark):
    rows = [
        (0, 1, "a", 2**63 - 1, at("02:30"), float("nan")),
        (1, 1, "a", -(2**63), None, float("-inf")),
        (2, None, None, None, at("00:00", "0001-01-01"), None),
        (3, 1, "a", 0, at("23:59:59.999999", "9999-12-31"), 5e-324),
        (4, 2, "a", 7, at("02:30"), 1.5),
    ]
    schema = (
        "id bigint, key bigint, label string, number bigint, ts timestamp_ntz, x double"
    )
    return create_df(spark, rows, schema).coalesce(1)


def test_bundles_preserve_nulls_and_extreme_values(odd_rows):
    bundles = bundle_rows(odd_rows, ["key"]).toArrow()
    assert len(bundles) == 3
    assert_rows_equal(odd_rows, unbundle_to_arrow(bundles).to_pylist())


def test_bundled_lookup_join_matches_left_join_without_broadcast(
    spark, no_broadcasts, odd_rows
):
    lookup_df = create_df(spark, [(1, "one")], "key bigint, name string")
    assert_rows_equal(
        bundled_lookup_join(odd_rows, lookup_df, ["key"]),
        odd_rows.join(lookup_df, "key", "left"),
    )


def test_regular_timestamps_and_row_numbers_compress_below_one_byte_per_sample(
    spark, tmp_path
):
    ts_expr = "TIMESTAMP_NTZ '2021-01-01' + INTERVAL 0.03125 SECONDS * id AS ts"
    samples_df = spark.range(100_000).selectExpr(
        "1L AS subject_id", "id AS row_no", ts_expr
    )
    assert (
        bundle_rows(samples_df, ["subject_id"]).agg(F.sum(F.length(BUNDLE))).first()[0]
        < 100_000
    )
    for stored_df in (
        materialize(samples_df),
        Table(spark, tmp_path).replace(samples_df),
    ):
        paths = [Path(urlparse(uri).path) for uri in stored_df.inputFiles()]
        assert 0 < sum(path.stat().st_size for path in paths) < 100_000


def test_low_cardinality_sensor_data_compresses_below_one_byte_per_value(spark):
    axis_exprs = [
        f"rint(60 * sin(id / 500) + 5 * randn({n})) * 2 * 9.81 / 127 AS x{n}"
        for n in range(3)
    ]
    samples_df = spark.range(0, 20_000, 1, 1).selectExpr(
        "1L AS subject_id", "id", *axis_exprs
    )
    bundles = bundle_rows(samples_df, ["subject_id"]).toArrow()
    assert bundles[BUNDLE].nbytes < 3 * 20_000
    assert unbundle_to_arrow(bundles).to_pylist() == samples_df.toArrow().to_pylist()


@pytest.mark.parametrize("columns", [["x"], ["number", "ts"], []])
def test_bundles_preserve_repeated_extreme_values(odd_rows, columns):
    repeated_df = odd_rows.withColumn("key", F.explode(F.array_repeat(F.lit(1), 4)))
    repeated_df = repeated_df.select("key", "id", *columns)
    assert_rows_equal(
        repeated_df,
        unbundle_to_arrow(bundle_rows(repeated_df, ["key"]).toArrow()).to_pylist(),
        0,
        0,
    )


@pytest.mark.parametrize("subject", ["1L", "id div 100"])
def test_filtering_shuffles_once_when_lookup_exceeds_broadcast_threshold(
    spark, subject
):
    ts_expr = "TIMESTAMP_NTZ '2021-01-01' + INTERVAL 1 SECOND * id AS ts"
    samples_df = spark.range(6000).selectExpr(
        f"{subject} subject_id", "id row_no", ts_expr, "sin(id) x"
    )
    filters = {"filtered_": HighPass.single_pole(0.5, 32)}
    with session_setting(spark, BROADCAST_SETTING, "1000"):
        filtered_df = apply_filters(samples_df, ["x"], filters, chunk_rows=2000)
    assert (
        sum(BUNDLE in columns for columns, _ in collect_shuffle_writes(filtered_df))
        == 1
    )
    assert_rows_equal(filtered_df, apply_filters(samples_df, ["x"], filters))
