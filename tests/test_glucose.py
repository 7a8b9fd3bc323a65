"""Test that bundled validation of glucose readings matches row-by-row validation."""

import pytest

from glycotrace.operators.glucose import valid_readings
from glycotrace.sources.tables import SCHEMAS
from tests.support import at, create_df, collect_shuffle_writes, to_sorted_tuples


@pytest.mark.parametrize("crowded_rows", [100, 3, 0])
def test_keeps_first_row_per_timestamp_in_normal_and_skewed_blocks(spark, crowded_rows):
    noon = at("12:00")
    later = at("12:00", "2021-09-01")
    rows = [
        *(
            (1, row_no, noon, "EGV", text)
            for row_no, text in [(7, "97"), (None, "90"), (3, "93")]
        ),
        (1, 3, noon, "EGV", "93"),
        (1, 1, noon, "EGV", "Low"),
        (1, 2, None, "EGV", "92"),
        (1, None, later, "EGV", "99"),
        (2, 9, noon, "EGV", "109"),
        (None, 5, noon, "EGV", "85"),
        (None, 4, noon, "EGV", "84"),
    ]
    export_df = create_df(spark, rows, SCHEMAS["glucose_export"]).repartition(3)
    expected = [
        (None, noon, 84, 4),
        (1, noon, 93, 3),
        (1, later, None, None),
        (2, noon, 109, 9),
    ]
    assert to_sorted_tuples(valid_readings(export_df, True, crowded_rows)) == expected
    assert to_sorted_tuples(valid_readings(export_df)) == expected


def test_shuffle_writes_under_three_bytes_per_reading(spark):
    export_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "1L AS subject_id",
        "id AS row_no",
        "TIMESTAMP_NTZ '2021-01-01' + INTERVAL 5 MINUTES * id AS ts",
        "'EGV' AS event_type",
        "string(70 + pmod(hash(id), 100)) AS glucose_text",
    )
    assert (
        0
        < sum(
            size for _, size in collect_shuffle_writes(valid_readings(export_df, True))
        )
        < 3 * 20_000
    )
