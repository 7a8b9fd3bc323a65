"""Test deriving glycemic load from a catalog file and food names. All data is synthetic."""

import pytest

from glycotrace.plans import meals
from glycotrace.plans.enrichment import diary_gi_enrichment
from glycotrace.sources.tables import read_table
from glycotrace.storage.table import Table
from tests.support import (
    food_log_row,
    stop_before_write,
    to_sorted_tuples,
    write_tables,
)

PAGE = "<table><tr><th>Food</th></tr><tr><td>Brown rice" + "<td>50" * 7 + "</table>"
NAMES = [
    "Old friend",
    "brown rice",
    "Rye bread",
    "Fizz",
    "Lentil stew",
    "",
    None,
    "brown rice",
]
TABLES = {
    "food_log": [
        food_log_row(row_no, f"1{row_no}:00", name, 10.0)
        for row_no, name in enumerate(NAMES)
    ],
    "participants": [(1, None, None, 150)],
    "catalog_pages": [(0, None, PAGE)],
    "gi_catalog": [
        (0, "Rye bread, white", "70"),
        (1, "Rye bread, dark", "40"),
        (2, "Brown rice", "9"),
    ],
    "food_matches": [("Old friend", "Forgotten food", None)],
    "food_guesses": [("Fizz", "Med"), ("Rye bread", "High"), ("Lentil stew", "low")]
    + [(f"Lentil dish {n}", "Low") for n in range(5)],
}
EXPECTED = [
    (0, "match", "Forgotten food", None, None, None),
    (1, "new_match", "Brown rice", None, 50, 5),
    (2, "new_match", "Rye bread, dark", None, 40, 4),
    (3, "guess", None, "Med", 62, pytest.approx(6.2)),
    (4, "new_guess", None, "Low", 28, pytest.approx(2.8)),
    (5, "default", None, "High", 85, 8.5),
    (6, "default", None, "High", 85, 8.5),
    (7, "new_match", "Brown rice", None, 50, 5),
]
COMPARED_COLUMNS = ("row_no", "gi_source", "food_name", "gi_class", "gi", "gl")


def test_new_gi_ratings_propagate_to_meal_jobs_after_interrupted_run(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **TABLES)
    output_dir = tmp_path / "output"

    def get_glycemic_loads(**options) -> list[float]:
        totals_df = meals.meal_totals(spark, data_dir, output_dir, **options)
        return [gl for _, gl in to_sorted_tuples(totals_df, "time_begin", "gl")]

    assert get_glycemic_loads() == [0] * len(NAMES)
    with stop_before_write("new_matches", after=1):
        diary_gi_enrichment(spark, data_dir, output_dir, names_per_batch=2)
    for _ in range(2):
        enriched_df = diary_gi_enrichment(
            spark, data_dir, output_dir, names_per_batch=2
        )
        assert to_sorted_tuples(enriched_df, *COMPARED_COLUMNS) == EXPECTED
    assert (
        get_glycemic_loads()
        == get_glycemic_loads(subjects=[1])
        == [0, *(row[-1] for row in EXPECTED[1:])]
    )
    assert Table(spark, output_dir / "extended_matches").read().count() == 3
    assert Table(spark, output_dir / "extended_guesses").read().count() == 8
