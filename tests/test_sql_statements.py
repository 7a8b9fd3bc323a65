"""Tests that jobs expressible in plain SQL return the same rows as their reference queries."""

import pytest

from glycotrace.cli import discover_jobs
from tests.support import assert_rows_equal

COMPLETE_SERIES_STATEMENTS = (
    "forecast_dataset",
    "forecast_lag_features",
    "expanding_folds",
)


@pytest.mark.parametrize("name", ["meal_response", "aligned_series"])
def test_main_datasets_match_reference_sql_on_sample_study(spark, sample_study, name):
    assert_rows_equal(
        discover_jobs()[name](spark, sample_study.dir), sample_study.expected(name)
    )
