"""Test that gap filling keeps partitions small regardless of series length."""

from glycotrace.functions.times import MINUTE
from glycotrace.operators.gaps import SIGNALS, fill_gaps
from glycotrace.sources.tables import FOOD_MEASURES
from tests.support import max_partition_fraction, to_sorted_tuples


def test_partitions_scale_with_row_count_and_signals_share_sorts(spark, capsys):
    ts_expr = "TIMESTAMP_NTZ '2021-01-01' + INTERVAL 20 MINUTES * id AS ts_rounded"
    value_exprs = (f"4.0D * id AS {name}" for name in (*SIGNALS, *FOOD_MEASURES))
    aligned_df = spark.range(30_000).selectExpr(
        "id div 30000 AS subject_id", ts_expr, *value_exprs
    )
    filled_df = fill_gaps(aligned_df, 30 * MINUTE, task_rows=1000)
    filled_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 3)
    assert max_partition_fraction(filled_df) < 0.12
    assert to_sorted_tuples(filled_df, "hr") == [(value,) for value in range(119_997)]
