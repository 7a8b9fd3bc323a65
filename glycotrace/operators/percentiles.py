"""Exact and approximate percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycotrace.operators.series import Ordering, running_sums, sort_into_blocks


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    block_width: float | None = None,
) -> DataFrame:
    """Compute each group's size ``n`` and two columns per percentile, e.g. ``p95``, ``from_p95``.

    ``p95`` is linearly interpolated at position ``(n - 1) * 0.95`` of the sorted values.
    ``from_p95`` is the smallest value in the group at or above ``p95``, so the group's own values
    can be compared with it without floating-point error.

    Only counts per distinct value are shuffled, and they are ranked in blocks. Pass ``block_width``
    if the scale of the values is known; otherwise the blocks are derived by sorting.
    """
    if not all(
        isinstance(percentile, int) and 0 <= percentile <= 100
        for percentile in percentiles
    ):
        raise ValueError(
            f"percentiles must be whole numbers from 0 to 100, not {percentiles}"
        )
    value_counts = (
        df.filter(" AND ".join(f"{name} IS NOT NULL" for name in (*keys, value_col)))
        .groupBy(*keys, value_col)
        .agg(F.expr("count(*) AS copies"))
    )
    if block_width is None:
        value_counts, ordering = sort_into_blocks(value_counts, keys, [value_col])
    else:
        ordering = Ordering(
            keys, [value_col], F.expr(f"rint({value_col} / {block_width})")
        )

    agg_exprs, select_exprs = [], []
    for percentile in percentiles:
        name, scaled_rank = f"p{percentile:02d}", f"(n - 1) * {percentile}"
        agg_exprs += [
            f"min(if(copies_so_far > {scaled_rank} div 100, {value_col}, NULL)) AS below_{name}",
            f"min(if((copies_so_far - 1) * 100 >= {scaled_rank}, {value_col}, NULL)) AS from_{name}",
        ]
        fraction = f"({scaled_rank} % 100) / 100"
        select_exprs += [
            f"below_{name} + (from_{name} - below_{name}) * {fraction} AS {name}",
            f"from_{name}",
        ]
    return (
        running_sums(value_counts, ordering, "copies")
        .withColumnRenamed("copies_total", "n")
        .groupBy(*keys, "n")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(*keys, "n", *select_exprs)
    )


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute each group's size ``n`` and percentile estimates with a one-pass mergeable sketch."""
    sketch = F.percentile_approx(
        value_col, [p / 100 for p in percentiles], round(1 / rank_error)
    )
    select_exprs = [
        f"estimates[{index}] AS p{percentile:02d}"
        for index, percentile in enumerate(percentiles)
    ]
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys)
        .agg(F.expr("count(*) AS n"), sketch.alias("estimates"))
        .selectExpr(*keys, "n", *select_exprs)
    )
