"""Binary classification metrics. A higher score indicates the positive class."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.series import running_sums, sort_into_blocks
from glycotrace.storage.scratch import materialize

# Youden's J (sensitivity + specificity - 1), scaled to an integer so that ties compare exactly.
_YOUDEN_INDEX_SQL = (
    "cast(tp AS decimal(18)) * n_false - cast(fp AS decimal(18)) * n_true"
)


def _cumulative_counts_by_cutoff(
    scored_df: DataFrame, keys: Sequence[str], score: str, label: str
) -> DataFrame:
    """Count true and false positives per group, using each distinct score as a cutoff."""
    score_counts = scored_df.groupBy(*keys, F.expr(f"{score} AS cutoff")).agg(
        F.expr(f"count_if({label}) AS hits"),
        F.expr(f"count_if(NOT {label}) AS misses"),
        F.expr("1 AS points"),
    )
    score_counts, ordering = sort_into_blocks(score_counts, keys, [F.desc("cutoff")])
    renames = {
        "points_so_far": "point_no",
        "hits_so_far": "tp",
        "misses_so_far": "fp",
        "hits_total": "n_true",
        "misses_total": "n_false",
    }
    counts = running_sums(
        score_counts, ordering, "points", "hits", "misses"
    ).withColumnsRenamed(renames)
    return counts.filter("n_true > 0 AND n_false > 0")


def roc_curve(
    scored_df: DataFrame, keys: Sequence[str], score: str, label: str
) -> DataFrame:
    """Return each group's ROC curve, including the origin, and flag the best point by Youden's J.

    Groups with only one class are omitted.
    """
    counts = materialize(_cumulative_counts_by_cutoff(scored_df, keys, score, label))
    # The last point ties with the origin at J = 0, so choose the origin unless some point has J > 0.
    best_points = counts.groupBy(*keys).agg(
        F.expr(
            f"if(max({_YOUDEN_INDEX_SQL}) > 0, max_by(point_no, ({_YOUDEN_INDEX_SQL}, -point_no)), 0) AS best"
        )
    )
    point_sql = "struct(point_no, cutoff, tp, fp)"
    origin_sql = "struct(0L AS point_no, double(NULL) AS cutoff, 0L AS tp, 0L AS fp)"
    points = counts.selectExpr(
        *keys,
        "n_true",
        "n_false",
        f"inline(if(point_no = 1, array({origin_sql}, {point_sql}), array({point_sql})))",
    )
    return lookup_join(points, materialize(best_points), keys).selectExpr(
        *keys,
        "point_no",
        "cutoff",
        "tp",
        "fp",
        "tp / n_true AS tpr",
        "fp / n_false AS fpr",
        "point_no = best AS is_best",
    )


def roc_summary(
    scored_df: DataFrame, keys: Sequence[str], score: str, label: str
) -> DataFrame:
    """Return the optimal cutoff, its confusion counts and the ``auc`` per group with both classes."""
    return (
        _cumulative_counts_by_cutoff(scored_df, keys, score, label)
        .groupBy(*keys, "n_true", "n_false")
        .agg(
            F.expr(
                f"max_by(struct(cutoff, tp, fp), ({_YOUDEN_INDEX_SQL}, cutoff)) AS best"
            ),
            F.expr("sum(misses * (tp - hits / 2)) / n_true / n_false AS auc"),
        )
        .selectExpr(
            *keys,
            "best.*",
            "n_true - best.tp AS fn",
            "n_false - best.fp AS tn",
            "best.tp / n_true AS sensitivity",
            "(n_false - best.fp) / n_false AS specificity",
            "auc",
        )
    )


def confusion_matrix(
    df: DataFrame, keys: Sequence[str], prediction: str, label: str
) -> DataFrame:
    """Return confusion counts per group, with sensitivity and specificity rounded to 4 decimals."""
    return (
        df.groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({label}) AS n_true"),
            F.expr(f"count_if(NOT {label} AND NOT {prediction}) AS tn"),
            F.expr(f"count_if(NOT {label} AND {prediction}) AS fp"),
            F.expr(f"count_if({label} AND NOT {prediction}) AS fn"),
            F.expr(f"count_if({label} AND {prediction}) AS tp"),
        )
        .selectExpr(
            "*",
            "bround(try_divide(tp, tp + fn), 4) AS sensitivity",
            "bround(try_divide(tn, tn + fp), 4) AS specificity",
        )
    )
