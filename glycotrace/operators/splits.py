"""Training, test and validation splits. The subsets of a split are always disjoint."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glycotrace.operators.lookups import fits_broadcast, lookup_join
from glycotrace.operators.series import CHUNK_ROWS, Ordering, number_rows, running_sums
from glycotrace.storage.scratch import materialize

TEST_FRACTION = 0.2


def to_exact_fraction(fraction: float) -> Fraction:
    """Convert a float to an exact fraction, so that 0.6 of 5 rows is exactly 3."""
    if not 0 < fraction < 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    return Fraction(fraction).limit_denominator(10_000)


def _ceil_fraction_sql(count_sql: str, fraction: float) -> str:
    """Build SQL for ``ceil(count_sql * fraction)`` using integer arithmetic."""
    numerator, denominator = to_exact_fraction(fraction).as_integer_ratio()
    return f"(({count_sql} * {numerator} + {denominator - 1}) div {denominator})"


def _split_label(train_condition: str) -> Column:
    return F.expr(f"if({train_condition}, 'train', 'test')")


def split_by_time(readings: DataFrame, training_days: int) -> DataFrame:
    """Add ``split``: the test set starts ``training_days`` after the date of the first reading."""
    cutoffs = readings.groupBy("subject_id").agg(
        F.expr(f"cast(date(min(ts)) + {training_days} AS timestamp_ntz) AS cutoff")
    )
    labelled = lookup_join(readings, materialize(cutoffs)).withColumn(
        "split", _split_label("ts < cutoff")
    )
    return labelled.drop("cutoff")


def training_sizes(readings: DataFrame, training_days: int) -> DataFrame:
    """Count each participant's training readings under ``split_by_time`` as ``n_train``."""
    return (
        readings.groupBy("subject_id", F.expr("date(ts) AS day"))
        .count()
        .withColumn("first_day", F.min("day").over(Window.partitionBy("subject_id")))
        .filter(f"day < first_day + {training_days}")
        .groupBy("subject_id")
        .agg(F.expr("sum(count) AS n_train"))
    )


def with_training_mean(
    df: DataFrame, value_col: str, output_col: str = "baseline"
) -> DataFrame:
    """Add each participant's mean over their training rows as a baseline forecast."""
    means = (
        df.filter("split = 'train'")
        .groupBy("subject_id")
        .agg(F.expr(f"avg({value_col}) AS {output_col}"))
    )
    return lookup_join(df, materialize(means))


def split_by_position(
    numbered: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add ``split``: the last ``ceil(n * test_fraction)`` rows of each series are test rows."""
    return numbered.withColumn(
        "split", _split_label(f"pos < n - {_ceil_fraction_sql('n', test_fraction)}")
    )


def select_training_rows(
    numbered: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Return the training rows of ``split_by_position``, with ``n`` set to the training length."""
    return numbered.withColumn(
        "n", F.expr(f"n - {_ceil_fraction_sql('n', test_fraction)}")
    ).filter("pos < n")


def find_split_points(
    df: DataFrame, keys: Sequence[str], train_fraction: float, cell_rows: int = 512
) -> DataFrame:
    """Find the split point after the first ``train_fraction`` of each series, to the nearest row.

    Counts per cell of ``row_no`` locate the split point, and only the cells next to it are ranked.
    """
    numerator, denominator = to_exact_fraction(train_fraction).as_integer_ratio()
    cell_key = [*keys, "cell"]
    row_numbers = df.selectExpr(*keys, "row_no", f"row_no div {cell_rows} AS cell")
    cell_counts = row_numbers.groupBy(*cell_key).agg(F.expr("count(*) AS n"))
    boundary_cells = (
        running_sums(
            cell_counts, Ordering(keys, ["cell"], F.expr(f"cell div {CHUNK_ROWS}")), "n"
        )
        .withColumn(
            "n_train", F.expr(f"bigint(rint(n_total * {numerator} / {denominator}))")
        )
        .filter("n_train BETWEEN n_so_far - n AND n_so_far")
    )
    cell_window = Window.partitionBy(*cell_key).orderBy("row_no")
    return (
        lookup_join(row_numbers, materialize(boundary_cells), cell_key, "inner")
        .withColumn("place", F.expr("n_so_far - n") + F.row_number().over(cell_window))
        .groupBy(*keys, "n_train", F.expr("n_total - n_train AS n_test"))
        .agg(
            F.expr("max(row_no) FILTER (WHERE place <= n_train) AS last_train_row_no"),
            F.expr("min(row_no) FILTER (WHERE place > n_train) AS first_test_row_no"),
        )
    )


def apply_split_points(
    df: DataFrame, split_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``split`` from the result of ``find_split_points``."""
    joined = lookup_join(df, split_points.select(*keys, "last_train_row_no"), keys)
    return joined.select(
        *df.columns, _split_label("row_no <= last_train_row_no").alias("split")
    )


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    seed: int,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Add ``split``, sampling exactly the test fraction, stratified by a boolean label.

    Rows are ranked within their class by a seeded hash of ``keys``, so the sample is independent
    of the order and partitioning of the input.
    """
    n_test = _ceil_fraction_sql("sum(members) OVER ()", test_fraction)
    quotas = (
        df.groupBy(label_col)
        .agg(F.expr("cast(count(*) AS decimal(18)) AS members"))
        .selectExpr(
            label_col,
            "members",
            "sum(members) OVER () AS everyone",
            f"{n_test} AS n_test",
        )
        # Allocate test rows proportionally, to the nearest row; ties round up for the true class.
        .selectExpr(
            label_col,
            f"(2 * n_test * members + everyone - int(NOT {label_col})) div (2 * everyone) quota",
        )
    )
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), *keys))
    ranked = number_rows(
        hashed, Ordering([label_col], ["_draw", *keys], F.shiftright("_draw", 50))
    )
    # A boolean label has two classes at most.
    return lookup_join(
        ranked, quotas, [label_col], small=fits_broadcast(quotas, 2)
    ).select(*df.columns, _split_label("pos >= quota").alias("split"))


def assign_contiguous_folds(numbered: DataFrame, n_folds: int) -> DataFrame:
    """Add ``fold``, giving the first ``n mod n_folds`` folds one extra row.

    Series with fewer than ``n_folds`` rows are dropped.
    """
    if n_folds < 2:
        raise ValueError("cross-validation needs at least 2 folds")
    fold_size = f"(n div {n_folds})"
    remainder = f"(n % {n_folds})"
    fold = f"greatest(pos div ({fold_size} + 1), (pos - {remainder}) div nullif({fold_size}, 0))"
    return numbered.filter(f"n >= {n_folds}").withColumn("fold", F.expr(f"int({fold})"))


def expanding_folds(numbered: DataFrame, n_folds: int) -> DataFrame:
    """Return the sizes and boundary timestamps of expanding-window cross-validation folds."""
    fold_size = f"n div {n_folds + 1}"
    min_train_size = f"(n - {n_folds} * n_validation)"
    # The last row of a validation block is also the last training row of the next fold.
    block = f"(pos - {min_train_size} + n_validation) div n_validation - 1"
    return (
        numbered.withColumn("n_validation", F.expr(f"nullif({fold_size}, 0)"))
        .filter(
            f"pos >= {min_train_size} - 1 AND pmod(pos - {min_train_size} + 1, n_validation) <= 1"
        )
        .withColumn("fold", F.expr(f"explode(array(int({block}), int({block}) + 1))"))
        .filter(f"fold BETWEEN 0 AND {n_folds - 1}")
        .withColumn("n_train", F.expr(f"{min_train_size} + fold * n_validation"))
        .groupBy("subject_id", "fold", "n_train", "n_validation")
        .agg(
            F.expr("max(if(pos = n_train - 1, ts, NULL)) AS train_end_ts"),
            F.expr("max(if(pos = n_train, ts, NULL)) AS validation_start_ts"),
            F.expr("max_by(ts, pos) AS validation_end_ts"),
        )
    )
