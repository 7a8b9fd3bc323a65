"""Parallel reader for multiline CSV files, whose quoted fields may contain line breaks.

Spark reads such a file in a single task, because it cannot tell whether a split starts inside
quotes. This reader scans each split for both start states. Every line or split applies one of four
transition functions to the one-bit quote state, so a prefix scan over one summary row per split
resolves each split's actual start state and record offset.

A field is quoted only if its closing quote is followed by a comma or the end of a line. Any other
quote is treated as a literal, so a stray quote corrupts one record and not the rest of the file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from glycotrace.functions.values import regexp_full_match
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.series import preceding_frame, cumulative_frame
from glycotrace.storage.scratch import materialize

# Possessive quantifiers prevent a regex stack overflow on arbitrarily long fields.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_CLOSING_QUOTE = r'"(?=,|\r?\z)'
_UNCLOSED_FIELD = rf'"{_QUOTED_BODY}\z'
_ENDS_IN_UNCLOSED_FIELD = rf'(?:(?>"{_QUOTED_BODY}{_CLOSING_QUOTE}|(?!{_UNCLOSED_FIELD})[^,]*+),)*+{_UNCLOSED_FIELD}'

_SPLIT_KEY = ["file_path", "split"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV records of a file or directory as ``file_path``, ``number`` and ``line``.

    ``number`` is zero-based and counts empty lines. ``line`` is the raw record without its line
    terminator. ``spark.sql.files.maxPartitionBytes`` controls the split size, which does not affect
    the result.
    """
    scanned_lines = materialize(
        _scan_quote_states(materialize(_read_physical_lines(spark, path)))
    )
    state = F.expr("if(begins_inside, from_inside, from_outside)")
    numbered_lines = lookup_join(
        scanned_lines,
        materialize(_resolve_split_start_states(scanned_lines)),
        _SPLIT_KEY,
    ).withColumns(
        {"number": F.col("first") + state.n_before, "is_whole": state.is_whole}
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "place", "line")))
    multiline_df = (
        numbered_lines.filter("NOT is_whole")
        .groupBy("file_path", "number")
        .agg(F.array_join(sorted_lines.line, "\n").alias("line"))
    )
    records = (
        numbered_lines.filter("is_whole")
        .select(*multiline_df.columns)
        .union(multiline_df)
    )
    return records.withColumn("line", F.regexp_replace("line", r"\r\z", ""))


def split_fields(line_col: str) -> Column:
    """Split a CSV record into an array of raw fields, preserving their quotes."""
    field_pattern = rf'\G("{_QUOTED_BODY}"(?=,)|[^,]*+),'
    return F.regexp_extract_all(F.concat(line_col, F.lit(",")), F.lit(field_pattern), 1)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``, preserving all other characters."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(regexp_full_match(field, f'"{_QUOTED_BODY}"'), unquoted).otherwise(
        field
    )


def _read_physical_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the physical lines and flag how each one affects the quote state.

    If the line starts a record, ``opens`` is true when it ends in an unclosed quoted field. If it
    continues such a field, ``closes`` is true for a valid closing quote, false for an invalid one
    and null for none, and ``reopens`` is true when it then ends in another unclosed field.
    """
    line = F.col("value")
    return spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        line.alias("line"),
        line.rlike(rf"\A{_ENDS_IN_UNCLOSED_FIELD}").alias("opens"),
        F.when(
            ~regexp_full_match(line, _QUOTED_BODY),
            line.rlike(rf"\A{_QUOTED_BODY}{_CLOSING_QUOTE}"),
        ).alias("closes"),
        line.rlike(rf'\A{_QUOTED_BODY}",{_ENDS_IN_UNCLOSED_FIELD}').alias("reopens"),
    )


def _scan_quote_states(lines: DataFrame) -> DataFrame:
    """Compute each line's parser state for both split start states: outside and inside quotes."""

    def is_next_close_valid(reverse_window: WindowSpec) -> Column:
        return F.last("closes", ignorenulls=True).over(preceding_frame(reverse_window))

    by_split = Window.partitionBy(*_SPLIT_KEY)
    by_file = Window.partitionBy("file_path")
    lookahead = (
        lines.groupBy(*_SPLIT_KEY)
        .agg(F.expr("min_by(closes, nvl2(closes, place, NULL)) AS closes"))
        .select(
            *_SPLIT_KEY,
            is_next_close_valid(by_file.orderBy(F.desc("split"))).alias("ahead"),
        )
    )
    will_close = F.coalesce(
        is_next_close_valid(by_split.orderBy(F.desc("place"))), "ahead", F.lit(False)
    )
    transitions = (
        lookup_join(lines, materialize(lookahead), _SPLIT_KEY)
        .withColumn("will_close", will_close)
        .withColumn("from_outside", F.expr("opens AND will_close"))
        .withColumn("from_inside", F.expr("closes IS NULL OR reopens AND will_close"))
    )
    line_window = by_split.orderBy("place")

    def build_line_state(ends_inside: Column, begins_inside: bool) -> Column:
        is_continuation = F.lag(ends_inside, 1, begins_inside).over(line_window)
        return F.struct(
            ends_inside.alias("ends_inside"),
            F.count(F.when(~ends_inside, 1))
            .over(preceding_frame(line_window))
            .alias("n_before"),
            (~is_continuation & ~ends_inside).alias("is_whole"),
        )

    return _accumulate_quote_transitions(transitions, line_window).select(
        *_SPLIT_KEY,
        "place",
        "line",
        build_line_state(F.col("from_outside"), False).alias("from_outside"),
        build_line_state(F.col("from_inside"), True).alias("from_inside"),
    )


def _resolve_split_start_states(scanned_lines: DataFrame) -> DataFrame:
    """Resolve each split's start state (``begins_inside``) and first record number (``first``)."""
    agg_exprs = []
    for start_state in ("outside", "inside"):
        end_state_expr = (
            f"max_by(from_{start_state}.ends_inside, place) AS from_{start_state}"
        )
        agg_exprs += [
            end_state_expr,
            f"count_if(NOT from_{start_state}.ends_inside) AS n_{start_state}",
        ]
    window = Window.partitionBy("file_path").orderBy("split")
    n_records = F.expr("if(begins_inside, n_inside, n_outside)")
    return (
        _accumulate_quote_transitions(
            scanned_lines.groupBy(*_SPLIT_KEY).agg(*map(F.expr, agg_exprs)), window
        )
        .withColumn("begins_inside", F.lag("from_outside", 1, False).over(window))
        .withColumn(
            "first", F.zeroifnull(F.sum(n_records).over(preceding_frame(window)))
        )
        .select(*_SPLIT_KEY, "begins_inside", "first")
    )


def _accumulate_quote_transitions(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Compose quote state transitions with an inclusive prefix scan over ``window``.

    ``from_outside`` and ``from_inside`` indicate whether a row ends inside quotes for each start
    state. A transition sets the state to a constant, preserves it or flips it, so the last constant
    and the parity of the flips since then determine the result.
    """
    flip_parity = (
        F.count_if(F.expr("from_outside > from_inside")).over(cumulative_frame(window))
        % 2
        == 1
    )
    base_state = F.expr("if(from_outside = from_inside, from_outside != flipped, NULL)")
    return (
        transitions.withColumn("flipped", flip_parity)
        .withColumn(
            "setting",
            F.last(base_state, ignorenulls=True).over(cumulative_frame(window)),
        )
        .withColumn("from_outside", F.expr("coalesce(setting, false) != flipped"))
        .withColumn("from_inside", F.expr("coalesce(setting, true) != flipped"))
    )
