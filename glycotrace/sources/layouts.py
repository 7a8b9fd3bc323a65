"""Layout definitions and line-level validation for the study's CSV files.

Spark's CSV reader applies one header to all files and does not preserve line numbers, but these
files vary in column order and are joined by row position. Each layout therefore declares its
fields, and lines are parsed with column expressions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycotrace.functions.text import split_csv_line, unquote_csv_field
from glycotrace.functions.times import (
    DIARY_TIME_PATTERN,
    MONITOR_TIME_PATTERN,
    parse_band_time,
    parse_time,
)
from glycotrace.functions.values import (
    SIGNED_DECIMAL,
    regexp_full_match,
    signed_number,
    unsigned_number,
    whole_number,
)
from glycotrace.operators.glucose import SENSOR_EVENT
from glycotrace.sources.tables import NUTRIENTS

# Column order assumed for diary files without a header.
DEFAULT_DIARY_HEADER = "date,time,time_begin,logged_food,amount,unit,searched_food,calorie,total_carb,sugar,protein"
GI_HEADER = "time_begin,GI_Food,GI"

_VALUE_PATTERN = f" *+(?:{SIGNED_DECIMAL}|NaN)?+ *+"
_WRIST_LINE_PATTERN = f'[^,]*+(?:,(?: *+"{_VALUE_PATTERN}" *+|{_VALUE_PATTERN}))*+'
_LINEAGE_COLUMNS = ("file_id", "received_at", "metric", "row_no", "subject_id")


@dataclass(frozen=True)
class Field:
    """A column matched by any of ``headers``. It remains a string unless ``parse`` is set."""

    name: str
    headers: Sequence[str]
    parse: Callable[[str], Column] | None = None


@dataclass(frozen=True)
class Layout:
    """A CSV file layout. ``parse`` returns one row per record, with a ``reason`` if invalid."""

    metrics: Sequence[str]
    parse: Callable[[DataFrame], DataFrame]
    shape: Callable[[DataFrame], DataFrame] | None = None

    def accepted(self, parsed: DataFrame) -> DataFrame:
        """Return the valid parsed rows, applying ``shape`` if set."""
        return self.shape(good_lines(parsed)) if self.shape else good_lines(parsed)


def good_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL").drop("reason", "file_path", "line")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their source file, row number and rejection reason."""
    invalid_df = parsed.filter("reason IS NOT NULL")
    return invalid_df.select("file_id", "file_path", "row_no", "line", "reason")


_MONITOR_FIELDS = (
    Field(
        "ts",
        ["Timestamp (YYYY-MM-DDThh:mm:ss)"],
        partial(parse_time, pattern=MONITOR_TIME_PATTERN),
    ),
    Field("event_type", ["Event Type"]),
    Field("glucose", ["Glucose Value (mg/dL)"], unsigned_number),
)
_BEGIN_FIELD = Field(
    "time_begin", ["time_begin"], partial(parse_time, pattern=DIARY_TIME_PATTERN)
)
_DIARY_FIELDS = (
    Field("log_date", ["date"]),
    Field("log_time", ["time", "time_of_day"]),
    _BEGIN_FIELD,
    *(
        Field(n, [n])
        for n in ("time_end", "logged_food", "amount", "unit", "searched_food")
    ),
    *(Field(n, [n], signed_number) for n in NUTRIENTS),
)
_GI_FIELDS = (
    _BEGIN_FIELD,
    Field("gi_food", ["GI_Food"]),
    Field("gi", ["GI"], signed_number),
)
_DEMOGRAPHIC_FIELDS = (
    Field("subject_id", ["ID"], whole_number),
    Field("gender", ["Gender"]),
    Field("hba1c", ["HbA1c"], signed_number),
)


def _cell(headers: Sequence[str]) -> Column:
    """Return the cell for the first of ``headers`` present in the file, or null if none is."""
    positions = ", ".join(
        f"nullif(array_position(names, '{header}'), 0)" for header in headers
    )
    return F.expr(f"try_element_at(cells, int(coalesce({positions})))")


def _parse_fields(lines: DataFrame, fields: Sequence[Field], trim: bool) -> DataFrame:
    """Split lines into ``cells`` and add each field's parsed value and unparsed ``<name>_text``."""

    def extract_text(field: Field) -> Column:
        text = unquote_csv_field(_cell(field.headers))
        return F.trim(text) if trim else text

    text_columns = {f"{field.name}_text": field for field in fields}
    return (
        lines.withColumn("cells", split_csv_line("line"))
        .withColumns(
            {name: extract_text(field) for name, field in text_columns.items()}
        )
        .withColumns(
            {
                name: F.expr(f"if({name} IN ('', 'NaN'), NULL, {name})")
                for name in text_columns
            }
        )
        .withColumns(
            {
                field.name: (field.parse or F.col)(name)
                for name, field in text_columns.items()
            }
        )
    )


def _parse_error_checks(fields: Sequence[Field]) -> dict[str, str]:
    return {
        f"unreadable {field.name}": f"{field.name} IS NULL AND {field.name}_text IS NOT NULL"
        for field in fields
        if field.parse
    }


def _missing_column_checks(fields: Sequence[Field]) -> dict[str, str]:
    return {
        f"no column for {field.name}": f"NOT array_contains(names, '{field.headers[0]}')"
        for field in fields
    }


def _with_rejection_reason(
    typed_df: DataFrame, columns: Sequence[str], checks: dict[str, str]
) -> DataFrame:
    """Select the lineage columns and ``columns``, and set ``reason`` to the first failed check.

    ``checks`` maps each rejection reason to a SQL predicate that is true for invalid rows.
    """
    checks = {"wrong number of fields": "size(cells) != size(names)", **checks}
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    )
    return typed_df.withColumn("reason", F.expr(f"CASE {cases} END")).selectExpr(
        *dict.fromkeys([*_LINEAGE_COLUMNS, *columns]),
        "reason",
        "nvl2(reason, file_path, NULL) AS file_path",
        "nvl2(reason, line, NULL) AS line",
    )


def _parse_wrist(lines: DataFrame) -> DataFrame:
    # The first column is the timestamp and the rest are channels, regardless of header names.
    values = F.transform(F.expr("slice(cells, 2, size(cells))"), _parse_sample_value)
    typed_df = (
        lines.filter("row_no >= 0")
        .withColumn("cells", split_csv_line("line"))
        .withColumn("time_text", F.trim(unquote_csv_field(F.get("cells", 0))))
        .withColumns(
            {
                "ts": parse_band_time("time_text"),
                "numeric": regexp_full_match("line", _WRIST_LINE_PATTERN),
            }
        )
        .withColumns(
            {"channels": F.expr("slice(names, 2, size(names))"), "samples": values}
        )
    )
    has_infinity = "arrays_overlap(samples, array(double('inf'), double('-inf')))"
    checks = {
        "unreadable ts": "ts IS NULL",
        "unreadable value": f"NOT numeric OR {has_infinity}",
    }
    return _with_rejection_reason(typed_df, ["ts", "channels", "samples"], checks)


def _parse_sample_value(cell: Column) -> Column:
    return F.nanvl(unquote_csv_field(cell).try_cast("double"), F.lit(None))


def one_row_per_channel(lines: DataFrame) -> DataFrame:
    """Explode valid wristband lines into ``channel`` and ``sample_value`` rows."""
    explode_expr = "inline(arrays_zip(channels, samples)) AS (channel, sample_value)"
    return lines.selectExpr(*_LINEAGE_COLUMNS, "ts", explode_expr)


def pivot_channels(lines: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Return valid wristband lines in wide format, with one column per requested channel."""
    channel_exprs = (
        f"get(samples, int(array_position(channels, '{c}')) - 1) AS {c}"
        for c in channels
    )
    return lines.selectExpr(*_LINEAGE_COLUMNS, "ts", *channel_exprs)


def _parse_monitor(lines: DataFrame) -> DataFrame:
    typed_df = _parse_fields(lines.filter("row_no >= 0"), _MONITOR_FIELDS, trim=True)
    checks = {
        **_missing_column_checks(_MONITOR_FIELDS),
        "unreadable ts": f"event_type = '{SENSOR_EVENT}' AND ts IS NULL",
    }
    return _with_rejection_reason(
        typed_df, ["ts", "event_type", "glucose", "glucose_text"], checks
    )


def _filter_sensor_rows(records: DataFrame) -> DataFrame:
    return records.filter(f"event_type = '{SENSOR_EVENT}'").drop(
        "event_type", "glucose_text"
    )


def _parse_diary(lines: DataFrame) -> DataFrame:
    has_header = F.expr("get(names, 0) <=> 'date'")
    names = F.when(has_header, F.col("names")).otherwise(
        F.lit(DEFAULT_DIARY_HEADER.split(","))
    )
    records = lines.filter(F.expr("row_no >= 0") | ~has_header).withColumn(
        "names", names
    )
    typed_df = _parse_fields(records, _DIARY_FIELDS, trim=False)
    return _with_rejection_reason(
        typed_df,
        [field.name for field in _DIARY_FIELDS],
        _parse_error_checks(_DIARY_FIELDS),
    )


def _parse_ratings(lines: DataFrame) -> DataFrame:
    records = lines.filter("row_no >= 0").withColumn(
        "names", F.lit(GI_HEADER.split(","))
    )
    typed_df = _parse_fields(records, _GI_FIELDS, trim=False)
    return _with_rejection_reason(
        typed_df, [field.name for field in _GI_FIELDS], _parse_error_checks(_GI_FIELDS)
    )


def _parse_demographics(lines: DataFrame) -> DataFrame:
    fields = _DEMOGRAPHIC_FIELDS
    typed_df = _parse_fields(lines.filter("row_no >= 0"), fields, trim=True)
    checks = {
        **_missing_column_checks(fields),
        **_parse_error_checks(fields),
        "missing subject_id": "subject_id IS NULL",
    }
    return _with_rejection_reason(typed_df, [field.name for field in fields], checks)


WRIST = Layout(
    ("acc", "bvp", "eda", "hr", "ibi", "temp"), _parse_wrist, one_row_per_channel
)
MONITOR = Layout(("glu",), _parse_monitor, _filter_sensor_rows)
DIARY = Layout(("food",), _parse_diary)
RATINGS = Layout(("gi",), _parse_ratings)
DEMOGRAPHICS = Layout(("demographics",), _parse_demographics)
