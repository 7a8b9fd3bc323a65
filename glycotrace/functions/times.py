"""Arithmetic on wall-clock times (``timestamp_ntz``).

Unlike ``date_trunc`` and ``timestampdiff``, these functions never convert to a zoned timestamp, so
results do not depend on the session time zone or daylight saving time.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from glycotrace.functions.values import (
    ColumnOrName,
    as_column,
    regexp_full_match,
    round_to_multiple,
    integer_divide,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Timestamp formats used by the devices and the food diary.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOURS_MINUTES = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS = r":[0-5][0-9]"
DIARY_TIME_PATTERN = f"{_DATE} {_HOURS_MINUTES}{_SECONDS}"
DIARY_END_TIME_PATTERN = f"{_DATE} {_HOURS_MINUTES}(?:{_SECONDS})?"
MONITOR_TIME_PATTERN = f"{_DATE}T{_HOURS_MINUTES}{_SECONDS}"
_BAND_TIME_PATTERN = DIARY_TIME_PATTERN + r"(?:\.[0-9]{1,6})?"
_BAND_MINUTE_TIME_PATTERN = (
    r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}:[0-9]{2})"
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal from a datetime."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return integer_divide(as_column(end) - as_column(start), F.lit(MICROSECOND))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / (MINUTE // MICROSECOND)


def add_micros(time: ColumnOrName, micros: Column) -> Column:
    return as_column(time) + F.lit(MICROSECOND) * micros


def epoch_micros(time: ColumnOrName) -> Column:
    return micros_between(F.expr(_EPOCH), time)


def from_epoch_micros(micros: Column) -> Column:
    return add_micros(F.expr(_EPOCH), micros)


def steps_between(start: ColumnOrName, end: ColumnOrName, step: timedelta) -> Column:
    """Return the elapsed time as a whole number of steps, rounding half to even."""
    step_micros = step // MICROSECOND
    return integer_divide(
        round_to_multiple(micros_between(start, end), step_micros), step_micros
    )


def round_time(time: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp to the nearest multiple of ``step``, with ties to the even multiple."""
    return from_epoch_micros(round_to_multiple(epoch_micros(time), step // MICROSECOND))


def floor_time(time: ColumnOrName, width: timedelta) -> Column:
    """Return the start of the tumbling window that contains the timestamp.

    Spark allows only one such expression per ``select`` and drops rows with a null timestamp.
    """
    return F.window(time, f"{width // MICROSECOND} microseconds").getField("start")


def parse_time(text: ColumnOrName, pattern: str) -> Column:
    """Parse a year-first timestamp that fully matches ``pattern``; return null if invalid."""
    return F.when(
        regexp_full_match(text, pattern), as_column(text).try_cast("timestamp_ntz")
    )


def parse_band_time(text: ColumnOrName) -> Column:
    """Parse a wristband time: ``yyyy-MM-dd HH:mm:ss`` (up to six decimals) or ``M/d/yy H:mm``."""
    year_first = F.regexp_replace(text, _BAND_MINUTE_TIME_PATTERN, "20$3-$1-$2 $4")
    return (
        F.when(regexp_full_match(text, _BAND_TIME_PATTERN), as_column(text))
        .when(regexp_full_match(text, _BAND_MINUTE_TIME_PATTERN), year_first)
        .try_cast("timestamp_ntz")
    )


def calendar_features(time: ColumnOrName) -> dict[str, Column]:
    """Return calendar feature columns for ``withColumns``. Weekdays start at Monday = 0."""
    return {
        "hour_of_day": F.hour(time),
        "day_of_week": F.weekday(time),
        "quarter_of_year": F.quarter(time),
        "month_of_year": F.month(time),
        "calendar_year": F.year(time),
        "day_of_year": F.dayofyear(time),
    }
