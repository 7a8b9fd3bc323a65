"""Numeric expressions that give the same result with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

DIGITS = r"[0-9]+"
UNSIGNED_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
SIGNED_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null; Spark sorts NaN and +inf above all finite values."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def regexp_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def unsigned_number(text: ColumnOrName) -> Column:
    """Parse an unsigned decimal as a double, ignoring outer spaces; return null if invalid."""
    return F.when(
        regexp_full_match(text, f" *{UNSIGNED_DECIMAL} *"),
        as_column(text).try_cast("double"),
    )


def signed_number(text: ColumnOrName) -> Column:
    """Parse a decimal as a double; return null if invalid, e.g. ``inf``, ``1d`` or ``1e999``."""
    return F.when(
        regexp_full_match(text, SIGNED_DECIMAL),
        finite_or_null(as_column(text).try_cast("double")),
    )


def whole_number(text: ColumnOrName) -> Column:
    """Parse a string of digits as a bigint; return null if invalid."""
    return F.when(regexp_full_match(text, DIGITS), as_column(text).try_cast("bigint"))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def round_to_multiple(value: Column, step: int) -> Column:
    """Round an integer to the nearest multiple of ``step``, with ties to the even multiple."""
    # Only the remainder is converted to floating point, so large values stay exact.
    remainder = F.pmod(value, F.lit(2 * step))
    return value - remainder + F.rint(remainder / step).cast("bigint") * step


def meets_threshold(value: ColumnOrName, threshold: Column | float) -> Column:
    """Check whether ``value >= threshold``; return false if either is null."""
    return F.coalesce(as_column(value) >= threshold, F.lit(False))


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0.0))
