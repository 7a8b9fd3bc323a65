"""Column expressions for parsing food names and CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glycotrace.functions.values import ColumnOrName, as_column

# Characters stripped from a food name before lookup.
IGNORED_CHARACTERS = "()'<>"

# Possessive quantifiers prevent a regex stack overflow on long fields.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'(?s)\G( *+(?:"{_QUOTED_BODY}"[^,]*+|".*|[^,]*+)),'


def tokenize_food_name(name: ColumnOrName) -> Column:
    """Split a food name into distinct lowercase tokens, in order of first appearance."""
    cleaned = F.lower(F.translate(name, IGNORED_CHARACTERS, ""))
    return F.array_distinct(F.array_remove(F.split(cleaned, r"(?U)\s+"), ""))


def contains_word(text: Column, word: Column) -> Column:
    """Check whether ``text`` contains the literal ``word`` with no adjacent letter or digit."""
    escaped = F.regexp_replace(word, r"\p{Punct}", r"\\$0")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), escaped, F.lit(r"(?![\p{L}\p{N}])"))
    return F.regexp_like(text, pattern)


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into raw fields. An unclosed quote extends to the end of the line."""
    quote_aware = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(F.contains(line, F.lit('"')), quote_aware).otherwise(
        F.split(line, ",")
    )


def unquote_csv_field(field: ColumnOrName) -> Column:
    """Strip leading spaces and CSV quoting from a field returned by ``split_csv_line``."""
    field = F.ltrim(as_column(field))
    unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_BODY})"?', "$1")
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.when(F.startswith(field, F.lit('"')), unescaped).otherwise(field)


def parse_csv_header(line: ColumnOrName) -> Column:
    """Parse a CSV header line into unquoted, trimmed column names."""
    return F.transform(
        split_csv_line(line), lambda field: F.trim(unquote_csv_field(field))
    )
