"""Parse the glycemic index catalog from stored HTML pages."""

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycotrace.functions.values import unsigned_number

# Zero-based table cell index of each catalog column.
CATALOG_CELLS = {"food_name": 0, "gi": 1, "serving_size": 5, "carb_serving": 6, "gl": 7}
CATALOG_NUMBERS = ("gi", "serving_size", "carb_serving", "gl")

_MIN_CELLS = max(CATALOG_CELLS.values()) + 1
_ATTRIBUTES = r"""(?=[\s/>])(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+>"""
_IGNORED_HTML = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"
_OPENING_TAG = rf"<(?!(?:{_VOID_TAGS})\b)[a-z][^\s/>]*+{_ATTRIBUTES}"
_TABLE_TAG = "</?(?:table|tbody|tr|td|th)"
_STAMP, _ROW_STAMP = r":-?\d++", r"\2"
_TEXT = r"(?:[^<]++|<(?![a-z/!?]))++"
_SINGLE_TEXT_NODE = rf"(?i)\A(?:{_OPENING_TAG})*+({_TEXT})(?:</[^>]*+>)*+\z"


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Extract table rows with ``row_no`` and the HTML of their direct child ``cells``.

    Rows are numbered in opening-tag order, and each page's first row is skipped as the header.
    A nested table stays in its parent cell, and its rows are also extracted. Closing tags for rows
    and cells are optional.
    """
    # Use a zero-width lookahead so that nested rows are matched too.
    row_pattern = rf"(?i)<tr(?=(({_STAMP}){_ATTRIBUTES}{_pattern_before_tag('/?tr|/table|/tbody', _ROW_STAMP)}))"
    rows = F.regexp_extract_all(
        _annotate_table_depths(F.col("segments")), F.lit(row_pattern), 1
    )
    cell_template = (
        rf"(?i)<td%1$s{_ATTRIBUTES}({_pattern_before_tag('/?td|th', '%1$s')})"
    )
    cell_pattern = F.format_string(cell_template, F.regexp_extract("markup", _STAMP, 0))
    cells = F.transform(
        F.regexp_extract_all("markup", cell_pattern, 1),
        lambda cell_html: F.regexp_replace(
            cell_html, rf"(?i)({_TABLE_TAG}){_STAMP}", "$1"
        ),
    )
    return (
        pages.withColumn(
            "segments",
            _split_at_table_tags(F.regexp_replace("html", _IGNORED_HTML, "<!>")),
        )
        .select("page_id", "fetched_at", F.posexplode(rows).alias("row_no", "markup"))
        .where("row_no > 0")
        .withColumn("cells", cells)
        .drop("markup")
    )


def _pattern_before_tag(tags: str, depth_marker: str) -> str:
    """Build a regex matching everything before the first of ``tags`` with ``depth_marker``."""
    return rf"(?:[^<]++|<(?!(?:{tags}){depth_marker}[\s/>]))*+"


def _split_at_table_tags(page: Column) -> Column:
    """Split a page before each ``<table>`` and ``</table>``; ``opens`` is false for the latter."""

    def build_segment(text: Column, index: Column) -> Column:
        is_opening = (index == 0) | ~text.startswith("</")
        return F.struct(
            index.alias("place"), is_opening.alias("opens"), text.alias("text")
        )

    return F.transform(F.split(page, r"(?i)(?=</?table[\s/>])"), build_segment)


def _annotate_table_depths(segments: Column) -> Column:
    """Rebuild the page with the nesting depth appended to each table tag, as in ``<td:2>``.

    Depth is the number of tables opened so far minus the number closed. Both counts are derived
    from a segment's index and its rank among opening or closing segments, so no running state
    is needed.
    """

    def add_depth_marker(text: Column, tag: str, depth: Column) -> Column:
        replacement = F.concat(F.lit("$0:"), depth)
        return F.regexp_replace(text, F.lit(rf"(?i){tag}(?=[\s/>])"), replacement)

    def annotate_opening(segment: Column, rank: Column) -> Column:
        depth = 2 * rank + 1 - segment.place
        return segment.withField(
            "text", add_depth_marker(segment.text, _TABLE_TAG, depth)
        )

    def annotate_closing(segment: Column, rank: Column) -> Column:
        depth = segment.place - 2 * rank - 1
        text = add_depth_marker(segment.text, r"\A</table", depth + 1)
        return segment.withField("text", add_depth_marker(text, _TABLE_TAG, depth))

    annotated_segments = F.concat(
        F.transform(
            F.filter(segments, lambda segment: segment.opens), annotate_opening
        ),
        F.transform(
            F.filter(segments, lambda segment: ~segment.opens), annotate_closing
        ),
    )
    return F.array_join(F.sort_array(annotated_segments).text, "")


def filter_short_rows(table_rows: DataFrame) -> DataFrame:
    """Return the table rows with too few cells to form a catalog entry."""
    return table_rows.where(f"size(cells) < {_MIN_CELLS}")


def extract_catalog_entries(table_rows: DataFrame) -> DataFrame:
    """Extract catalog columns as strings. Cells that are not a single text node become null."""

    @F.pandas_udf("string")
    def unescape_html(texts: pd.Series) -> pd.Series:
        return texts.map(html.unescape, na_action="ignore")

    def extract_text(index: int) -> Column:
        text = F.nullif(
            F.regexp_extract(F.get("cells", index), _SINGLE_TEXT_NODE, 1), F.lit("")
        )
        # Only pass text to the Python UDF if it may contain an HTML character reference.
        return F.coalesce(unescape_html(F.when(text.contains("&"), text)), text)

    columns = [extract_text(index).alias(name) for name, index in CATALOG_CELLS.items()]
    complete_rows = table_rows.where(f"size(cells) >= {_MIN_CELLS}")
    return complete_rows.select("page_id", "fetched_at", "row_no", *columns)


def parse_catalog_entries(entries: DataFrame) -> DataFrame:
    """Trim food names, parse numeric columns and drop entries without a name or GI."""
    parsed_columns = {
        "food_name": F.trim("food_name"),
        **{n: unsigned_number(n) for n in CATALOG_NUMBERS},
    }
    return entries.withColumns(parsed_columns).where(
        "food_name != '' AND gi IS NOT NULL"
    )
