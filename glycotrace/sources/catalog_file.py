"""CSV reader for a saved glycemic index catalog that preserves text fields verbatim."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.functions.values import regexp_full_match
from glycotrace.sources.csv_records import read_records, split_fields, unquote_field
from glycotrace.sources.pages import CATALOG_CELLS
from glycotrace.storage.scratch import materialize

CATALOG_COLUMNS = ("catalog_row", *CATALOG_CELLS)


def read_catalog_records(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate the records of a catalog file or directory, skipping each file's header.

    ``row_no`` is the zero-based record position, counting empty lines. A record is valid if it has
    six fields and the first is an integer not used by an earlier valid record. Invalid records get
    a rejection ``reason``. Empty fields and ``NaN`` are parsed as null, whether quoted or not.
    """
    parsed_cols = {
        name: _parse_nullable_text(F.get("fields", i))
        for i, name in enumerate(CATALOG_COLUMNS)
    }
    catalog_row = F.when(
        regexp_full_match("catalog_row", "-?[0-9]+"),
        F.col("catalog_row").try_cast("bigint"),
    )
    is_well_formed = F.size("fields") == len(CATALOG_COLUMNS)
    records = materialize(
        read_records(spark, path)
        .filter("number > 0 AND line != ''")
        .withColumns({"row_no": F.col("number") - 1, "fields": split_fields("line")})
        .withColumns(parsed_cols)
        .withColumn("catalog_row", catalog_row)
    )

    position = F.struct("file_path", "row_no")
    first_positions = (
        records.filter(is_well_formed)
        .groupBy("catalog_row")
        .agg(F.min(position).alias("first"))
    )
    reason = (
        F.when(~is_well_formed, "wrong number of fields")
        .when(F.isnull("catalog_row"), "unreadable catalog_row")
        .when(position != F.col("first"), "repeated catalog_row")
    )
    return records.join(first_positions, "catalog_row", "left").select(
        *CATALOG_COLUMNS, "file_path", "row_no", "line", reason.alias("reason")
    )


def select_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records with the ``gi_catalog`` columns."""
    return records.filter("reason IS NULL").select(*CATALOG_COLUMNS)


def select_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their file, position and rejection reason."""
    return records.filter("reason IS NOT NULL").drop(*CATALOG_COLUMNS)


def _parse_nullable_text(field: Column) -> Column:
    text = unquote_field(field)
    return F.when(~text.isin("", "NaN"), text)
