"""Corpus table readers and column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"

# In Java regexes, whitespace is the space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "pages"))


def text_or_empty(name: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key(*extra_cols: str) -> Column:
    """Build a join key from ``doc_id`` and hashes of ``text`` and any extra columns.

    The key is never null, distinguishes different rows with the same id, and is deterministic
    across task retries. Duplicate rows have the same key.
    """
    hashes = (F.xxhash64(name).alias(f"{name}_hash") for name in ("text", *extra_cols))
    return F.struct("doc_id", *hashes)


def replicate_documents(
    documents: DataFrame, key: Column, copy_counts: DataFrame
) -> DataFrame:
    """Replicate each document by the sum of ``copies`` for its ``key`` in ``copy_counts``.

    Rows are deduplicated by key before the only shuffle of the text. If rows with the same key
    differ in their other columns, the row that sorts first by those columns cast to a string is
    kept.
    """
    totals = (
        copy_counts.filter("copies > 0")
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    # The join keys must have identical types, or the join would shuffle the text again.
    key = key.cast(copy_counts.schema["key"].dataType)
    keyed = documents.select(key.alias("key"), F.struct("*").alias("row"))
    first_row = F.min_by("row", F.col("row").dropFields("text").cast("string")).alias(
        "row"
    )
    with_counts = keyed.groupBy("key").agg(first_row).join(totals, "key")
    return with_counts.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing the optimiser from inlining them at each use."""
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all uses in ``body``, even in higher-order array functions."""
    return F.transform(F.array(value), body)[0]
