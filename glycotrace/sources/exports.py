"""CSV files exchanged with external tools: the GI catalog and the per-item GI ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.operators.series import CHUNK_ROWS, SUBJECT_KEY, Ordering, number_rows
from glycotrace.sources.joined_files import write_file_per_key

# Maps each exported column to its CSV header.
CATALOG_HEADERS = {
    "catalog_row": "Row",
    "food_name": "Food Name",
    "gi": "GI",
    "serving_size": "Serving Size",
    "carb_serving": "Carb Serving",
    "gl": "GL",
}
RATINGS_HEADER = "time_begin,GI_Food,GI"

_CSV_OPTIONS = {
    "header": True,
    "nullValue": "NaN",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_catalog(catalog: DataFrame, output_dir: str) -> None:
    """Write the catalog as CSV to a new directory, with the row ID first and nulls as NaN."""
    renamed_df = catalog.select(*CATALOG_HEADERS).withColumnsRenamed(CATALOG_HEADERS)
    renamed_df.write.csv(output_dir, **_CSV_OPTIONS)


def write_ratings(
    ratings: DataFrame, output_dir: str, part_rows: int = CHUNK_ROWS
) -> None:
    """Write one file per participant to a new directory, as ``subject_id=<id>/GI_<id>.csv``.

    Ratings are matched to diary items by line position, so each file preserves diary order.
    """
    fields = F.struct(F.col("time_begin").cast("string"), "gi_food", "gi")
    options = {name: str(value) for name, value in _CSV_OPTIONS.items()}
    lines = ratings.select(
        "subject_id",
        F.col("row_no").alias("place"),
        F.to_csv(fields, options).alias("line"),
    )
    file_name = F.format_string("GI_%d.csv", "subject_id")
    write_file_per_key(
        lines, SUBJECT_KEY, output_dir, file_name, RATINGS_HEADER, part_rows
    )


def read_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output of ``write_ratings``, adding a zero-based ``row_no`` within each file."""
    schema = "time_begin string, gi_food string, gi double, subject_id bigint"
    records = spark.read.csv(
        input_dir, schema=schema, multiLine=True, **_CSV_OPTIONS
    ).withColumn("row_no", F.monotonically_increasing_id())
    return number_rows(records, Ordering.by_row_no(SUBJECT_KEY)).selectExpr(
        "subject_id",
        "pos AS row_no",
        "cast(time_begin AS timestamp_ntz)",
        "gi_food",
        "gi",
    )
