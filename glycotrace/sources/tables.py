"""Schemas, readers and writers for a study's Parquet tables.

``subject_id`` identifies the participant. ``row_no`` is the row's position in that participant's
source file, so it reflects file order, not time order. Timestamps are wall-clock times without a
time zone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

AXES = ("acc_x", "acc_y", "acc_z")
WRIST_METRICS = ("hr", "eda", "temp", "bvp", "ibi")
SENSORS = ("hr", "eda", "temp", "acc")
NUTRIENTS = ("calorie", "total_carb", "dietary_fiber", "sugar", "protein", "total_fat")
FOOD_MEASURES = (*NUTRIENTS, "gi", "gl")

SCHEMAS = {
    "participants": """
        subject_id bigint, gender string, hba1c double, diary_shift_days int,
        hr_minute_stamps boolean, held_out boolean, forecast_excluded boolean""",
    "glucose_export": """
        subject_id bigint, row_no bigint, ts timestamp_ntz, event_type string,
        glucose_text string""",
    "wrist_acc": """
        subject_id bigint, row_no bigint, ts timestamp_ntz,
        acc_x double, acc_y double, acc_z double""",
    "wrist_signals": """
        subject_id bigint, metric string, row_no bigint, ts timestamp_ntz, sample_value double""",
    "food_log": """
        subject_id bigint, row_no bigint, log_date string, log_time string,
        time_begin timestamp_ntz, time_end string, logged_food string, amount string, unit string,
        searched_food string, calorie double, total_carb double, dietary_fiber double,
        sugar double, protein double, total_fat double""",
    "diary_gi": """
        subject_id bigint, row_no bigint, time_begin timestamp_ntz, gi_food string, gi double""",
    "upload_files": "file_id bigint, file_path string, received_at timestamp_ntz, file_text string",
    "catalog_pages": "page_id bigint, fetched_at timestamp_ntz, html string",
    "gi_catalog": """
        catalog_row bigint, food_name string, gi string, serving_size string,
        carb_serving string, gl string""",
    "food_matches": "searched_food string, food_name string, gi double",
    "food_guesses": "searched_food string, gi_class string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(rows: DataFrame, data_dir: str, name: str) -> None:
    """Conform ``rows`` to the declared schema and write the table, which must not already exist."""
    rows.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly added Parquet files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
