"""Read uploaded CSV files as numbered lines from either a table or a directory.

Both sources expose file metadata as ``FILE_COLUMNS``. Line-level rows add ``line``, ``names``
(parsed from the file's first line) and ``row_no``. Non-empty lines are numbered from -1, so the
first line after a header has ``row_no`` 0.
"""

from codecs import BOM_UTF8
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from glycotrace.functions.text import parse_csv_header
from glycotrace.functions.times import epoch_micros, from_epoch_micros
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.series import preceding_frame
from glycotrace.sources.listing import list_files
from glycotrace.storage.scratch import materialize, get_observed_metrics

FILE_COLUMNS = ("file_id", "file_path", "received_at", "subject_id", "metric")

# File name prefix for each metric. Files are named "<prefix>_<subject_id>.csv".
FILE_PREFIXES = {
    "acc": "ACC",
    "bvp": "BVP",
    "eda": "EDA",
    "hr": "HR",
    "ibi": "IBI",
    "temp": "TEMP",
    "glu": "Dexcom",
    "food": "Food_Log",
    "gi": "GI",
}
DEMOGRAPHICS_FILE = "Demographics.csv"

LINES_PER_SLICE = 2_000

_MODIFIED_MICROS_SQL = "unix_micros(_metadata.file_modification_time)"
_FOLDER_FILE_ID_SQL = (
    f"xxhash64(_metadata.file_path, _metadata.file_size, {_MODIFIED_MICROS_SQL})"
)


class FileSource(Protocol):
    def files(self, metrics: Sequence[str]) -> DataFrame:
        """Return one row per file for the given metrics. Zero-byte files may be omitted."""

    def inventory(self, metrics: Sequence[str]) -> DataFrame:
        """Return one row per file for the given metrics, including zero-byte files."""

    def unreadable(self, metrics: Sequence[str]) -> DataFrame:
        """Return the ``file_id`` of each file that cannot be read in full."""

    def lines(self, metrics: Sequence[str], only: DataFrame | None = None) -> DataFrame:
        """Return non-empty lines, optionally restricted to the ``file_id`` values in ``only``."""


def get_latest_files(source: FileSource, metrics: Sequence[str]) -> DataFrame:
    """Return the file count and the latest file's ``file_id`` for each participant and metric."""
    return materialize(
        source.inventory(metrics)
        .groupBy("subject_id", "metric")
        .agg(
            F.expr("count(*) AS n_files"),
            F.expr("max_by(file_id, (received_at, file_id)) AS file_id"),
        )
    )


def _filter_by_metric(files: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Parse ``subject_id`` and ``metric`` from the file name and filter to ``metrics``."""
    map_entries = ", ".join(
        f"'{prefix}', '{metric}'" for metric, prefix in FILE_PREFIXES.items()
    )
    file_name = "substring_index(file_path, '/', -1)"
    pattern = r"r'\A(\w+)_([0-9]+)\.csv\z'"
    metric_expr = f"""CASE
        WHEN {file_name} = '{DEMOGRAPHICS_FILE}' THEN 'demographics'
        WHEN subject_id IS NOT NULL
            THEN try_element_at(map({map_entries}), regexp_extract({file_name}, {pattern}, 1)) END"""
    subject_id_expr = f"try_cast(regexp_extract({file_name}, {pattern}, 2) AS bigint)"
    return (
        files.withColumn("subject_id", F.expr(subject_id_expr))
        .withColumn("metric", F.expr(metric_expr))
        .filter(F.col("metric").isin(*metrics))
    )


@dataclass(frozen=True)
class UploadTable:
    """File source backed by a table with one row per file and its contents in ``file_text``."""

    uploads: DataFrame

    def files(self, metrics: Sequence[str]) -> DataFrame:
        return _filter_by_metric(self.uploads, metrics).select(*FILE_COLUMNS)

    def inventory(self, metrics: Sequence[str]) -> DataFrame:
        return self.files(metrics)

    def unreadable(self, metrics: Sequence[str]) -> DataFrame:
        return self.uploads.select("file_id").limit(0)

    def lines(self, metrics: Sequence[str], only: DataFrame | None = None) -> DataFrame:
        files = _filter_by_metric(self.uploads, metrics)
        if only is not None:
            files = files.join(only.select("file_id"), "file_id", "left_semi")
        # Slice each file and repartition so that even a single large file is parsed in parallel.
        slice_size = LINES_PER_SLICE
        starts_expr = f"sequence(0, array_size(lines), {slice_size})"
        slices_expr = f"transform({starts_expr}, start -> (start, slice(lines, start + 1, {slice_size})))"
        slices = (
            files.withColumn(
                "lines", F.array_remove(F.split("file_text", r"\r?\n"), "")
            )
            .withColumn("names", parse_csv_header(F.get("lines", 0)))
            .selectExpr(
                *FILE_COLUMNS, "names", f"inline({slices_expr}) AS (start, lines)"
            )
        )
        return (
            slices.repartition("file_id", "start")
            .selectExpr("*", "posexplode(lines) AS (place, line)")
            .selectExpr(
                *FILE_COLUMNS, "names", "line", "bigint(start + place - 1) AS row_no"
            )
        )


@dataclass(frozen=True)
class CsvFolder:
    """File source that scans a directory recursively, reading files of any size in splits.

    ``file_id`` is a hash of path, size and modification time, so a modified file is treated as a
    re-upload. ``received_at`` is the modification time in UTC. An unreadable file fails the job
    unless ``tolerant`` is set, in which case the lines read before the failure are returned.
    """

    spark: SparkSession
    path: str
    tolerant: bool = False

    def files(self, metrics: Sequence[str]) -> DataFrame:
        files = self._listed(metrics).select(
            F.expr(f"{_FOLDER_FILE_ID_SQL} AS file_id"),
            F.expr("_metadata.file_path AS file_path"),
            from_epoch_micros(F.expr(_MODIFIED_MICROS_SQL)).alias("received_at"),
        )
        return _filter_by_metric(files, metrics).select(*FILE_COLUMNS)

    def inventory(self, metrics: Sequence[str]) -> DataFrame:
        empty_files = (
            list_files(self.spark, str(self.path))
            .filter("size = 0")
            .select(
                F.xxhash64("file_path", "size", "modified").alias("file_id"),
                "file_path",
                from_epoch_micros(F.col("modified")).alias("received_at"),
            )
        )
        return self.files(metrics).unionByName(_filter_by_metric(empty_files, metrics))

    def unreadable(self, metrics: Sequence[str]) -> DataFrame:
        file_id = F.expr(f"{_FOLDER_FILE_ID_SQL} AS file_id")
        raw_lines = replace(self, tolerant=True)._text(metrics)
        bytes_read = raw_lines.groupBy(file_id).agg(
            F.expr("sum(octet_length(line) + 1) AS n_bytes")
        )
        sizes = (
            self._listed(metrics)
            .select(file_id, "length")
            .join(bytes_read, "file_id", "left")
        )
        # Allow for a byte order mark, which the text reader strips.
        return sizes.filter(f"nvl(n_bytes, 0) + {len(BOM_UTF8)} < length").select(
            "file_id"
        )

    def lines(self, metrics: Sequence[str], only: DataFrame | None = None) -> DataFrame:
        files = self.files(metrics)
        if only is not None:
            files = files.join(only.select("file_id"), "file_id", "left_semi")
        files = materialize(files, oldest=epoch_micros(F.min("received_at")))
        # Filter on file metadata to prune older files without opening them.
        raw_lines = self._text(metrics).filter(
            f"{_MODIFIED_MICROS_SQL} >= {get_observed_metrics(files)['oldest'] or 0}"
        )
        lines = raw_lines.selectExpr(
            f"{_FOLDER_FILE_ID_SQL} AS file_id",
            "_metadata.file_block_start AS split_start",
            r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS line",
        ).filter("line != ''")
        lines = lines.withColumn("scan_order", F.monotonically_increasing_id())
        lines = materialize(lookup_join(lines, files, ["file_id"], "left_semi"))

        # Lines are consecutive within a split, so one offset per split numbers them without a sort.
        split_key = ["file_id", "split_start"]
        file_window = Window.partitionBy("file_id").orderBy("split_start")
        split_offsets = materialize(
            lines.groupBy(*split_key)
            .agg(
                F.expr("count(*) AS n_lines"), F.expr("min(scan_order) AS first_order")
            )
            .withColumn(
                "before",
                F.zeroifnull(F.sum("n_lines").over(preceding_frame(file_window))),
            )
            .selectExpr(*split_key, "before - first_order - 1 AS shift")
        )
        numbered_lines = lookup_join(lines, split_offsets, split_key).selectExpr(
            "file_id", "line", "scan_order + shift AS row_no"
        )
        headers = numbered_lines.filter("row_no = -1").select(
            "file_id", parse_csv_header("line").alias("names")
        )
        file_metadata = materialize(files.join(headers, "file_id"))
        return lookup_join(numbered_lines, file_metadata, ["file_id"])

    def _listed(self, metrics: Sequence[str]) -> DataFrame:
        return self._reader(metrics).format("binaryFile").load(str(self.path))

    def _text(self, metrics: Sequence[str]) -> DataFrame:
        reader = self._reader(metrics).option("ignoreCorruptFiles", self.tolerant)
        return reader.schema("line string").text(str(self.path), lineSep="\n")

    def _reader(self, metrics: Sequence[str]) -> DataFrameReader:
        glob_by_metric = {
            metric: f"{prefix}_*.csv" for metric, prefix in FILE_PREFIXES.items()
        }
        patterns = ",".join(
            glob_by_metric.get(metric, DEMOGRAPHICS_FILE) for metric in metrics
        )
        return self.spark.read.options(
            recursiveFileLookup=True,
            pathGlobFilter=f"{{{patterns}}}",
            ignoreMissingFiles=self.tolerant,
        )
