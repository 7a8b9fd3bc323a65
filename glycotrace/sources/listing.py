"""Distributed recursive file listing that includes the empty files Spark's readers skip."""

from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.operators.kernels import spread
from glycotrace.operators.selection import union_all
from glycotrace.storage import files
from glycotrace.storage.scratch import materialize, get_observed_metrics

_ENTRY_SCHEMA = "file_path string, size bigint, modified bigint"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
_ENTRIES_PER_BATCH = 100_000
_HIDDEN_PREFIXES = ("_", ".")


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List files recursively with ``file_path``, ``size`` and ``modified`` (epoch microseconds).

    Directories at each depth are listed in parallel on the executors using PyArrow. File systems
    and glob patterns that only Spark supports fall back to batched listing on the driver. As in
    Spark's readers, names starting with a dot or an underscore are skipped.
    """
    root = files.qualify_path(spark, directory)
    try:
        file_system, fs_path = _open(root)
        is_reachable = file_system.get_file_info(fs_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        is_reachable = False
    if not is_reachable:
        batches = _to_record_batches(files.walk_files(spark, root, _HIDDEN_PREFIXES))
        return union_all(
            materialize(spark.createDataFrame(pa.table(batch))) for batch in batches
        )

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directories = (
            path for batch in batches for path in batch["file_path"].to_pylist()
        )
        return _to_record_batches(
            entry for path in directories for entry in _list_directory(path)
        )

    levels = []
    pending_dirs = spark.range(1, numPartitions=1).select(
        F.lit(root).alias("file_path")
    )
    while not levels or get_observed_metrics(levels[-1])["n_folders"]:
        entries = pending_dirs.mapInArrow(list_directories, _ENTRY_SCHEMA)
        levels.append(materialize(entries, n_folders=F.count("*") - F.count("size")))
        pending_dirs = spread(levels[-1].filter("size IS NULL"), "file_path")
    return union_all(levels).filter("size IS NOT NULL")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(path, safe="/:@"))


def _list_directory(directory: str) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield the path, size and modification time of each non-hidden entry in a directory.

    Size and time are ``None`` for subdirectories. Times are truncated to millisecond precision.
    """
    file_system, fs_path = _open(directory)
    for child in file_system.get_file_info(
        fs.FileSelector(fs_path, allow_not_found=True)
    ):
        path = f"{directory.rstrip('/')}/{child.base_name}"
        if child.base_name.startswith(_HIDDEN_PREFIXES):
            continue
        if child.is_file:
            yield path, child.size, child.mtime_ns // 10**6 * 1000
        elif child.type == fs.FileType.Directory:
            yield path, None, None


def _to_record_batches(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Convert entries to Arrow record batches, yielding at least one batch even for empty input."""
    while True:
        records = [
            dict(zip(_ENTRY_ARROW_SCHEMA.names, entry))
            for entry in islice(entries, _ENTRIES_PER_BATCH)
        ]
        yield pa.RecordBatch.from_pylist(records, _ENTRY_ARROW_SCHEMA)
        if len(records) < _ENTRIES_PER_BATCH:
            return
