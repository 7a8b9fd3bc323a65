"""Shard files written directly by tasks, for formats that Spark has no writer for.

Each task attempt writes uniquely named files and returns their names. Spark commits the output of
one attempt per task as the folder's manifest. Readers open only files listed in the manifest, so
orphaned files from a lost executor or a speculative task are never read.
"""

import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from glycotrace.storage.scratch import shared_folder


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique output path on the cluster's shared storage."""
    return f"{shared_folder(spark)}/output/{name}-{uuid.uuid4().hex}"


def new_shard_name(index: int) -> str:
    """Return a unique shard name for the current task; names sort by partition, then ``index``."""
    return f"shard-{TaskContext.get().partitionId():08d}-{index:06d}-{uuid.uuid4().hex[:12]}"


def create_file(path: str) -> pa.NativeFile:
    file_system, location = _resolve_filesystem(path)
    file_system.create_dir(location.rpartition("/")[0])
    return file_system.open_output_stream(
        location, compression=None, buffer_size=1 << 20
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map if local and range reads otherwise."""
    file_system, location = _resolve_filesystem(path)
    if isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(location)
    return file_system.open_input_file(location)


def write_manifest(shards: DataFrame, folder: str) -> DataFrame:
    """Write and return the manifest for ``folder``. The manifest must not already exist."""
    shards.write.parquet(f"{folder}/manifest.parquet")
    return read_manifest(shards.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest.parquet")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(path).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path) if scheme else (fs.LocalFileSystem(), path)
