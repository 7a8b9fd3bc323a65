"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme Spark would use to open it."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def walk_files(
    spark: SparkSession, pattern: str, excluded_prefixes: tuple[str, ...]
) -> Iterator[tuple[str, int, int]]:
    """Recursively yield each file's path, size and modification time in epoch microseconds.

    Child files and directories whose names start with any of ``excluded_prefixes`` are skipped.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    pending = list(
        file_system.globStatus(hadoop_path) or [file_system.getFileStatus(hadoop_path)]
    )
    while pending:
        status = pending.pop()
        if status.isDirectory():
            children = file_system.listStatus(status.getPath())
            pending += [
                child
                for child in children
                if not child.getPath().getName().startswith(excluded_prefixes)
            ]
        else:
            yield status.getPath().toString(), status.getLen(), 1000 * status.getModificationTime()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a staging file and renaming it."""
    file_system, staging_path = _get_filesystem_and_path(spark, f"{path}.draft")
    stream = file_system.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(staging_path, _get_filesystem_and_path(spark, path)[1]):
        raise OSError(f"could not create {path}")


def get_path_signature(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Return a path's file count, total size and modification time for change detection."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    summary = file_system.getContentSummary(hadoop_path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return summary.getFileCount(), summary.getLength(), modified_at


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a directory named ``prefix`` plus a random suffix, and delete it on exit."""
    temp_dir = f"{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)
