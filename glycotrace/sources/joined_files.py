"""Write one sorted text file per key, with multiple tasks writing to each file in parallel.

Lines are sorted and concatenated into parts of bounded size. A prefix sum over the part sizes gives
each part's byte offset, and tasks write directly at those offsets. Writes are idempotent, so task
retries are safe. Output is committed by renaming the staging directory once all tasks finish.
"""

import os
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glycotrace.operators.kernels import spread
from glycotrace.operators.lookups import lookup_join
from glycotrace.operators.series import CHUNK_ROWS, preceding_frame
from glycotrace.storage import files
from glycotrace.storage.scratch import materialize


def write_file_per_key(
    lines: DataFrame,
    keys: Sequence[str],
    folder: str,
    name: Column,
    header: str,
    part_rows: int = CHUNK_ROWS,
) -> None:
    """Write a header and the ``line`` values for each key, sorted by the integer column ``place``.

    ``folder`` must not exist. Each key is written to ``<key>=<value>/<name>`` under it, so key
    values must be path-safe. Writing at offsets requires a mounted file system. On other file
    systems, parts are still built in parallel, but a single task writes each file and Spark
    chooses the file name.
    """
    spark, keys = lines.sparkSession, list(keys)
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    parts = build_parts_with_offsets(lines, keys, header, part_rows)
    scheme, _, output_path = files.qualify_path(spark, folder).partition(":")
    if scheme != "file":
        output_df = spread(parts, *keys) if keys else parts.repartition(1)
        output_df = output_df.sortWithinPartitions(*keys, "offset").select(
            *keys, "text"
        )
        output_df.write.option("maxRecordsPerFile", 0).partitionBy(*keys).text(folder)
        return

    staging_dir = f"{os.path.dirname(output_path)}/_draft-{uuid.uuid4().hex}"

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                _write_at(staging_dir, **batch.slice(row_index, 1).to_pylist()[0])
            yield batch.select(["offset"])

    path = F.concat_ws("/", *(F.concat(F.lit(f"{key}="), key) for key in keys), name)
    data = F.concat("text", F.lit("\n")).cast("binary")
    write_requests = parts.select(
        path.alias("path"), "offset", "is_shared", data.alias("data")
    )
    os.makedirs(staging_dir)
    write_requests.mapInArrow(write_parts, "offset bigint").write.format("noop").mode(
        "append"
    ).save()
    os.rename(staging_dir, output_path)


def build_parts_with_offsets(
    lines: DataFrame, keys: list[str], header: str, part_rows: int
) -> DataFrame:
    """Concatenate lines into parts and compute each part's byte ``offset`` within its file.

    ``text`` excludes the trailing newline. ``is_shared`` is true if the file has multiple parts.
    """
    part_key = [*keys, "part"]
    file_window = Window.partitionBy(*keys)
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line")))
    parts = materialize(
        spread(lines.withColumn("part", F.expr(f"place div {part_rows}")), *part_key)
        .groupBy(*part_key)
        .agg(F.array_join(sorted_lines.line, "\n").alias("text"))
        .withColumn("size", F.octet_length("text") + 1)
    )
    preceding_bytes = F.sum("size").over(preceding_frame(file_window.orderBy("part")))
    offsets = parts.select(
        *part_key,
        F.zeroifnull(preceding_bytes + len(header.encode()) + 1).alias("offset"),
        (F.count("*").over(file_window) > 1).alias("is_shared"),
    )
    text = F.concat_ws("\n", F.when(F.col("offset") == 0, header), "text")
    return lookup_join(parts, materialize(offsets), part_key).withColumn("text", text)


def _write_at(
    folder: str, path: str, offset: int, is_shared: bool, data: bytes
) -> None:
    if not os.path.isdir(folder):
        raise FileNotFoundError(
            f"{folder} is not on a file system that the executors share"
        )
    os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
    # Use synchronous writes for shared files: a network mount may flush whole cached pages,
    # overwriting an adjacent part with stale bytes.
    flags = os.O_WRONLY | os.O_CREAT | (os.O_DSYNC if is_shared else 0)
    with open(os.open(f"{folder}/{path}", flags, 0o666), "wb") as file:
        file.seek(offset)
        file.write(data)
