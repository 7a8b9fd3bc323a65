"""Helpers for passing text to Python workers in size-limited Arrow batches."""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from glycotrace.storage.scratch import materialize, session_settings

Columns = Mapping[str, object]

BATCH_BYTES = 8 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition through ``kernel``, which yields the columns of ``schema`` by name.

    Kernels use several times a batch's size in memory, so Spark's batches are split into slices of
    at most ``BATCH_BYTES``. A single row over that limit is passed intact.
    """
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(batches):
        for columns in kernel(chunk for batch in batches for chunk in _slices(batch)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(apply_kernel, spark_schema)


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Like ``map_partitions``, but apply ``kernel`` to one batch at a time."""
    return map_partitions(df, lambda batches: map(kernel, batches), schema)


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize a kernel's output using Arrow batches small enough to need no slicing.

    This avoids large buffers on the executors. A batch size set on the session takes precedence.
    """
    max_bytes = df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) or str(
        BATCH_BYTES * 3 // 4
    )
    with session_settings(df.sparkSession, {_BATCH_BYTES_CONF_KEY: max_bytes}):
        return materialize(df)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    while len(batch):
        lengths = range(2, len(batch) + 1)
        length = 1 + bisect_right(
            lengths, BATCH_BYTES, key=lambda n: batch.slice(0, n).nbytes
        )
        yield batch.slice(0, length)
        batch = batch.slice(length)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def to_columns(rows: list[dict]) -> Columns:
    """Convert a non-empty list of rows with identical keys to a dict of columns."""
    return {name: [row[name] for row in rows] for name in rows[0]}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``values``, split at the given element offsets."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
