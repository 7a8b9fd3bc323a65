"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

Each shard consists of three headerless little-endian files:

- ``.tokens``: the documents' concatenated token ids, as unsigned integers of ``token_bytes`` bytes;
- ``.offsets``: ``n_documents + 1`` unsigned 64-bit offsets marking document boundaries in that file;
- ``.documents``: a signed 64-bit id and a validity byte (0 if the id is null) per document.

The manifest lists the shards with ``token_base`` and ``document_base``, the prefix sums of their
sizes. This lets tasks write independently: a global position is a base plus a local offset.
"""

from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycotrace.llm.batches import (
    Columns,
    to_binary_array,
    iter_rows,
    map_partitions,
    to_columns,
)
from glycotrace.llm.corpus import text_or_empty
from glycotrace.llm.ordering import with_prefix_sums
from glycotrace.llm.shards import (
    create_file,
    new_shard_name,
    open_file,
    read_manifest,
    write_manifest,
)
from glycotrace.llm.tokenizing import make_encoder_provider
from glycotrace.operators.kernels import spread
from glycotrace.storage.scratch import materialize

SHARD_TOKENS = 1 << 29
_TOKENS_PER_READ = 1 << 21
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?")])
_SHARD_SCHEMA = "shard string, token_bytes int, n_documents bigint, n_tokens bigint"


def write_token_files(
    documents: DataFrame,
    folder: str,
    eos_id: int,
    vocabulary: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and write the ids in ascending ``doc_id`` order.

    Token ids use two bytes if the whole vocabulary fits, otherwise four. A shard is closed after
    the batch that brings it to ``shard_tokens``. A null or empty text is encoded as just
    ``eos_id``. Every row is written: rows sharing a ``doc_id`` are adjacent in a deterministic
    order, and null ids sort last. Texts are never split across shards. Other columns are ignored,
    and empty input produces no shards. Returns the manifest.
    """
    get_encoder = make_encoder_provider(documents.sparkSession, vocabulary)
    token_bytes = 2 if max(get_encoder().largest_id, eos_id) < 1 << 16 else 4

    def write_shard(name: str, batches: Iterator[pa.RecordBatch]) -> dict:
        n_documents = n_tokens = 0
        with (
            create_file(f"{folder}/{name}.tokens") as token_file,
            create_file(f"{folder}/{name}.offsets") as offset_file,
            create_file(f"{folder}/{name}.documents") as document_file,
        ):
            offset_file.write(np.zeros(1, "<u8"))
            for batch in batches:
                ids, offsets = get_encoder().encode(batch["text"], eos_id)
                token_file.write(ids.astype(f"<u{token_bytes}"))
                offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
                document_file.write(_encode_document_entries(batch["doc_id"]))
                n_documents, n_tokens = n_documents + len(batch), n_tokens + len(ids)
                if n_tokens >= shard_tokens:
                    break
        return dict(
            shard=name,
            token_bytes=token_bytes,
            n_documents=n_documents,
            n_tokens=n_tokens,
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for index, first_batch in zip(count(), batches):
            yield to_columns(
                [write_shard(new_shard_name(index), chain([first_batch], batches))]
            )

    # Salt with the source partition id so that range partitioning can split heavily duplicated rows.
    texts = documents.select(
        "doc_id",
        text_or_empty("text").alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"]
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    shards = materialize(map_partitions(sorted_texts, write_partition, _SHARD_SCHEMA))
    bases = {"token_base": F.col("n_tokens"), "document_base": F.col("n_documents")}
    return write_manifest(with_prefix_sums(shards, [], ["shard"], **bases), folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards in parallel and return one row per stored document.

    ``position`` is the document's global index and ``start`` is its global token offset. ``ids``
    holds its ``n_tokens`` token ids as little-endian unsigned 32-bit integers.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in iter_rows(batches):
            yield from _read_shard(f"{folder}/{entry['shard']}", entry)

    schema = "doc_id bigint, position bigint, start bigint, n_tokens bigint, ids binary"
    return map_partitions(spread(read_manifest(spark, folder)), read_partition, schema)


def _encode_document_entries(doc_ids: pa.Array) -> bytes:
    entries = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
    entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    return entries.tobytes()


def _read_shard(path: str, entry: dict) -> Iterator[Columns]:
    n_documents = entry["n_documents"]
    offsets = _read_array_slice(
        f"{path}.offsets", np.dtype("<u8"), 0, n_documents + 1
    ).view("<i8")
    start = 0
    while start < n_documents:
        end = min(
            int(np.searchsorted(offsets, offsets[start] + _TOKENS_PER_READ)),
            n_documents,
        )
        bounds = offsets[start : end + 1]
        ids = _read_array_slice(
            f"{path}.tokens",
            np.dtype(f"<u{entry['token_bytes']}"),
            bounds[0],
            bounds[-1],
        )
        doc_entries = _read_array_slice(
            f"{path}.documents", _DOCUMENT_DTYPE, start, end
        )
        yield {
            "doc_id": pa.array(
                doc_entries["doc_id"].copy(), mask=~doc_entries["has_id"]
            ),
            "position": entry["document_base"] + np.arange(start, end),
            "start": entry["token_base"] + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": to_binary_array(ids.astype("<u4"), bounds - bounds[0]),
        }
        start = end


def _read_array_slice(path: str, dtype: np.dtype, start: int, end: int) -> np.ndarray:
    """Read elements ``[start, end)`` from a flat binary file; raise if the file is too short."""
    with open_file(path) as file:
        file.seek(start * dtype.itemsize)
        return np.frombuffer(
            file.read_buffer((end - start) * dtype.itemsize), dtype, end - start
        )
