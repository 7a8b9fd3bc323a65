"""Compute corpus-wide n-gram counts and look them up for every n-gram occurrence.

Documents are stored in chunks of a few megabytes. Each chunk sends its distinct n-grams, with their
counts in its training documents, to the shard that owns their hash range. Each shard sums the
counts and responds with only the totals, in request order. Even the most frequent n-gram is
therefore shuffled once per chunk, and no full n-gram table is ever broadcast or joined.

The numbers of chunks and shards both grow with the corpus, so an all-to-all exchange would need
quadratically many messages. Each sender's fan-out is therefore bounded. If there are more shards
than that, intermediate relays merge a group of senders' requests for one hash range and forward
them by finer ranges. Responses return along the same path. Fan-in is bounded in the same way.

Words and n-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from glycotrace.llm.batches import (
    BATCH_BYTES,
    Columns,
    to_binary_array,
    lengths_to_offsets,
    map_partitions,
    text_bytes,
)
from glycotrace.llm.corpus import text_or_empty
from glycotrace.operators.selection import union_all
from glycotrace.storage.scratch import new_scratch_path

SHARD_TOKENS = 1 << 20

_STEP_SPARK_CONF = {
    # Shuffle files for an n-gram order are no longer needed once its responses are written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}
_LARGE_ROW_WRITE_OPTIONS = {
    # Rows are megabytes each, so Parquet must not wait 100 rows before checking the row group size.
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
    "compression": "zstd",
}
_CHUNK_SCHEMA = """
    chunk bigint, n_tokens bigint, train_tokens bigint, train_documents bigint,
    doc_ids array<bigint>, is_training array<boolean>, lengths array<bigint>,
    word_hashes binary, tokens binary"""
_REQUEST_SCHEMA = "shard bigint, chunk bigint, hashes binary, counts binary"
_RESPONSE_SCHEMA = "chunk bigint, shard bigint, totals binary, n_distinct bigint"


class TrainingSizes(NamedTuple):
    """Token count, document count and vocabulary size of the training set."""

    tokens: int
    documents: int
    vocabulary: int


class TokenChunk:
    """Concatenated tokens of a batch of documents, each ending with an end-of-document token."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.number = row["chunk"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.is_training = row["is_training"][0].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.in_training = np.repeat(self.is_training, self.lengths)
        tokens = _decompress_ints(row["tokens"][0].as_buffer(), len(self.in_training))
        self._words = np.frombuffer(row["word_hashes"][0].as_py(), np.uint64)[tokens]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token indices sorted by n-gram hash, those hashes, and a mask of run starts.

        Each token's n-gram ends at that token and is left-padded at the start of a document. The
        token index is packed into the low bits of the hash because a direct sort is many times
        faster than an argsort. Hashes that differ only in those bits may interleave and are then
        requested more than once.
        """
        hashes = self._words
        for _ in range(n - 1):
            hashes = _splitmix64_finalize(self.previous(hashes, 1)) + self._words
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        sort_keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
        order = (np.sort(sort_keys) & index_mask).view(np.int64)
        hashes = hashes[order]
        return order, hashes, _run_start_mask(hashes)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, padding with ``fill_value``."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def counts(self, n: int, responses: pa.Table) -> np.ndarray:
        """Return each token's n-gram training count in two rows: total, leave-one-document-out."""
        responses = responses.select(["shard", "totals"]).filter(
            pc.equal(responses["n"], n)
        )
        responses = responses.sort_by("shard")
        order, _, is_run_start = self.ngrams(n)
        totals = np.repeat(
            _from_binary_array(responses["totals"], np.int64)[0],
            _run_lengths(is_run_start),
        )
        doc_indices = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), self.lengths
        )[order]
        in_doc_counts = _run_lengths(is_run_start | _run_start_mask(doc_indices))
        counts = np.empty((2, len(totals)), np.int64)
        counts[0][order] = totals
        counts[1][order] = (
            totals
            - np.repeat(in_doc_counts, in_doc_counts) * self.is_training[doc_indices]
        )
        return counts


class NgramCounts:
    """Counts of all n-grams up to ``order`` in the documents where ``training`` is true.

    Each text is tokenized into ASCII-lowercased words followed by an end-of-document token.
    """

    def __init__(
        self,
        documents: DataFrame,
        training: Column,
        order: int,
        shard_tokens: int = SHARD_TOKENS,
    ):
        self.order = order
        spark = documents.sparkSession
        texts = documents.select(
            "doc_id",
            text_or_empty("text").alias("text"),
            F.coalesce(training, F.lit(False)).alias("is_training"),
        )
        self._spark = spark
        self._steps = _create_step_session(spark)
        self._chunks = store_large_rows(
            map_partitions(texts, _to_chunks, _CHUNK_SCHEMA)
        )
        chunks = self._chunks(self._steps)
        sizes = chunks.agg(
            *map(_total, ("n_tokens", "train_tokens", "train_documents"))
        )
        n_tokens, *training_sizes = sizes.first()
        stages = plan_shuffle_stages(
            math.ceil(n_tokens / shard_tokens), max(math.isqrt(shard_tokens), 2)
        )
        self._answers = [
            store_large_rows(
                _exchange_counts(chunks, n, stages).withColumn("n", F.lit(n))
            )
            for n in range(1, order + 1)
        ]
        vocab_size_row = self._answers[0](self._steps).agg(_total("n_distinct")).first()
        self.sizes = TrainingSizes(*training_sizes, *vocab_size_row)

    def map(
        self,
        kernel: Callable[[TokenChunk, pa.Table], Columns],
        schema: str,
        once: bool = False,
    ) -> DataFrame:
        """Apply ``kernel`` to each chunk and its responses, the input to ``TokenChunk.counts``.

        Set ``once`` if the result is evaluated only once, to delete its shuffle files right after.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def apply_kernel(row, responses):
            return pa.table(kernel(TokenChunk(row), responses), arrow_schema)

        session = self._steps if once else self._spark
        responses = union_all(read(session) for read in self._answers)
        cogrouped = (
            self._chunks(session).groupBy("chunk").cogroup(responses.groupBy("chunk"))
        )
        return cogrouped.applyInArrow(apply_kernel, schema)


class ShuffleStage(NamedTuple):
    """A shuffle stage with one receiver per combination of hash range and sender group."""

    n_ranges: int
    n_groups: int


def plan_shuffle_stages(n_shards: int, fan_out: int) -> list[ShuffleStage]:
    """Plan the fewest stages to reach at least ``n_shards`` without exceeding ``fan_out``."""
    n_stages = 1
    while fan_out**n_stages < n_shards:
        n_stages += 1
    width = next(
        width for width in range(1, fan_out + 1) if width**n_stages >= n_shards
    )
    return [
        ShuffleStage(width**i, width ** (n_stages - i)) for i in range(1, n_stages + 1)
    ]


def store_large_rows(rows: DataFrame) -> Callable[[SparkSession], DataFrame]:
    """Write multi-megabyte rows to scratch storage and return a reader usable in any session."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
    schema = rows.schema
    return lambda session: session.read.schema(schema).parquet(path)


def _create_step_session(spark: SparkSession) -> SparkSession:
    """Clone the session so that step-specific config does not affect the caller's queries."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | _STEP_SPARK_CONF
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _exchange_counts(
    chunks: DataFrame, n: int, stages: list[ShuffleStage]
) -> DataFrame:
    def generate_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_index in range(len(batch)):
                chunk = TokenChunk(batch.slice(row_index, 1))
                order, hashes, is_run_start = chunk.ngrams(n)
                run_starts = np.flatnonzero(is_run_start)
                counts = np.add.reduceat(
                    chunk.in_training[order], run_starts, dtype=np.uint32
                )
                group = xxh64_intdigest(str(chunk.number).encode())
                yield _build_requests(
                    chunk.number, group, hashes[run_starts], counts, stages[0]
                )

    return _answers(
        map_partitions(chunks, generate_requests, _REQUEST_SCHEMA),
        np.uint32,
        stages[1:],
    )


def _answers(
    questions: DataFrame, count_type: type, onward: list[ShuffleStage]
) -> DataFrame:
    """Return one response per request, recursing through any remaining ``onward`` stages."""

    def build_responses(requests):
        merged = _MergedRequests(requests, count_type)
        return merged.answers(merged.counts, np.count_nonzero(merged.counts))

    def forward_requests(requests):
        merged = _MergedRequests(requests, count_type)
        relay_id = requests["shard"][0].as_py()
        return pa.table(
            _build_requests(relay_id, relay_id, merged.hashes, merged.counts, onward[0])
        )

    def relay_responses(requests, responses):
        totals, _ = _from_binary_array(responses.sort_by("shard")["totals"], np.int64)
        return _MergedRequests(requests, count_type).answers(
            totals, pc.sum(responses["n_distinct"]).as_py()
        )

    by_shard = questions.groupBy("shard")
    if not onward:
        return by_shard.applyInArrow(build_responses, _RESPONSE_SCHEMA)
    responses = _answers(
        by_shard.applyInArrow(forward_requests, _REQUEST_SCHEMA), np.int64, onward[1:]
    )
    return by_shard.cogroup(responses.groupBy("chunk")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0))


def _to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch_index, batch in enumerate(batches):
        splits = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        is_word = pc.not_equal(splits.flatten(), "")
        words = (
            splits.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
        )
        n_words = np.bincount(
            pc.list_parent_indices(splits).filter(is_word), minlength=len(batch)
        )
        # Words are never empty, so the empty string can serve as the end-of-document token.
        vocabulary = [*words.dictionary.to_pylist(), b""]
        tokens = np.insert(
            words.indices.to_numpy(), np.cumsum(n_words), len(vocabulary) - 1
        )
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        yield {
            "chunk": [TaskContext.get().partitionId() << 32 | batch_index],
            "n_tokens": [len(tokens)],
            "train_tokens": [(n_words + 1)[is_training].sum()],
            "train_documents": [is_training.sum()],
            "doc_ids": [batch["doc_id"].to_pylist()],
            "is_training": [is_training],
            "lengths": [n_words + 1],
            "word_hashes": [
                np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64).tobytes()
            ],
            "tokens": [_compress_ints(tokens)],
        }


def _build_requests(
    sender_id: int,
    group: int,
    hashes: np.ndarray,
    counts: np.ndarray,
    stage: ShuffleStage,
) -> Columns:
    """Partition sorted hashes and their counts into one request per hash range."""
    range_ids = ((hashes >> 32) * stage.n_ranges >> 32).view(np.int64)
    offsets = lengths_to_offsets(_run_lengths(_run_start_mask(range_ids)))
    return {
        "shard": range_ids[offsets[:-1]] * stage.n_groups + group % stage.n_groups,
        "chunk": np.full(len(offsets) - 1, sender_id),
        "hashes": to_binary_array(hashes, offsets).cast(pa.binary()),
        "counts": to_binary_array(counts, offsets).cast(pa.binary()),
    }


class _MergedRequests:
    """One receiver's requests, aggregated into distinct ``hashes`` and their summed ``counts``."""

    def __init__(self, questions: pa.Table, count_type: type):
        self._ends = questions.select(["chunk", "shard"])
        requested_hashes, self._bounds = _from_binary_array(
            questions["hashes"], np.uint64
        )
        self.hashes, self._places = np.unique(requested_hashes, return_inverse=True)
        self.counts = np.zeros(len(self.hashes), np.int64)
        counts, _ = _from_binary_array(questions["counts"], count_type)
        np.add.at(self.counts, self._places, counts.astype(np.int64))

    def answers(self, totals: np.ndarray, n_distinct: int) -> pa.Table:
        """Build responses with the totals in request order.

        Only the first response reports ``n_distinct``, the number of distinct training n-grams.
        """
        payloads = to_binary_array(totals[self._places], self._bounds).cast(pa.binary())
        distinct_counts = n_distinct * (np.arange(len(payloads)) == 0)
        return self._ends.append_column("totals", payloads).append_column(
            "n_distinct", [distinct_counts]
        )


def _from_binary_array(
    array: pa.ChunkedArray, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into flat values and offsets; the inverse of ``to_binary_array``."""
    data, byte_offsets = text_bytes(array.combine_chunks())
    return data.view(kind), byte_offsets // np.dtype(kind).itemsize


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer with full avalanche."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _compress_ints(values: np.ndarray) -> bytes:
    """Split integers into byte planes and compress with zstd, which works well for small values."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress_ints(compressed: pa.Buffer, count: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(compressed, 4 * count, "zstd"), np.uint8
    ).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()
