"""Bin-pack tokenized documents into fixed-capacity sequences.

At most two pieces longer than a third of the capacity fit into a sequence, so placing them is a
matching problem, which is solved greedily. The shorter pieces are then packed using best-fit
decreasing.

Pieces of equal length are interchangeable. The packing plan is therefore computed from the length
histogram, whose size is bounded by the capacity, and each piece is assigned a position by its rank
among pieces of the same length. The result is equivalent to packing the whole corpus at once,
regardless of partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glycotrace.llm.batches import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    materialize_in_small_batches,
)
from glycotrace.llm.corpus import text_or_empty, unique_column_name
from glycotrace.llm.ordering import with_prefix_sums
from glycotrace.llm.tokenizing import make_encoder_provider
from glycotrace.storage.scratch import materialize

SEQUENCE_CAPACITY = 2048


class Placement(NamedTuple):
    """Assignment of equal-length pieces, starting at ``first_rank``, to consecutive sequences."""

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    offset: int


def split_documents(
    documents: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    vocabulary: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``capacity``.

    Only a document's first piece can be shorter than the capacity. ``start`` is the piece's token
    offset in the document, and ``ids`` holds its ``length`` token ids as little-endian uint32. A
    null or empty text yields only ``end_id``. Each row is split independently, regardless of its
    length or a duplicate or null id. Other columns are dropped unless listed in ``keep``.
    """
    get_encoder = make_encoder_provider(documents.sparkSession, vocabulary)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, doc_offsets = get_encoder().encode(batch["text"], end_id)
        n_pieces = -(-np.diff(doc_offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = np.arange(len(doc_idx)) - lengths_to_offsets(n_pieces)[doc_idx]
        piece_offsets = np.append(
            0, doc_offsets[doc_idx + 1] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        )
        return {
            **{name: batch[name].take(doc_idx) for name in ("doc_id", *keep)},
            "piece": piece_idx,
            "start": piece_offsets[:-1] - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(ids, piece_offsets),
        }

    texts = documents.select("doc_id", text_or_empty("text").alias("text"), *keep)
    schema = StructType.fromDDL(
        "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )
    return map_batches(
        texts,
        split_batch,
        StructType([*schema, *(texts.schema[name] for name in keep)]),
    )


def pack_documents(
    documents: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    vocabulary: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Split and pack documents, returning placed pieces with ``ids_crc32`` and optionally ``ids``.

    ``copy`` is a zero-based index over rows with the same id and text, as produced by upsampling
    in a mix. Texts are tokenized once and their token ids are materialized, so placement can run on
    narrow rows.
    """
    hashed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    pieces = split_documents(hashed, end_id, capacity, vocabulary, keep=["text_hash"])
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    pieces = materialize_in_small_batches(pieces if with_ids else pieces.drop("ids"))
    key_cols = ["doc_id", "piece", "text_hash"]
    numbered = with_prefix_sums(pieces.drop("ids"), key_cols, ["piece"], copy=F.lit(1))
    placed = place_pieces(numbered, capacity)
    output_cols = [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "copy",
    ]
    if not with_ids:
        return placed.select(*output_cols)
    join_key = F.struct(*key_cols).alias("key")
    token_ids = pieces.groupBy(join_key).agg(F.any_value("ids").alias("ids"))
    return placed.select(*output_cols, join_key).join(token_ids, "key").drop("key")


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each row from ``split_documents`` a ``sequence_id`` and a contiguous ``offset``.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns pass through, but are overwritten
    if they share a name with an output column. Duplicate rows each get their own position. Sequence
    ids start at zero and do not depend on input row order. Empty input produces no sequences.
    """
    pieces = materialize(pieces)
    plan = plan_packing(dict(pieces.groupBy("length").count().collect()), capacity)
    rank_col, placements_col, hash_col = (
        unique_column_name(pieces, n) for n in ("rank", "placements", "content")
    )

    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(columns), Placement._fields)
    )
    by_length = placements.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct(*Placement._fields[1:])), asc=False).alias(
            placements_col
        )
    )
    # Break ties by content hash so a task retry cannot swap different pieces with the same id.
    hashed = pieces.withColumn(hash_col, F.xxhash64(F.struct("*").cast("string")))
    order = ["doc_id", "piece", hash_col]
    ranked = with_prefix_sums(hashed, ["length"], order, **{rank_col: F.lit(1)}).drop(
        hash_col
    )
    placement = F.filter(placements_col, lambda p: p.first_rank <= F.col(rank_col))[0]
    relative_rank = F.col(rank_col) - placement.first_rank
    position_cols = {
        "sequence_id": placement.first_sequence
        + F.call_function("div", relative_rank, placement.per_sequence),
        "offset": placement.offset
        + relative_rank % placement.per_sequence * F.col("length"),
    }
    return (
        ranked.join(F.broadcast(by_length), "length")
        .withColumns(position_cols)
        .drop(rank_col, placements_col)
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids``, ``doc_ids``, ``offsets`` and ``pieces``.

    If the input has a ``copy`` column, its values are collected into ``copies``.
    """
    aliases = {
        "offset": "offsets",
        "doc_id": "doc_ids",
        "piece": "pieces",
        "copy": "copies",
    }
    metadata_cols = [name for name in aliases if name in placed.columns]
    parts = F.sort_array(F.collect_list(F.struct(*metadata_cols, "ids")))
    sequences = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        *(F.col("parts")[name].alias(aliases[name]) for name in metadata_cols),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute a packing plan from a histogram of piece lengths.

    Equally filled sequences are tracked as one range, and each length splits at most two ranges, so
    the plan size depends on the capacity rather than on the piece counts.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    packer = _BinPacker(histogram, capacity)
    packer.match_large(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        packer.fit_small(length)
    return packer.placements


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


class _BinPacker:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = dict(histogram)
        self._capacity = capacity
        self._ranges: list[_SequenceRange] = []
        self._n_sequences = 0

    def match_large(self, lengths: list[int]) -> None:
        """Greedily pair the longest remaining piece with the longest one that still fits.

        ``lengths`` must be sorted in ascending order.
        """
        while lengths:
            longest = lengths[-1]
            n_candidates = len(lengths) - (self._left[longest] == 1)
            n_fitting = bisect_right(lengths, self._capacity - longest, hi=n_candidates)
            pair = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            sequences = self._open(min(self._left[x] // pair.count(x) for x in pair))
            for length in pair:
                sequences = self._put(sequences, length, 1)
            insort(self._ranges, sequences)
            for length in set(pair):
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]

    def fit_small(self, length: int) -> None:
        """Place all pieces of ``length`` using best fit.

        A sequence remains the best fit until it has no room for more, so pieces are placed in bulk.
        """
        while remaining := self._left[length]:
            best_fit_idx = bisect_left(self._ranges, (length,))
            if best_fit_idx == len(self._ranges):
                self._ranges.append(
                    self._open(-(-remaining // (self._capacity // length)))
                )
            gap, first, size = self._ranges.pop(best_fit_idx)
            per_sequence = min(gap // length, remaining)
            n_used = min(size, remaining // per_sequence)
            insort(
                self._ranges,
                self._put(_SequenceRange(gap, first, n_used), length, per_sequence),
            )
            if n_used < size:
                insort(self._ranges, _SequenceRange(gap, first + n_used, size - n_used))

    def _open(self, size: int) -> _SequenceRange:
        self._n_sequences += size
        return _SequenceRange(self._capacity, self._n_sequences - size, size)

    def _put(
        self, sequences: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        gap, first, size = sequences
        rank = self._histogram[length] - self._left[length]
        offset = self._capacity - gap
        self.placements.append(
            Placement(length, rank, first, size, per_sequence, offset)
        )
        self._left[length] -= size * per_sequence
        return _SequenceRange(gap - length * per_sequence, first, size)
