"""Tests for encoding, token files and packing against whole-text and per-piece references."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from glycotrace.llm import packing, token_files
from glycotrace.llm.tokenizing import DEFAULT_VOCABULARY, Encoder
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_multiset,
    documents_from_texts,
    generate_prose,
)
from tests.support import create_df, records, session_setting

SNIPPETS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x85",
    " ",
    " ",
    "'s",
    "'",
    "a",
    "é",
    "7",
    ".",
    ",",
    "×",
    "😀",
]


def vocabulary(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def forgetful_encoder() -> Encoder:
    return Encoder(vocabulary(DEFAULT_VOCABULARY).read_text(), remembered_words=30)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from([*SNIPPETS, "<|endoftext|>"])).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_whole_text_encoding(
    forgetful_encoder, plain_ids, texts
):
    ids, offsets = forgetful_encoder.encode(pa.array(["skipped", *texts]).slice(1), 9)
    assert list(map(list, np.split(ids, offsets[1:-1]))) == [
        plain_ids(t) + [9] for t in texts
    ]


@pytest.mark.parametrize(
    "name, end_id, kind",
    [(DEFAULT_VOCABULARY, 70_000, "<u4"), ("word_bpe_49k.json", 1, "<u2")],
)
def test_shards_are_memory_mappable_arrays(
    spark, tmp_path, unmerged_tasks, name, end_id, kind
):
    texts = [generate_prose(seed, 30) for seed in range(60)]
    tokenizer = Tokenizer.from_file(str(vocabulary(name)))
    df = documents(spark, enumerate(texts), clashing=True).repartition(3)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "2"):
        manifest_df = token_files.write_token_files(
            df, str(tmp_path), end_id, vocabulary(name), 200
        )
    shards = records(manifest_df.sort("token_base"))
    actual = []
    assert len(shards) > 8
    for shard in shards:
        assert (shard["document_base"], shard["token_base"]) == (
            len(actual),
            sum(map(len, actual)),
        )
        offsets = np.memmap(tmp_path / f"{shard['shard']}.offsets", "<u8", "r")
        ids = np.memmap(tmp_path / f"{shard['shard']}.tokens", kind, "r")
        actual += [list(ids[start:end]) for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(t, add_special_tokens=False).ids + [end_id] for t in texts
    ]


def reference_packing(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time and return the sorted sequence lengths."""
    large = sorted(n for n in lengths if 3 * n > capacity)
    seq_lengths = []
    while large:
        seq_lengths.append(large.pop())
        if candidates := [n for n in large if n + seq_lengths[-1] <= capacity]:
            large.remove(candidates[-1])
            seq_lengths[-1] += candidates[-1]
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if best_fit := max(
            (n for n in seq_lengths if n + length <= capacity), default=0
        ):
            seq_lengths.remove(best_fit)
        seq_lengths.append(best_fit + length)
    return sorted(seq_lengths)


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_histogram_packing_matches_per_piece_packing(histogram):
    seq_lengths, placed_counts = Counter(), Counter()
    for step in packing.plan_packing(histogram, 30):
        assert step.first_rank == placed_counts[step.length]
        placed_counts[step.length] += step.n_sequences * step.per_sequence
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.n_sequences
        ):
            assert seq_lengths[sequence_id] == step.offset
            seq_lengths[sequence_id] += step.length * step.per_sequence
    assert placed_counts == histogram
    assert sorted(seq_lengths.values()) == reference_packing(
        list(Counter(histogram).elements()), 30
    )


def test_packing_plan_stays_small_for_trillions_of_pieces():
    counts = np.random.default_rng(6).integers(1, 10**10, 2048).tolist()
    assert len(packing.plan_packing(dict(enumerate(counts, 1)), 2048)) < 10 * 2048


def test_assembled_sequences_contain_piece_token_ids(spark, unmerged_tasks):
    df = documents_from_texts(spark, ["the same"] * 200).unionByName(
        documents(spark, EDGE_CASE_ROWS[:10], clashing=True), allowMissingColumns=True
    )
    placed_df = packing.place_pieces(packing.split_documents(df, 0, 64), 64)
    sequences = {
        row["sequence_id"]: row
        for row in records(packing.assemble_sequences(placed_df))
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for piece in records(placed_df):
        sequence = sequences[piece["sequence_id"]]
        assert sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )
        assert len(sequence["ids"]) == 4 * sequence["n_tokens"] <= 4 * 64


def test_placement_with_duplicate_ids_is_independent_of_input_order(spark):
    rows = [(None, 0, 30, content) for content in range(20)]
    schema = "doc_id bigint, piece int, length bigint, content bigint"
    forward_df, reversed_df = (
        packing.place_pieces(create_df(spark, r, schema), 64)
        for r in (rows, rows[::-1])
    )
    assert to_multiset(forward_df) == to_multiset(reversed_df)
    assert to_multiset(forward_df, "doc_id", "piece", "length", "content") == Counter(
        rows
    )


def test_word_cache_stays_correct_across_many_small_batches(plain_ids):
    encoder = Encoder(vocabulary(DEFAULT_VOCABULARY).read_text())
    for text in (f"{generate_prose(seed, 8)} {seed}" for seed in range(400)):
        assert encoder.encode(pa.array([text]), 0)[0].tolist() == [*plain_ids(text), 0]
