"""Batch tokenization with a ``tokenizers`` vocabulary, caching the token ids of repeated words."""

import json
import os
from array import array
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from glycotrace.llm.batches import to_binary_array, lengths_to_offsets, text_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
WORD_CACHE_SIZE = 1_500_000
_TEXTS_PER_CALL = 64
_WORDS_PER_BATCH = 1 << 16
_MAX_CHUNKS = 256
_WORD_CACHE_SCHEMA = pa.schema(
    {"word": pa.large_binary(), "ids": pa.large_list(pa.uint32())}
)

# Latin letters with an optional leading space.
_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(0x100)
]


class Encoder:
    """Batch encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level vocabulary never merges across the space before a word or the period or comma after
    it, so texts are split at those boundaries and each distinct word is encoded once and cached.
    With other vocabularies, each text is encoded without splitting.
    """

    def __init__(self, definition: str, remembered_words: int = WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _splits_between_words(json.loads(definition))
        self._capacity = remembered_words
        self._known = _WORD_CACHE_SCHEMA.empty_table()

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with ``eos_id`` after each text, and the per-text offsets."""
        ids, offsets = (
            self._encode_by_words(texts)
            if self._by_words
            else self._encode_whole(texts)
        )
        ids = np.insert(ids, offsets[1:], eos_id)
        # Arrow would otherwise hold the batch's working memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_lists = self._encode_each(texts)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = text_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        id_lists = self._recall(words.dictionary)
        word_indices = words.indices.to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy()[word_indices])
        # take() on a list array needs several times the lists' size in memory, so run it in batches.
        ids = np.empty(offsets[-1], np.uint32)
        for start in range(0, len(word_indices), _WORDS_PER_BATCH):
            batch_ids = id_lists.take(
                word_indices[start : start + _WORDS_PER_BATCH]
            ).values
            ids[offsets[start] : offsets[start] + len(batch_ids)] = batch_ids
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any misses.

        New words are appended as chunks, so existing cache entries are rarely copied.
        """
        if len(self._known) > self._capacity:
            self._known = _WORD_CACHE_SCHEMA.empty_table()
        elif self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        match_indices = pc.index_in(self._known["word"], value_set=words)
        hits = match_indices.drop_null().to_numpy()
        id_chunks = self._known["ids"].filter(match_indices.is_valid()).chunks

        misses = np.delete(np.arange(len(words)), hits)
        uncached_words = words.take(misses).cast(pa.large_string())
        is_plain = pc.match_substring_regex(
            uncached_words, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        for indices, encode in (
            (plain_misses, self._encode_plain),
            (other_misses, self._encode_each),
        ):
            new_words = words.take(indices)
            id_chunks.append(encode(new_words))
            self._known = pa.concat_tables(
                [
                    self._known,
                    pa.table([new_words, id_chunks[-1]], schema=_WORD_CACHE_SCHEMA),
                ]
            )
        return pa.concat_arrays(id_chunks).take(
            np.argsort(np.concatenate([hits, plain_misses, other_misses]))
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode words that need no pre-tokenization directly with the model, for a 4x speedup."""
        byte_level_words = (
            word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            for word in words.to_pylist()
        )
        tokenize = self._tokenizer.model.tokenize
        return _to_list_array(
            [token.id for token in tokenize(word)] for word in byte_level_words
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        strings = texts.cast(pa.large_string()).to_pylist()
        batches = (
            strings[i : i + _TEXTS_PER_CALL]
            for i in range(0, len(strings), _TEXTS_PER_CALL)
        )
        return _to_list_array(
            encoding.ids for batch in batches for encoding in encode(batch)
        )


def resolve_vocabulary_path(vocabulary: str | None = None) -> Path:
    return Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))


def make_encoder_provider(
    spark: SparkSession, vocabulary: str | None = None
) -> Callable[[], Encoder]:
    """Return a function that lazily creates one encoder per Python worker, reused across tasks.

    ``vocabulary`` is the path to a ``tokenizers`` JSON file, which only has to exist on the driver.
    The default file is read from the ``TOKENIZER_DIR`` directory.
    """
    path = resolve_vocabulary_path(vocabulary)
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def _splits_between_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(map(_is_split_safe, definition.get("added_tokens", ())))
    )


def _is_split_safe(token: dict) -> bool:
    """Return whether an added token is compatible with splitting texts into words.

    It must not span a word boundary, occur inside a plain word or depend on adjacent whitespace.
    """
    content = token["content"]
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not (is_context_sensitive or content.isalpha() or set(content) & set(" .,"))


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(np.array(offsets), np.array(ids))


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are guaranteed to be token boundaries.

    These are the text offsets, spaces next to a visible ASCII character, and periods or commas after
    an ASCII letter. Spaces inside a whitespace run may merge, and other bytes could be part of
    non-ASCII whitespace, so neither counts as a boundary.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = is_visible
    is_boundary[:-2] |= is_visible[1:]
    is_boundary[:-1] &= data == 0x20
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
