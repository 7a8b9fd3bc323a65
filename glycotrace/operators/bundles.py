"""Pack samples into compressed bundles to reduce shuffle size.

A sample takes a few bytes in Parquet but dozens as a shuffled row. Each task therefore packs rows
that share a key into columnar, delta-encoded bundles. Sensor values have low cardinality, so
repeated doubles are dictionary-encoded against the bundle's sorted distinct values.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from glycotrace.operators.lookups import fits_broadcast, lookup_join

BUNDLE = "_bundle"
BUNDLE_ROWS = 16_384

_BUNDLE_SIZE_COLUMN = "_bundle_rows"
# Prefix of the all-null placeholder columns that record each bundled column's name and type.
_BUNDLED_PREFIX = "_bundled_"
_WORD_TYPES = ("bigint", "double", "timestamp_ntz")
# Each row's null bitmask must fit in one extra 64-bit word.
_MAX_COLUMNS = 63
_TARGET_BATCH_ROWS = 131_072
# The bundle header stores the number of dictionary entries.
_HEADER_BYTES = 4


def bundle_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Losslessly pack rows with equal ``keys`` into bundles, without a shuffle.

    A key may span many bundles. Columns other than longs, doubles and timestamps are treated as keys.
    """
    bundled_cols = [
        name for name, dtype in df.dtypes if dtype in _WORD_TYPES and name not in keys
    ]
    bundled_cols = bundled_cols[:_MAX_COLUMNS]
    key_cols = [name for name in df.columns if name not in bundled_cols]
    fields = [df.schema[name] for name in key_cols]
    fields += [
        StructField(_BUNDLED_PREFIX + name, df.schema[name].dataType)
        for name in bundled_cols
    ]
    schema = (
        StructType(fields)
        .add(_BUNDLE_SIZE_COLUMN, "long")
        .add(BUNDLE, "binary")
        .toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            sort_indices, starts = _find_bundle_boundaries(
                [batch[name] for name in key_cols]
            )
            columns = [batch[name].take(sort_indices[starts]) for name in key_cols]
            columns += [
                pa.nulls(len(starts), batch[name].type) for name in bundled_cols
            ]
            payloads = _compress_bundles(
                [batch[name].take(sort_indices) for name in bundled_cols],
                starts,
                len(batch),
            )
            yield pa.record_batch(
                [*columns, np.diff(starts, append=len(batch)), payloads], arrow_schema
            )

    return df.mapInArrow(bundle_batches, schema)


def can_bundle_all_columns(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether all non-key columns can be bundled, so none splits bundles as an extra key."""
    dtypes = [dtype for name, dtype in df.dtypes if name not in keys]
    return len(dtypes) <= _MAX_COLUMNS and all(dtype in _WORD_TYPES for dtype in dtypes)


def batch_number() -> Column:
    """Return an approximate batch ID, shared by rows close enough to be bundled together."""
    return F.expr(f"monotonically_increasing_id() div {_TARGET_BATCH_ROWS}")


def unbundle_to_arrow(bundles: pa.Table) -> pa.Table:
    """Decode one or more bundles, repeating each bundle's other columns on all of its rows."""
    bundled_fields = [
        field for field in bundles.schema if field.name.startswith(_BUNDLED_PREFIX)
    ]
    double_indices = [
        i for i, field in enumerate(bundled_fields) if field.type == pa.float64()
    ]
    sizes = bundles[_BUNDLE_SIZE_COLUMN].to_numpy()
    payloads = bundles[BUNDLE]
    decoded = [
        _decode_bundle(payload.as_py(), len(bundled_fields) + 1, n, double_indices)
        for n, payload in zip(sizes, payloads)
    ]
    *columns, null_masks = np.concatenate(decoded, axis=1)
    key_table = bundles.drop_columns(
        [_BUNDLE_SIZE_COLUMN, BUNDLE, *(field.name for field in bundled_fields)]
    )
    table = key_table.take(np.repeat(np.arange(len(sizes)), sizes))
    for i, (field, words) in enumerate(zip(bundled_fields, columns)):
        values = pa.array(words, mask=(null_masks & (1 << i)) != 0).view(field.type)
        table = table.append_column(field.name.removeprefix(_BUNDLED_PREFIX), values)
    return table


def non_placeholder_columns(bundles: DataFrame) -> list[str]:
    """Return the column names, excluding placeholders that only describe the bundled schema."""
    return [name for name in bundles.columns if not name.startswith(_BUNDLED_PREFIX)]


def unbundle_rows(
    bundles: DataFrame,
    schema: StructType,
    predicate: Callable[[pa.Table], pa.Array] | None = None,
) -> DataFrame:
    """Decode ``bundles`` into rows matching ``schema``, optionally filtered by ``predicate``."""
    output_cols = schema.names

    def unbundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                batch[_BUNDLE_SIZE_COLUMN].to_numpy().cumsum() // _TARGET_BATCH_ROWS
            )
            _, starts, counts = np.unique(
                chunk_ids, return_index=True, return_counts=True
            )
            for start, count in zip(starts, counts):
                table = unbundle_to_arrow(pa.table(batch.slice(start, count)))
                yield from (
                    table.filter(predicate(table)) if predicate else table
                ).select(output_cols).to_batches()

    return bundles.mapInArrow(unbundle_batches, schema.toNullable())


def bundled_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join``, bundling ``df`` for the shuffle if the lookup can't be broadcast."""
    joined_df = lookup_join(df, lookup_df, keys, small=True)
    if fits_broadcast(lookup_df):
        return joined_df
    return unbundle_rows(
        lookup_join(bundle_rows(df, keys), lookup_df, keys, small=False),
        joined_df.schema,
    )


def factorize_values(values: pa.Array) -> np.ndarray:
    """Encode values as integer codes. Equal values share a code, as do nulls."""
    return values.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffered, n_rows = [batch], len(batch)
        while (
            n_rows < _TARGET_BATCH_ROWS
            and (next_batch := next(batches, None)) is not None
        ):
            buffered.append(next_batch)
            n_rows += len(next_batch)
        if n_rows:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _find_bundle_boundaries(
    key_arrays: Sequence[pa.Array],
) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices that group equal keys, and each bundle's offset in that order."""
    codes = np.stack([factorize_values(values) for values in key_arrays])
    sort_indices = np.lexsort(codes)
    positions = np.arange(len(sort_indices))
    is_group_start = np.diff(codes[:, sort_indices], prepend=-1).any(axis=0)
    offsets_in_group = positions - np.maximum.accumulate(positions * is_group_start)
    return sort_indices, np.flatnonzero(offsets_in_group % BUNDLE_ROWS == 0)


def _compress_bundles(
    columns: Sequence[pa.Array], starts: np.ndarray, n_rows: int
) -> list[bytes]:
    words = np.zeros((len(columns) + 1, n_rows), np.int64)
    for i, values in enumerate(columns):
        words[i] = values.view(pa.int64()).fill_null(0).to_numpy()
        if values.null_count:
            words[-1] |= values.is_null().cast(pa.int64()).to_numpy() << i
    double_indices = [
        i for i, values in enumerate(columns) if values.type == pa.float64()
    ]
    return [
        _encode_bundle(bundle_words, double_indices)
        for bundle_words in np.hsplit(words, starts[1:])
    ]


def _encode_bundle(words: np.ndarray, double_indices: Sequence[int]) -> bytes:
    """Encode a (columns, rows) int64 array as a bundle. ``double_indices`` marks bit-cast doubles."""
    dictionary, codes = np.unique(words[double_indices], return_inverse=True)
    if 2 * len(dictionary) <= codes.size:
        words = words.copy()
        words[double_indices] = codes
    else:
        dictionary = dictionary[:0]
    deltas = np.diff(np.concatenate([dictionary, words.ravel()]), prepend=0)
    # Zigzag-encode and split into byte planes so that the zero high bytes of small deltas are contiguous.
    byte_planes = (
        ((deltas << 1) ^ (deltas >> 63)).view(np.uint8).reshape(-1, 8).T.tobytes()
    )
    return len(dictionary).to_bytes(_HEADER_BYTES) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _decode_bundle(
    payload: bytes, n_cols: int, n_rows: int, double_indices: Sequence[int]
) -> np.ndarray:
    dictionary_size = int.from_bytes(payload[:_HEADER_BYTES])
    byte_planes = pa.decompress(
        payload[_HEADER_BYTES:], 8 * (dictionary_size + n_cols * n_rows), "zstd"
    )
    zigzag_deltas = (
        np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.ravel().view(np.uint64)
    )
    decoded = ((zigzag_deltas >> 1) ^ -(zigzag_deltas & 1)).view(np.int64).cumsum()
    dictionary = decoded[:dictionary_size]
    words = decoded[dictionary_size:].reshape(n_cols, n_rows)
    if dictionary_size:
        words[double_indices] = dictionary[words[double_indices]]
    return words
