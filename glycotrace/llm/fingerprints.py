"""Document fingerprints and exact substring matching using polynomial prefix hashes.

Once the prefix hashes of a text are computed, hashing any span takes one subtraction and one
multiplication. Two spans can then be compared in constant time, and the longest common extension
of two positions is found by binary search.

Hashes are computed modulo three 31-bit primes, so the collision probability for unrelated spans is
about 2**-93. They are not designed to resist adversarial collisions.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from glycotrace.llm.batches import Columns, lengths_to_offsets, map_batches, text_bytes
from glycotrace.llm.corpus import text_or_empty

# The three largest primes below 2**31 - 1, and an arbitrary base for each.
MODULI = (2_147_483_629, 2_147_483_587, 2_147_483_579)
BASES = (911_382_323, 972_663_749, 1_294_268_491)

# A code point times a power is below 2**52, so this many can be summed without uint64 overflow.
_BLOCK_SIZE = 4096
_MODULI = np.array(MODULI, np.uint64)[:, None]


class PrefixHashes:
    """Prefix sums of ``(code_point + 1) * base**position`` over a sequence of code points.

    All methods are vectorised over arrays of positions.
    """

    def __init__(self, code_points: np.ndarray):
        n_blocks = len(code_points) // _BLOCK_SIZE + 1
        offset_powers = _modular_powers(1, _BLOCK_SIZE)
        block_powers = _modular_powers(_BLOCK_SIZE, n_blocks)
        self._inverses = _modular_powers(-1, _BLOCK_SIZE), _modular_powers(
            -_BLOCK_SIZE, n_blocks
        )
        self._prefixes = np.zeros((len(MODULI), len(code_points) + 1), np.uint32)
        for block, start in enumerate(range(0, len(code_points), _BLOCK_SIZE)):
            digits = code_points[start : start + _BLOCK_SIZE] + np.uint64(1)
            sums = np.cumsum(digits * offset_powers[:, : len(digits)], axis=1) % _MODULI
            shifted = (
                sums * block_powers[:, block, None] + self._prefixes[:, start, None]
            )
            self._prefixes[:, start + 1 : start + 1 + len(digits)] = shifted % _MODULI

    def of_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return position-independent hashes, one column per span."""
        sums = (
            _MODULI + self._prefixes[:, starts + lengths] - self._prefixes[:, starts]
        ) % _MODULI
        offset_inverses, block_inverses = self._inverses
        sums = sums * offset_inverses[:, starts % _BLOCK_SIZE] % _MODULI
        return sums * block_inverses[:, starts // _BLOCK_SIZE] % _MODULI

    def equal(
        self, starts: np.ndarray, other_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return (
            self.of_spans(starts, lengths) == self.of_spans(other_starts, lengths)
        ).all(axis=0)

    def common_extension(
        self,
        positions: np.ndarray,
        other_positions: np.ndarray,
        limits: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Count matching code points after (or before) each pair of positions, up to its limit."""
        low, high = np.zeros_like(limits), limits
        while (low < high).any():
            middle = (low + high + 1) // 2
            offset = middle if backward else 0
            is_match = self.equal(positions - offset, other_positions - offset, middle)
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low


def fingerprint_texts(
    df: DataFrame,
    compare_cols: Sequence[str] = (),
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols`` plus ``n_chars`` and the ``fingerprint`` of each full ``text``.

    A fingerprint encodes the length and hashes as 32 hex digits. Each text column in
    ``compare_cols`` becomes a struct with its own fingerprint, the lengths of the non-overlapping
    ``common_prefix`` and ``common_suffix`` it shares with ``text``, and ``likeness``: the fraction
    of the longer text those two cover, which is 1 only for identical texts.

    Null texts are treated as empty, and two empty texts are equal. Long texts are not truncated.
    Rows are processed independently, so duplicates and null ids pass through and empty input
    returns no rows. Other columns are ignored.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        hashes, starts, lengths = _hash_columns(batch, ["text", *compare_cols])
        fingerprints = [
            _to_hex_fingerprints(hashes.of_spans(*spans), spans[1])
            for spans in zip(starts, lengths)
        ]
        result = {name: batch[name] for name in keep_cols}
        result |= {"n_chars": lengths[0], "fingerprint": fingerprints[0]}
        ends = starts + lengths
        for i, name in enumerate(compare_cols, 1):
            min_length, max_length = np.sort(lengths[[0, i]], axis=0)
            prefix = hashes.common_extension(starts[0], starts[i], min_length)
            suffix = hashes.common_extension(
                ends[0], ends[i], min_length - prefix, backward=True
            )
            similarity = np.where(
                max_length > 0, (prefix + suffix) / np.maximum(max_length, 1), 1.0
            )
            result[name] = pa.StructArray.from_arrays(
                [fingerprints[i], prefix, suffix, similarity], comparison_schema.names
            )
        return result

    comparison_schema = StructType.fromDDL(
        "fingerprint string, common_prefix bigint, common_suffix bigint, likeness double"
    )
    schema = StructType([df.schema[name] for name in keep_cols])
    schema.add("n_chars", "long").add("fingerprint", "string")
    for name in compare_cols:
        schema.add(name, comparison_schema)
    texts_df = df.select(
        *keep_cols,
        *(text_or_empty(name).alias(name) for name in ("text", *compare_cols)),
    )
    return map_batches(texts_df, fingerprint_batch, schema)


def compare_spans(df: DataFrame, keep_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Compare any number of spans between ``text`` and ``other_text``, hashing each text once.

    ``probes`` is an array of (``start``, ``other_start``, ``length``) structs in zero-based code
    points. Each probe produces a row with ``equal``, whether its two spans match, and
    ``extension``, the longest common extension from its two starts. Spans that are out of bounds or
    have a null bound never match, and an out-of-bounds start has an extension of zero. Null texts
    are treated as empty.
    """
    fields = ("start", "other_start", "length")

    def evaluate_probes(batch: pa.RecordBatch) -> Columns:
        hashes, starts, lengths = _hash_columns(batch, ["text", "other_text"])
        parent_indices = pc.list_parent_indices(batch["probes"])
        probes = pc.list_flatten(batch["probes"])
        probe_cols = {
            name: pc.struct_field(probes, name).cast(pa.int64()) for name in fields
        }
        *positions, length = (
            values.fill_null(-1).to_numpy() for values in probe_cols.values()
        )
        positions, remaining = (
            np.array(positions),
            lengths[:, parent_indices] - positions,
        )
        starts_in_bounds = ((positions >= 0) & (remaining >= 0)).all(axis=0)
        text_starts, other_starts = (
            starts[:, parent_indices] + positions * starts_in_bounds
        )
        limit = remaining.min(axis=0) * starts_in_bounds
        spans_in_bounds = starts_in_bounds & (length >= 0) & (length <= limit)
        return {
            **{name: batch[name].take(parent_indices) for name in keep_cols},
            **probe_cols,
            "equal": spans_in_bounds
            & hashes.equal(text_starts, other_starts, length * spans_in_bounds),
            "extension": hashes.common_extension(text_starts, other_starts, limit),
        }

    result_ddl = "start bigint, other_start bigint, length bigint, equal boolean, extension bigint"
    schema = StructType(
        [*(df.schema[name] for name in keep_cols), *StructType.fromDDL(result_ddl)]
    )
    text_cols = (text_or_empty(name).alias(name) for name in ("text", "other_text"))
    return map_batches(
        df.select(*keep_cols, *text_cols, "probes"), evaluate_probes, schema
    )


def _hash_columns(
    batch: pa.RecordBatch, columns: Sequence[str]
) -> tuple[PrefixHashes, np.ndarray, np.ndarray]:
    """Return prefix hashes of the concatenated texts, and a row of starts and lengths per column."""
    concatenated = (
        b"".join(text_bytes(batch[name])[0] for name in columns)
        .decode()
        .encode("utf-32-le")
    )
    lengths = np.array(
        [pc.utf8_length(batch[name]).to_numpy() for name in columns], np.int64
    )
    starts = lengths_to_offsets(lengths.ravel())[:-1].reshape(lengths.shape)
    return PrefixHashes(np.frombuffer(concatenated, "<u4")), starts, lengths


def _modular_powers(step: int, count: int) -> np.ndarray:
    """Return ``base**(step * i)`` for ``i`` in ``range(count)``, one row per modulus."""
    powers = np.ones((len(MODULI), 1), np.uint64)
    while powers.shape[1] < count:
        multipliers = [
            [pow(base, step * powers.shape[1], p)] for base, p in zip(BASES, MODULI)
        ]
        powers = np.hstack(
            [powers, powers * np.array(multipliers, np.uint64) % _MODULI]
        )
    return powers[:, :count]


def _to_hex_fingerprints(hashes: np.ndarray, lengths: np.ndarray) -> pa.Array:
    packed = np.column_stack([lengths.astype(np.uint64), *hashes]).astype(">u4")
    return pa.array([row.tobytes().hex() for row in packed])
