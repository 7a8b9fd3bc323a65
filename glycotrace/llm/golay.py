"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The (23, 12) code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of the
4,096 codewords. A one-bit neighbour of a word therefore decodes to a codeword within distance 4 of
that word, and there are at most six such codewords.
"""

from itertools import combinations

import numpy as np

WORD_BITS, CHECK_BITS = 23, 11
INDEX_BITS = WORD_BITS - CHECK_BITS
NO_INDEX = -1

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0b1100_0111_0101
_MAX_NEARBY_CODEWORDS = 6


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is zero for codewords."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return words


def build_error_table() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of Hamming weight at most 4.

    Each row is sorted by ascending weight and padded with ``NO_INDEX``.
    """
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    patterns = patterns[np.argsort(compute_syndromes(patterns), kind="stable")]
    syndromes = compute_syndromes(patterns)
    table = np.full((1 << CHECK_BITS, _MAX_NEARBY_CODEWORDS), NO_INDEX)
    table[
        syndromes, np.arange(len(syndromes)) - np.searchsorted(syndromes, syndromes)
    ] = patterns
    return table


def fuzzy_indices(words: np.ndarray, error_table: np.ndarray) -> np.ndarray:
    """Return codeword indices, padded with ``NO_INDEX``, so words one bit apart share an index.

    One word of any such pair has even weight and emits every codeword within distance 4, so the
    odd-weight word only needs its nearest codeword. This averages about three indices per word.
    """
    patterns = error_table[compute_syndromes(words)]
    is_selected = patterns != NO_INDEX
    is_selected[np.bitwise_count(words) % 2 == 1, 1:] = False
    return np.where(is_selected, (words[:, None] ^ patterns) >> CHECK_BITS, NO_INDEX)
