"""Fuzzy hashing with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, and decoding it
gives that codeword's index. Also decoding the word's 23 single-bit neighbors gives either one or
six distinct indices. Two words within Hamming distance 2 share a neighbor, and therefore an index
(Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing",
2000).
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
_MAX_CORRECTABLE_BITS = 3
_INDICES_PER_WORD = 6
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def bit_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    bit_sets = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


class GolayCode:
    """Syndrome decoder with a lookup table of error patterns for all 2,048 syndromes."""

    def __init__(self) -> None:
        errors = bit_flip_masks(WORD_BITS, _MAX_CORRECTABLE_BITS)
        self._errors = errors[np.argsort(_compute_syndromes(errors))]
        # By linearity, a word's nearby indices are its own index XOR those of its error pattern.
        neighbor_indices = self.decode(
            self._errors[:, None] ^ bit_flip_masks(WORD_BITS, 1)
        )
        self._shifts = np.array(
            [
                np.resize(np.unique(indices), _INDICES_PER_WORD)
                for indices in neighbor_indices
            ]
        )

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each word."""
        return (words ^ self._errors[_compute_syndromes(words)]) >> _CHECK_BITS

    def nearby_indices(self, words: np.ndarray) -> np.ndarray:
        """Return six codeword indices per word, for it and its neighbors. All six may be equal."""
        return self.decode(words)[:, None] ^ self._shifts[_compute_syndromes(words)]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word, as a GF(2) polynomial, modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words
