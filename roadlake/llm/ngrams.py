"""Word n-grams hashed to 64-bit keys, and Good-Turing discounting of their counts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadlake.llm.arrays import combine_hashes, parent_indices
from roadlake.llm.words import WordBatch

MAX_DISCOUNTED_COUNT = 5
"""Counts above this threshold are considered reliable and get no Good-Turing discount."""

_BOUNDARY_TOKEN = 1
_FALLBACK_DISCOUNT = 0.5
_RESERVED_MASS = 0.01


class NGrams(NamedTuple):
    """The n-grams ending at each token, stored as the keys of their first and last n - 1 tokens."""

    contexts: np.ndarray
    suffixes: np.ndarray
    exists: np.ndarray

    @property
    def keys(self) -> np.ndarray:
        """The hash key of each n-gram, or 0 where there are too few preceding tokens."""
        return combine_hashes(self.contexts, self.suffixes) * self.exists


class Tokens:
    """Hashed, ASCII-lowercased words of a batch of texts, with a boundary token after each text.

    The boundary token also precedes each text, where it serves as context but is not recounted.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = WordBatch(pc.ascii_lower(texts))
        self._hashes = np.insert(words.hashes(), words.bounds[1:], _BOUNDARY_TOKEN)
        self.bounds = words.bounds + np.arange(len(words.bounds))

    def grams(self, order: int) -> Iterator[NGrams]:
        """Yield the unigrams, bigrams, and so on up to ``order``."""
        num_preceding = (
            np.arange(len(self._hashes)) - self.bounds[parent_indices(self.bounds)] + 1
        )
        contexts = np.zeros_like(self._hashes)
        suffixes = self._hashes
        for context_length in range(order):
            yield (
                ngrams := NGrams(contexts, suffixes, num_preceding >= context_length)
            )
            suffixes = ngrams.keys
            contexts = np.roll(suffixes, 1)


class Discounts:
    """Katz's variant of Good-Turing discounts for a single n-gram order.

    ``frequencies[r]`` is the number of n-grams seen ``r`` times. Where the frequencies are too
    noisy for a valid estimate, as in a tiny corpus, the discount falls back to 0.5. Counts above
    ``MAX_DISCOUNTED_COUNT`` are reduced by 0.01, so that every context reserves some probability
    mass for unseen tokens.
    """

    def __init__(self, frequencies: np.ndarray) -> None:
        counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            adjusted_counts = (
                (counts + 1) * frequencies[counts + 1] / frequencies[counts]
            )
            correction = (
                (MAX_DISCOUNTED_COUNT + 1)
                * frequencies[MAX_DISCOUNTED_COUNT + 1]
                / frequencies[1]
            )
            discounts = (counts - adjusted_counts) / (1 - correction)
        is_valid = (
            (correction < 1) & (discounts >= _RESERVED_MASS) & (discounts < counts)
        )
        self._taken = np.array(
            [0, *np.where(is_valid, discounts, _FALLBACK_DISCOUNT), _RESERVED_MASS]
        )

    def taken(self, counts: np.ndarray) -> np.ndarray:
        """Return the amount subtracted from each count and reallocated to unseen n-grams."""
        return self._taken[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]

    def left(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts."""
        return counts - self.taken(counts)
