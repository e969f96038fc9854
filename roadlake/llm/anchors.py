"""Anchor selection by winnowing and seed-and-extend matching, applied per batch of words."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from roadlake.llm.arrays import parent_indices, run_offsets, rolling_hashes
from roadlake.llm.words import WordBatch

_POSITION_MASK = 2**32 - 1


class Anchors(NamedTuple):
    """Each anchor's hash and position, and the first and last start of the windows selecting it."""

    hashes: np.ndarray
    positions: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


class WindowMatches(NamedTuple):
    """Rows and the inclusive ranges of start columns where their windows match their pivot rows."""

    rows: np.ndarray
    pivots: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def winnow(words: WordBatch, window: int, anchor_words: int) -> Anchors:
    """Select the n-gram of ``anchor_words`` words with the minimum hash in each window.

    The selection depends only on the window's words, so identical windows have the same anchor at
    the same offset (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
    """
    hashes = rolling_hashes(words.hashes(), anchor_words)
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes))
    span, num_ngrams = 1, window - anchor_words + 1
    while span < num_ngrams:
        step = min(span, num_ngrams - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step

    starts = words.window_starts(window)
    min_positions = minima[starts] & _POSITION_MASK
    offsets = run_offsets(min_positions)
    positions = min_positions[offsets[:-1]]
    return Anchors(
        hashes[positions], positions, starts[offsets[:-1]], starts[offsets[1:] - 1]
    )


def extend(
    contexts: np.ndarray,
    seeds: np.ndarray,
    firsts: np.ndarray,
    lasts: np.ndarray,
    window: int,
) -> Iterator[WindowMatches]:
    """For each window of each row, find the first row with the same seed and a matching window.

    ``contexts`` holds the words around one anchor per row, aligned so that each anchor starts
    ``window`` columns from the right edge. ``firsts`` and ``lasts`` give each row's inclusive
    range of window starts.

    Each row is compared with its pivot, the first row with the same seed, extending left and right
    from the anchor up to the first mismatch. This resolves the windows between the two mismatches.
    Every remaining window contains one of the mismatched words, so it can only match rows that
    diverge from the pivot at the same position with the same word. Those rows get a new seed and
    are processed in the next iteration. The matched span grows with each iteration, so the matrix
    width bounds the work per row and no all-pairs comparison is needed.
    """
    width = contexts.shape[1]
    center, columns, rows = (
        width - window,
        np.arange(width, dtype=np.int16),
        np.arange(len(contexts)),
    )
    while len(rows):
        order = np.lexsort((rows, seeds))
        rows, firsts, lasts = rows[order], firsts[order], lasts[order]
        offsets = run_offsets(seeds[order])
        groups = parent_indices(offsets)
        pivots = rows[offsets[groups]]

        is_mismatch = contexts[rows] != contexts[pivots]
        left = np.where(is_mismatch[:, :center], columns[:center], -1).max(
            axis=1, initial=-1
        )
        right = np.where(is_mismatch[:, center:], columns[center:], width).min(axis=1)
        low, high = np.maximum(firsts, left + 1), np.minimum(lasts, right - window)
        yield WindowMatches(
            *(values[low <= high] for values in (rows, pivots, low, high))
        )

        firsts = np.concatenate([firsts, np.maximum(low, right - window + 1)])
        lasts = np.concatenate([np.minimum(lasts, left), lasts])
        is_unresolved = firsts <= lasts
        rows, groups = (
            np.tile(rows, 2)[is_unresolved],
            np.tile(groups, 2)[is_unresolved],
        )
        firsts = firsts[is_unresolved]
        lasts = lasts[is_unresolved]
        mismatch_columns = np.concatenate([left, right])[is_unresolved]
        seeds = (groups * width + mismatch_columns) << 32 | contexts[
            rows, mismatch_columns
        ]
