"""Vectorised Smith-Waterman alignment of many pairs of word sequences, computed within a task.

The dynamic programming (DP) matrices of all pairs are concatenated and filled row by row, keeping only the last
row. Each cell packs its score into the high bits and its alignment's start column into the low bits, so a single
maximum propagates both. A cumulative maximum resolves all gaps along a row in one pass.
"""

from typing import NamedTuple

import numpy as np

from shelfrank.functions.arrays import (
    positions_in_segments,
    segment_offsets,
    weighted_chunk_slices,
)

MATCH, MISMATCH, GAP = 2, -1, -1

_UNIT = 2**32
_COLUMNS_PER_BATCH = 2**14


class Sequences(NamedTuple):
    """Word sequences stored as non-empty slices of a shared array."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> "Sequences":
        return Sequences(self.words, self.starts[indices], self.sizes[indices])


def align(items: Sequences, passages: Sequences) -> np.ndarray:
    """Align each item to its passage and return three rows: best score, start offset and end offset in the passage.

    Ties are broken by latest start, then earliest end.
    """
    results = np.zeros((3, len(items.sizes)), np.int64)
    longest_first = np.argsort(-items.sizes)
    for span in weighted_chunk_slices(
        passages.sizes[longest_first], _COLUMNS_PER_BATCH
    ):
        pair_indices = longest_first[span]
        results[:, pair_indices] = _align_batch(
            items.take(pair_indices), passages.take(pair_indices)
        )
    return results


def _align_batch(
    items: Sequences, passages: Sequences
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align one batch. Items must be sorted longest first, so the unfinished DP matrices always form a prefix."""
    widths = passages.sizes + 1
    offsets = segment_offsets(widths)
    columns = positions_in_segments(widths)
    passage_words = passages.words[np.repeat(passages.starts, widths) + columns - 1]
    # Penalise gaps that cross into the next pair's matrix by more than any alignment can score.
    boundary_penalties = np.repeat(np.arange(len(widths)), widths) * (
        MATCH * items.sizes[0]
    )
    gap_scores = (np.arange(len(columns)) * GAP - boundary_penalties) * _UNIT

    row, column_max = columns, columns.copy()
    for position in range(items.sizes[0]):
        active = slice(np.count_nonzero(items.sizes > position))
        item_words = np.repeat(
            items.words[items.starts[active] + position], widths[active]
        )
        n = len(item_words)
        cells = np.maximum(columns[:n], row[:n] + GAP * _UNIT)
        match_scores = (passage_words[1:n] == item_words[1:]) * (
            (MATCH - MISMATCH) * _UNIT
        ) + MISMATCH * _UNIT
        np.maximum(cells[1:], row[: n - 1] + match_scores, out=cells[1:])
        cells[offsets[active]] = 0
        row = np.maximum.accumulate(cells - gap_scores[:n]) + gap_scores[:n]
        np.maximum(column_max[:n], row, out=column_max[:n])

    pair_max = np.maximum.reduceat(column_max, offsets)
    ends = np.minimum.reduceat(
        np.where(column_max == np.repeat(pair_max, widths), columns, _UNIT), offsets
    )
    return *np.divmod(pair_max, _UNIT), ends
