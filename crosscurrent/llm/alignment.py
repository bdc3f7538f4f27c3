"""Vectorized Smith-Waterman local alignment over batches of word sequence pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_WORD_CELLS = 2**12


class AlignmentScoring(NamedTuple):
    """The per-word match score, mismatch penalty and gap penalty."""

    match: int = 2
    mismatch: int = 1
    gap: int = 1


def _pad_sequences(codes: np.ndarray, offsets: np.ndarray, filler: int) -> np.ndarray:
    """Return a matrix with one column per sequence of unsigned codes, padded with a negative ``filler``."""
    lengths = np.diff(offsets)
    matrix = np.full((len(lengths), lengths.max()), filler, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = codes
    return np.ascontiguousarray(matrix.T)


def score_upper_bounds(
    queries: tuple[np.ndarray, np.ndarray],
    targets: tuple[np.ndarray, np.ndarray],
    scoring: AlignmentScoring = AlignmentScoring(),
) -> np.ndarray:
    """Compute an upper bound on each pair's ``smith_waterman`` score in time linear in its word count.

    A word counts as a match if it occurs anywhere in the other sequence, and otherwise incurs the
    smaller penalty. Words in the same hash bucket count as equal, which can only raise the bound.
    """

    def max_subarray_score(
        sequences: np.ndarray, other_sequences: np.ndarray
    ) -> np.ndarray:
        pair_indices = np.arange(sequences.shape[1])
        occupied_buckets = np.zeros((len(pair_indices), _WORD_CELLS), bool)
        occupied_buckets[pair_indices, other_sequences & _WORD_CELLS - 1] = True
        is_match = occupied_buckets[pair_indices, sequences & _WORD_CELLS - 1] & (
            sequences >= 0
        )
        prefix_sums = np.where(
            is_match, scoring.match, -min(scoring.mismatch, scoring.gap)
        ).cumsum(axis=0)
        return (prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0))).max(
            axis=0
        )

    query = _pad_sequences(*queries, filler=-2)
    target = _pad_sequences(*targets, filler=-1)
    return np.minimum(
        max_subarray_score(query, target), max_subarray_score(target, query)
    )


def smith_waterman(
    queries: tuple[np.ndarray, np.ndarray],
    targets: tuple[np.ndarray, np.ndarray],
    scoring: AlignmentScoring = AlignmentScoring(),
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's best local alignment score and the aligned half-open range of the target.

    Both inputs are flat word codes with their offsets. Each DP cell stores its score times ``scale``
    plus the start position of its alignment, so no traceback is needed. Gaps along the target are
    computed as a running maximum, so each query word takes one vectorized step.
    """
    target = _pad_sequences(*targets, filler=-1)
    scale = len(target) + 1
    positions = np.arange(scale, dtype=np.int32)[:, None]
    match, mismatch, gap = (np.int32(weight * scale) for weight in scoring)
    dp_row = np.repeat(positions, target.shape[1], axis=1)
    best = dp_row.copy()
    for query_words in _pad_sequences(*queries, filler=-2):
        diagonal = dp_row[:-1] + np.where(target == query_words, match, -mismatch)
        dp_row[1:] = np.maximum(np.maximum(diagonal, dp_row[1:] - gap), positions[1:])
        dp_row = np.maximum.accumulate(dp_row + positions * gap) - positions * gap
        np.maximum(best, dp_row, out=best)
    ends = (best // scale).argmax(axis=0)
    return *np.divmod(best[ends, np.arange(len(ends))], scale), ends
