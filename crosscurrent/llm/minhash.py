"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from crosscurrent.llm.arrays import (
    mix64,
    binomial_upper_bound,
    lengths_to_offsets,
    segment_ids,
    random_uint64,
)
from crosscurrent.llm.words import WHITE_SPACE, hash_ngrams, ngrams, split_words

_PARITY_BITS = 2048


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with per-text offsets.

    A text with fewer than ``shingle_size`` words forms one shingle; a text with no words has none.
    """
    words = split_words(texts, WHITE_SPACE)
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    shingles, offsets = ngrams(
        padded, lengths_to_offsets(word_counts + padding), shingle_size
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][word_counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a parity bitmap for each set by toggling one bit per shingle.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes et al., 2017).
    """
    indices = segment_ids(offsets) * _PARITY_BITS + (shingles % _PARITY_BITS).astype(
        np.int64
    )
    counts = np.bincount(indices, minlength=(len(offsets) - 1) * _PARITY_BITS).astype(
        np.uint8
    )
    return np.packbits(counts & 1).reshape(-1, _PARITY_BITS // 8)


@dataclass(frozen=True)
class MinHash:
    """MinHash locality-sensitive hashing (LSH) for near-duplicate detection.

    ``percent`` is the Jaccard similarity threshold over shingles of ``shingle_words`` words. A
    signature stores the low ``bits`` of each of a set's ``minima`` MinHash values. The banding and
    the similarity estimate cutoff are each chosen to have a false negative rate of at most
    ``miss_rate`` for pairs at the threshold, and a far lower rate for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    minima: int = 256
    bits: int = 2
    miss_rate: float = 1e-5
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.minima % 64 or not 0 < self.bits <= 32:
            raise ValueError(
                "Need a percent up to 100, minima in 64s, and 1 to 32 bits"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that satisfies ``miss_rate``."""
        rows = np.arange(1, self.minima + 1)
        miss_rates = (1 - (self.percent / 100) ** rows) ** (self.minima // rows)
        return int(rows[miss_rates <= self.miss_rate].max(initial=1))

    @property
    def lowest_estimate(self) -> float:
        """The similarity estimate cutoff that satisfies ``miss_rate`` at the threshold."""
        mismatch_prob = (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        return self._corrected(
            binomial_upper_bound(self.minima, mismatch_prob, self.miss_rate)
        )

    def _corrected(self, mismatches: np.ndarray) -> np.ndarray:
        collision_prob = 2.0**-self.bits
        return (1 - mismatches / self.minima - collision_prob) / (1 - collision_prob)

    def minima_of(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's minimum hash per permutation, mixed so that all bits vary."""
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        values = (shingles >> 32).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(offsets) - 1, self.minima), np.uint64)
        for index, factor in enumerate(
            random_uint64(self.minima, self.seed).astype(np.uint32) | 1
        ):
            np.multiply(values, factor, out=permuted)
            min_hashes[non_empty, index] = np.minimum.reduceat(permuted, starts)
        return mix64(min_hashes + (np.arange(self.minima, dtype=np.uint64) << 32))

    def bands(self, min_hashes: np.ndarray) -> np.ndarray:
        """Compute one LSH bucket key per band from each set's full-width MinHash values."""
        rows = self.band_rows
        banded = min_hashes[:, : self.minima // rows * rows]
        return hash_ngrams([banded[:, row::rows] for row in range(rows)]).view(np.int64)

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each set's MinHash values into 64-bit words, by bit plane."""
        planes = [(min_hashes >> bit).astype(np.uint8) & 1 for bit in range(self.bits)]
        return np.packbits(np.hstack(planes), axis=1).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity per signature pair, correcting for low-bit collisions."""
        planes = (left ^ right).reshape(len(left), self.bits, self.minima // 64)
        mismatch_bits = np.bitwise_or.reduce(planes, axis=1)
        return self._corrected(np.bitwise_count(mismatch_bits).sum(axis=1))
