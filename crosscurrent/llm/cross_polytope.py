"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from crosscurrent.llm.arrays import mix64, binomial_upper_bound, random_uint64

# From this width up, three sign-flip and Hadamard rounds approximate a random rotation.
_MIN_WIDTH = 64
_ROUNDS = 3
_TRIAL_PAIRS = 2000
_SIGN_BITS = 128


def padded_width(dimensions: int) -> int:
    """Return the power-of-two width to which vectors of this dimension are zero-padded."""
    return max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in ``O(width log width)``."""
    width, num_columns = columns.shape
    result = np.ascontiguousarray(columns / math.sqrt(width))
    for level in range(width.bit_length() - 1):
        upper, lower = result.reshape(-1, 2, num_columns << level).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return result


def max_hamming_distance(threshold: float, miss_rate: float) -> int:
    """Bound the Hamming distance of ``signs`` at cosine ``threshold``, up to ``miss_rate``."""
    return binomial_upper_bound(_SIGN_BITS, math.acos(threshold) / math.pi, miss_rate)


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH with ``tables`` hash tables, keyed by the nearest axis under ``hashes`` rotations each.

    Each vector is assigned to the ``probes`` most likely buckets of every table.
    """

    width: int
    hashes: int
    probes: int
    tables: int
    seed: int = 1

    @classmethod
    def tuned(
        cls, width: int, num_buckets: float, threshold: float, miss_rate: float
    ) -> CrossPolytopeLSH:
        """Tune a scheme to spread unrelated vectors over ``num_buckets`` and meet ``miss_rate``.

        The per-table collision probability at ``threshold`` is estimated from random pairs.
        """
        num_hashes = 1
        while (2 * width) ** num_hashes < num_buckets * 2 * num_hashes:
            num_hashes += 1
        single_table = cls(width, num_hashes, probes=2 * num_hashes, tables=1)
        first, noise = np.random.default_rng(0).normal(size=(2, _TRIAL_PAIRS, width))
        first = normalize_vectors(first)
        noise = normalize_vectors(
            noise - first * (noise * first).sum(axis=1, keepdims=True)
        )
        second = threshold * first + math.sqrt(1 - threshold**2) * noise
        collisions = (
            single_table.buckets(first)[:, :, None]
            == single_table.buckets(second)[:, None, :]
        )
        miss_prob = (_TRIAL_PAIRS - collisions.any(axis=(1, 2)).sum() + 1) / (
            _TRIAL_PAIRS + 2
        )
        return replace(
            single_table, tables=math.ceil(math.log(miss_rate) / math.log(miss_prob))
        )

    def rotate(self, vectors: np.ndarray, rotation: int) -> np.ndarray:
        """Apply the pseudo-random rotation with index ``rotation`` to each row of ``vectors``."""
        columns = np.zeros((self.width, len(vectors)), np.float32)
        columns[: vectors.shape[1]] = vectors.T
        flips = random_uint64(_ROUNDS * self.width, (self.seed << 32) + rotation) & 1
        for signs in (1 - 2 * flips.astype(np.float32)).reshape(_ROUNDS, self.width, 1):
            columns = hadamard_transform(columns * signs)
        return columns.T

    def _probe(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Find one table's bucket keys by beam search over each rotation's nearest axes."""
        keys = mix64(np.full((len(vectors), 1), table + 1, np.uint64))
        costs = np.zeros(keys.shape)
        for rotation in range(table * self.hashes, (table + 1) * self.hashes):
            rotated = self.rotate(vectors, rotation)
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            projections = np.take_along_axis(rotated, axes, axis=1)
            vertices = (2 * axes + (projections < 0)).astype(np.uint64)
            penalties = (np.abs(projections[:, :1]) - np.abs(projections)) ** 2
            keys = mix64(keys[:, :, None] + vertices[:, None, :]).reshape(
                len(vectors), -1
            )
            costs = (costs[:, :, None] + penalties[:, None, :]).reshape(
                len(vectors), -1
            )
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys, costs = (
                np.take_along_axis(values, best, axis=1) for values in (keys, costs)
            )
        return keys

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ``tables * probes`` bucket keys of each unit vector, ordered by table."""
        return np.hstack([self._probe(vectors, table) for table in range(self.tables)])

    def signs(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's packed sign-bit signature, using rotations that no table uses."""
        first_unused = self.tables * self.hashes
        rotations = range(
            first_unused, first_unused + math.ceil(_SIGN_BITS / self.width)
        )
        projections = np.hstack(
            [self.rotate(vectors, rotation) for rotation in rotations]
        )
        return np.packbits(projections[:, :_SIGN_BITS] < 0, axis=1)
