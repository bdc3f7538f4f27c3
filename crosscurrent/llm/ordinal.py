"""Cumulative-link (proportional odds) regression on sparse rows; McCullagh, 1980.

A row's score is a weighted sum of its features. The probability that its level exceeds k is
``sigmoid(score - thresholds[k])``, so all thresholds share the same weights.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 6
_TOLERANCE = 1e-5


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        terms = np.append(weights.take(self.columns) * self.values, 0.0)
        return np.add.reduceat(terms, self.offsets[:-1]) * (np.diff(self.offsets) > 0)

    def add_to(self, totals: np.ndarray, row_weights: np.ndarray) -> None:
        """Add the column sums, weighted by ``row_weights``, to ``totals`` in place."""
        np.add.at(
            totals,
            self.columns,
            np.repeat(row_weights, np.diff(self.offsets)) * self.values,
        )


class DesignMatrix(NamedTuple):
    """Row blocks with ``width`` columns, restricted to ``used`` and multiplied by ``scales``.

    Column selection and scaling are applied to the weights, so the rows are never copied.
    """

    blocks: Sequence[SparseRows]
    width: int
    used: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, rows: SparseRows, num_columns: int) -> DesignMatrix:
        """Build a design matrix from all columns of ``rows``, without scaling."""
        return cls([rows], num_columns, np.arange(num_columns), np.ones(num_columns))

    def column_weights(self, weights: np.ndarray) -> np.ndarray:
        """Convert ``weights`` to equivalent weights over the original, unscaled columns."""
        full_weights = np.zeros(self.width)
        full_weights[self.used] = weights * self.scales
        return full_weights

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row."""
        column_weights = self.column_weights(weights)
        return np.concatenate([block.dot(column_weights) for block in self.blocks])

    def totals(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each selected column."""
        totals = np.zeros(self.width)
        block_ends = np.cumsum([len(block.offsets) - 1 for block in self.blocks])
        for block, block_weights in zip(self.blocks, np.split(row_weights, block_ends)):
            block.add_to(totals, block_weights)
        return totals[self.used] * self.scales


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0.0, -values))


def _params_to_thresholds(free_params: np.ndarray) -> np.ndarray:
    """Convert free parameters (the first threshold, then log gaps) to increasing thresholds."""
    return np.cumsum(np.concatenate([free_params[:1], np.exp(free_params[1:])]))


def penalised_loss(
    params: np.ndarray,
    design: DesignMatrix,
    levels: np.ndarray,
    row_weights: np.ndarray,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood plus a ridge penalty, and its gradient.

    ``params`` holds the weights followed by one free parameter per threshold.
    """
    weights, free_params = np.split(params, [-levels.max()])
    bounds = np.concatenate([[-np.inf], _params_to_thresholds(free_params), [np.inf]])
    scores = design.scores(weights)
    low = bounds[levels] - scores
    high = bounds[levels + 1] - scores

    # Avoid cancellation: sigmoid(high) - sigmoid(low) = sigmoid(high) * sigmoid(-low) * gap_factor.
    gap_factor = -np.expm1(low - high)
    losses = np.logaddexp(0.0, -high) + np.logaddexp(0.0, low) - np.log(gap_factor)
    grad_high = row_weights * (sigmoid(high) - 1 / gap_factor)
    grad_low = row_weights * (1 / gap_factor - sigmoid(-low))

    grad_weights = penalty * weights - design.totals(grad_high + grad_low)
    grad_thresholds = (
        np.bincount(levels, grad_high)[:-1] + np.bincount(levels, grad_low)[1:]
    )
    grad_free = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
        [[1.0], np.exp(free_params[1:])]
    )
    loss = row_weights @ losses + penalty / 2 * (weights @ weights)
    return loss, np.concatenate([grad_weights, grad_free])


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    for _ in range(iterations):
        step, alphas = -gradient, []
        for param_diff, grad_diff, curvature in reversed(history):
            alphas.append(param_diff @ step / curvature)
            step -= alphas[-1] * grad_diff
        if history:
            step *= history[-1][2] / (history[-1][1] @ history[-1][1])
        else:
            step /= max(1.0, np.linalg.norm(gradient))
        for (param_diff, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
            step += (alpha - grad_diff @ step / curvature) * param_diff

        next_loss, next_gradient = objective(params + step)
        while not next_loss <= loss + 1e-4 * (gradient @ step):
            step /= 2
            next_loss, next_gradient = objective(params + step)
        params = params + step
        if loss - next_loss <= _TOLERANCE * loss:
            break
        grad_diff = next_gradient - gradient
        if step @ grad_diff > 0:
            history.append(
                (
                    step.astype(np.float32),
                    grad_diff.astype(np.float32),
                    step @ grad_diff,
                )
            )
        loss, gradient = next_loss, next_gradient
    return params


def fit_ordinal(
    design: DesignMatrix,
    levels: np.ndarray,
    row_weights: np.ndarray,
    penalty: float,
    iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an ordinal regression model and return its column weights and thresholds.

    ``levels`` must be consecutive integers starting at 0, with at least two distinct values.
    """
    num_features = len(design.used)
    initial_params = np.zeros(num_features + levels.max())
    fitted = _minimise(
        lambda x: penalised_loss(x, design, levels, row_weights, penalty),
        initial_params,
        iterations,
    )
    return design.column_weights(fitted[:num_features]), _params_to_thresholds(
        fitted[num_features:]
    )
