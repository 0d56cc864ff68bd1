"""In-memory logistic regression on sparse features, run within a single task."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from blotter.llm.arrays import run_starts

_MAX_ITERATIONS = 200
_HISTORY_SIZE = 10
_CONVERGENCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def summed(
        cls, count: int, rows: np.ndarray, columns: np.ndarray, values=1.0
    ) -> "SparseRows":
        """Build a matrix from entries in any order, summing those with duplicate coordinates."""
        packed_coords = rows.astype(np.int64) << 32 | columns
        order = packed_coords.argsort()
        group_starts = np.flatnonzero(run_starts(packed_coords[order]))
        sums = np.add.reduceat(
            np.broadcast_to(values, packed_coords.shape)[order], group_starts
        )
        packed_coords = packed_coords[order[group_starts]]
        return cls(
            count,
            (packed_coords >> 32).astype(np.int32),
            packed_coords.astype(np.int32),
            sums,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one entry per row."""
        return np.bincount(self.columns, self.values * vector[self.rows], num_columns)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the most recent steps and gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = direction + step * (
            alphas.pop() - grad_diff @ direction / (step @ grad_diff)
        )
    return direction


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], num_params: int
) -> np.ndarray:
    """Use L-BFGS to minimize a strictly convex objective that returns its value and gradient."""
    params = np.zeros(num_params)
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(_MAX_ITERATIONS):
        step = _descent_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (step @ gradient):
            step = step / 2
        history.append((step, trial[1] - gradient))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= _CONVERGENCE_TOLERANCE * loss:
            break
    return params


def fit_logistic(
    feature_batches: Sequence[SparseRows],
    target_batches: Sequence[np.ndarray],
    num_features: int,
    l2: float,
) -> np.ndarray:
    """Fit to targets in [0, 1] and return ``num_features`` weights followed by the intercept.

    The L2 penalty added to the summed loss is ``l2 / 2`` times the squared norm of the weights and
    intercept.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = l2 / 2 * (weights @ weights)
        gradient = l2 * weights
        for features, targets in zip(feature_batches, target_batches):
            margins = features.times(weights) + weights[-1]
            errors = sigmoid(margins) - targets
            loss += np.sum(np.logaddexp(0, margins) - targets * margins)
            gradient += np.append(
                features.transposed_times(errors, num_features), errors.sum()
            )
        return loss, gradient

    return _minimize(objective, num_features + 1)
