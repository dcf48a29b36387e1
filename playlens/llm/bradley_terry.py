"""Fitting the Bradley-Terry model to preferences between examples with sparse features, inside a task.

An example's *merit* is a weighted sum of its features, and it is preferred to another with probability
``sigmoid(merit - other merit)``. The weights minimise the logistic loss of that, which depends only on the differences
of the two examples' features.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# The ridge penalty. It also bounds the weights, and with them the range of merits, to some thousands.
PENALTY = 1e-4

# The search remembers this many steps, and ends when the next promises less than this share of the loss.
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-5


class SparseMatrix(NamedTuple):
    """A matrix of that ``shape`` as its cells that are not 0. Values of the same cell add up."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]


def fit_bradley_terry(
    examples: SparseMatrix, preferred: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """The weights, given that the example in each row of ``preferred`` won against that of ``others``."""
    rows, columns, values, (n_examples, n_features) = examples
    n_pairs = max(len(preferred), 1)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        merits = np.bincount(rows, values * weights[columns], n_examples)
        leads = merits[preferred] - merits[others]
        upsets = np.exp(-np.logaddexp(0, leads)) / n_pairs
        pull = np.bincount(others, upsets, n_examples) - np.bincount(
            preferred, upsets, n_examples
        )
        loss = np.logaddexp(0, -leads).sum() / n_pairs + PENALTY * weights @ weights / 2
        return (
            loss,
            np.bincount(columns, values * pull[rows], n_features) + PENALTY * weights,
        )

    return _minimize_lbfgs(loss_and_gradient, np.zeros(n_features))


def _minimize_lbfgs(
    evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Where a positive, strictly convex function is least, by limited-memory BFGS with step halving."""
    (loss, gradient), history = evaluate(point), deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = _compute_lbfgs_step(gradient, history)
        if gradient @ step <= _TOLERANCE * loss:
            return point
        while (reached := evaluate(point - step))[0] > loss - 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, gradient - reached[1]))
        point, (loss, gradient) = point - step, reached


def _compute_lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    step, shares = gradient.copy(), []
    for move, change in reversed(history):
        shares.append((move @ step) / (move @ change))
        step -= shares[-1] * change
    if history:
        move, change = history[-1]
        step *= (move @ change) / (change @ change)
    for (move, change), share in zip(history, reversed(shares)):
        step += (share - (change @ step) / (move @ change)) * move
    return step
