"""Regularised logistic regression for the classifiers' size-limited training samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MEMORY, _MAX_STEPS, _TOLERANCE = 10, 200, 1e-6
# Smoothing width that makes the L1 penalty differentiable at zero.
_L1_SMOOTHING = 1e-3
_ROW_BATCH_SIZE = 512


class LinearModel(NamedTuple):
    """A linear model with log-odds ``features @ weights + bias``."""

    weights: np.ndarray
    bias: float


class SparseMatrix:
    """A sparse matrix backed by an Arrow table's ``features`` and ``values`` list columns. Values default to one.

    Supports left and right multiplication by a vector, in row batches and without copying the table's buffers.
    """

    __array_ufunc__ = None

    def __init__(self, table: pa.Table, width: int) -> None:
        self.shape, self._blocks = (len(table), width), []
        for batch in table.to_batches(_ROW_BATCH_SIZE):
            values = (
                batch["values"].flatten().to_numpy()
                if "values" in table.column_names
                else 1.0
            )
            features = batch["features"]
            self._blocks.append(
                (
                    features.value_lengths().to_numpy(),
                    features.flatten().to_numpy(),
                    values,
                )
            )

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        sums = [np.empty(0)]
        for lengths, features, values in self._blocks:
            terms = np.append(values * vector.take(features), 0)
            sums.append(
                np.add.reduceat(terms, np.cumsum(lengths) - lengths) * (lengths > 0)
            )
        return np.concatenate(sums)

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.shape[1])
        for lengths, features, values in self._blocks:
            batch_vector, vector = np.split(vector, [len(lengths)])
            sums += np.bincount(
                features, values * np.repeat(batch_vector, lengths), len(sums)
            )
        return sums


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    l2: float,
    l1: float = 0.0,
    importance: np.ndarray | float = 1.0,
) -> LinearModel:
    """Minimise the total log loss plus the elastic net penalty ``l2 / 2 * sum(w**2) + l1 * sum(abs(w))``.

    Targets may be soft labels in [0, 1]. A featureless pseudo-example of weight 0.5 is added for each class, so that
    single-class input gives a finite bias and empty input predicts a probability of 0.5.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        log_odds = features @ weights + bias
        smoothed_abs = np.hypot(weights, _L1_SMOOTHING)
        residuals = importance * (sigmoid(log_odds) - targets)
        loss = (
            np.sum(importance * (np.logaddexp(0, log_odds) - targets * log_odds))
            + np.logaddexp(0, bias)
            - bias / 2
        )
        gradient = residuals @ features + l2 * weights + l1 * weights / smoothed_abs
        penalty = l2 / 2 * weights @ weights + l1 * np.sum(smoothed_abs - _L1_SMOOTHING)
        return loss + penalty, np.append(
            gradient, residuals.sum() + sigmoid(bias) - 0.5
        )

    solution = _minimize(objective, np.zeros(features.shape[1] + 1))
    return LinearModel(solution[:-1], float(solution[-1]))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a smooth convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_MEMORY)
    for _ in range(_MAX_STEPS):
        step = -_lbfgs_direction(gradient, history)
        if -(gradient @ step) <= _TOLERANCE * loss:
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    gradient = gradient * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        gradient = (
            gradient
            + (alphas.pop() - gradient_delta @ gradient / (step @ gradient_delta))
            * step
        )
    return gradient
