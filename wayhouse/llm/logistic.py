"""Logistic regression on a sparse matrix of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa

_NEWTON_STEPS = 50
_GRADIENT_STEPS = 40
_TOLERANCE = 1e-6
_ROW_BATCH_SIZE = 256


class SparseRowMatrix:
    """A zero-copy sparse matrix backed by the ``columns`` and ``values`` list columns of an Arrow table.

    Matrix products include an implicit last column of ones for the bias term.
    """

    def __init__(self, rows: pa.Table, width: int) -> None:
        self.width = width
        self._blocks = [
            (
                np.diff(batch["columns"].offsets),
                *(batch[name].flatten().to_numpy() for name in ("columns", "values")),
            )
            for batch in rows.to_batches(_ROW_BATCH_SIZE)
        ]
        self._block_ends = np.cumsum([len(lengths) for lengths, _, _ in self._blocks])

    def times(self, vector: np.ndarray) -> np.ndarray:
        row_sums = [
            np.bincount(
                np.repeat(np.arange(len(lengths)), lengths),
                values * vector.take(columns),
                len(lengths),
            )
            for lengths, columns, values in self._blocks
        ]
        return np.concatenate(row_sums) + vector[-1]

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        column_sums = sum(
            np.bincount(columns, values * np.repeat(segment, lengths), self.width)
            for (lengths, columns, values), segment in zip(
                self._blocks, np.split(vector, self._block_ends)
            )
        )
        return np.append(column_sums, vector.sum())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-logits))`` without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    matrix: SparseRowMatrix, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Minimise L2-regularised log loss with the truncated Newton method and return the coefficients and bias."""
    penalties = np.append(np.full(matrix.width, penalty), _TOLERANCE)

    def compute_loss(weights: np.ndarray) -> float:
        logits = matrix.times(weights)
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + penalties @ weights**2 / 2

    def hessian_vector_product(
        variances: np.ndarray, direction: np.ndarray
    ) -> np.ndarray:
        return (
            matrix.transposed_times(variances * matrix.times(direction))
            + penalties * direction
        )

    weights = np.zeros(len(penalties))
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(matrix.times(weights))
        previous_loss = compute_loss(weights)
        gradient = matrix.transposed_times(probs - labels) + penalties * weights
        step = _solve_conjugate_gradient(
            partial(hessian_vector_product, probs * (1 - probs)), gradient
        )
        while (new_loss := compute_loss(weights - step)) > previous_loss:
            step /= 2
        weights -= step
        if previous_loss - new_loss <= _TOLERANCE * previous_loss:
            break
    return weights[:-1], float(weights[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` by conjugate gradients. The operator must be symmetric positive definite."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_GRADIENT_STEPS):
        if (squared_error := residual @ residual) <= 1e-4 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = squared_error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_error * direction
    return solution
