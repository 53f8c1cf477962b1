"""Logistic regression on a bounded training set with a few dense features and many sparse ones."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

_MAX_STEPS = 100
_MAX_SOLVER_STEPS = 40
_TOLERANCE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


def logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


@dataclass(frozen=True)
class DesignMatrix:
    """A feature matrix of ``dense`` columns followed by ``width`` sparse columns in coordinate (COO) format."""

    dense: np.ndarray
    width: int = 0
    rows: np.ndarray = field(default_factory=lambda: np.zeros(0, int))
    columns: np.ndarray = field(default_factory=lambda: np.zeros(0, int))
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        dense, sparse = np.split(coefficients, [self.dense.shape[1]])
        return self.dense @ dense + np.bincount(
            self.rows, self.values * sparse[self.columns], len(self.dense)
        )

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        sparse = np.bincount(
            self.columns, self.values * row_values[self.rows], self.width
        )
        return np.concatenate([row_values @ self.dense, sparse])


def fit_logistic(
    design: DesignMatrix, targets: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the coefficients that minimise weighted log loss plus ``penalty / 2`` times their squared L2 norm.

    Targets may be probabilities. Uses Newton's method with a step-halving line search.
    """

    def compute_loss(coefficients: np.ndarray) -> float:
        margins = design.times(coefficients)
        return (
            weights @ (np.logaddexp(0, margins) - targets * margins)
            + penalty / 2 * coefficients @ coefficients
        )

    coefficients = np.zeros(design.dense.shape[1] + design.width)
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(design.times(coefficients))
        current_loss = compute_loss(coefficients)
        gradient = (
            design.transposed_times(weights * (predicted - targets))
            + penalty * coefficients
        )
        curvature = weights * predicted * (1 - predicted)
        step = _solve_conjugate_gradient(
            lambda v, c=curvature: design.transposed_times(c * design.times(v))
            + penalty * v,
            gradient,
        )
        if gradient @ step <= max(_TOLERANCE, 1e-12 * current_loss):
            return coefficients
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
    raise ArithmeticError(f"logistic regression did not converge in {_MAX_STEPS} steps")


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite linear system with the conjugate gradient method."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_MAX_SOLVER_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-4 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
