"""Lightweight optimisers for fitting classifiers on size-limited samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

from cairnway.llm.arrays import SparseMatrix

# Maps a parameter vector to (loss, gradient).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise(objective: Objective, x0: np.ndarray, steps: int = 200) -> np.ndarray:
    """Return the minimiser of a smooth convex function, using L-BFGS with backtracking."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        direction = -_inverse_hessian_times(gradient, history)
        step_size = 1.0
        while (trial := objective(x + step_size * direction))[
            0
        ] > loss and step_size > 1e-10:
            step_size /= 2
        step = step_size * direction
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        converged = loss - trial[0] <= 1e-6 * max(abs(loss), 1e-3)
        x, (loss, gradient) = x + step, trial
        if converged:
            break
    return x


def _inverse_hessian_times(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    vector, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    vector *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        vector += step * (alpha - grad_delta @ vector / (step @ grad_delta))
    return vector


def fit_logistic(
    features: SparseMatrix, num_features: int, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with an L2 ``penalty`` and return its weights and intercept."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-1]
        intercept = parameters[-1]
        logits = features.times(weights) + intercept
        residuals = sigmoid(logits) - labels
        loss = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + penalty * weights @ weights / 2
        )
        gradient = (
            features.transposed_times(residuals, num_features) + penalty * weights
        )
        return loss, np.append(gradient, residuals.sum())

    fitted = minimise(objective, np.zeros(num_features + 1))
    return fitted[:-1], float(fitted[-1])
