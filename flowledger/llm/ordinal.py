"""Cumulative-link (proportional-odds) regression: P(grade > k) = logistic(weights . x - thresholds[k])."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

# L2 penalty that keeps a threshold finite when there are no ratings on one side of it.
THRESHOLD_PENALTY = 1e-3
INPUTS_PER_BATCH = 2**16


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    values: np.ndarray,
    grades: np.ndarray,
    shape: tuple[int, int],
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by maximum likelihood, with an L2 `penalty` on the weights.

    The first three arrays hold the sparse feature matrix in COO format. `shape` is (number of features, number of
    grades). Each threshold is parameterized as the previous one plus an exponential, so thresholds stay ordered.
    """
    num_features, num_grades = shape
    penalties = np.repeat([penalty, THRESHOLD_PENALTY], [num_features, num_grades - 1])

    def sparse_matvec(
        vector: np.ndarray,
        input_indices: np.ndarray,
        output_indices: np.ndarray,
        size: int,
    ) -> np.ndarray:
        batches = (
            slice(start, start + INPUTS_PER_BATCH)
            for start in range(0, len(values), INPUTS_PER_BATCH)
        )
        partial_sums = (
            np.bincount(
                output_indices[batch],
                vector.take(input_indices[batch]) * values[batch],
                size,
            )
            for batch in batches
        )
        return sum(partial_sums, np.zeros(size))

    def compute_threshold_increments(parameters: np.ndarray) -> np.ndarray:
        return np.append(
            parameters[num_features],
            np.exp(np.clip(parameters[num_features + 1 :], -30, 30)),
        )

    def compute_loss_and_grad(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        increments = compute_threshold_increments(parameters)
        scores = sparse_matvec(parameters, feature_indices, row_indices, len(grades))
        thresholds = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
        lower_margin = scores - thresholds[grades]
        upper_margin = thresholds[grades + 1] - scores
        gaps = np.concatenate([[np.inf], increments[1:], [np.inf]])[grades]
        # A grade's probability factors into logistic(lower_margin) * logistic(upper_margin) * (1 - exp(-gap)).
        loss = np.sum(
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-gaps))
        )
        lower_term = logistic(-lower_margin)
        upper_term = logistic(-upper_margin)
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        lower_sums, upper_sums = (
            np.bincount(grades, term + gap_term, num_grades)
            for term in (lower_term, upper_term)
        )
        threshold_grad = lower_sums[1:] - upper_sums[:-1]
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, increments[1:]
        )
        weight_grad = sparse_matvec(
            upper_term - lower_term, row_indices, feature_indices, num_features
        )
        return (
            loss + penalties @ parameters**2 / 2,
            np.append(weight_grad, increment_grad) + penalties * parameters,
        )

    solution = _minimise_lbfgs(compute_loss_and_grad, np.zeros(len(penalties)))
    return solution[:num_features], np.cumsum(compute_threshold_increments(solution))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    max_iterations: int = 300,
) -> np.ndarray:
    """Minimise `objective` using limited-memory BFGS with a backtracking line search."""
    (loss, grad), history = objective(parameters), deque(maxlen=10)
    for _ in range(max_iterations):
        direction, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        param_delta, grad_delta = history[-1] if history else (None, None)
        direction = direction * (
            param_delta @ grad_delta / (grad_delta @ grad_delta)
            if history
            else 1 / max(np.linalg.norm(grad), 1)
        )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (param_delta @ grad_delta))
                * param_delta
            )
        for step_size in 0.5 ** np.arange(40):
            new_loss, new_grad = objective(parameters + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (grad @ direction):
                break
        if not loss - new_loss > 1e-9 * max(loss, 1):
            break
        if direction @ (new_grad - grad) > 0:
            history.append((step_size * direction, new_grad - grad))
        parameters = parameters + step_size * direction
        loss = new_loss
        grad = new_grad
    return parameters
