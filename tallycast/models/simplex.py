"""Least squares over weights that are non-negative and sum to one."""

from __future__ import annotations

import numpy as np

TOLERANCE = 1e-13


def solve_simplex_weights(errors: np.ndarray) -> np.ndarray:
    """Return column weights for ``errors`` [case, method] that minimise the combined squared error.

    Uses Wolfe's (1976) nearest point algorithm: add the most promising method to the active set,
    move towards the optimal weights for that set, and drop any method whose weight would become
    negative.
    """
    norms = np.linalg.norm(errors, axis=0)
    weights = np.zeros(errors.shape[1])
    weights[norms.argmin()] = 1.0
    while True:
        combined_errors = errors @ weights
        loss = combined_errors @ combined_errors
        gains = np.where(weights > 0, 0.0, loss - combined_errors @ errors)
        if not gains.max() > TOLERANCE * loss:
            return weights
        active_set = np.append(np.flatnonzero(weights), gains.argmax())
        new_weights = _run_minor_cycle(
            errors, weights, active_set[norms[active_set].argsort()]
        )
        if not np.sum((errors @ new_weights) ** 2) < loss * (1 - TOLERANCE):
            return weights
        weights = new_weights


def _run_minor_cycle(
    errors: np.ndarray, weights: np.ndarray, active_set: np.ndarray
) -> np.ndarray:
    weights = weights.copy()
    while True:
        current = weights[active_set]
        target = _solve_affine_weights(errors[:, active_set])
        infeasible = np.flatnonzero(target < 0)
        if not infeasible.size:
            weights[active_set] = target
            return weights
        step_sizes = current[infeasible] / (current[infeasible] - target[infeasible])
        drop_index = infeasible[step_sizes.argmin()]
        weights[active_set] = np.maximum(
            current + step_sizes.min() * (target - current), 0.0
        )
        weights[active_set[drop_index]] = 0.0
        active_set = np.delete(active_set, drop_index)


def _solve_affine_weights(errors: np.ndarray) -> np.ndarray:
    """Return the least-squares weights that sum to one, allowing negative values."""
    directions = errors[:, 1:] - errors[:, :1]
    norms = np.linalg.norm(directions, axis=0)
    norms[norms == 0] = 1.0
    free_weights = np.linalg.lstsq(directions / norms, -errors[:, 0])[0] / norms
    return np.append(1 - free_weights.sum(), free_weights)
