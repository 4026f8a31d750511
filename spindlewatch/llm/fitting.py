"""Numerical helpers for fitting small models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int = 100,
) -> np.ndarray:
    """Find the minimizer of a smooth function by L-BFGS. `objective` returns (value, gradient)."""
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=10)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            return x
        step = step_size * direction
        grad_diff = new_gradient - gradient
        if step @ grad_diff > 1e-12:
            history.append((step, grad_diff))
        converged = value - new_value < 1e-6 * max(abs(value), 1)
        x = x + step
        value = new_value
        gradient = new_gradient
        if converged:
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
