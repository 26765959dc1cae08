"""Utilities for fitting small models to a bounded sample."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    n_steps: int = 300,
    rate: float = 0.2,
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    params = initial.copy()
    moment1 = np.zeros_like(initial)
    moment2 = np.zeros_like(initial)
    for step in range(1, n_steps + 1):
        grad = gradient_fn(params)
        moment1 += 0.1 * (grad - moment1)
        moment2 += 0.01 * (grad * grad - moment2)
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        params -= rate * (1 - step / n_steps) * direction
    return params
