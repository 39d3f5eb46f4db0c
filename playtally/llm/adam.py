"""The Adam optimizer (Kingma and Ba, 2015), used to train the small models in this package."""

from collections.abc import Callable, Sequence

import numpy as np


def minimize(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place for ``num_steps`` steps, decaying the learning ``rate`` linearly to zero."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-9)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    """Compute a numerically stable softmax of ``logits`` along ``axis``."""
    probs = np.exp(logits - logits.max(axis, keepdims=True))
    probs /= probs.sum(axis, keepdims=True)
    return probs
