"""Shared training utilities for the NumPy classifiers: the sigmoid and gradient descent."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

# Adam decay rates for the first and second moments of the gradients (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities, avoiding overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def prior_logit(targets: np.ndarray, sample_weights: np.ndarray | int = 1) -> float:
    """Return the smoothed, weighted log odds of the positive class, or 0 with no targets."""
    return float(
        np.log(
            ((sample_weights * targets).sum() + 0.5)
            / ((sample_weights * (1 - targets)).sum() + 0.5)
        )
    )


def optimize_adam(
    weights: Weights, gradient_fn: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Update the weights in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        step_size = float(rate * bias_correction * (1 - (step - 1) / steps))
        for name, gradient in gradient_fn().items():
            first_moments[name] += (1 - _MEAN_DECAY) * (gradient - first_moments[name])
            second_moments[name] += (1 - _SQUARE_DECAY) * (
                gradient**2 - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
