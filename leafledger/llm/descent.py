"""Gradient descent optimizer used to train the small models in this package."""

import numpy as np

_BETA1 = 0.9
_BETA2 = 0.999


class Adam:
    """Adam optimizer, using moving averages of gradients and their squares (Kingma and Ba, 2015)."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        """Update the parameters in place."""
        self._steps += 1
        learning_rate *= (1 - _BETA2**self._steps) ** 0.5 / (1 - _BETA1**self._steps)
        for (param, first_moment, second_moment), grad in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _BETA1) * (grad - first_moment)
            second_moment += (1 - _BETA2) * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
