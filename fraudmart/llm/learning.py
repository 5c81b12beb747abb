"""Training utilities shared by the lightweight models."""

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * values))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) for one array. The learning rate decays to zero over ``num_steps``."""

    def __init__(self, params: np.ndarray, learning_rate: float, num_steps: int):
        self.values = params
        self._rate = learning_rate
        self._steps = num_steps
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)
        self._done = 0

    def step(self, gradient: np.ndarray, l1_penalty: np.ndarray | float = 0.0) -> None:
        """Update the parameters in place. ``l1_penalty`` is applied by soft thresholding, which gives exact zeros."""
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.02 * (gradient**2 - self._square)
        step_sizes = learning_rate / (
            np.sqrt(self._square / (1 - 0.98**self._done)) + l1_penalty + 1e-8
        )
        self.values -= step_sizes * self._mean / (1 - 0.9**self._done)
        self.values -= np.clip(
            self.values, -step_sizes * l1_penalty, step_sizes * l1_penalty
        )
