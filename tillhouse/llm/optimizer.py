"""Optimizer used to train this package's small models."""

from collections.abc import Mapping

import numpy as np

MEAN_DECAY, SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Update named arrays in place (Kingma and Ba, ICLR 2015), decaying the learning rate linearly to zero over ``steps``."""

    def __init__(self, values: Mapping[str, np.ndarray], rate: float, steps: int):
        self.values = values
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.moments = {
            name: (np.zeros_like(param), np.zeros_like(param))
            for name, param in values.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        learning_rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - SQUARE_DECAY**self.taken)) + 1e-8
            self.values[name][...] -= (
                learning_rate
                * first_moment
                / (1 - MEAN_DECAY**self.taken)
                / denominator
            )
