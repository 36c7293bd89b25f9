"""Optimiser used to train the small classifiers."""

import numpy as np


class Adam:
    """Adam (Kingma and Ba, 2015) with in-place updates and linear learning rate decay to zero."""

    DECAYS = (0.9, 0.99)

    def __init__(
        self, parameters: list[np.ndarray], learning_rate: float, n_steps: int
    ):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._rate = learning_rate
        self._n_steps = n_steps
        self._step = 0

    def update(self, gradients: list[np.ndarray]) -> None:
        beta1, beta2 = self.DECAYS
        step_size = self._rate * (1 - self._step / self._n_steps)
        self._step += 1
        step_size *= (1 - beta2**self._step) ** 0.5 / (1 - beta1**self._step)
        state = zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        )
        for param, gradient, first_moment, second_moment in state:
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
