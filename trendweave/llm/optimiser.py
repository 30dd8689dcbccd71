"""The Adam optimiser (Kingma and Ba, 2015), for small models fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Applies Adam gradient descent updates to named parameter arrays in place."""

    def __init__(self, parameters: Mapping[str, np.ndarray], epsilon: float = 1e-8):
        self._parameters = parameters
        self._epsilon = epsilon
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], rate: float) -> None:
        self._steps += 1
        bias_correction1, bias_correction2 = (
            1 - decay**self._steps for decay in (_MEAN_DECAY, _SQUARE_DECAY)
        )
        for name, gradient in gradients.items():
            moment1 = self._means[name]
            moment2 = self._squares[name]
            moment1 += (1 - _MEAN_DECAY) * (gradient - moment1)
            moment2 += (1 - _SQUARE_DECAY) * (gradient**2 - moment2)
            self._parameters[name] -= (
                rate
                * moment1
                / bias_correction1
                / (np.sqrt(moment2 / bias_correction2) + self._epsilon)
            )
