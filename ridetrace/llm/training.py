"""Shared training utilities for the NumPy models: flat parameter vectors and the Adam optimiser."""

from collections.abc import Mapping
from itertools import accumulate
from math import prod

import numpy as np

Shapes = Mapping[str, tuple[int, ...]]


def named_views(vector: np.ndarray, shapes: Shapes) -> dict[str, np.ndarray]:
    """Split ``vector`` into named, reshaped views. Writing to a view modifies the vector."""
    segments = zip(shapes.items(), accumulate(map(prod, shapes.values())))
    return {
        name: vector[end - prod(shape) : end].reshape(shape)
        for (name, shape), end in segments
    }


def init_weights(
    shapes: Shapes, std_devs: Mapping[str, float], seed: int
) -> np.ndarray:
    """Draw initial weights from zero-mean normals. Parameters not in ``std_devs`` start at zero."""
    rng = np.random.default_rng(seed)
    segments = [
        rng.normal(0, std_devs.get(name, 0), prod(shapes[name])) for name in shapes
    ]
    return np.concatenate(segments)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray, beta1: float = 0.9, beta2: float = 0.99):
        self._weights = weights
        self._momentum = beta1
        self._memory = beta2
        self._sum = np.zeros_like(weights)
        self._squares = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one descent step for ``gradient``."""
        self._steps += 1
        # The epsilon keeps the moments of unused weights from decaying into slow subnormal floats.
        buffer = gradient + 1e-15
        self._sum *= self._momentum
        self._sum += buffer
        self._squares *= self._memory
        self._squares += np.square(buffer, out=buffer)
        np.sqrt(self._squares, out=buffer)
        buffer += 1e-7
        buffer *= (
            self._total_weight(self._momentum)
            / self._total_weight(self._memory) ** 0.5
            / learning_rate
        )
        self._weights -= np.divide(self._sum, buffer, out=buffer)

    def _total_weight(self, decay: float) -> float:
        return (1 - decay**self._steps) / (1 - decay)
