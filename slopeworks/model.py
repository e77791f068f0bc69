"""The linear model returned by trainers and used for scoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

INTERCEPT_INDEX = -1
"""Feature index of the intercept in weight and gradient tables."""

MAX_BROADCAST_WIDTH = 1 << 23
"""Maximum number of weights to broadcast (64 MiB). Larger models are stored as tables."""


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Linear model with weights ``w`` and intercept ``b`` that scores ``x`` as ``dot(w, x) + b``."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def of(cls, weights: Sequence[float], intercept: float = 0.0) -> LinearModel:
        return cls(np.array(weights, dtype=np.float64), float(intercept))

    @classmethod
    def zeros(cls, width: int) -> LinearModel:
        return cls(np.zeros(width), 0.0)

    @classmethod
    def mean_of(cls, models: Sequence[LinearModel]) -> LinearModel:
        weights = np.mean([model.weights for model in models], axis=0)
        return cls.of(weights, np.mean([model.intercept for model in models]))

    @property
    def width(self) -> int:
        return self.weights.shape[-1]

    def without_intercept(self) -> LinearModel:
        return LinearModel(self.weights, 0.0)

    def terms(self) -> list[tuple[int, float]]:
        """Return ``(feature_index, weight)`` pairs, intercept first, normalizing -0.0 to 0.0."""
        values = np.append(self.intercept, self.weights) + 0.0
        return list(enumerate(values.tolist(), INTERCEPT_INDEX))

    def moved(
        self,
        gradient: LinearModel,
        learning_rate: float,
        update: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> LinearModel:
        """Take a gradient step, using ``update`` for the weights. The intercept is not regularized."""
        return LinearModel(
            update(self.weights, gradient.weights),
            self.intercept - learning_rate * gradient.intercept,
        )

    def to_dict(self) -> dict:
        """Serialize the model to plain Python values, as keyword arguments for :meth:`of`."""
        return {"weights": self.weights.tolist(), "intercept": float(self.intercept)}
