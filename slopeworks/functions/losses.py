"""Losses and prediction functions, written as Column expressions so that they run compiled.

Training takes any :class:`Loss`; the ones here are built the same way as a caller's own.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ArrayLoss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
"""The losses and their derivatives, from arrays of predictions and labels."""


@dataclass(frozen=True)
class Loss:
    """A row's loss, and its derivative by the prediction, from ``(prediction, label)``.

    Attributes:
        on_arrays: Optionally the same in NumPy, which makes passes over wide vectors faster.
        classifies: Whether labels are -1 and 1. Then 0 is read as -1, and others are refused.
    """

    value: Callable[[Column, Column], Column]
    derivative: Callable[[Column, Column], Column]
    on_arrays: ArrayLoss | None = None
    classifies: bool = False


@dataclass(frozen=True, eq=False)
class Link:
    """A prediction that is a function of the score ``w·x + b``, and its derivative by the score.

    ``by_score`` may state some losses of this prediction directly as functions of the score, where
    going through the prediction would lose precision.
    """

    value: Callable[[Column], Column]
    derivative: Callable[[Column], Column]
    by_score: Mapping[Loss, Loss] = field(default_factory=dict)

    def followed_by(self, loss: Loss) -> Loss:
        """The loss of this prediction as a function of the score, by the chain rule."""
        return self.by_score.get(loss) or Loss(
            lambda score, label: loss.value(self.value(score), label),
            lambda score, label: loss.derivative(self.value(score), label)
            * self.derivative(score),
        )


@dataclass(frozen=True)
class Prediction:
    """Any prediction from ``(values, weights, intercept)``, for vectors of any width and form.

    ``values`` is the array of a row's entries in the order of their features, and ``weights`` that
    of the same features' weights. A sparse vector shows only the features that it lists, so the
    weight of a feature that is 0 must not matter there. ``gradient`` returns the array of the
    prediction's derivatives by those weights, and its derivative by the intercept.
    """

    value: Callable[[Column, Column, Column], Column]
    gradient: Callable[[Column, Column, Column], tuple[Column, Column]]


def _softplus(x: Column) -> Column:
    """``ln(1 + exp(x))`` in a form that does not overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def _half_square(x: Column) -> Column:
    return x * x / 2


SQUARED = Loss(
    value=lambda prediction, label: _half_square(prediction - label),
    derivative=lambda prediction, label: prediction - label,
    on_arrays=lambda p, y: (_half_square(p - y), p - y),
)
"""Half the squared error."""

LOGISTIC = Loss(
    value=lambda prediction, label: _softplus(-label * prediction),
    derivative=lambda prediction, label: -label / (1 + F.exp(label * prediction)),
    on_arrays=lambda p, y: (
        np.logaddexp(0, -y * p),
        -y * np.exp(-np.logaddexp(0, y * p)),
    ),
    classifies=True,
)
"""The log loss."""

HINGE = Loss(
    value=lambda prediction, label: F.greatest(1 - label * prediction, F.lit(0.0)),
    derivative=lambda prediction, label: F.when(
        label * prediction < 1, -label
    ).otherwise(0.0),
    on_arrays=lambda p, y: (np.maximum(1 - y * p, 0.0), np.where(y * p < 1, -y, 0.0)),
    classifies=True,
)
"""The support vector loss."""

POISSON = Loss(
    value=lambda prediction, label: prediction - label * F.log(prediction),
    derivative=lambda prediction, label: 1 - label / prediction,
)
"""The negative Poisson log-likelihood without its constant, for positive predictions."""

_POISSON_BY_SCORE = Loss(
    value=lambda score, label: F.exp(score) - label * score,
    derivative=lambda score, label: F.exp(score) - label,
    on_arrays=lambda s, y: (np.exp(s) - y * s, np.exp(s) - y),
)

EXPONENTIAL = Link(value=F.exp, derivative=F.exp, by_score={POISSON: _POISSON_BY_SCORE})
"""Predicts ``exp(w·x + b)``. Its Poisson loss stays exact where that underflows to 0."""

SATURATING = Prediction(
    value=lambda values, weights, intercept: F.aggregate(
        F.zip_with(values, weights, lambda x, w: F.tanh(w * x)),
        intercept,
        lambda a, b: a + b,
    ),
    gradient=lambda values, weights, intercept: (
        F.zip_with(values, weights, lambda x, w: x * (1 - F.pow(F.tanh(w * x), 2))),
        F.lit(1.0),
    ),
)
"""Predicts ``b + Σ tanh(wⱼxⱼ)``: every feature has diminishing returns."""


def huber(threshold: float = 1.0) -> Loss:
    """Half the squared error up to ``threshold`` and linear beyond, so wild labels pull less."""

    def clipped_error(prediction: Column, label: Column) -> Column:
        return F.greatest(
            F.least(prediction - label, F.lit(threshold)), F.lit(-threshold)
        )

    def value(prediction: Column, label: Column) -> Column:
        clipped = clipped_error(prediction, label)
        return clipped * (prediction - label - clipped / 2)

    def on_arrays(
        predictions: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        clipped = np.clip(predictions - labels, -threshold, threshold)
        return clipped * (predictions - labels - clipped / 2), clipped

    return Loss(value, clipped_error, on_arrays)


LOSSES = {"squared": SQUARED, "logistic": LOGISTIC, "hinge": HINGE, "huber": huber()}
"""The losses that can be asked for by name."""
