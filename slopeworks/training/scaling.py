"""Feature standardization, so that a single step size works for features of any scale."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from slopeworks.model import LinearModel
from slopeworks.operators.examples import Examples
from slopeworks.training.settings import Settings
from slopeworks.training.summaries import Summary, fit_summary, summarize_examples


@dataclass(frozen=True, eq=False)
class Standardizer:
    """Scales features to zero mean and unit variance with ``z = (x - center) * scale``.

    Constant features map to 0.
    """

    center: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, summary: Summary) -> Standardizer:
        std = summary.deviation[:-1]
        return cls(summary.mean[:-1], 1 / np.where(std == 0, np.inf, std))

    def apply(self, summary: Summary) -> Summary:
        return summary.rescaled(self.center, self.scale)

    def restore(self, model: LinearModel) -> LinearModel:
        """Convert a model trained on standardized features to its equivalent in original units."""
        weights = model.weights * self.scale + 0.0
        return LinearModel(weights, model.intercept - weights @ self.center)


def fit_on_standard_scale(examples: Examples, settings: Settings) -> LinearModel:
    """Fit a regression on standardized features and return the model in original units."""
    summary = summarize_examples(examples)
    scaler = Standardizer.of(summary)
    return scaler.restore(fit_summary(scaler.apply(summary), settings).model)
