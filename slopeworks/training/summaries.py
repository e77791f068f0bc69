"""Row summaries for fitting and evaluating regressions at any feature width.

Low-dimensional examples are aggregated into moments in a single scan, which all later computations
reuse. Wider examples get a summary with the same interface that scans the data on demand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from slopeworks.model import LinearModel
from slopeworks.operators.examples import Examples, NoExamplesError
from slopeworks.operators.moments import MAX_WIDTH, Moments, moments_in_order
from slopeworks.operators.profiles import (
    compute_means_and_stddevs,
    estimate_top_eigenvalue,
)
from slopeworks.training.descent import Fit, fit, fit_moments, minimize
from slopeworks.training.objectives import (
    Evaluation,
    Objective,
    evaluate,
    open_objective,
)
from slopeworks.training.settings import Settings


@dataclass(frozen=True, eq=False)
class ScanSummary:
    """Scan-based equivalent of :class:`Moments` for the ``count`` examples matching ``chosen``.

    If ``units`` is a ``(center, scale)`` pair, features are treated as ``(x - center) * scale``.
    """

    source: Examples
    chosen: Column
    count: int
    units: tuple[np.ndarray, np.ndarray] | None = None

    @property
    def examples(self) -> Examples:
        return self.source.where(self.chosen)

    @property
    def width(self) -> int:
        return self.source.width

    @cached_property
    def _spreads(self) -> tuple[np.ndarray, np.ndarray]:
        return compute_means_and_stddevs(self.examples, self.count)

    @property
    def mean(self) -> np.ndarray:
        return self._spreads[0]

    @property
    def deviation(self) -> np.ndarray:
        return self._spreads[1]

    def __add__(self, other: ScanSummary) -> ScanSummary:
        """Merge the summaries of two disjoint subsets of the same source."""
        return replace(
            self, chosen=self.chosen | other.chosen, count=self.count + other.count
        )

    def rescaled(self, center: np.ndarray, scale: np.ndarray) -> ScanSummary:
        return replace(self, units=(center, scale))

    def loss(self, model: LinearModel) -> float:
        return self._evaluate(model).loss

    def gradient(self, model: LinearModel) -> LinearModel:
        return self._evaluate(model).gradient

    def curvature(self) -> float:
        # With all labels set to zero, the gradient equals the Hessian-vector product.
        with open_objective(
            self.examples.with_column("label", F.lit(0.0))
        ) as raw_objective:
            objective = self._in_units(raw_objective)
            return estimate_top_eigenvalue(
                lambda model: objective(model, False).gradient, self.width
            )

    def fit(self, settings: Settings, start: LinearModel | None) -> Fit:
        if self.units is None:
            return fit(self.examples, settings, start=start)
        with open_objective(self.examples) as raw_objective:
            return minimize(
                self._in_units(raw_objective),
                settings,
                start or LinearModel.zeros(self.width),
            )

    def _evaluate(self, model: LinearModel) -> Evaluation:
        return self._in_units(lambda raw_model, _: evaluate(self.examples, raw_model))(
            model, True
        )

    def _in_units(self, raw_objective: Objective) -> Objective:
        if self.units is None:
            return raw_objective
        center, scale = self.units

        def objective(model: LinearModel, with_loss: bool) -> Evaluation:
            weights = model.weights * scale
            result = raw_objective(
                LinearModel(weights, model.intercept - weights @ center), with_loss
            )
            weight_grad = result.gradient.weights
            bias_grad = result.gradient.intercept
            return result._replace(
                gradient=LinearModel(
                    (weight_grad - bias_grad * center) * scale, bias_grad
                )
            )

        return objective


Summary = Moments | ScanSummary


def summarize_by_key(examples: Examples, key: Column) -> Iterator[tuple[Any, Summary]]:
    """Return an iterator of ``(key value, summary)`` pairs in ascending key order.

    If the key is an array, the row is included in the group of each element.
    """
    if examples.width <= MAX_WIDTH:
        return moments_in_order(examples, key)
    is_array = isinstance(examples.rows.select(key).schema[0].dataType, ArrayType)
    keys_df = examples.rows.select((F.explode(key) if is_array else key).alias("key"))
    matches_key = (
        (lambda value: F.array_contains(key, value)) if is_array else key.eqNullSafe
    )
    counts = keys_df.groupBy("key").count().orderBy("key").toLocalIterator()
    return (
        (value, ScanSummary(examples, matches_key(value), count))
        for value, count in counts
    )


def summarize_examples(examples: Examples) -> Summary:
    """Summarize all examples, raising :class:`NoExamplesError` if there are none."""
    for _, summary in summarize_by_key(examples, F.lit(0)):
        return summary
    raise NoExamplesError


def summarize_train_test(
    examples: Examples, is_test: Column
) -> tuple[Summary, Summary]:
    """Return summaries of the training and test splits. Neither split may be empty."""
    summaries = dict(summarize_by_key(examples, is_test))
    if False not in summaries or True not in summaries:
        raise NoExamplesError("test" if False in summaries else "training")
    return summaries[False], summaries[True]


def fit_summary(
    summary: Summary, settings: Settings, start: LinearModel | None = None
) -> Fit:
    """Fit a regression to the rows represented by a summary."""
    if isinstance(summary, ScanSummary):
        return summary.fit(settings, start)
    return fit_moments(summary, settings, start)
