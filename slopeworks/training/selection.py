"""Model selection: compare regressions on held-out data.

For narrow examples, each comparison takes a single scan. Wide examples require one scan per step
and do not support feature subset search or ablation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import combinations
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopeworks.model import LinearModel
from slopeworks.operators.examples import Examples, NoExamplesError
from slopeworks.operators.moments import MAX_WIDTH, Moments, pool_moments
from slopeworks.sources.models import ModelStore, get_latest_model
from slopeworks.training.descent import Fit, Step, descend
from slopeworks.training.least_squares import has_unique_optimum, solve_least_squares
from slopeworks.training.objectives import objective_from_moments
from slopeworks.training.settings import Settings
from slopeworks.training.summaries import (
    Summary,
    fit_summary,
    summarize_train_test,
    summarize_by_key,
    summarize_examples,
)


@dataclass(frozen=True)
class Trial:
    """A fit result and its mean test loss, which is ``None`` if there are no test rows."""

    fit: Fit
    train_rows: int
    test_rows: int
    test_loss: float | None

    @classmethod
    def run(cls, train: Summary, test: Summary | None, settings: Settings) -> Trial:
        result = fit_summary(train, settings)
        if test is None:
            return cls(result, train.count, 0, None)
        return cls(result, train.count, test.count, float(test.loss(result.model)))


def grid_search(
    examples: Examples, is_test: Column, grid: Iterable[Settings], decimals: int = 6
) -> list[tuple[Settings, Trial]]:
    """Run a trial for each grid entry and sort by ascending test loss, with NaN last.

    Losses that tie when rounded to ``decimals`` places keep their grid order.
    """
    train, test = summarize_train_test(examples, is_test)

    def sort_key(entry: tuple[Settings, Trial]) -> tuple[bool, float]:
        loss = entry[1].test_loss
        return (True, 0.0) if math.isnan(loss) else (False, round(loss, decimals))

    return sorted(
        ((settings, Trial.run(train, test, settings)) for settings in grid),
        key=sort_key,
    )


def cross_validate(
    examples: Examples, id_column: str, num_folds: int, grid: Iterable[Settings]
) -> dict[Settings, list[Trial]]:
    """Run one trial per fold for each grid entry. A row's fold is its ID modulo ``num_folds``."""
    summaries = dict(
        summarize_by_key(examples, F.expr(f"pmod({id_column}, {num_folds})"))
    )
    for fold in range(num_folds):
        if fold not in summaries:
            raise NoExamplesError(f"fold {fold}")
    splits = [
        (
            pool_moments(summaries[i] for i in range(num_folds) if i != fold),
            summaries[fold],
        )
        for fold in range(num_folds)
    ]
    return {
        settings: [Trial.run(*split, settings) for split in splits] for settings in grid
    }


def walk_forward(
    examples: Examples, period: Column, settings: Settings
) -> dict[Any, Trial]:
    """Test on each period after the first, using a new model trained on all earlier periods."""
    trials, history = {}, None
    for key, summary in summarize_by_key(examples, period):
        if history is not None:
            trials[key] = Trial.run(history, summary, settings)
        history = summary if history is None else history + summary
    return trials


def learning_curve(
    examples: Examples, column: str, cutoffs: Sequence[int], settings: Settings
) -> dict[int, Trial]:
    """Train on the rows at or below each cutoff and test on the rows above the highest cutoff.

    Cutoffs with no training rows are skipped.
    """
    cutoffs = sorted(cutoffs)
    bucket_expr = F.expr(" + ".join(f"int({column} > {cutoff})" for cutoff in cutoffs))
    summaries = dict(summarize_by_key(examples, bucket_expr))
    curve = {}
    for bucket, cutoff in enumerate(cutoffs):
        if train_summaries := [
            summaries[i] for i in range(bucket + 1) if i in summaries
        ]:
            curve[cutoff] = Trial.run(
                pool_moments(train_summaries), summaries.get(len(cutoffs)), settings
            )
    return curve


def evaluate_feature_subsets(
    examples: Examples, is_test: Column
) -> Iterator[tuple[tuple[int, ...], float, float]]:
    """Yield each feature subset that has a unique optimum, with its training and test loss.

    The search is exhaustive, so it is only practical for a small number of features.
    """
    train, test = _split_moments(examples, is_test)
    for size in range(1, examples.width + 1):
        for subset in combinations(range(examples.width), size):
            train_subset = train.select(subset)
            if has_unique_optimum(train_subset):
                model = solve_least_squares(train_subset)
                yield subset, float(train_subset.loss(model)), float(
                    test.select(subset).loss(model)
                )


def ablate_features(
    examples: Examples, is_test: Column, settings: Settings
) -> tuple[Trial, list[Trial]]:
    """Return a baseline trial with all features, and one trial with each feature left out."""
    train, test = _split_moments(examples, is_test)
    features = range(examples.width)
    subsets = (
        [feature for feature in features if feature != dropped] for dropped in features
    )
    ablations = [
        Trial.run(train.select(subset), test.select(subset), settings)
        for subset in subsets
    ]
    return Trial.run(train, test, settings), ablations


def _split_moments(examples: Examples, is_test: Column) -> tuple[Moments, Moments]:
    if examples.width > MAX_WIDTH:
        raise ValueError(f"a fit for each feature is for at most {MAX_WIDTH} of them")
    return summarize_train_test(examples, is_test)


def regularization_path(
    examples: Examples, settings: Settings, reg_constants: Iterable[float]
) -> Iterator[tuple[float, LinearModel]]:
    """Yield a model per regularization constant, warm-starting each fit from the previous one."""
    summary = summarize_examples(examples)
    model = None
    for reg_constant in reg_constants:
        model = fit_summary(
            summary, replace(settings, reg_constant=reg_constant), model
        ).model
        yield reg_constant, model


def loss_history(
    examples: Examples, is_test: Column, settings: Settings
) -> Iterator[tuple[int, float, float, float, float | None]]:
    """Yield (step, training loss, test loss, gradient norm, relative loss change) from step 0."""
    train, test = summarize_train_test(examples, is_test)
    previous_loss = None
    for step in descend(
        Step(0, LinearModel.zeros(train.width), objective_from_moments(train)), settings
    ):
        _, loss, gradient = step.evaluation
        relative_change = (
            abs(loss - previous_loss) / previous_loss if previous_loss else None
        )
        gradient_norm = math.hypot(*gradient.weights, gradient.intercept)
        yield step.number, loss, test.loss(step.model), gradient_norm, relative_change
        previous_loss = loss


@dataclass(frozen=True)
class PromotionResult:
    """The test loss before and after retraining, and which model is live as a result."""

    old_model_id: int
    old_loss: float
    new_loss: float
    promoted: bool
    live_model_id: int


def retrain(
    examples: Examples,
    is_test: Column,
    settings: Settings,
    models_df: DataFrame,
    store: ModelStore,
) -> PromotionResult:
    """Resume training the latest model and add the result to the store if test loss improves.

    The store is initialized from ``models_df``. The new model ID is also derived from it, so
    rerunning with the same inputs is idempotent and does not add a duplicate model.
    """
    old_id, old_model = get_latest_model(models_df, examples.width)
    train, test = summarize_train_test(examples, is_test)
    new_model = fit_summary(train, settings, old_model).model
    old_loss = float(test.loss(old_model))
    new_loss = float(test.loss(new_model))
    store.create(models_df)
    if not new_loss < old_loss:
        return PromotionResult(old_id, old_loss, new_loss, False, old_id)
    (new_id,) = models_df.selectExpr("max(model_id) + 1").first()
    store.add(new_id, new_model)
    return PromotionResult(old_id, old_loss, new_loss, True, new_id)
