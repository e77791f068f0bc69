"""Full-batch gradient descent: every step uses the mean gradient over all examples.

The loop delegates gradient computation to a Spark-backed objective and weight updates to the
model, so it also supports models stored as distributed tables.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame

from slopeworks.functions.losses import SQUARED, Link, Loss, Prediction
from slopeworks.functions.vectors import remap_indices
from slopeworks.model import MAX_BROADCAST_WIDTH, LinearModel
from slopeworks.operators.examples import Examples
from slopeworks.operators.moments import Moments
from slopeworks.operators.scoring import Model, require_same_width
from slopeworks.operators.weight_table import WeightTable
from slopeworks.session import cached
from slopeworks.sources.folders import CheckpointStore, checkpointed
from slopeworks.training.objectives import (
    Evaluation,
    Objective,
    objective_from_moments,
    open_objective,
    open_table_objective,
)
from slopeworks.training.settings import Settings


@dataclass(frozen=True)
class Step:
    """The model after ``number`` steps. Evaluation is lazy because it requires a data pass."""

    number: int
    model: Model
    objective: Objective

    @cached_property
    def evaluation(self) -> Evaluation:
        return self.objective(self.model, True)


@dataclass(frozen=True)
class Fit:
    """The result of a training run.

    Attributes:
        model: The model after the last step, even if that step increased the loss.
        iterations: The number of steps taken.
        loss: The mean training loss excluding regularization, or ``None`` if not computed.
        stop_reason: ``diverged`` if the loss is not finite, ``converged`` if the threshold was
            met, or ``max_iterations`` if the iteration limit was reached without converging.
    """

    model: Model
    iterations: int
    loss: float | None
    stop_reason: str


def descend(start: Step, settings: Settings) -> Iterator[Step]:
    """Yield ``start`` and each later step. The convergence check and next gradient share a pass."""
    step = start
    yield step
    while step.number < settings.max_iterations:
        needs_loss = settings.threshold is not None
        evaluation = (
            step.evaluation if needs_loss else step.objective(step.model, False)
        )
        model = settings.step(step.model, evaluation.gradient, step.number + 1)
        previous_step = step
        step = Step(step.number + 1, model, step.objective)
        yield step
        if _has_converged(previous_step, step, settings):
            return


def _has_converged(previous_step: Step, current_step: Step, settings: Settings) -> bool:
    if settings.threshold is None:
        return False
    return not settings.loss_still_moves(
        previous_step.evaluation.loss, current_step.evaluation.loss
    )


def minimize(
    objective: Objective, settings: Settings, start: Model, final_loss: bool = True
) -> Fit:
    """Run :func:`descend` to completion and return the result."""
    previous_step, last_step = deque(
        descend(Step(0, start, objective), settings), maxlen=2
    )
    loss = (
        float(last_step.evaluation.loss)
        if final_loss or settings.threshold is not None
        else None
    )
    if loss is not None and not math.isfinite(loss):
        stop_reason = "diverged"
    else:
        stop_reason = (
            "converged"
            if _has_converged(previous_step, last_step, settings)
            else "max_iterations"
        )
    return Fit(last_step.model, last_step.number, loss, stop_reason)


def fit(
    examples: Examples,
    settings: Settings = Settings(),
    *,
    loss: Loss = SQUARED,
    prediction: Link | Prediction | None = None,
    start: Model | None = None,
    final_loss: bool = True,
) -> Fit:
    """Train a model on a non-empty set of dense or sparse examples with any number of features.

    The model is a :class:`WeightTable` if ``start`` is one or if it is too wide to broadcast.
    That case requires an :func:`entrywise` update rule.

    Args:
        examples: The training rows. Features are not scaled.
        settings: Step sizes, penalty and stopping criteria.
        loss: The loss to minimize.
        prediction: The prediction compared with the label. Defaults to the score ``w·x + b``.
        start: The initial model for a warm start; the step count restarts. Defaults to zeros.
        final_loss: Whether to compute the final loss in an extra pass when no threshold is set.
    """
    spark = examples.rows.sparkSession
    width = examples.width
    if width > MAX_BROADCAST_WIDTH and not isinstance(start, WeightTable):
        start = (
            WeightTable.of(spark, start) if start else WeightTable.zeros(spark, width)
        )
    start = start or LinearModel.zeros(width)
    require_same_width(start, width)
    if isinstance(start, WeightTable):
        return _fit_weight_table(
            examples.as_sparse(), settings, loss, prediction, start, final_loss
        )
    with open_objective(examples, loss, prediction) as objective:
        return minimize(objective, settings, start, final_loss)


def _fit_weight_table(
    examples: Examples,
    settings: Settings,
    loss: Loss,
    prediction: Link | Prediction | None,
    start: WeightTable,
    final_loss: bool,
) -> Fit:
    """Fit a weight table over the active features: those present in ``examples`` or ``start``.

    If there are few enough to broadcast, they are reindexed and trained as a compact model without
    a shuffle. Otherwise the weights remain distributed.
    """
    if not settings.is_entrywise:
        raise ValueError(
            "a table of weights needs an update rule that is declared entrywise"
        )
    spark = examples.rows.sparkSession
    example_terms = examples.rows.selectExpr(
        "explode(features.indices) AS feature_index", "0D AS weight"
    )
    terms = _collect_terms_if_small(start.weights.union(example_terms))
    if terms is None:
        with open_table_objective(examples, loss, prediction, start) as (
            objective,
            initial_model,
        ):
            result = minimize(objective, settings, initial_model, final_loss)
            table = (
                result.model
                if isinstance(result.model, WeightTable)
                else result.model.as_table()
            )
            checkpointed_table = replace(table, weights=checkpointed(table.weights))
        return replace(result, model=checkpointed_table)

    feature_indices, weights = (column.to_numpy() for column in terms.columns)
    broadcast_indices = spark.sparkContext.broadcast(feature_indices)
    rows = examples.rows.withColumn(
        "features", remap_indices("features", broadcast_indices)
    )
    with open_objective(
        Examples(rows, len(feature_indices)), loss, prediction
    ) as objective:
        result = minimize(
            objective, settings, LinearModel(weights, start.intercept), final_loss
        )
    broadcast_indices.destroy()
    return replace(
        result,
        model=WeightTable.of_features(
            spark, result.model, feature_indices, start.width
        ),
    )


def _collect_terms_if_small(terms: DataFrame) -> pa.Table | None:
    """Collect summed weights sorted by feature index; return ``None`` if too large to broadcast."""
    # An approximate count avoids shuffling the terms. It only selects between execution strategies
    # that produce the same model.
    (approx_count,) = terms.selectExpr("approx_count_distinct(feature_index)").first()
    if approx_count > MAX_BROADCAST_WIDTH:
        return None
    with cached(terms.groupBy("feature_index").sum("weight")) as active_terms:
        can_broadcast = active_terms.count() <= MAX_BROADCAST_WIDTH
        return (
            active_terms.toArrow().sort_by("feature_index") if can_broadcast else None
        )


def fit_moments(
    moments: Moments, settings: Settings, start: LinearModel | None = None
) -> Fit:
    """Train a model from precomputed moments. Equivalent to :func:`fit` with squared loss."""
    start = start or LinearModel.zeros(moments.width)
    require_same_width(start, moments.width)
    return minimize(objective_from_moments(moments), settings, start)


def fit_resumably(
    examples: Examples,
    settings: Settings,
    checkpoint_store: CheckpointStore,
    *,
    loss: Loss = SQUARED,
    pause_after: int | None = None,
) -> LinearModel:
    """Train from the latest checkpoint, or from zeros if there is none, checkpointing every step.

    Interrupting the run, or pausing it after step ``pause_after``, does not change the final
    model. Completed steps are never repeated.
    """
    checkpoint = checkpoint_store.last()
    model = (
        LinearModel.of(**checkpoint["model"])
        if checkpoint
        else LinearModel.zeros(examples.width)
    )
    require_same_width(model, examples.width)
    if checkpoint and (
        checkpoint["converged"] or checkpoint["step"] >= settings.max_iterations
    ):
        return model
    with open_objective(examples, loss) as objective:
        steps = descend(
            Step(checkpoint["step"] if checkpoint else 0, model, objective), settings
        )
        last_step = next(steps)
        while (pause_after is None or last_step.number < pause_after) and (
            step := next(steps, None)
        ):
            state = {
                "step": step.number,
                "model": step.model.to_dict(),
                "converged": _has_converged(last_step, step, settings),
            }
            checkpoint_store.append(step.number, state=state)
            last_step = step
    return last_step.model
