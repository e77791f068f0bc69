"""Compute a model's mean loss and gradient over a dataset using the cheapest exact strategy.

============  ==========  ======================================================
Features      Loss        Strategy
============  ==========  ======================================================
up to 512     squared     one scan to compute moments, then no scan per step
up to 32      any         per step, one compiled aggregation over cached rows
more          with NumPy  per step, one scan over packed blocks
any           any         per step, Column expressions and one sum per task
weight table  with NumPy  per step, shards exchange their shared weights
weight table  any         per step, a join of feature entries with the weights
============  ==========  ======================================================

A custom :class:`Prediction` uses either the Column expression or the join strategy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopeworks.functions.losses import SQUARED, Link, Loss, Prediction
from slopeworks.functions.numbers import array_sql, double_sql
from slopeworks.functions.vectors import (
    MAX_UNROLLED_WIDTH,
    broadcast_weights,
    gather_weights,
    sparse_dot,
    sum_duplicate_indices,
)
from slopeworks.model import INTERCEPT_INDEX, MAX_BROADCAST_WIDTH, LinearModel
from slopeworks.operators import moments
from slopeworks.operators.blocks import packed, sum_gradients
from slopeworks.operators.examples import Examples, NoExamplesError
from slopeworks.operators.scoring import Model, require_same_width
from slopeworks.operators.sharded_weights import (
    ShardedGradient,
    ShardedWeights,
    sharded,
)
from slopeworks.operators.weight_table import EntryJoin, WeightTable
from slopeworks.session import cached
from slopeworks.sources.folders import checkpointed, rolling_store, temp_folder

LOSS_INDEX = -2
COUNT_INDEX = -3

# A loss computed from moments is indistinguishable from 0 below this multiple of rounding error.
EXACT_FIT = 100


class Evaluation(NamedTuple):
    """The unregularized mean loss and its gradient, which has the same shape as the model."""

    row_count: int
    loss: float
    gradient: Model | ShardedGradient


Objective = Callable[[Model, bool], Evaluation]
"""Evaluates a model. The flag requests the loss; when false, the returned loss may be NaN."""


def objective_from_moments(summary: moments.Moments) -> Objective:
    """Build a squared-loss objective from precomputed moments."""
    return lambda model, _: Evaluation(
        summary.count, summary.loss(model), summary.gradient(model)
    )


def open_objective(
    examples: Examples,
    loss: Loss = SQUARED,
    prediction: Link | Prediction | None = None,
) -> AbstractContextManager[Objective]:
    """Open an objective for repeated evaluation. Cached data is released on context exit."""
    if loss is SQUARED and prediction is None and examples.width <= moments.MAX_WIDTH:
        return _open_moments_objective(examples)
    return _open_scan_objective(examples, loss, prediction, keep=True)


def evaluate(
    examples: Examples,
    model: Model,
    loss: Loss = SQUARED,
    prediction: Link | Prediction | None = None,
) -> Evaluation:
    """Compute a model's mean loss and gradient in a single pass, without caching."""
    require_same_width(model, examples.width)
    if isinstance(model, LinearModel) and model.width > MAX_BROADCAST_WIDTH:
        model = WeightTable.of(examples.rows.sparkSession, model)
    if isinstance(model, WeightTable):
        context = _open_join_objective(
            *_prepare_inputs(examples, loss, prediction), checkpointed, keep=False
        )
    else:
        context = _open_scan_objective(examples, loss, prediction, keep=False)
    with context as objective:
        return objective(model, True)


@contextmanager
def open_table_objective(
    examples: Examples,
    loss: Loss,
    prediction: Link | Prediction | None,
    initial_model: WeightTable,
) -> Iterator[tuple[Objective, WeightTable | ShardedWeights]]:
    """Yield a weight table objective and ``initial_model`` in the representation it expects.

    Gradients and the models updated from them are deleted two steps later or on context exit.
    """
    examples, loss, prediction = _prepare_inputs(examples, loss, prediction)

    def sharded_objective(model: ShardedWeights, _: bool) -> Evaluation:
        gradient = model.gradient(loss.on_arrays)
        return Evaluation(gradient.row_count, gradient.loss, gradient)

    if prediction is None and loss.on_arrays:
        with sharded(examples, initial_model) as model:
            yield sharded_objective, model
    else:
        with (
            rolling_store(examples.rows.sparkSession, keep=4) as checkpoint,
            _open_join_objective(
                examples, loss, prediction, checkpoint, keep=True
            ) as objective,
        ):
            yield objective, initial_model


def _prepare_inputs(
    examples: Examples, loss: Loss, prediction: Link | Prediction | None
) -> tuple[Examples, Loss, Prediction | None]:
    """Prepare examples for the loss and prediction, composing any link function with the loss."""
    examples = Examples(examples.rows.select("label", "features"), examples.width)
    if loss.classifies:
        examples = examples.with_class_labels()
    if isinstance(prediction, Link):
        return examples, prediction.followed_by(loss), None
    if prediction and examples.is_sparse:
        examples = examples.with_column(
            "features", sum_duplicate_indices("features", examples.width)
        )
    return examples, loss, prediction


def _open_scan_objective(
    examples: Examples, loss: Loss, prediction: Link | Prediction | None, keep: bool
) -> AbstractContextManager[Objective]:
    examples, loss, prediction = _prepare_inputs(examples, loss, prediction)
    if prediction is None and examples.width <= MAX_UNROLLED_WIDTH:
        return _open_column_objective(examples.as_dense(), loss, keep)
    if prediction is None and loss.on_arrays:
        return _open_block_objective(examples, loss, keep)
    return _open_entry_objective(examples.as_sparse(), loss, prediction, keep)


@contextmanager
def _open_moments_objective(examples: Examples) -> Iterator[Objective]:
    """Compute squared loss from moments, falling back to a scan when it nears rounding error."""
    summary = moments.compute_moments(examples)
    with ExitStack() as stack:
        get_scan_objective = cache(
            lambda: stack.enter_context(
                _open_scan_objective(examples, SQUARED, None, True)
            )
        )

        def objective(model: LinearModel, with_loss: bool) -> Evaluation:
            evaluation = objective_from_moments(summary)(model, with_loss)
            if with_loss and 0 < evaluation.loss < EXACT_FIT * summary.rounding(model):
                return get_scan_objective()(model, with_loss)
            return evaluation

        yield objective


@contextmanager
def _open_block_objective(
    examples: Examples, loss: Loss, keep: bool
) -> Iterator[Objective]:
    with packed(examples, keep) as blocks:
        yield lambda model, _: _evaluation_from_sums(blocks.sums(model, loss.on_arrays))


@contextmanager
def _open_column_objective(
    examples: Examples, loss: Loss, keep: bool
) -> Iterator[Objective]:
    features = [*(f"get(features, {i})" for i in range(examples.width)), "1"]
    score = F.expr(" + ".join(f"{x} * get(model, {i})" for i, x in enumerate(features)))
    loss_terms = {
        with_loss: _loss_terms(loss, with_loss) for with_loss in (False, True)
    }
    gradient_sql = ", ".join(f"sum(slope * {x})" for x in features)
    sums_expr = F.expr(f"array({gradient_sql}, sum(loss), count(*))")

    def objective(model: LinearModel, with_loss: bool) -> Evaluation:
        coefficients = _as_scalar_subquery(array_sql([*model.weights, model.intercept]))
        scored_df = examples.rows.withColumn("model", coefficients).withColumn(
            "score", score
        )
        ((sums,),) = (
            scored_df.withColumns(loss_terms[with_loss]).select(sums_expr).collect()
        )
        return _evaluation_from_sums(np.array(sums, dtype=np.float64))

    with cached(examples.rows, keep):
        yield objective


def _as_scalar_subquery(literal_sql: str) -> Column:
    """Wrap a literal in a subquery so it is not inlined and all steps reuse the generated code."""
    return F.expr(f"(SELECT * FROM VALUES ({literal_sql}))")


@contextmanager
def _open_entry_objective(
    examples: Examples, loss: Loss, prediction: Prediction | None, keep: bool
) -> Iterator[Objective]:
    def objective(model: LinearModel, with_loss: bool) -> Evaluation:
        weights_bc = broadcast_weights(model.weights)
        if prediction:
            df = examples.rows.withColumn(
                "weights", gather_weights("features.indices", weights_bc)
            )
        else:
            score = sparse_dot("features", weights_bc) + _as_scalar_subquery(
                double_sql(model.intercept)
            )
            df = examples.rows.withColumn("score", score)
        try:
            terms_df = _gradient_terms(df, model.intercept, loss, prediction, with_loss)
            return _evaluation_from_sums(
                sum_gradients(terms_df, model.width, num_partitions)
            )
        finally:
            weights_bc.destroy()

    with cached(examples.rows, keep):
        num_partitions = examples.rows.rdd.getNumPartitions()
        yield objective


@contextmanager
def _open_join_objective(
    examples: Examples,
    loss: Loss,
    prediction: Prediction | None,
    checkpoint: Callable[[DataFrame], DataFrame],
    keep: bool,
) -> Iterator[Objective]:
    """Open a join-based objective that keeps both the weights and the gradient distributed."""

    def objective(model: WeightTable, with_loss: bool) -> Evaluation:
        joined_df = join.with_weights(model)
        terms_df = _gradient_terms(
            joined_df, model.intercept, loss, prediction, with_loss
        )
        sums_df = checkpoint(_sums_by_index(terms_df))
        totals = dict(sums_df.where("feature_index < 0").collect())
        if not totals:
            raise NoExamplesError
        count = totals[COUNT_INDEX]
        gradient_df = sums_df.where("feature_index >= 0").selectExpr(
            "bigint(feature_index) AS feature_index",
            f"total / {double_sql(count)} AS weight",
        )
        gradient = WeightTable(
            gradient_df, totals[INTERCEPT_INDEX] / count, model.width, checkpoint
        )
        return Evaluation(int(count), totals[LOSS_INDEX] / count, gradient)

    with temp_folder(examples.rows.sparkSession) as staging_folder:
        join = EntryJoin.of(
            examples.as_sparse().rows, F.col("features"), staging_folder.publish
        )
        with join.in_place() if keep else nullcontext(join) as join:
            yield objective


def _gradient_terms(
    df: DataFrame,
    intercept: float,
    loss: Loss,
    prediction: Prediction | None,
    with_loss: bool,
) -> DataFrame:
    """Compute each row's ``loss``, ``slope`` and the partial derivatives of its prediction.

    ``df`` must have a ``score`` column, or a ``weights`` column when using a custom prediction.
    """
    weights_grad = F.col("features.values")
    intercept_grad = F.lit(1.0)
    if prediction:
        args = (F.col("features.values"), F.col("weights"), F.col("intercept"))
        df = df.withColumn("intercept", _as_scalar_subquery(double_sql(intercept)))
        df = df.withColumn("score", prediction.value(*args))
        weights_grad, intercept_grad = prediction.gradient(*args)
    return df.withColumns(_loss_terms(loss, with_loss)).select(
        "loss",
        "slope",
        F.struct("features.indices", weights_grad.alias("values")).alias("by_weights"),
        intercept_grad.cast("double").alias("by_intercept"),
    )


def _sums_by_index(terms_df: DataFrame) -> DataFrame:
    """Sum the gradient per ``feature_index`` into ``total`` with a single aggregation.

    The intercept gradient, loss and row count are included under reserved negative indices.
    """
    indices = f"concat(array({COUNT_INDEX}, {LOSS_INDEX}, {INTERCEPT_INDEX}), by_weights.indices)"
    values = "concat(array(1D, loss, by_intercept), by_weights.values)"
    entries_df = terms_df.selectExpr(
        "slope", f"inline(arrays_zip({indices}, {values})) AS (feature_index, value)"
    )
    term = f"if(feature_index < {INTERCEPT_INDEX}, value, slope * value)"
    return entries_df.groupBy("feature_index").agg(F.expr(f"sum({term}) AS total"))


def _loss_terms(loss: Loss, with_loss: bool) -> dict[str, Column]:
    """Build the ``loss`` and ``slope`` columns. Nulls become NaN so sums cannot skip them."""
    args = (F.expr("score"), F.expr("label"))
    nan = F.lit(float("nan"))
    return {
        "loss": F.coalesce(loss.value(*args), nan) if with_loss else nan,
        "slope": F.coalesce(loss.derivative(*args), nan),
    }


def _evaluation_from_sums(sums: np.ndarray) -> Evaluation:
    """Average sums laid out as ``[*weight_gradients, intercept_gradient, loss, row_count]``."""
    if sums[-1] == 0:
        raise NoExamplesError
    means = sums / sums[-1]
    return Evaluation(
        int(sums[-1]), float(means[-2]), LinearModel(means[:-3], float(means[-3]))
    )
