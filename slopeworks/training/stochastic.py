"""Stochastic gradient descent: steps on random mini-batches, and learning in a single pass."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from slopeworks.functions.arrow import scatter_add, with_intercept
from slopeworks.model import MAX_BROADCAST_WIDTH, LinearModel
from slopeworks.operators.examples import Examples, NoExamplesError, is_sampled
from slopeworks.training.scaling import Standardizer
from slopeworks.training.settings import Settings
from slopeworks.training.summaries import summarize_by_key

MIN_ROWS_PER_SHARD = 1000
MAX_ROWS_PER_SHARD = 1_000_000

# Per-feature learning rate: _BASE_RATE / sqrt(_PRIOR_SUM_OF_SQUARES + running sum of squares).
_BASE_RATE = 0.5
_PRIOR_SUM_OF_SQUARES = 4.0
_MIN_BATCH, _MAX_BATCH = 8, 512


def fit_on_minibatches(
    examples: Examples, fraction: float = 0.1, steps: int = 20, seed: int = 0
) -> tuple[LinearModel, int, float]:
    """Fit a regression with mini-batch SGD and return the model, row count and full-dataset loss.

    Rows are sampled independently for each step's mini-batch. For narrow rows, a single scan
    summarizes all mini-batches. Updates use standardized features and a stable learning rate
    derived from each mini-batch's curvature, so no tuning is needed. The result is the mean of
    the later iterates, which averages out the sampling noise (Polyak averaging).
    """
    sampled_steps = F.filter(
        F.sequence(F.lit(0), F.lit(steps)),
        lambda step: (step == 0) | is_sampled(F.xxhash64("draw", step), fraction),
    )
    summaries = dict(
        summarize_by_key(
            examples.with_column("draw", examples.draw(seed)), sampled_steps
        )
    )
    if not summaries:
        raise NoExamplesError
    global_summary = summaries.pop(0)
    scaler = Standardizer.of(global_summary)
    iterates = [LinearModel.zeros(examples.width)]
    for step in sorted(summaries):
        batch = scaler.apply(summaries[step])
        settings = Settings(step_size=1.5 / batch.curvature(), schedule="constant")
        iterates.append(settings.step(iterates[-1], batch.gradient(iterates[-1]), step))
    model = scaler.restore(LinearModel.mean_of(iterates[len(iterates) // 2 :]))
    return model, global_summary.count, float(global_summary.loss(model))


def choose_shard_count(row_count: int) -> int:
    """Choose a shard count so that both the number and size of shards grow with ``row_count``."""
    balanced_count = math.isqrt(row_count // MIN_ROWS_PER_SHARD)
    return max(2, balanced_count, math.ceil(row_count / MAX_ROWS_PER_SHARD))


def fit_in_one_pass(
    examples: Examples, id_column: str, shards: int | None = None, seed: int = 0
) -> LinearModel:
    """Fit a wide sparse regression with SGD, using each row in exactly one update.

    Rows are partitioned into shards and sorted by a hash of ``id_column``, so the result does not
    depend on input partitioning or order. Each shard streams its rows to train a local model, and
    the models are averaged (Zinkevich et al., "Parallelized Stochastic Gradient Descent"). A
    shard's contribution to a weight is proportional to its sum of squares for that feature.

    The number of ``shards`` affects the resulting model. It defaults to
    :func:`choose_shard_count`, which requires counting the examples first.
    """
    width = examples.width
    if width > MAX_BROADCAST_WIDTH:
        raise ValueError(
            f"a model of {width} weights is too wide to hold in every task"
        )
    shards = shards or choose_shard_count(examples.rows.count())
    row_hash = F.expr(f"xxhash64({id_column}, {seed}) AS draw")
    sharded_df = (
        examples.as_sparse()
        .rows.select(row_hash, "features", "label")
        .repartition(shards, "draw")
    )
    shard_weights_df = sharded_df.sortWithinPartitions("draw").mapInArrow(
        lambda batches: _train_shard(batches, width),
        "slot bigint, weight double, energy double",
    )
    weighted_mean = F.expr("sum(weight * energy) / sum(energy) AS weight")
    averaged = shard_weights_df.groupBy("slot").agg(weighted_mean).toArrow()
    if averaged.num_rows == 0:
        raise NoExamplesError("training")
    coefficients = scatter_add(
        averaged["slot"].to_numpy(), averaged["weight"].to_numpy(), width + 1
    )
    return LinearModel(coefficients[:-1], float(coefficients[-1]))


def _train_shard(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    learner = _ShardLearner(width + 1)
    for batch in batches:
        learner.learn(
            *with_intercept(batch["features"], width), batch["label"].to_numpy()
        )
    active = np.flatnonzero(learner.energy)
    yield pa.record_batch(
        {
            "slot": active,
            "weight": learner.weights[active],
            "energy": learner.energy[active],
        }
    )


class _ShardLearner:
    """Per-shard SGD state: weights (intercept last) and feature sums of squares (``energy``)."""

    def __init__(self, slots: int):
        self.weights, self.energy, self._batch_mass = np.zeros((3, slots))
        self._seen = 0

    def learn(self, offsets, slots, values, labels) -> None:
        """Go through sparse rows in mini-batches that grow as the model settles."""
        start = 0
        if self._seen == 0:
            # The first mini-batch only initializes the intercept to its mean label.
            self._seen = self.energy[-1] = start = min(_MIN_BATCH, len(labels))
            self.weights[-1] = labels[:start].mean()
        while start < len(labels):
            end = min(
                start + min(max(self._seen // 100, _MIN_BATCH), _MAX_BATCH), len(labels)
            )
            entries = slice(offsets[start], offsets[end])
            batch_offsets = offsets[start : end + 1] - offsets[start]
            self._update(
                batch_offsets, slots[entries], values[entries], labels[start:end]
            )
            self._seen += end - start
            start = end

    def _update(self, offsets, slots, values, labels) -> None:
        """Apply one mini-batch update with per-feature adaptive learning rates.

        A feature's rate decays with its sum of squares, so rare features keep a higher rate. Each
        row's residual is damped by the sensitivity of its score to the whole mini-batch, which
        prevents overshooting on rows with many nonzeros and on frequent features.
        """
        abs_values = np.abs(values)
        np.add.at(self.energy, slots, values * values)
        np.add.at(self._batch_mass, slots, abs_values)
        rates = _BASE_RATE / np.sqrt(_PRIOR_SUM_OF_SQUARES + self.energy[slots])
        sensitivity = np.add.reduceat(
            rates * abs_values * self._batch_mass[slots], offsets[:-1]
        )
        self._batch_mass[slots] = 0.0
        residuals = np.add.reduceat(self.weights[slots] * values, offsets[:-1]) - labels
        damped_residuals = np.repeat(residuals / (1 + sensitivity), np.diff(offsets))
        np.subtract.at(self.weights, slots, rates * values * damped_residuals)
