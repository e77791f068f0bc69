"""One-vs-rest classification with one regression per class, for any number of classes."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopeworks.functions.arrow import sparse_entries, scatter_add, to_matrix
from slopeworks.functions.losses import SQUARED
from slopeworks.model import MAX_BROADCAST_WIDTH, LinearModel
from slopeworks.operators.blocks import SparseBlocks, packed
from slopeworks.operators.examples import Examples, require_rows
from slopeworks.operators.moments import MAX_WIDTH, Moments, compute_moments
from slopeworks.sources.folders import checkpointed
from slopeworks.training.many_models import FIT_COLUMNS, fit_batched, minimize_batched
from slopeworks.training.settings import Settings

_MAX_VALUES_PER_BATCH = 1 << 22
_MODEL_COLUMNS = f"label double, {FIT_COLUMNS}"


@dataclass(frozen=True)
class OneVsRest:
    """One linear model per class, stored as a table of ``label``, ``weights`` and ``intercept``."""

    models: DataFrame

    @classmethod
    def fit(cls, examples: Examples, settings: Settings) -> OneVsRest:
        """Fit a regression on a 0/1 class indicator for each distinct label.

        All classes share the feature moments. The covariance between the features and a class
        indicator can be derived from the class mean, so tasks train from a table of class means.
        For rows too wide for moments, each scan serves as many classes as fit in one broadcast.
        """
        if examples.width > MAX_WIDTH:
            return cls(reduce(DataFrame.union, _fit_by_scans(examples, settings)))
        global_moments = compute_moments(examples)
        width = examples.width
        means_sql = ", ".join(f"avg(get(features, {i}))" for i in range(width))
        by_class = examples.as_dense().rows.groupBy(F.expr("label + 0D").alias("label"))
        class_stats_df = by_class.agg(
            F.expr("count(*) AS members"), F.expr(f"array({means_sql}) AS mean")
        )
        chunk_size = math.ceil(_MAX_VALUES_PER_BATCH / global_moments.root.size)

        def fit_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in (
                    batch.slice(i, chunk_size) for i in range(0, len(batch), chunk_size)
                ):
                    priors = chunk["members"].to_numpy() / global_moments.count
                    class_moments = _one_vs_rest_moments(
                        priors, to_matrix(chunk["mean"], width), global_moments
                    )
                    fits = fit_batched(class_moments, settings)
                    yield pa.record_batch({"label": chunk["label"], **fits})

        return cls(
            checkpointed(class_stats_df.mapInArrow(fit_partition, _MODEL_COLUMNS))
        )

    def classify(self, examples: Examples) -> DataFrame:
        """Add the highest ``score`` and its ``predicted_label``. Ties go to the lowest label.

        Models that do not fit in one broadcast are applied in batches, tracking each row's best
        class across batches.
        """
        num_batches = math.ceil(
            self.models.count() * (examples.width + 2) / MAX_BROADCAST_WIDTH
        )
        df = examples.rows.withColumn("best", F.lit(None))
        for batch_index in range(num_batches):
            models_df = self.models.where(
                f"pmod(xxhash64(label), {num_batches}) = {batch_index}"
            )
            if not models_df.isEmpty():
                df = df.withColumn(
                    "best",
                    F.greatest("best", _best_class_score(models_df, examples.width)),
                )
                df = checkpointed(df) if batch_index < num_batches - 1 else df
        prediction_exprs = ("0D - best.precedence AS predicted_label", "best.score")
        return df.selectExpr(*examples.rows.columns, *prediction_exprs)


def _fit_by_scans(examples: Examples, settings: Settings) -> Iterator[DataFrame]:
    """Train classes in batches and yield a checkpointed DataFrame of models for each batch."""
    df = require_rows(examples, "usable").rows
    width = examples.width
    classes = df.selectExpr("label + 0D").distinct().toLocalIterator()
    with packed(examples) as blocks:
        while labels := [
            label for (label,) in islice(classes, MAX_BROADCAST_WIDTH // width)
        ]:
            evaluate = partial(_evaluate_classes, blocks, np.array(labels))
            fits = {"label": labels} | minimize_batched(
                evaluate, len(labels), width, settings
            )
            yield checkpointed(
                df.sparkSession.createDataFrame(pa.table(fits), _MODEL_COLUMNS)
            )


def _evaluate_classes(
    blocks: SparseBlocks, labels: np.ndarray, running: np.ndarray, models: LinearModel
) -> tuple[np.ndarray, LinearModel]:
    loss_fns = [partial(_class_loss, label) for label in labels[running]]
    sums = blocks.sums_for_each(
        np.column_stack([models.weights, models.intercept]), loss_fns
    )
    means = sums / sums[:, -1:]
    return means[:, -2], LinearModel(means[:, :-3], means[:, -3])


def _class_loss(label: float, scores: np.ndarray, labels: np.ndarray) -> tuple:
    return SQUARED.on_arrays(scores, 1.0 * (labels == label))


def _one_vs_rest_moments(
    priors: np.ndarray, class_means: np.ndarray, global_moments: Moments
) -> Moments:
    """Derive the moments of all rows for each class, using its 0/1 indicator as the label."""
    scale = np.where(global_moments.deviation == 0, np.inf, global_moments.deviation)[
        :-1
    ]
    covariances = priors[:, None] * (class_means - global_moments.mean[:-1])
    projection = (covariances / scale) @ np.linalg.pinv(
        global_moments.root[:-1, :-1] / scale, 1e-12
    )
    residual_std = np.sqrt(
        np.maximum(priors * (1 - priors) - np.vecdot(projection, projection), 0.0)
    )
    root = np.tile(global_moments.root, (len(priors), 1, 1))
    root[:, :, -1] = np.column_stack([projection, residual_std])
    mean = np.tile(global_moments.mean, (len(priors), 1))
    mean[:, -1] = priors
    return Moments(
        np.full(len(priors), global_moments.count), mean, np.zeros_like(mean), root
    )


def _best_class_score(models: DataFrame, width: int) -> Column:
    """Return each row's highest ``score``, with the negated label as ``precedence`` for ties."""
    table = models.select("label", "weights", "intercept").toArrow().sort_by("label")
    classes, weights, intercepts = (column.combine_chunks() for column in table.columns)
    models_bc = models.sparkSession.sparkContext.broadcast(
        (classes.to_numpy(), to_matrix(weights, width), intercepts.to_numpy())
    )

    @F.arrow_udf("score double, precedence double")
    def best_class(vectors: pa.Array) -> pa.Array:
        classes, weights, intercepts = models_bc.value
        chunk_size = math.ceil(_MAX_VALUES_PER_BATCH / len(classes))
        best_labels = [np.zeros(0)]
        best_scores = [np.zeros(0)]
        for start in range(0, len(vectors), chunk_size):
            scores = (
                _dot_products(vectors.slice(start, chunk_size), weights) + intercepts
            )
            best_labels.append(classes[scores.argmax(axis=1)])
            best_scores.append(scores.max(axis=1))
        return pa.StructArray.from_arrays(
            [np.concatenate(best_scores), -np.concatenate(best_labels)],
            ["score", "precedence"],
        )

    return best_class("features")


def _dot_products(vectors: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute ``vectors @ weights.T`` without densifying wide sparse vectors."""
    width = weights.shape[1]
    if width <= MAX_WIDTH or not pa.types.is_struct(vectors.type):
        return to_matrix(vectors, width) @ weights.T
    rows, indices, values = sparse_entries(vectors)
    return np.column_stack(
        [scatter_add(rows, w[indices] * values, len(vectors)) for w in weights]
    )
