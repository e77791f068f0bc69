"""Feature profiling before training: scales, missing values, correlations and stable step size."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.functions.numbers import is_finite
from slopeworks.functions.vectors import sum_duplicate_indices
from slopeworks.model import MAX_BROADCAST_WIDTH, LinearModel
from slopeworks.operators.blocks import packed
from slopeworks.operators.examples import Examples, NoExamplesError
from slopeworks.operators.moments import MAX_WIDTH, compute_moments
from slopeworks.sources.tables import create_literal_df

EIGENVALUE_TOLERANCE = 1e-3


def summarize_features(df: DataFrame, width: int) -> DataFrame:
    """Compute counts and statistics per ``feature_index`` over dense vectors of the given width.

    Statistics use only finite entries. An invalid entry does not exclude the rest of its row.
    """
    entries_df = df.where(f"size(features) = {width}").selectExpr(
        "posexplode(features) AS (feature_index, entry)"
    )
    cleaned_df = entries_df.withColumn(
        "entry", F.when(is_finite("entry"), F.col("entry"))
    )
    return cleaned_df.groupBy("feature_index").agg(
        F.expr("count(entry) AS finite_count"),
        F.expr("count(*) - count(entry) AS bad_count"),
        F.expr("count_if(entry = 0) AS zero_count"),
        F.expr("avg(entry) AS mean_value"),
        F.expr("if(min(entry) = max(entry), 0D, stddev_pop(entry)) AS std_dev"),
        F.expr("min(entry) AS min_value"),
        F.expr("max(entry) AS max_value"),
    )


def compute_means_and_stddevs(
    examples: Examples, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute means and stddevs of the features and label (last) over ``count`` wide examples."""
    width = examples.width
    if width > MAX_BROADCAST_WIDTH:
        raise ValueError(
            f"the means of {width} features are too many to hold in one place"
        )
    sparse_df = examples.as_sparse().rows.withColumn(
        "features", sum_duplicate_indices("features", width)
    )
    arrays_sql = (
        f"array_append(features.indices, {width}), array_append(features.values, label)"
    )
    entries_df = sparse_df.selectExpr(
        f"inline(arrays_zip({arrays_sql})) AS (feature_index, x)"
    )
    entry_stats_df = entries_df.groupBy("feature_index").agg(
        F.expr(f"count(*) / {count}"),
        F.expr("if(min(x) = max(x), min(x), avg(x))"),
        F.expr("if(min(x) = max(x), 0D, stddev_pop(x))"),
    )
    indices, density, entry_mean, entry_stddev = (
        column.to_numpy() for column in entry_stats_df.toArrow().columns
    )
    means, stddevs = np.zeros((2, width + 1))
    means[indices] = density * entry_mean
    stddevs[indices] = np.sqrt(density) * np.hypot(
        entry_stddev, np.sqrt(1 - density) * entry_mean
    )
    return means, stddevs


def correlate_features(examples: Examples) -> DataFrame:
    """Compute pairwise correlations of the features and label (last); null for constant columns."""
    moments = compute_moments(examples)
    has_variance = moments.deviation > 0
    correlations = [
        (
            a,
            b,
            moments.correlation[a, b] if has_variance[a] and has_variance[b] else None,
        )
        for a, b in combinations(range(examples.width + 1), 2)
    ]
    schema = "index_a int, index_b int, correlation double"
    return create_literal_df(examples.rows.sparkSession, correlations, schema)


def curvature(examples: Examples) -> tuple[int, float]:
    """Return the row count and the largest eigenvalue of ``mean(z @ z.T)`` for ``z = (x, 1)``.

    Gradient descent on squared loss is stable for constant step sizes below ``2 / eigenvalue``.
    """
    if examples.width <= MAX_WIDTH:
        moments = compute_moments(examples)
        return moments.count, moments.curvature()
    row_counts = []
    with packed(examples) as blocks:

        def hessian_vector_product(direction: LinearModel) -> LinearModel:
            sums = blocks.sums(direction, lambda scores, labels: (scores, scores))
            if sums[-1] == 0:
                raise NoExamplesError
            row_counts.append(int(sums[-1]))
            return LinearModel(sums[:-3] / sums[-1], sums[-3] / sums[-1])

        eigenvalue = estimate_top_eigenvalue(hessian_vector_product, examples.width)
    return row_counts[0], eigenvalue


def estimate_top_eigenvalue(
    matvec: Callable[[LinearModel], LinearModel], width: int
) -> float:
    """Estimate the largest eigenvalue by running matrix-free Lanczos iteration to convergence."""
    vector = np.random.default_rng(0).standard_normal(width + 1)
    # The top eigenvector usually has a large intercept component, so upweight it initially.
    vector[-1] = np.linalg.norm(vector) / 4
    vector /= np.linalg.norm(vector)
    prev_vector = np.zeros(width + 1)
    diagonal = []
    off_diagonal = [0.0]
    while True:
        result = matvec(LinearModel(vector[:-1], vector[-1]))
        product = np.append(result.weights, result.intercept)
        if not np.isfinite(product).all():
            return np.inf
        diagonal.append(vector @ product)
        product -= diagonal[-1] * vector + off_diagonal[-1] * prev_vector
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.diag(diagonal) + np.diag(off_diagonal[1:], -1)
        )
        off_diagonal.append(np.hypot.reduce(product))
        # The initial vector's component in any direction is about 1/sqrt(width), so the tolerance
        # must be scaled by that factor before a larger eigenvalue can be ruled out.
        residual = off_diagonal[-1] * abs(eigenvectors[-1, -1])
        if residual <= EIGENVALUE_TOLERANCE * eigenvalues[-1] * 10 / np.sqrt(width):
            return float(eigenvalues[-1])
        prev_vector = vector
        vector = product / off_diagonal[-1]
