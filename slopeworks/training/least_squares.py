"""Closed-form ordinary least squares (OLS), used as a baseline for gradient descent."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopeworks.functions.numbers import double_sql, with_optimizer_barrier
from slopeworks.model import LinearModel
from slopeworks.operators.examples import Examples
from slopeworks.operators.moments import Moments, compute_moments
from slopeworks.operators.scoring import dense_score, scored

MIN_EIGENVALUE = 1e-12
"""A correlation matrix with a smaller eigenvalue is numerically singular in double precision."""


def has_unique_optimum(moments: Moments) -> bool:
    """Return ``False`` if any feature is constant or collinear with the others."""
    return np.linalg.eigvalsh(moments.correlation[:-1, :-1])[0] > MIN_EIGENVALUE


def solve_least_squares(moments: Moments) -> LinearModel:
    """Return the model that minimizes the squared loss."""
    weights = np.linalg.solve(_feature_root(moments), moments.root[:-1, -1])
    return LinearModel(weights, moments.mean[-1] - weights @ moments.mean[:-1])


def standard_errors(moments: Moments) -> LinearModel:
    """Return the classical standard error of each coefficient from :func:`solve_least_squares`."""
    variance_of_mean = _residual_variance(moments) / moments.count
    whitening = np.linalg.inv(_feature_root(moments)).T
    return LinearModel(
        np.sqrt(variance_of_mean * np.square(whitening).sum(axis=0)),
        np.sqrt(
            variance_of_mean * (1 + np.square(whitening @ moments.mean[:-1]).sum())
        ),
    )


def find_influential_rows(examples: Examples, factor: float = 4.0) -> DataFrame:
    """Return rows whose ``cooks_distance`` exceeds ``factor / n``, where ``n`` is the row count.

    Requires dense, low-dimensional examples. Cook's distance measures how much removing a row
    would change the fit. It is computed from the row's residual and ``leverage``, so it takes two
    scans and no refitting.
    """
    moments = compute_moments(examples)
    whitening = np.linalg.inv(_feature_root(moments)).T
    coordinates = (
        dense_score(LinearModel(axis, -axis @ moments.mean[:-1])) for axis in whitening
    )
    leverage = (
        sum((F.pow(coordinate, 2) for coordinate in coordinates), F.lit(1.0))
        / moments.count
    )
    scaled_variance = double_sql((examples.width + 1) * _residual_variance(moments))
    distance_expr = f"try_divide(pow(score - label, 2) * leverage, {scaled_variance} * pow(1 - leverage, 2))"
    return (
        scored(examples, solve_least_squares(moments))
        .withColumn("leverage", leverage)
        .withColumn("cooks_distance", with_optimizer_barrier(F.expr(distance_expr)))
        .where(F.col("cooks_distance") > factor / moments.count)
    )


def _residual_variance(moments: Moments) -> float:
    degrees_of_freedom = moments.count - moments.width - 1
    if degrees_of_freedom <= 0:
        raise ValueError(
            f"the residual variance needs more than {moments.width + 1} rows"
        )
    return (
        2
        * moments.loss(solve_least_squares(moments))
        * moments.count
        / degrees_of_freedom
    )


def _feature_root(moments: Moments) -> np.ndarray:
    if not has_unique_optimum(moments):
        raise ValueError("the least-squares optimum is not unique")
    return moments.root[:-1, :-1]
