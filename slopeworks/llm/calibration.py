"""Probability calibration and threshold selection for raw classifier scores."""

from __future__ import annotations

import numpy as np

RIDGE_PENALTY = 0.3
NEWTON_STEPS = 50


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression weighted by ``counts``. Return the weights, with intercept last.

    A small ridge penalty keeps the weights finite when the classes are perfectly separable.
    """
    design_matrix = np.column_stack([features, np.ones(len(labels))])

    def loss(weights):
        scores = design_matrix @ weights
        return (
            counts @ (np.logaddexp(0, scores) - labels * scores)
            + RIDGE_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design_matrix @ weights)
        hessian = design_matrix.T * (counts * probs * (1 - probs)) @ design_matrix
        gradient = (
            design_matrix.T @ (counts * (probs - labels)) + RIDGE_PENALTY * weights
        )
        step = np.linalg.solve(hessian + RIDGE_PENALTY * np.eye(len(weights)), gradient)
        if np.abs(step).max() < 1e-8:
            break
        weights = min((weights - step / 4**n for n in range(4)), key=loss)
    return weights


def predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return sigmoid((features * weights[:-1]).sum(axis=1) + weights[-1])


def find_precision_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``min_precision``.

    If no threshold qualifies, return infinity so that nothing is selected.
    """
    for threshold in np.union1d(0.5, probs[probs > 0.5]):
        selected = labels[probs >= threshold]
        if len(selected) and selected.mean() >= min_precision:
            return float(threshold)
    return np.inf


def fit_isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Fit non-decreasing rates to ``positives / totals`` by pooling adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, totals, np.ones(len(positives))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    positives, totals, pool_sizes = np.array(pools).T
    return np.repeat(positives / totals, pool_sizes.astype(int))
