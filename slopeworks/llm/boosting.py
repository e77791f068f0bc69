"""Gradient-boosted trees for binary classification, small enough to serialize in a task closure."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from slopeworks.llm.calibration import sigmoid

# Features are integer bin indices below this limit. Larger values are clipped to the last bin.
HISTOGRAM_BINS = 64
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``. A sample goes right if
    its value for the node's feature exceeds the split threshold in ``cuts``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        samples = np.minimum(samples, HISTOGRAM_BINS - 1)
        num_trees, num_leaves = self.leaves.shape
        tree_idx = np.arange(num_trees)
        nodes = np.ones((len(samples), num_trees), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree_idx, nodes], axis=1)
            nodes = 2 * nodes + (values > self.cuts[tree_idx, nodes])
        return self.leaves[tree_idx, nodes - num_leaves].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 48,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit boosted trees on the logistic loss, using Newton steps and histogram-based splits."""
    samples = np.minimum(samples, HISTOGRAM_BINS - 1)
    num_samples, num_features = samples.shape
    features, thresholds = np.zeros((2, num_trees, 1 << depth), np.int64)
    leaves = np.zeros((num_trees, 1 << depth))
    margins = np.zeros(num_samples)
    feature_bins = np.arange(num_features) * HISTOGRAM_BINS + samples
    for tree in range(num_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.ones(num_samples, np.int64)
        for level_size in (1 << level for level in range(depth)):
            bin_idx = (
                (nodes - level_size)[:, None] * num_features * HISTOGRAM_BINS
                + feature_bins
            ).ravel()
            resid_sum, hess_sum = (
                np.bincount(
                    bin_idx,
                    np.repeat(values, num_features),
                    level_size * num_features * HISTOGRAM_BINS,
                )
                .reshape(level_size, num_features, HISTOGRAM_BINS)
                .cumsum(axis=2)
                for values in (residuals, hessians)
            )
            gain = resid_sum**2 / (hess_sum + LEAF_PENALTY) + (
                resid_sum[..., -1:] - resid_sum
            ) ** 2 / (hess_sum[..., -1:] - hess_sum + LEAF_PENALTY)
            best_splits = np.divmod(
                gain.reshape(level_size, -1).argmax(axis=1), HISTOGRAM_BINS
            )
            (
                features[tree, level_size : 2 * level_size],
                thresholds[tree, level_size : 2 * level_size],
            ) = best_splits
            nodes = 2 * nodes + (
                samples[np.arange(num_samples), features[tree, nodes]]
                > thresholds[tree, nodes]
            )
        leaf_idx = nodes - (1 << depth)
        resid_sum, hess_sum = (
            np.bincount(leaf_idx, v, 1 << depth) for v in (residuals, hessians)
        )
        leaves[tree] = learning_rate * resid_sum / (hess_sum + LEAF_PENALTY)
        margins += leaves[tree, leaf_idx]
    return BoostedTrees(features, thresholds, leaves)
