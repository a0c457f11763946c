"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0

# Fraction of features sampled per tree, so that predictions do not rely on a single feature.
_FEATURE_FRACTION = 0.5


@dataclass(frozen=True)
class GradientBoostedTrees:
    """Complete binary trees of equal depth, one per row. Node ``i`` has children ``2i+1``, ``2i+2``.

    A sample goes to the right child if its value for the node's feature exceeds the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def chances(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, vectorized over samples and trees at each level."""
        trees, num_internal = self.features.shape
        tree_offsets = np.arange(trees) * num_internal
        nodes = np.zeros((len(samples), trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features.take(tree_offsets + nodes), axis=1
            )
            nodes = (
                2 * nodes + 1 + (values > self.thresholds.take(tree_offsets + nodes))
            )
        return _sigmoid(
            self.bias + self.leaves[np.arange(trees), nodes - num_internal].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    rate: float,
    seed: int,
) -> GradientBoostedTrees:
    """Fit with Newton steps on the logistic loss. With no samples, the model always predicts 0.5."""
    num_internal = (1 << depth) - 1
    model = GradientBoostedTrees(
        features=np.zeros((trees, num_internal), np.int64),
        thresholds=np.full((trees, num_internal), np.inf),
        leaves=np.zeros((trees, num_internal + 1)),
        bias=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
    )
    if not len(samples):
        return model

    bin_edges = np.stack([_borders(column) for column in samples.T])
    bins = np.stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)], axis=1
    )
    margins = np.full(len(samples), model.bias)
    rng = np.random.default_rng(seed)
    for tree in range(trees):
        probs = _sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        feature_subset = rng.permutation(len(bin_edges))[
            : int(np.ceil(_FEATURE_FRACTION * len(bin_edges)))
        ]
        subset_bins = bins[:, feature_subset]
        nodes = np.zeros(len(samples), np.int64)
        for level in range(depth):
            split_feature, split_bin = _find_best_splits(
                subset_bins, nodes, 1 << level, residuals, hessians
            )
            level_slice = slice((1 << level) - 1, (2 << level) - 1)
            model.features[tree, level_slice] = feature_subset[split_feature]
            model.thresholds[tree, level_slice] = bin_edges[
                feature_subset[split_feature], split_bin
            ]
            nodes = 2 * nodes + (
                subset_bins[np.arange(len(samples)), split_feature[nodes]]
                > split_bin[nodes]
            )
        residual_sums, hessian_sums = (
            np.bincount(nodes, w, num_internal + 1) for w in (residuals, hessians)
        )
        model.leaves[tree] = rate * residual_sums / (hessian_sums + _L2_PENALTY)
        margins += model.leaves[tree, nodes]
    return model


def _borders(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges: midpoints of adjacent values at the quantiles and widest gaps."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(
        values, np.linspace(0, 1, 3 * _NUM_BINS // 4), method="lower"
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: _NUM_BINS // 4]
    edge_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    bin_edges = (distinct[edge_indices] + distinct[edge_indices + 1]) / 2
    return np.pad(bin_edges, (0, _NUM_BINS - len(bin_edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and bin to split after; the last bin if there is no gain."""
    num_features = bins.shape[1]
    histogram_indices = (
        (nodes[:, None] * num_features + np.arange(num_features)) * _NUM_BINS + bins
    ).ravel()
    residual_sums, hessian_sums = (
        np.bincount(
            histogram_indices,
            np.repeat(w, num_features),
            num_nodes * num_features * _NUM_BINS,
        )
        .reshape(num_nodes, num_features, _NUM_BINS)
        .cumsum(axis=2)
        for w in (residuals, hessians)
    )
    left = residual_sums**2 / (hessian_sums + _L2_PENALTY)
    right = (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _L2_PENALTY
    )
    gains = (left + right - left[..., -1:]).reshape(num_nodes, -1)
    return np.divmod(
        np.where(gains.max(axis=1) > 1e-9, gains.argmax(axis=1), _NUM_BINS - 1),
        _NUM_BINS,
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
