"""Histogram-based gradient-boosted trees with Newton steps for binary classification (Friedman, 2001; Ke et al., 2017).

Models are stored as plain NumPy arrays, so the task that parses a page can also score and decode its nodes.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


def _predict_leaf_indices(
    features: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return each sample's leaf index in a complete binary tree where node i has children 2i and 2i + 1."""
    flat_features = features.ravel()
    row_offsets = split_features * features.shape[1]
    sample_indices = np.arange(features.shape[1])
    nodes = np.ones(len(sample_indices), np.int64)
    for _ in range(len(split_features).bit_length() - 1):
        nodes += nodes + (
            flat_features[row_offsets[nodes] + sample_indices] > thresholds[nodes]
        )
    return nodes - len(split_features)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. Each tree is a tuple of split feature indices, split thresholds and leaf values."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict each sample's log odds from a matrix of shape ``(n_features, n_samples)``."""
        scores = np.zeros(features.shape[1])
        for split_features, thresholds, leaf_values in self.trees:
            scores += leaf_values[
                _predict_leaf_indices(features, split_features, thresholds)
            ]
        return scores


def _cumulative_histograms(
    bin_indices: np.ndarray, weights: np.ndarray, n_nodes: int
) -> np.ndarray:
    histograms = np.array(
        [np.bincount(row, weights, n_nodes * _NUM_BINS) for row in bin_indices]
    )
    return histograms.reshape(len(bin_indices), n_nodes, _NUM_BINS).cumsum(axis=2)


def _grow_tree(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level by level and return each node's split feature (a row of ``binned``) and last left-side bin."""
    split_features = np.zeros(1 << depth, np.int64)
    split_bins = np.zeros(1 << depth, np.int64)
    nodes = np.zeros(binned.shape[1], np.int64)
    for n_nodes in (1 << level for level in range(depth)):
        bin_indices = nodes * _NUM_BINS + binned
        cum_grad = _cumulative_histograms(bin_indices, gradients, n_nodes)
        cum_hess = _cumulative_histograms(bin_indices, hessians, n_nodes)
        gains = cum_grad**2 / (cum_hess + _L2_PENALTY) + (
            cum_grad[..., -1:] - cum_grad
        ) ** 2 / (cum_hess[..., -1:] - cum_hess + _L2_PENALTY)
        best_features, best_bins = np.divmod(
            gains.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS
        )
        split_features[n_nodes : 2 * n_nodes], split_bins[n_nodes : 2 * n_nodes] = (
            best_features,
            best_bins,
        )
        nodes += nodes + (
            binned[best_features[nodes], np.arange(len(nodes))] > best_bins[nodes]
        )
    return split_features, split_bins


def fit_boosted_trees(
    features: np.ndarray,
    targets: np.ndarray,
    n_trees: int = 140,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit an ensemble by minimising the logistic loss.

    Each tree uses a random half of the features and a gradient-based subsample that favours poorly fitted samples.
    """
    bin_edges = np.full((len(features), _NUM_BINS), np.inf, np.float32)
    for edges, values in zip(bin_edges, features):
        quantiles = np.unique(
            np.quantile(values, np.linspace(0, 0.995, _NUM_BINS - 1), method="lower")
        )
        edges[: len(quantiles)] = quantiles
    binned = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, features)],
        np.uint8,
    )

    rng = np.random.default_rng(0)
    trees = []
    log_odds = np.zeros(len(targets))
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        gradients, hessians = targets - probs, probs * (1 - probs)
        sampling_probs = np.minimum(np.abs(gradients) + 0.02 + 2000 / len(targets), 1)
        sample_indices = np.flatnonzero(rng.random(len(targets)) < sampling_probs)
        feature_subset = rng.permutation(len(features))[: (len(features) + 1) // 2]
        weighted_stats = (
            values[sample_indices] / sampling_probs[sample_indices]
            for values in (gradients, hessians)
        )
        subset_indices, split_bins = _grow_tree(
            binned[feature_subset][:, sample_indices], *weighted_stats, depth
        )
        split_features = feature_subset[subset_indices]
        thresholds = bin_edges[feature_subset[subset_indices], split_bins]
        leaves = _predict_leaf_indices(features, split_features, thresholds)
        grad_sums = np.bincount(leaves, gradients, 1 << depth)
        hess_sums = np.bincount(leaves, hessians, 1 << depth)
        values = learning_rate * grad_sums / (hess_sums + _L2_PENALTY)
        log_odds += values[leaves]
        trees.append((split_features, thresholds, values))
    return BoostedTrees(trees)
