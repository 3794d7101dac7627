"""Histogram gradient-boosted trees for binary classification (Friedman, 2001; Ke et al., 2017)."""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 128
_L2_PENALTY = 1.0


class Forest(NamedTuple):
    """Complete binary trees stored one per array row. Node i has children 2i + 1 and 2i + 2.

    A sample goes right if its ``feature`` exceeds the ``threshold``, which is infinite for nodes
    that do not split. This lets all samples traverse all trees together, one level per step.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    bias: float

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        trees = np.arange(len(self.feature))
        num_internal = self.feature.shape[1]
        nodes = np.zeros((len(samples), len(trees)), dtype=np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.feature[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.threshold[trees, nodes])
        return _logistic(
            self.bias + self.leaf_value[trees, nodes - num_internal].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray,
    targets: np.ndarray,
    num_trees: int = 80,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit boosted trees by minimizing logistic loss. With no samples, the model predicts 0.5.

    Each tree uses a seeded random half of the features to avoid relying on any single feature.
    """
    num_features = samples.shape[1]
    num_internal = 2**depth - 1
    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    forest = Forest(
        feature=np.zeros((num_trees, num_internal), dtype=np.int64),
        threshold=np.zeros((num_trees, num_internal)),
        leaf_value=np.zeros((num_trees, num_internal + 1)),
        bias=float(np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))),
    )
    margins = np.full(len(samples), forest.bias)
    rng = np.random.default_rng(0)
    for tree in range(num_trees):
        probs = _logistic(margins)
        derivatives = (probs - targets, probs * (1 - probs))
        feature_subset = rng.permutation(num_features)[: (num_features + 1) // 2]
        nodes = np.zeros(len(samples), dtype=np.int64)
        for num_nodes in 2 ** np.arange(depth):
            best_feature, last_left_bin = _find_best_splits(
                binned[feature_subset], nodes, num_nodes, derivatives
            )
            features = feature_subset[best_feature]
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            forest.feature[tree, level] = features
            forest.threshold[tree, level] = edges[features, last_left_bin]
            bins = binned[features[nodes], np.arange(len(samples))]
            nodes = 2 * nodes + (bins > last_left_bin[nodes])
        gradient, hessian = (
            np.bincount(nodes, deriv, num_internal + 1) for deriv in derivatives
        )
        forest.leaf_value[tree] = -learning_rate * gradient / (hessian + _L2_PENALTY)
        margins += forest.leaf_value[tree, nodes]
    return forest


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return quantile bin upper edges, midway between adjacent values and padded with infinity."""
    distinct, counts = np.unique(values, return_counts=True)
    bins = (np.cumsum(counts) - counts) * _NUM_BINS // max(len(values), 1)
    edges = ((distinct[1:] + distinct[:-1]) / 2)[bins[1:] != bins[:-1]]
    return np.append(edges, np.full(_NUM_BINS - len(edges), np.inf))


def _find_best_splits(
    binned: np.ndarray, nodes: np.ndarray, num_nodes: int, derivatives: tuple
) -> tuple:
    """Return the feature and last left bin of the highest-gain split for each node in a level."""
    histogram_indices = nodes * _NUM_BINS + binned
    gradient, hessian = (
        np.array(
            [
                np.bincount(row, deriv, num_nodes * _NUM_BINS)
                for row in histogram_indices
            ]
        )
        .reshape(len(binned), num_nodes, _NUM_BINS)
        .cumsum(axis=2)
        for deriv in derivatives
    )
    left_score = gradient**2 / (hessian + _L2_PENALTY)
    right_score = (gradient[..., -1:] - gradient) ** 2 / (
        hessian[..., -1:] - hessian + _L2_PENALTY
    )
    gains = (
        (left_score + right_score - left_score[..., -1:])
        .transpose(1, 0, 2)
        .reshape(num_nodes, -1)
    )
    best_feature, last_left_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return best_feature, np.where(
        gains.max(axis=1) > 1e-9, last_left_bin, _NUM_BINS - 1
    )
