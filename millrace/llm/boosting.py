"""Histogram gradient boosting for binary classification, with the trees flattened into arrays."""

from dataclasses import dataclass

import numpy as np

from millrace.llm.arrays import sigmoid

NUM_BINS = 256
SCORING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class BoostingConfig:
    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 3
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, stored one per array row.

    Node ``i`` routes values above its threshold to ``2i + 2`` and all others to ``2i + 1``.
    A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees level by level for each batch of rows."""
        n_trees, n_internal = self.features.shape
        tree_ids = np.arange(n_trees)
        log_odds = np.empty(len(samples))
        for start in range(0, len(samples), SCORING_BATCH_SIZE):
            batch = samples[start : start + SCORING_BATCH_SIZE]
            node_ids = np.zeros((len(batch), n_trees), np.intp)
            for _ in range(n_internal.bit_length()):
                feature_values = np.take_along_axis(
                    batch, self.features[tree_ids, node_ids], axis=1
                )
                node_ids = (
                    2 * node_ids
                    + 1
                    + (feature_values > self.thresholds[tree_ids, node_ids])
                )
            log_odds[start : start + len(batch)] = self.base + self.leaves[
                tree_ids, node_ids - n_internal
            ].sum(axis=1)
        return sigmoid(log_odds)


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
    offset: float = 0.0,
) -> Forest:
    """Fit boosted trees by minimising log loss, then add ``offset`` to the log odds.

    With single-class labels, the model predicts that class with probability 1. With no rows, it predicts class 1.
    """
    n_internal = (1 << config.depth) - 1
    n_trees = config.n_trees if 0 < labels.sum() < len(labels) else 0
    features = np.zeros((n_trees, n_internal), np.intp)
    thresholds = np.zeros((n_trees, n_internal))
    leaves = np.zeros((n_trees, n_internal + 1))
    if not n_trees:
        return Forest(np.inf if labels.all() else -np.inf, features, thresholds, leaves)

    bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    binned = np.stack(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(bin_edges, samples.T)
        ]
    )
    base_log_odds = float(np.log(labels.mean() / (1 - labels.mean())))
    log_odds = np.full(len(labels), base_log_odds)
    row_ids = np.arange(len(labels))
    rng = np.random.default_rng(config.seed)
    for tree in range(n_trees):
        probabilities = sigmoid(log_odds)
        gradient, hessian = probabilities - labels, probabilities * (1 - probabilities)
        sampled_features = rng.permutation(len(binned))[
            : max(1, round(config.feature_share * len(binned)))
        ]
        node_ids = np.zeros(len(labels), np.intp)
        for level in range(config.depth):
            n_nodes = 1 << level
            split_features, split_bins = _find_best_splits(
                binned[sampled_features], node_ids, n_nodes, gradient, hessian, config
            )
            split_features = sampled_features[split_features]
            features[tree, n_nodes - 1 : 2 * n_nodes - 1] = split_features
            thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                split_features, split_bins
            ]
            node_ids = 2 * node_ids + (
                binned[split_features[node_ids], row_ids] > split_bins[node_ids]
            )
        gradient_sums, hessian_sums = (
            np.bincount(node_ids, weights, n_internal + 1)
            for weights in (gradient, hessian)
        )
        leaves[tree] = (
            -config.learning_rate * gradient_sums / (hessian_sums + config.l2)
        )
        log_odds += leaves[tree, node_ids]
    return Forest(base_log_odds + offset, features, thresholds, leaves)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the upper edges of quantile bins, each midway between two observed values, padded with infinity."""
    unique_values = np.append(np.unique(column), np.inf)
    indices = np.unique(
        np.searchsorted(
            unique_values,
            np.quantile(column, np.arange(1, NUM_BINS) / NUM_BINS, method="lower"),
        )
    )
    return np.pad(
        (unique_values[indices] + unique_values[indices + 1]) / 2,
        (0, NUM_BINS - len(indices)),
        constant_values=np.inf,
    )


def _find_best_splits(
    binned: np.ndarray,
    node_ids: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin routed left for each node in a level.

    If no split has positive gain, the final bin is returned so that all rows go left.
    """
    histograms = np.empty((3, n_nodes, len(binned), NUM_BINS))
    for feature, bins in enumerate(binned):
        flat_indices = node_ids * NUM_BINS + bins
        for histogram, weights in zip(histograms, (gradient, hessian, None)):
            histogram[:, feature] = np.bincount(
                flat_indices, weights, n_nodes * NUM_BINS
            ).reshape(n_nodes, NUM_BINS)
    left = histograms.cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + config.l2)

    is_valid_split = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    gains = np.where(
        is_valid_split, score_node(left) + score_node(right) - score_node(parent), 0
    ).reshape(n_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), NUM_BINS)
    return features, np.where(gains.max(axis=1) > 0, bins, NUM_BINS - 1)
