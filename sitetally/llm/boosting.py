"""Lightweight gradient-boosted trees for binary classification inside a task.

An MLlib model would need one row per page node, and then a shuffle to regroup the nodes by page.
"""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32
L2_PENALTY = 5.0
# Approximate number of samples used to find each tree's splits, drawn by gradient magnitude.
SAMPLE_SIZE = 12_000


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``n`` has children ``2n`` and ``2n + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Predict log-odds for ``samples`` of shape ``(n_features, n_samples)``."""
        n_samples = samples.shape[1]
        n_leaves = self.leaves.shape[1]
        scores = np.zeros(n_samples)
        columns = np.arange(n_samples)
        values = samples.astype(np.float32).ravel()
        for offsets, thresholds, leaves in zip(
            self.features * n_samples, self.thresholds, self.leaves
        ):
            node = np.ones(n_samples, np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    values.take(offsets.take(node) + columns) > thresholds.take(node)
                )
            scores += leaves.take(node - n_leaves)
        return scores


def fit_boosted_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.25,
    feature_fraction: float = 0.3,
) -> BoostedTrees:
    """Fit histogram-based trees by Newton boosting on log loss, subsampling features per tree."""
    edges, binned = map(np.array, zip(*map(_bin_values, samples)))

    shape = n_trees, 1 << depth
    model = BoostedTrees(
        np.zeros(shape, np.int64), np.zeros(shape, np.float32), np.zeros(shape)
    )
    log_odds = np.zeros(len(labels))
    columns = np.arange(len(labels))
    rng = np.random.default_rng(0)
    for tree in range(n_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        residual, hessian = labels - probs, probs * (1 - probs)
        sample_prob = np.minimum(
            1, np.abs(residual) * (SAMPLE_SIZE / np.abs(residual).sum())
        )
        sampled = np.flatnonzero(rng.random(len(labels)) < sample_prob)
        weighted = (
            residual[sampled] / sample_prob[sampled],
            hessian[sampled] / sample_prob[sampled],
        )
        features = rng.permutation(len(binned))[
            : max(1, round(feature_fraction * len(binned)))
        ]
        sampled_bins, node = binned[np.ix_(features, sampled)], np.zeros(
            len(labels), np.int64
        )
        for n_nodes in (1 << level for level in range(depth)):
            split_feature, split_bin = _find_best_splits(
                sampled_bins, node[sampled], n_nodes, *weighted
            )
            model.features[tree, n_nodes : 2 * n_nodes] = features[split_feature]
            model.thresholds[tree, n_nodes : 2 * n_nodes] = edges[
                features[split_feature], split_bin
            ]
            node = 2 * node + (
                binned[features[split_feature][node], columns] > split_bin[node]
            )
        residual_sum, hessian_sum = (
            np.bincount(node, stat, 1 << depth) for stat in (residual, hessian)
        )
        model.leaves[tree] = learning_rate * residual_sum / (hessian_sum + L2_PENALTY)
        log_odds += model.leaves[tree, node]
    return model


def _bin_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the upper bin edges and each value's bin index.

    Cut points combine quantiles of all values and of the distinct values, so rare values also get
    bins. Each edge is the midpoint between a cut point and the next distinct value.
    """
    values, levels = values.astype(np.float32), np.arange(NUM_BINS // 2)
    distinct = np.unique(values)
    quantiles = [
        arr[levels * len(arr) // len(levels)] for arr in (np.sort(values), distinct)
    ]
    cut_points = np.append(np.sort(np.concatenate(quantiles))[1:], distinct[-1])
    next_values = np.append(distinct, np.float32(np.inf))[
        np.searchsorted(distinct, cut_points, "right")
    ]
    edges = (cut_points + next_values) / 2
    return edges, np.searchsorted(edges, values).astype(np.uint8)


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    shape = n_nodes, len(binned), NUM_BINS
    flat_idx = (
        (node * len(binned) + np.arange(len(binned))[:, None]) * NUM_BINS + binned
    ).ravel()
    residual_sum, hessian_sum = (
        np.bincount(flat_idx, np.tile(stat, len(binned)), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for stat in (residual, hessian)
    )
    right_gain = (residual_sum[..., -1:] - residual_sum) ** 2 / (
        hessian_sum[..., -1:] - hessian_sum + L2_PENALTY
    )
    gains = residual_sum**2 / (hessian_sum + L2_PENALTY) + right_gain
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), NUM_BINS)
