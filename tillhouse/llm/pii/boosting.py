"""Gradient-boosted decision trees for binary classification, fitted on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.logistic import sigmoid

_NUM_BINS = 64
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row, with the children of node n at 2n + 1 and 2n + 2.

    A sample goes to the right child when its value for the node's feature exceeds the threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log odds of each row of `inputs`: its leaf values summed over all trees."""
        num_trees, num_splits = self.features.shape
        rows = np.arange(len(inputs))[:, None]
        trees = np.arange(num_trees)
        nodes = np.zeros((len(inputs), num_trees), np.int64)
        for _ in range(num_splits.bit_length()):
            go_right = (
                inputs[rows, self.features[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
            nodes = 2 * nodes + 1 + go_right
        return self.leaves[trees, nodes - num_splits].sum(axis=1)


def fit_boosted_trees(
    inputs: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees sequentially using Newton boosting on the logistic loss."""
    quantiles = np.linspace(0, 1, _NUM_BINS - 1)
    bin_edges = np.quantile(inputs, quantiles, axis=0, method="lower").T
    bin_edges = np.pad(bin_edges, ((0, 0), (0, 1)), constant_values=np.inf)
    bins = np.array(
        [np.searchsorted(edges, values) for edges, values in zip(bin_edges, inputs.T)]
    )

    log_odds, trees = np.zeros(len(inputs)), []
    for _ in range(num_trees):
        probabilities = sigmoid(log_odds)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes, features, split_bins = np.zeros(len(inputs), np.int64), [], []
        for level in range(depth):
            best_features, best_bins = _find_best_splits(
                bins, nodes, 2**level, residuals, hessians
            )
            nodes = 2 * nodes + (
                bins[best_features[nodes], np.arange(len(inputs))] > best_bins[nodes]
            )
            features.extend(best_features)
            split_bins.extend(best_bins)
        residual_sums, hessian_sums = (
            np.bincount(nodes, weights, 2**depth) for weights in (residuals, hessians)
        )
        leaves = learning_rate * residual_sums / (hessian_sums + _LEAF_PENALTY)
        log_odds += leaves[nodes]
        trees.append((features, bin_edges[features, split_bins], leaves))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = nodes * _NUM_BINS + bins
    cum_residuals, cum_hessians = (
        np.array(
            [
                np.bincount(indices, weights, num_nodes * _NUM_BINS)
                for indices in histogram_indices
            ]
        )
        .reshape(len(bins), num_nodes, _NUM_BINS)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    left_gain = cum_residuals**2 / (cum_hessians + _LEAF_PENALTY)
    right_gain = (cum_residuals[..., -1:] - cum_residuals) ** 2 / (
        cum_hessians[..., -1:] - cum_hessians + _LEAF_PENALTY
    )
    return np.divmod(
        (left_gain + right_gain).swapaxes(0, 1).reshape(num_nodes, -1).argmax(axis=1),
        _NUM_BINS,
    )
