"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hoopline.llm.logistic import logit, sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """``penalty`` is the L2 regularisation on leaf values. A split must reduce the regularised loss by ``min_gain``."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 128
    penalty: float = 5.0
    min_gain: float = 1.0


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A row goes right if its feature exceeds the threshold. A node without a split has an infinite threshold,
    so every row takes the same number of steps and traversal can be vectorised.
    """

    base_margin: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings = BoostingSettings(),
    ) -> FlatTrees:
        """Fit the ensemble by minimising log loss. With no training rows, every predicted probability is 0.5."""
        bin_edges = _compute_bin_edges(rows, settings.bins)
        binned = np.stack(
            [
                np.searchsorted(bounds, values)
                for bounds, values in zip(bin_edges, rows.T)
            ]
        )
        base_margin = float(logit((labels.sum() + 0.5) / (len(labels) + 1)))
        margins = np.full(len(labels), base_margin)
        trees = []
        for _ in range(settings.trees):
            probs = sigmoid(margins)
            features, bins, leaf_values, leaf_indices = _grow(
                binned, probs - labels, probs * (1 - probs), settings
            )
            margins += leaf_values[leaf_indices]
            trees.append((features, bin_edges[features, bins], leaf_values))
        return cls(base_margin, *map(np.stack, zip(*trees)))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees for all rows one level at a time."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(rows), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.base_margin
            + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def _compute_bin_edges(rows: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of each feature's quantile bins. The last edge is infinity."""
    edges = np.full((rows.shape[1], num_bins), np.inf)
    if len(rows):
        edges[:, :-1] = np.quantile(rows, np.arange(1, num_bins) / num_bins, axis=0).T
    return edges


def _grow(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree. Return each node's split feature and last left bin, the leaf values, and each row's leaf index."""
    row_indices, node_indices = np.arange(len(gradients)), np.zeros(
        len(gradients), np.intp
    )
    level_splits = []
    for level in range(settings.depth):
        histogram_indices = node_indices * settings.bins + binned
        histograms = (
            _build_cumulative_histograms(
                histogram_indices, values, 2**level, settings.bins
            )
            for values in (gradients, hessians)
        )
        features, bins = _find_best_splits(*histograms, settings)
        node_indices = 2 * node_indices + (
            binned[features[node_indices], row_indices] > bins[node_indices]
        )
        level_splits.append((features, bins))
    grad_sums, hess_sums = (
        np.bincount(node_indices, values, 2**settings.depth)
        for values in (gradients, hessians)
    )
    leaf_values = -settings.learning_rate * grad_sums / (hess_sums + settings.penalty)
    return *map(np.concatenate, zip(*level_splits)), leaf_values, node_indices


def _build_cumulative_histograms(
    histogram_indices: np.ndarray, values: np.ndarray, num_nodes: int, num_bins: int
) -> np.ndarray:
    """Return cumulative histograms of ``values``, indexed by node, feature and bin."""
    histograms = [
        np.bincount(indices, values, num_nodes * num_bins).reshape(num_nodes, num_bins)
        for indices in histogram_indices
    ]
    return np.stack(histograms, axis=1).cumsum(axis=2)


def _find_best_splits(
    left_grad: np.ndarray, left_hess: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + settings.penalty) / 2

    totals = left_grad[..., -1:], left_hess[..., -1:]
    gains = (
        score_leaf(left_grad, left_hess)
        + score_leaf(totals[0] - left_grad, totals[1] - left_hess)
        - score_leaf(*totals)
    )
    gains = gains.reshape(len(gains), -1)
    features, bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return features, np.where(
        gains.max(axis=1) > settings.min_gain, bins, settings.bins - 1
    )
