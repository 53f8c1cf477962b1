"""Exact Shapley values of a tree ensemble for a batch of rows.

Uses the path-dependent TreeSHAP definition of Lundberg, Erion and Lee (2018): an excluded feature
follows both branches of its splits, weighted by the fraction of training rows in each branch.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Leaf(NamedTuple):
    """A leaf's weighted value, with the interval and cover fraction of each feature on its decision path."""

    value: float
    features: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    shares: np.ndarray


def base_value(leaves: Sequence[Leaf]) -> float:
    """Return the expected prediction when no feature is known."""
    return float(sum(leaf.value * leaf.shares.prod() for leaf in leaves))


def contributions(leaves: Sequence[Leaf], rows: np.ndarray) -> np.ndarray:
    """Compute each feature's contribution to the difference between each row's prediction and ``base_value``.

    A leaf's value for a feature subset is a product with one factor per feature, so its Shapley values
    are integrals of a low-degree polynomial, which Gauss-Legendre quadrature evaluates exactly. They depend
    only on which of the leaf's intervals a row falls in, so large batches use a lookup table indexed by bitmask.
    """
    max_depth = max(len(leaf.features) for leaf in leaves)
    nodes, weights = np.polynomial.legendre.leggauss(max_depth // 2 + 1)
    feature_values = np.ascontiguousarray(rows.T)
    shap_values = np.zeros_like(feature_values)
    for leaf in leaves:
        path_values = feature_values[leaf.features]
        bit_positions = np.arange(len(leaf.features))[:, None]
        passes = (path_values > leaf.above[:, None]) & (
            path_values <= leaf.up_to[:, None]
        )
        if 2 ** len(bit_positions) >= len(rows):
            shap_values[leaf.features] += _effects(leaf, passes, nodes, weights)
            continue
        lookup_table = _effects(
            leaf,
            (np.arange(2 ** len(bit_positions)) >> bit_positions) & 1,
            nodes,
            weights,
        )
        bitmasks = (passes << bit_positions).sum(axis=0)
        for feature, effects in zip(leaf.features, lookup_table):
            shap_values[feature] += effects.take(bitmasks, mode="wrap")
    return shap_values.T


def _effects(
    leaf: Leaf, passes: np.ndarray, nodes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the Shapley values of one leaf's features for each column of ``passes``."""
    cover_fractions = leaf.shares[:, None]
    deltas = passes - cover_fractions
    shap_values = np.zeros_like(deltas)
    for node, weight in zip((nodes + 1) / 2, weights / 2):
        factors = cover_fractions + node * deltas
        shap_values += leaf.value * weight * deltas * factors.prod(axis=0) / factors
    return shap_values
