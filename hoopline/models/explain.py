"""Explain boosted model predictions with feature importances, SHAP values and node tables."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hoopline.functions import shapley
from hoopline.functions.columns import with_sql_columns, quoted, sql_double
from hoopline.models.boosted import BoostedModel, feature_array
from hoopline.models.ensembles import GRADIENT_PER_RESIDUAL
from hoopline.sources.tables import create_small_dataframe
from hoopline.sources.workspace import new_scratch_dir

_NODE_SCHEMA = """tree bigint, node bigint, feature string, threshold double, gain double, node_rows bigint,
    leaf_value double, base_value double"""


def compute_feature_importances(
    spark: SparkSession, model: BoostedModel
) -> dict[str, float]:
    """Return each feature's fraction of the total squared error reduction, or all zeros if there are no splits.

    MLlib's built-in importances count every tree's full gain. However, each tree after the first is fitted to
    twice the residual and added with a small weight ``w``, so it reduces the error by only ``w * (1 - w)`` of its gain.
    """
    error_reductions = dict.fromkeys(model.features, 0.0)
    for tree_id, (weight, nodes) in enumerate(_read_trees(spark, model)):
        gain_factor = weight * (1 - weight) if tree_id else 1.0
        for node in nodes.values():
            if node.leftChild >= 0:
                error_reductions[model.features[node.split.featureIndex]] += (
                    gain_factor * node.gain * node.rawCount
                )
    total = sum(error_reductions.values()) or 1.0
    return {
        feature: reduction / total for feature, reduction in error_reductions.items()
    }


def with_contributions(df: DataFrame, model: BoostedModel) -> DataFrame:
    """Add ``base_value`` and ``contributions``, which together sum to the model's prediction.

    ``contributions`` lists each ``feature`` with its ``feature_value``, ``contribution`` (SHAP value) and ``place``
    (rank by descending absolute contribution).
    """
    trees = _read_trees(df.sparkSession, model)
    leaves = [
        leaf
        for weight, nodes in trees
        for leaf in _iter_leaves(nodes, nodes[0], {}, weight)
    ]
    # Broadcast the leaves; in the UDF closure they would be embedded in the plan and deserialized by every task.
    broadcast_leaves = df.sparkSession.sparkContext.broadcast(leaves)

    @F.pandas_udf("array<double>")
    def explain(inputs: pd.Series) -> pd.Series:
        return pd.Series(
            list(shapley.contributions(broadcast_leaves.value, np.stack(inputs)))
        )

    # Mark the UDF nondeterministic so Spark does not also evaluate it to filter out empty arrays before an explode.
    shap_values = explain.asNondeterministic()(feature_array(model.features))
    contribution_structs = ", ".join(
        f"struct(-abs(_shares[{index}]) AS rank, '{name}' AS feature,"
        f" double({quoted(name)}) AS feature_value, _shares[{index}] AS contribution)"
        for index, name in enumerate(model.features)
    )
    ranked_struct = "struct(effect.feature, effect.feature_value, effect.contribution, index + 1L AS place)"
    return with_sql_columns(
        df.withColumn("_shares", shap_values),
        base_value=sql_double(shapley.base_value(leaves)),
        contributions=f"transform(sort_array(array({contribution_structs})), (effect, index) -> {ranked_struct})",
    ).drop("_shares")


def build_node_table(spark: SparkSession, model: BoostedModel) -> DataFrame:
    """Export the ensemble as one row per ``tree`` and ``node`` (both 1-based), for scoring without MLlib.

    Node n routes rows whose ``feature`` is at most ``threshold`` to node 2n, and all others to 2n + 1. A prediction is
    ``base_value`` (the target mean) plus one ``leaf_value`` per tree. ``node_rows`` counts the tree's training rows
    that reach the node, and ``gain`` is the reduction in residual variance from its split.
    """
    trees = _read_trees(spark, model)
    base_value = trees[0][1][0].prediction
    rows = []
    for tree_number, (weight, nodes) in enumerate(trees, start=1):
        offset, scale = (
            (base_value, 1) if tree_number == 1 else (0.0, GRADIENT_PER_RESIDUAL)
        )
        for heap_index, node in _enumerate_nodes(nodes, nodes[0], 1):
            if node.leftChild < 0:
                split = (None, None, None)
                leaf_value = weight * node.prediction - offset
            else:
                feature = model.features[node.split.featureIndex]
                threshold = node.split.leftCategoriesOrThreshold[0]
                split = (feature, threshold, node.gain / scale**2)
                leaf_value = None
            rows.append(
                (tree_number, heap_index, *split, node.rawCount, leaf_value, base_value)
            )
    return create_small_dataframe(spark, rows, _NODE_SCHEMA)


def _enumerate_nodes(
    nodes: Mapping[int, Row], node: Row, heap_index: int
) -> Iterator[tuple[int, Row]]:
    yield heap_index, node
    if node.leftChild >= 0:
        yield from _enumerate_nodes(nodes, nodes[node.leftChild], 2 * heap_index)
        yield from _enumerate_nodes(nodes, nodes[node.rightChild], 2 * heap_index + 1)


def _read_trees(
    spark: SparkSession, model: BoostedModel
) -> list[tuple[float, dict[int, Row]]]:
    """Return each tree's weight and nodes by ID, using MLlib's saved table. Tree settings bound the collected size."""
    model_dir = new_scratch_dir(spark, "ensemble")
    model.ensemble.save(model_dir)
    trees: dict[int, dict[int, Row]] = {}
    for tree_id, node in (
        spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData").collect()
    ):
        trees.setdefault(tree_id, {})[node.id] = node
    return [
        (weight, trees[index])
        for index, weight in enumerate(model.ensemble.treeWeights)
    ]


def _iter_leaves(
    nodes: Mapping[int, Row],
    node: Row,
    path: Mapping[int, tuple[float, float, float]],
    weight: float,
) -> Iterator[shapley.Leaf]:
    """Yield the leaves under ``node``. ``path`` maps each ancestor split feature to its bounds and cover fraction."""
    if node.leftChild < 0:
        bounds = np.array(list(path.values())).reshape(-1, 3)
        yield shapley.Leaf(
            weight * node.prediction, np.array(list(path), dtype=int), *bounds.T
        )
        return
    feature = node.split.featureIndex
    threshold = node.split.leftCategoriesOrThreshold[0]
    lower, upper, cover_fraction = path.get(feature, (-math.inf, math.inf, 1.0))
    left = nodes[node.leftChild]
    right = nodes[node.rightChild]
    for child, interval in (
        (left, (lower, min(upper, threshold))),
        (right, (max(lower, threshold), upper)),
    ):
        child_fraction = (
            cover_fraction * child.rawCount / (left.rawCount + right.rawCount)
        )
        yield from _iter_leaves(
            nodes, child, {**path, feature: (*interval, child_fraction)}, weight
        )
