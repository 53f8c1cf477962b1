"""Convert fitted trees to and from an MLlib model, which supports JVM scoring and standard model persistence."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from hoopline.config import TreeSettings
from hoopline.models.tree_growth import Node, Split, Tree
from hoopline.sources.tables import create_small_dataframe
from hoopline.sources.workspace import new_scratch_dir

# In MLlib each tree after the first predicts the gradient of the squared error, which is twice the residual.
GRADIENT_PER_RESIDUAL = 2

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def to_gbt_model(
    spark: SparkSession,
    trees: Sequence[Tree],
    edges: Sequence[np.ndarray],
    settings: TreeSettings,
) -> GBTRegressionModel:
    """Write the trees in MLlib's persistence format and load them as a model. Nodes keep their gain; impurity is NaN."""
    tree_params = {
        "impurity": "variance",
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "minInstancesPerNode": max(1, math.ceil(settings.min_leaf_rows)),
        "minInfoGain": float(settings.min_gain * GRADIENT_PER_RESIDUAL**2),
        "seed": settings.seed,
    }
    gbt_params = {
        "lossType": "squared",
        "maxIter": settings.trees,
        "stepSize": settings.learning_rate / GRADIENT_PER_RESIDUAL,
        "subsamplingRate": float(settings.row_sample),
        "featureSubsetStrategy": str(float(settings.feature_sample)),
    }
    gbt_metadata = _build_metadata_json(
        spark,
        "GBTRegressionModel",
        tree_params | gbt_params,
        numFeatures=len(edges),
        numTrees=len(trees),
    )
    tree_metadata = _build_metadata_json(
        spark, "DecisionTreeRegressionModel", tree_params
    )
    tree_rows, node_rows = [], []
    for tree_id, tree in enumerate(trees):
        scale = GRADIENT_PER_RESIDUAL if tree_id else 1
        tree_rows.append((tree_id, tree_metadata, tree.step / scale))
        node_rows += [(tree_id, node) for node in _serialize_nodes(tree, edges, scale)]

    model_dir = new_scratch_dir(spark, "grown-trees")
    create_small_dataframe(spark, [(gbt_metadata,)], "value string").coalesce(
        1
    ).write.text(f"{model_dir}/metadata")
    create_small_dataframe(spark, tree_rows, _TREE_SCHEMA).coalesce(1).write.parquet(
        f"{model_dir}/treesMetadata"
    )
    create_small_dataframe(spark, node_rows, _NODE_SCHEMA).coalesce(1).write.parquet(
        f"{model_dir}/data"
    )
    return GBTRegressionModel.load(model_dir)


def load_trees(
    spark: SparkSession, model_dir: str, num_features: int
) -> tuple[list[Tree], list[np.ndarray]]:
    """Load a saved model's trees, using their split thresholds as bin edges. Tree settings bound the collected size."""
    saved_nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.schema(_NODE_SCHEMA)
        .parquet(f"{model_dir}/data")
        .collect()
    }
    splits = [node.split for node in saved_nodes.values()]
    edges = [
        np.unique(
            [
                saved_split.leftCategoriesOrThreshold[0]
                for saved_split in splits
                if saved_split.featureIndex == feature
            ]
        )
        for feature in range(num_features)
    ]
    trees = []
    for index, _, weight in sorted(
        spark.read.parquet(f"{model_dir}/treesMetadata").collect()
    ):
        scale = GRADIENT_PER_RESIDUAL if index else 1
        nodes, stack = {}, [(1, 0)]
        while stack:
            heap_index, node_id = stack.pop()
            node, split = saved_nodes[index, node_id], None
            if node.leftChild >= 0:
                feature, (threshold,), _ = node.split
                split = Split(
                    feature,
                    int(edges[feature].searchsorted(threshold)),
                    node.gain / scale**2,
                )
                stack += [
                    (2 * heap_index, node.leftChild),
                    (2 * heap_index + 1, node.rightChild),
                ]
            nodes[heap_index] = Node(node.rawCount, node.prediction / scale, split)
        trees.append(Tree(nodes, weight * scale))
    return trees, edges


def _build_metadata_json(
    spark: SparkSession, class_name: str, params: dict[str, object], **sizes: int
) -> str:
    metadata = {
        "class": f"org.apache.spark.ml.regression.{class_name}",
        "timestamp": 0,
        "sparkVersion": spark.version,
    }
    return json.dumps(
        {
            **metadata,
            "uid": class_name,
            "paramMap": params,
            "defaultParamMap": {},
            **sizes,
        }
    )


def _serialize_nodes(
    tree: Tree, edges: Sequence[np.ndarray], scale: int
) -> Iterator[tuple]:
    # MLlib assigns node IDs in preorder, which matches sorting the heap indices as binary strings.
    node_ids = {
        heap_index: node_id
        for node_id, heap_index in enumerate(sorted(tree.nodes, key=bin))
    }
    for heap_index, node_id in node_ids.items():
        num_rows, mean, split = tree.nodes[heap_index]
        node_data = (
            node_id,
            scale * mean,
            math.nan,
            [float(num_rows), scale * mean * num_rows, math.nan],
            num_rows,
        )
        if split is None:
            yield *node_data, -1.0, -1, -1, (-1, [], -1)
        else:
            split_data = (
                split.feature,
                [float(edges[split.feature][split.last_bin])],
                -1,
            )
            yield *node_data, split.gain * scale**2, node_ids[
                2 * heap_index
            ], node_ids[2 * heap_index + 1], split_data
