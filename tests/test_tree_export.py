"""Validate exported trees by scoring the training rows using only the exported node table."""

import json
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from hoopline.models.boosted import TrainingSet
from hoopline.plans.boosting import AUDITABLE_TREE_SETTINGS, export_boosted_trees
from hoopline.plans.features_sql import TRAINING_MATRIX
from tests.support import run_sql


def validate_nodes_and_predict(exported_nodes, train_pdf, settings):
    """Check every node against the rows that reach it, and return the predictions."""
    unvisited_nodes = {(node.tree, node.node): node for node in exported_nodes}
    (base_value,) = {node.base_value for node in exported_nodes}
    predictions = np.full(len(train_pdf), base_value)
    for tree_id in range(1, settings.trees + 1):
        residuals = train_pdf.points.to_numpy() - predictions
        stack = [(1, np.arange(len(train_pdf)))]
        while stack:
            node_id, rows = stack.pop()
            node = unvisited_nodes.pop((tree_id, node_id))
            assert node.node_rows == len(rows) >= settings.min_leaf_rows
            if node.feature is None:
                step_size = 1 if tree_id == 1 else settings.learning_rate
                assert (node.threshold, node.gain) == (None, None)
                assert node.leaf_value == pytest.approx(
                    step_size * residuals[rows].mean(), abs=1e-9
                )
                predictions[rows] += node.leaf_value
                continue
            left_mask = train_pdf[node.feature].to_numpy()[rows] <= node.threshold
            children = rows[left_mask], rows[~left_mask]
            gain = residuals[rows].var() - sum(
                residuals[child].var() * len(child) for child in children
            ) / len(rows)
            assert (
                node.leaf_value is None
                and settings.min_gain <= node.gain == pytest.approx(gain, abs=1e-8)
            )
            stack += enumerate(children, start=2 * node_id)
    assert not unvisited_nodes
    for feature in {node.feature for node in exported_nodes}:
        assert (
            len({node.threshold for node in exported_nodes if node.feature == feature})
            < settings.max_bins
        )
    return predictions


@pytest.mark.parametrize(
    "options", [{}, {"min_gain": 0.3, "min_leaf_rows": 400, "max_bins": 8}], ids=str
)
def test_exported_nodes_match_training_data_and_respect_settings(
    spark, data_dir, tmp_path, options
):
    settings = replace(AUDITABLE_TREE_SETTINGS, trees=8, learning_rate=0.3, **options)
    nodes = export_boosted_trees(
        spark, data_dir, f"{tmp_path}/trees", settings
    ).collect()
    train_pdf = run_sql(data_dir, TRAINING_MATRIX).to_pandas()
    assert validate_nodes_and_predict(
        nodes, train_pdf, settings
    ).mean() == pytest.approx(train_pdf.points.mean())
    stored = {
        name: json.loads(value)
        for name, value in spark.read.parquet(f"{tmp_path}/trees/settings").collect()
    }
    assert (
        stored.items() >= {"trees": 8, "train_rows": len(train_pdf), **options}.items()
    )


def test_training_raises_without_rows_or_features(spark, small_dir, tmp_path):
    pq.write_table(
        pq.read_schema(f"{small_dir}/game_logs.parquet").empty_table(),
        tmp_path / "game_logs.parquet",
    )
    with pytest.raises(ValueError, match="no usable training rows"):
        export_boosted_trees(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no feature"):
        TrainingSet.of(spark.range(3), [], "id")
