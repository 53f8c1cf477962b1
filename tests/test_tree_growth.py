"""Histogram-based tree training finds the best splits, uses all cores and is independent of partitioning."""

import gc
import os
import pickle
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrameWriter

from hoopline import PropScorer, ScoringConfig, TreeSettings
from hoopline.models.binned_rows import (
    BLOCK_ROWS,
    compute_bin_edges,
    build_binned_blocks,
)
from hoopline.models.boosted import BoostedModel, feature_array, build_training_rows
from hoopline.plans import boosting
from tests.samples import write_synthetic_league
from tests.support import (
    assert_partition_invariant,
    assert_same_rows,
    executed_plan,
    session_settings,
)
from tests.test_tree_export import validate_nodes_and_predict

TWO_TREE_SETTINGS = TreeSettings(trees=2)


@pytest.fixture(scope="module")
def league_dir(spark, tmp_path_factory):
    return write_synthetic_league(spark, str(tmp_path_factory.mktemp("league")))


@pytest.fixture
def passes():
    """Spy on RDD.treeReduce to record each pass over the training data."""
    with patch.object(
        RDD, "treeReduce", autospec=True, side_effect=RDD.treeReduce
    ) as tree_reduce_spy:
        yield tree_reduce_spy


def predict_exact_greedy_tree(features, residuals, depth, min_rows):
    """Return the predictions of a greedy tree that tries every value of every feature as a split threshold."""
    predictions = np.full(len(residuals), residuals.mean())
    left_masks = (
        [
            values <= threshold
            for values in features.T
            for threshold in np.unique(values)
        ]
        if depth
        else []
    )
    left_masks = [
        left for left in left_masks if min_rows <= left.sum() <= len(left) - min_rows
    ]
    if left_masks:
        best = max(
            left_masks,
            key=lambda left: sum(
                residuals[mask].sum() ** 2 / mask.sum() for mask in (left, ~left)
            ),
        )
        for mask in (best, ~best):
            predictions[mask] = predict_exact_greedy_tree(
                features[mask], residuals[mask], depth - 1, min_rows
            )
    return predictions


@pytest.mark.parametrize("trees, depth, values", [(52, 2, 9), (3, 5, 300)])
def test_trees_match_exhaustive_split_search(spark, trees, depth, values):
    feature_exprs = [f"pmod(hash(id, '{name}'), {values}) AS {name}" for name in "abc"]
    train_df = spark.range(1500).selectExpr(
        "id AS player_id", "0 AS games_played_entering", *feature_exprs
    )
    train_df = train_df.selectExpr(
        "*", "20 + sqrt(a * b) + 3 * sin(c) + hash(player_id) / 1e9 AS points"
    )
    settings = TreeSettings(
        trees, depth, learning_rate=0.1, row_sample=1, feature_sample=1, max_bins=values
    )
    model = BoostedModel.fit(
        train_df, ScoringConfig(feature_columns=tuple("abc"), tree_settings=settings)
    )
    games = model.project(train_df).toPandas()

    features = games[list("abc")].to_numpy()
    points = games.points.to_numpy()
    expected = np.zeros(len(games))
    for step_size in [1] + [settings.learning_rate] * (trees - 1):
        expected += step_size * predict_exact_greedy_tree(
            features, points - expected, depth, settings.min_leaf_rows
        )
    np.testing.assert_allclose(games.projected_mean, expected, rtol=1e-10)


def test_binning_covers_all_rows_with_one_partition_per_core(spark):
    num_cores = spark.sparkContext.defaultParallelism
    num_rows = num_cores * BLOCK_ROWS
    df = spark.range(0, num_rows, 1, 1).selectExpr(
        "xxhash64(id) AS key", "1D AS label", "double(id) AS input"
    )
    blocks = build_binned_blocks(df, num_rows, compute_bin_edges(df, num_rows, 4))
    bin_counts = blocks.map(lambda block: np.bincount(block[0][0], minlength=4)).sum()
    assert (blocks.getNumPartitions(), bin_counts.sum()) == (num_cores, num_rows)
    assert bin_counts == pytest.approx(num_rows / 4, rel=0.05)


def test_each_tree_subsamples_rows_independently(spark, league_dir):
    nodes = boosting.export_boosted_trees(
        spark, league_dir, settings=replace(TWO_TREE_SETTINGS, row_sample=0.5)
    )
    first_count, second_count = (
        root.node_rows for root in nodes.where("node = 1").collect()
    )
    assert first_count != second_count and (first_count, second_count) == pytest.approx(
        (5550, 5550), rel=0.04
    )


def test_feature_importances_are_partition_invariant(spark, league_dir):
    assert_partition_invariant(boosting.boosted_feature_importance, spark, league_dir)


def test_walk_forward_projections_are_partition_invariant(spark, league_dir):
    assert_partition_invariant(boosting.boosted_walk_forward, spark, league_dir)


def test_explanations_are_partition_invariant(spark, league_dir):
    assert_partition_invariant(boosting.explain_boosted_projections, spark, league_dir)


def test_fitted_means_are_partition_invariant(spark, league_dir):
    assert_partition_invariant(boosting.fit_boosted_model, spark, league_dir)


def test_scored_board_is_partition_invariant(spark, league_dir):
    assert_partition_invariant(boosting.score_board_boosted, spark, league_dir)


def test_tuning_is_partition_invariant(spark, league_dir):
    assert_partition_invariant(
        boosting.boosted_tuning, spark, league_dir, depths=(2, 5), sizes=(1, 2)
    )


def test_exported_trees_are_partition_invariant(spark, league_dir):
    assert_partition_invariant(boosting.export_boosted_trees, spark, league_dir)


def test_backend_comparison_is_partition_invariant(spark, league_dir):
    assert_partition_invariant(boosting.compare_model_backends, spark, league_dir)


def test_tuning_shares_training_passes_across_depths(spark, league_dir, passes):
    trials = boosting.boosted_tuning(
        spark, league_dir, depths=(2, 3), sizes=(9,)
    ).collect()
    assert passes.call_count == 3 * 9 and len(trials) == 2
    for trial in trials:
        standalone = boosting.boosted_tuning(
            spark, league_dir, depths=(trial.max_depth,), sizes=(9,)
        ).first()
        assert trial.rmse == pytest.approx(standalone.rmse, rel=1e-12)


def test_workers_freeze_module_objects_to_avoid_repeated_gc_scans(spark, league_dir):
    freeze_counts, tree_reduce = [], RDD.treeReduce

    def tree_reduce_spy(histograms, *args):
        freeze_counts.append(histograms.map(lambda _: gc.get_freeze_count()).min())
        return tree_reduce(histograms, *args)

    with patch.object(RDD, "treeReduce", tree_reduce_spy):
        boosting.boosted_walk_forward(spark, league_dir, TWO_TREE_SETTINGS)
    assert min(freeze_counts) > 10_000


def test_vectorized_scoring_matches_mllib_predictions(spark, tmp_path):
    games = spark.range(900).selectExpr(
        "id AS player_id", "0 AS games_played_entering", "id % 9 AS a", "id % 7 AS b"
    )
    config = ScoringConfig(
        feature_columns=tuple("abc"), tree_settings=TreeSettings(trees=4)
    )
    fitted_model = BoostedModel.fit(
        games.selectExpr("*", "1 AS c", "a * b - 5 AS points"), config
    )
    fitted_model.save(f"{tmp_path}/model")
    # Half-integer values fall exactly on the split thresholds.
    values_expr = (
        "explode(array(NULL, double('NaN'), double('-inf'), double('inf'), id / 2))"
    )
    input_df = spark.range(20).selectExpr(
        f"{values_expr} AS a", f"{values_expr} AS b", "id AS c"
    )
    vectors = input_df.withColumn(
        "_inputs", array_to_vector(feature_array(fitted_model.features))
    )
    for model in (
        fitted_model,
        fitted_model.first_trees(2),
        BoostedModel.load(spark, f"{tmp_path}/model"),
    ):
        expected = model.ensemble.transform(vectors).selectExpr(
            *"abc", "greatest(_prediction, 0D) AS projected_mean"
        )
        assert_same_rows(model.project(input_df), expected)
        assert "ArrowEvalPython" in executed_plan(model.project(input_df))


def test_scorer_materializes_games_once_and_matches_standalone_model(spark, league_dir):
    logs = spark.read.parquet(f"{league_dir}/game_logs.parquet")
    config = ScoringConfig(model_type="boosted", tree_settings=TWO_TREE_SETTINGS)
    with (
        patch.object(
            type(logs), "checkpoint", autospec=True, side_effect=type(logs).checkpoint
        ) as checkpoint_spy,
        patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as write_spy,
    ):
        scorer = PropScorer.fit(logs, config)
    materialized_dfs = [call.args[0] for call in checkpoint_spy.call_args_list]
    materialized_dfs += [
        spark.read.parquet(call.args[1]) for call in write_spy.call_args_list
    ]
    assert [df.count() for df in materialized_dfs if "points" in df.columns] == [
        logs.count()
    ]
    standalone = BoostedModel.fit(build_training_rows(logs), config)
    assert_same_rows(
        scorer.model.project(scorer.next_game_features),
        standalone.project(scorer.next_game_features),
    )


def test_blocks_omit_row_keys_when_sampling_is_disabled(spark, league_dir):
    keyed_block_counts = []
    tree_reduce = RDD.treeReduce

    def tree_reduce_spy(histograms, *args):
        keyed_block_counts.append(
            histograms.prev.filter(lambda block: block[1] is not None).count()
        )
        return tree_reduce(histograms, *args)

    settings = replace(boosting.AUDITABLE_TREE_SETTINGS, trees=2)
    with patch.object(RDD, "treeReduce", tree_reduce_spy):
        nodes = boosting.export_boosted_trees(
            spark, league_dir, settings=settings
        ).collect()
    assert set(keyed_block_counts) == {0}
    validate_nodes_and_predict(
        nodes,
        build_training_rows(
            spark.read.parquet(f"{league_dir}/game_logs.parquet")
        ).toPandas(),
        settings,
    )


def test_backend_comparison_scores_games_before_join(spark, league_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = executed_plan(
            boosting.compare_model_backends(spark, league_dir, TWO_TREE_SETTINGS)
        )
    after_scoring, _ = plan.split("ArrowEvalPython")
    assert (
        "Exchange hashpartitioning(player_id" in after_scoring
        and "points_roll" not in after_scoring
    )


def test_tuning_avoids_serializing_rows_per_pass_and_removes_temp_files(
    spark, league_dir
):
    input_records, tree_reduce = [], RDD.treeReduce

    def tree_reduce_spy(histograms, *args):
        input_records.extend(histograms.prev.collect())
        return tree_reduce(histograms, *args)

    with patch.object(RDD, "treeReduce", tree_reduce_spy):
        boosting.boosted_tuning(spark, league_dir, depths=(1, 2), sizes=(3,))
    assert max(len(pickle.dumps(record)) for record in input_records) < 2000
    assert not any(os.path.exists(record.folder) for record in input_records)
