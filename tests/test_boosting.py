"""Tests for the boosted model: holdout accuracy, scoring rules and feature attributions.

Each tree costs several Spark jobs, so only the first test trains an ensemble of the default size.
"""

import math
from dataclasses import replace
from datetime import date
from itertools import permutations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopline import PropScorer, ScoringConfig, TreeSettings
from hoopline.functions import shapley
from hoopline.models.boosted import (
    BoostedModel,
    stage_with_sampling_key,
    build_training_rows,
)
from hoopline.models.explain import compute_feature_importances, with_contributions
from hoopline.operators.form import get_feature_names
from hoopline.plans import boosting, features, features_sql
from tests.samples import make_daily_game_logs, make_lines_df, make_two_player_logs
from tests.support import (
    assert_same_rows,
    executed_plan,
    outcome_probabilities,
    run_sql,
)

FAST_TREE_SETTINGS = TreeSettings(trees=8, learning_rate=0.2)
FAST_SCORING_CONFIG = ScoringConfig(
    model_type="boosted", tree_settings=FAST_TREE_SETTINGS, min_history_games=1
)


def rmse(pdf, prediction_col):
    return math.sqrt(((pdf[prediction_col] - pdf.points) ** 2).mean())


def test_default_model_beats_rolling_average_and_can_be_reloaded(
    spark, data_dir, tmp_path
):
    fitted_df = boosting.fit_boosted_model(spark, data_dir, str(tmp_path / "model"))
    matrix = run_sql(data_dir, features_sql.TRAINING_MATRIX).to_pandas()
    rows = matrix.merge(fitted_df.toPandas())
    assert len(rows) == len(matrix) == fitted_df.count()
    assert rmse(rows, "fitted_mean") < rmse(rows, "points_roll10")
    assert rows.fitted_mean.mean() == pytest.approx(rows.points.mean(), rel=0.01)

    model = BoostedModel.load(spark, str(tmp_path / "model"))
    assert (list(model.features), model.ensemble.getNumTrees) == (
        get_feature_names(),
        300,
    )
    assert model.settings == TreeSettings()
    rescored_df = model.project(
        features.training_matrix(spark, data_dir), "fitted_mean"
    )
    assert_same_rows(rescored_df.select(fitted_df.columns), fitted_df)


def test_board_without_features_is_priced_from_model_projections(spark, data_dir):
    scored = boosting.score_board_boosted(
        spark, data_dir, FAST_TREE_SETTINGS
    ).toPandas()
    assert (
        len(scored)
        == run_sql(
            data_dir, "FROM prop_board WHERE market = 'points' AND isfinite(line)"
        ).num_rows
    )
    assert scored.edge_to_line.is_monotonic_decreasing
    assert scored.projected_mean.corr(scored.points_player_avg) > 0.85
    assert scored[scored.player_id.isna()].projected_mean.nunique() == 1
    for quote in scored.itertuples():
        probabilities = quote.prob_under, quote.prob_push, quote.prob_over
        assert probabilities == pytest.approx(
            outcome_probabilities(quote.projected_mean, quote.line), abs=1e-9
        )


def test_walk_forward_trains_on_earlier_seasons_only(spark, data_dir):
    projected = boosting.boosted_walk_forward(
        spark, data_dir, FAST_TREE_SETTINGS
    ).toPandas()
    years = run_sql(
        data_dir, f"SELECT year(game_date) FROM ({features_sql.COMPLETE_TRAINING_ROWS})"
    )[0].to_pandas()
    assert sorted(projected.season.unique()) == [2024, 2025]
    for season, rows in projected.groupby("season"):
        assert (len(rows), set(rows.train_rows)) == (
            (years == season).sum(),
            {(years < season).sum()},
        )
        assert rmse(rows, "projected_mean") < 1.05 * rmse(rows, "points_roll10")


def test_tuning_saves_best_model(spark, data_dir, tmp_path):
    trials = boosting.boosted_tuning(
        spark, data_dir, str(tmp_path), depths=(1, 3), sizes=(2, 6)
    ).collect()
    (best,) = (trial for trial in trials if trial.chosen)
    assert (
        len(trials) == 4
        and best.rmse == min(trial.rmse for trial in trials) < 1.05 * best.baseline_rmse
    )
    model = BoostedModel.load(spark, f"{tmp_path}/model")
    assert (
        model.ensemble.getMaxDepth(),
        model.ensemble.getNumTrees,
        model.train_rows,
    ) == tuple(best)[:3]


def test_backends_are_compared_on_the_same_games(spark, data_dir):
    games = run_sql(
        data_dir,
        f"""SELECT player_id, points, year(game_date) AS season FROM ({features_sql.TRAINING_FEATURES})
        WHERE games_played_entering >= 3""",
    ).to_pandas()
    train = games[games.season < 2025]
    test = games[games.season >= 2025].dropna()
    league_mean = train.points.mean()
    points_by_player = train.groupby("player_id").points
    rates = (points_by_player.sum() + 6 * league_mean) / (points_by_player.size() + 6)
    test = test.assign(
        league=league_mean, poisson=test.player_id.map(rates).fillna(league_mean)
    )

    (result,) = boosting.compare_model_backends(
        spark, data_dir, FAST_TREE_SETTINGS
    ).collect()

    expected = (
        len(test),
        rmse(test, "league"),
        rmse(test, "poisson"),
        (test.poisson - test.points).abs().mean(),
    )
    assert (
        result.test_games,
        result.league_rmse,
        result.poisson_rmse,
        result.poisson_mae,
    ) == pytest.approx(expected)
    assert result.boosted_rmse < result.poisson_rmse


def test_empty_train_or_holdout_split_returns_no_rows(spark, small_dir):
    assert boosting.compare_model_backends(
        spark, small_dir, holdout_start=date(2030, 1, 1)
    ).isEmpty()
    assert boosting.boosted_tuning(
        spark, small_dir, holdout_start=date(2000, 1, 1)
    ).isEmpty()


def test_form_features_are_ranked_by_importance(spark, data_dir):
    ranked = (
        boosting.boosted_feature_importance(spark, data_dir, FAST_TREE_SETTINGS)
        .orderBy("place")
        .toPandas()
    )
    assert (
        sorted(ranked.feature) == sorted(get_feature_names())
        and ranked.importance.is_monotonic_decreasing
    )
    assert ranked.importance.sum() == pytest.approx(1) and ranked.feature[0] in (
        "points_player_avg",
        "points_roll10",
    )


def test_contributions_sum_to_each_projection(spark, awkward_dir):
    quotes = (
        boosting.explain_boosted_projections(spark, awkward_dir, FAST_TREE_SETTINGS)
        .toPandas()
        .groupby("quote_id")
    )
    assert quotes.ngroups > 0
    for _, attributions in quotes:
        total = max(
            attributions.base_value.iloc[0] + attributions.contribution.sum(), 0
        )
        assert (len(attributions), total) == pytest.approx(
            (11, attributions.projected_mean.iloc[0]), abs=1e-9
        )
        assert (
            attributions.sort_values("place").contribution.abs().is_monotonic_decreasing
        )


def test_explain_udf_runs_once_after_repartition(spark, small_dir):
    plan = executed_plan(
        boosting.explain_boosted_projections(
            spark, small_dir, replace(FAST_TREE_SETTINGS, trees=2)
        )
    )
    assert plan.count("ArrowEvalPython [explain(") == 1
    assert plan.index("ArrowEvalPython [explain(") < plan.index("REPARTITION_BY_NUM")


def test_contributions_match_brute_force_shapley_values():
    rng = np.random.default_rng(2)
    leaves = []
    for depth in range(6):
        lower, upper, cover_fractions = rng.random((3, depth))
        leaves.append(
            shapley.Leaf(
                rng.normal(),
                rng.permutation(5)[:depth],
                lower - 0.7,
                upper,
                cover_fractions,
            )
        )
    row = rng.random(5)

    def coalition_value(coalition):
        total = 0.0
        for leaf in leaves:
            in_bounds = (row[leaf.features] > leaf.above) & (
                row[leaf.features] <= leaf.up_to
            )
            total += (
                leaf.value
                * np.where(
                    np.isin(leaf.features, coalition), in_bounds, leaf.shares
                ).prod()
            )
        return total

    expected = np.zeros(5)
    for order in permutations(range(5)):
        for i, feature in enumerate(order):
            expected[feature] += (
                coalition_value(order[: i + 1]) - coalition_value(order[:i])
            ) / math.factorial(5)
    np.testing.assert_allclose(
        shapley.contributions(leaves, row[None])[0], expected, atol=1e-12
    )


def test_batch_contributions_are_computed_once_per_pattern_and_match_single_rows():
    rng = np.random.default_rng(3)
    leaves = []
    for depth in range(5):
        lower, upper, cover_fractions = rng.random((3, depth))
        leaves.append(
            shapley.Leaf(
                rng.normal(),
                rng.permutation(5)[:depth],
                lower - 0.7,
                upper,
                cover_fractions,
            )
        )
    rows = rng.random((200, 5))
    with patch.object(shapley, "_effects", wraps=shapley._effects) as effects_spy:
        batched = shapley.contributions(leaves, rows)
    assert [call.args[1].shape[1] for call in effects_spy.call_args_list] == [
        1,
        2,
        4,
        8,
        16,
    ]
    np.testing.assert_allclose(
        batched,
        [shapley.contributions(leaves, row[None])[0] for row in rows],
        atol=1e-12,
    )


def test_model_without_splits_is_clipped_at_zero_and_has_zero_contributions(spark):
    scorer = PropScorer.fit(make_daily_game_logs(spark, [-2] * 12), FAST_SCORING_CONFIG)
    quote = scorer.score(make_lines_df(spark, (99, "points", 0.5))).first()
    assert (quote.projected_mean, quote.points_prev, quote.prob_under) == (0, None, 1)
    assert set(compute_feature_importances(spark, scorer.model).values()) == {0}
    explained = with_contributions(scorer.next_game_features, scorer.model).first()
    assert (
        explained.base_value,
        {effect.contribution for effect in explained.contributions},
    ) == (-2, {0})


def test_residual_correction_is_scaled_by_learning_rate(spark):
    columns = [
        "id AS player_id",
        "0 AS games_played_entering",
        "id % 2 AS a",
        "id div 200 AS b",
    ]
    df = spark.range(400).selectExpr(*columns)
    settings = TreeSettings(trees=2, max_depth=1, row_sample=1, feature_sample=1)
    config = ScoringConfig(feature_columns=("a", "b"), tree_settings=settings)
    model = BoostedModel.fit(df.selectExpr("*", "10 * a + 2 * b AS points"), config)
    # The first tree splits on a, and leaves a residual of 1 where b is 1.
    assert model.project(
        df.where("a = 0 AND b = 1")
    ).first().projected_mean == pytest.approx(1.03)


def test_truncated_ensemble_matches_model_trained_with_fewer_trees(spark, small_dir):
    df = build_training_rows(spark.read.parquet(f"{small_dir}/game_logs.parquet"))
    small, large = (
        replace(FAST_TREE_SETTINGS, trees=num_trees, partitions=3)
        for num_trees in (3, 5)
    )
    small_model, large_model = (
        BoostedModel.fit(df, ScoringConfig(tree_settings=params))
        for params in (small, large)
    )
    assert_same_rows(large_model.first_trees(3).project(df), small_model.project(df))
    assert stage_with_sampling_key(df, ["points"], small).rdd.getNumPartitions() == 3


def test_fit_does_not_depend_on_row_order(spark):
    train_df = build_training_rows(make_two_player_logs(spark), FAST_SCORING_CONFIG)
    model, shuffled_model = (
        BoostedModel.fit(df, FAST_SCORING_CONFIG)
        for df in (train_df, train_df.repartition(5))
    )
    assert_same_rows(model.project(train_df), shuffled_model.project(train_df))


def test_configured_features_are_required_in_logs_and_board(spark):
    config = ScoringConfig(
        model_type="boosted",
        tree_settings=FAST_TREE_SETTINGS,
        feature_columns=("points_prev", "rest", "home"),
    )
    with pytest.raises(ValueError, match="home, rest$"):
        PropScorer.fit(make_two_player_logs(spark), config)
    extra_features = {"home": F.lit(1), "rest": F.lit(2.0)}
    scorer = PropScorer.fit(
        make_two_player_logs(spark).withColumns(extra_features), config
    )
    board_df = make_lines_df(spark, (1, "points", 9.5))
    assert scorer.score(board_df.withColumns(extra_features)).first().projected_mean > 0
    with pytest.raises(ValueError, match="home, rest$"):
        scorer.score(board_df)
    with pytest.raises(ValueError, match="no usable training rows"):
        PropScorer.fit(
            make_two_player_logs(spark).withColumns(
                extra_features | {"rest": F.lit(math.nan)}
            ),
            config,
        )
