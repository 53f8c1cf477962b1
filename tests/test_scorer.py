"""Tests for PropScorer fitting and scoring against hand-computed values."""

import math

import pytest
from pyspark.sql import functions as F

from hoopline import PropScorer, ScoringConfig, TreeSettings
from hoopline.operators.pricing import PROJECTION_COLUMNS, VALUE_COLUMNS
from tests.samples import (
    make_daily_game_logs,
    make_lines_df,
    make_prices_df,
    make_two_player_logs,
)
from tests.support import assert_same_rows, column


@pytest.fixture(scope="module")
def scorer(spark):
    return PropScorer.fit(make_two_player_logs(spark))


@pytest.mark.parametrize(
    ("min_history", "expected"),
    [
        (
            1,
            [
                (
                    2,
                    12.333333,
                    0.214482,
                    0,
                    0.785518,
                    2.833333,
                    0.487805,
                    0.610311,
                    0.555556,
                    -0.613932,
                ),
                (
                    1,
                    14.666667,
                    0.695739,
                    0,
                    0.304261,
                    -1.833333,
                    0.523810,
                    -0.419139,
                    0.523810,
                    0.328230,
                ),
            ],
        ),
        (
            3,
            [
                (
                    2,
                    15.285714,
                    0.061109,
                    0,
                    0.938891,
                    5.785714,
                    0.487805,
                    0.924727,
                    0.555556,
                    -0.890005,
                ),
                (
                    1,
                    16.714286,
                    0.495460,
                    0,
                    0.504540,
                    0.214286,
                    0.523810,
                    -0.036786,
                    0.523810,
                    -0.054123,
                ),
            ],
        ),
    ],
)
def test_scored_quotes_are_sorted_by_descending_edge(spark, min_history, expected):
    board_df = make_prices_df(
        spark, (1, "points", 16.5, -110, -110), (2, "points", 9.5, 105, -125)
    )
    scored_df = PropScorer.fit(
        make_two_player_logs(spark), ScoringConfig(min_history_games=min_history)
    ).score(board_df)
    rows = scored_df.select("player_id", *PROJECTION_COLUMNS, *VALUE_COLUMNS).collect()
    assert [tuple(row) for row in rows] == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def test_only_the_configured_market_is_scored(spark, scorer):
    board_df = make_lines_df(
        spark,
        (1, "points", 16.5),
        (1, "rebounds", 4.5),
        (1, "Points", 3.5),
        (1, "player_points", 2.5),
    )
    assert column(scorer.score(board_df), "line") == [16.5]
    custom_market_scorer = PropScorer.fit(
        make_two_player_logs(spark), ScoringConfig(market="player_points")
    )
    assert column(custom_market_scorer.score(board_df), "line") == [2.5]


def test_value_columns_depend_on_available_odds(spark, scorer):
    board_df = make_prices_df(spark, (1, "points", 16.5, None, -110))
    assert (
        scorer.score(board_df.drop("over_odds", "under_odds")).columns[-1]
        == "edge_to_line"
    )
    assert scorer.score(board_df.drop("over_odds")).columns[-3:] == [
        "edge_to_line",
        "implied_prob_under",
        "ev_under",
    ]
    quote = scorer.score(board_df).first()
    assert (quote.implied_prob_over, quote.ev_over) == (None, None)
    assert quote.implied_prob_under == pytest.approx(110 / 210)


def test_players_without_a_rate_fall_back_to_league_mean(spark):
    scorer = PropScorer.fit(
        make_daily_game_logs(spark, [1, 1, 1, 10, 20], [50, 50, 50], [None] * 7)
    )
    board_df = make_lines_df(
        spark, *((player_id, "points", 9.5) for player_id in (None, 2, 3, 99))
    )
    scored_df = scorer.score(board_df)
    assert column(scored_df, "projected_mean", "player_id") == [15, 15, 6 * 15 / 10, 15]
    assert column(scored_df, "games_played_entering", "player_id") == [None, 3, 7, None]


def test_preserves_board_columns_and_overwrites_output_columns(spark, scorer):
    extra_columns = {
        "team": F.lit("own"),
        "games": F.lit(7),
        "book.name": F.lit("x"),
        "projected_mean": F.lit(-1.0),
    }
    quote = scorer.score(
        make_lines_df(spark, (1, "points", 16.5)).withColumns(extra_columns)
    ).first()
    assert (quote.team, quote.team_hist, quote.games, quote["book.name"]) == (
        "own",
        "NYL",
        7,
        "x",
    )
    assert quote.projected_mean == pytest.approx(117 / 7)


def test_invalid_quotes_are_rejected_and_reported(spark, scorer, caplog):
    board_df = make_prices_df(
        spark,
        (1, "points", 16.5, 50, None),
        (2, "points", None, 0, 0),
        (3, "points", math.nan, -110, -110),
        (4, "points", -math.inf, -110, -110),
        (5, "points", 1.5, 0, 0),
        (6, "points", 1.5, None, 0),
    )
    assert column(scorer.score(board_df), "player_id") == [1]
    assert (
        "2 non_finite_line, 1 null_line, 1 zero_over_odds, 1 zero_under_odds"
        in caplog.text
    )
    assert column(scorer.refused(board_df), "player_id", "player_id") == [2, 3, 4, 5, 6]
    with pytest.raises(ValueError, match="cannot be priced"):
        scorer.score(board_df, strict=True)


@pytest.mark.parametrize("target", ["minutes", "pts + reb.", "3pm"])
def test_any_numeric_column_can_be_the_target(spark, target):
    logs_df = make_two_player_logs(spark).withColumn(target, F.col("minutes") * 1.0)
    scorer = PropScorer.fit(
        logs_df, ScoringConfig(target=target, rolling_windows=(2, 2))
    )
    scored_df = scorer.score(make_lines_df(spark, (1, target, 30.0)))
    assert len(set(scored_df.columns)) == len(scored_df.columns)
    assert scored_df.first()[f"{target}_roll2"] == 30
    assert scored_df.first().projected_mean == pytest.approx((32 + 6 * 29) / 7)
    assert scorer.training_features.count() == 8


def test_fit_exposes_both_feature_tables(scorer):
    assert scorer.training_features.count() == 8
    assert scorer.next_game_features.columns[-1] == "minutes_roll10"


@pytest.mark.parametrize("model_type", ["poisson", "boosted"])
def test_save_load_round_trip_preserves_scores(spark, tmp_path, model_type):
    config = ScoringConfig(
        model_type=model_type, rolling_windows=(2,), tree_settings=TreeSettings(trees=2)
    )
    fitted_scorer = PropScorer.fit(make_two_player_logs(spark), config)
    board_df = make_lines_df(spark, (1, "points", 16.5), (9, "points", 4.0))
    fitted_scorer.save(str(tmp_path))
    loaded_scorer = PropScorer.load(spark, str(tmp_path))
    assert loaded_scorer.config == config
    assert_same_rows(loaded_scorer.score(board_df), fitted_scorer.score(board_df))


def test_missing_columns_are_reported_in_sorted_order(spark, scorer):
    with pytest.raises(
        ValueError, match="game_logs lacks required columns: minutes, points, team$"
    ):
        PropScorer.fit(make_two_player_logs(spark).drop("team", "points", "minutes"))
    with pytest.raises(
        ValueError, match="prop_board lacks required columns: line, market$"
    ):
        scorer.score(spark.range(1).toDF("player_id"))


def test_fit_and_score_raise_without_usable_data(spark, scorer):
    with pytest.raises(ValueError, match="no usable training rows"):
        PropScorer.fit(make_two_player_logs(spark), ScoringConfig(min_history_games=4))
    with pytest.raises(ValueError, match="league mean is undefined"):
        PropScorer.fit(make_daily_game_logs(spark, [1, 2, 3, None, None]))
    with pytest.raises(ValueError, match="not numeric"):
        PropScorer.fit(make_two_player_logs(spark), ScoringConfig(target="team"))
    with pytest.raises(ValueError, match="market 'points'"):
        scorer.score(make_lines_df(spark, (1, "rebounds", 4.5)))


@pytest.mark.parametrize(
    "setting",
    [
        {"model_type": "Poisson"},
        {"market": ""},
        {"rolling_windows": (3, 0)},
        {"min_history_games": 0},
        {"shrinkage_games": -1.0},
        {"shrinkage_games": math.nan},
    ],
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        ScoringConfig(**setting)


def test_xgboost_parameters_are_translated_or_rejected():
    xgboost_params = {
        "n_estimators": 50,
        "subsample": 0.5,
        "objective": "reg:squarederror",
    }
    xgboost_params |= {"min_child_weight": 5, "max_bin": 64}
    assert TreeSettings.from_xgboost(xgboost_params) == TreeSettings(
        trees=50, row_sample=0.5, min_leaf_rows=5, max_bins=64
    )
    assert ScoringConfig(model_type="xgboost").uses_trees
    with pytest.raises(ValueError, match="objective, reg_alpha"):
        TreeSettings.from_xgboost(
            {"gamma": 1, "reg_alpha": 1, "objective": "count:poisson"}
        )
