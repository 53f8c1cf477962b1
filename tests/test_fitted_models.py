"""Tests that iteratively fitted models converge to the optimum of their objective."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from hoopline.models.prior_strength import fit_prior_strength
from hoopline.models.ratings import rate_players_and_opponents
from hoopline.models.recalibration import Recalibration
from hoopline.models.regression import COUNT_MODEL_INPUTS
from hoopline.plans import (
    backtest,
    backtest_sql,
    common_sql,
    features,
    features_sql,
    projections,
)
from hoopline.sources.workspace import stage
from tests.samples import make_daily_game_logs
from tests.support import assert_same_rows, executed_plan, run_sql


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_ratings_satisfy_fixed_point_equations(spark, folder):
    valid_filter = "player_id IS NOT NULL AND opponent IS NOT NULL AND points >= 0"
    games = run_sql(
        folder,
        f"SELECT player_id, opponent, points FROM game_logs WHERE {valid_filter}",
    ).to_pandas()
    ratings = projections.player_opponent_ratings(spark, folder).collect()
    factors = {
        "player_id": {
            row.player_id: row.factor for row in ratings if row.kind == "player"
        },
        "opponent": {
            row.opponent: row.factor for row in ratings if row.kind == "opponent"
        },
    }
    assert sum(row.log_rows for row in ratings) == 2 * len(games)
    for key, other_key in (("player_id", "opponent"), ("opponent", "player_id")):
        sums = (
            games.assign(faced=games[other_key].map(factors[other_key]))
            .groupby(key)[["points", "faced"]]
            .sum()
        )
        expected = (sums.points / games.points.mean() + 6) / (sums.faced + 6)
        assert factors[key] == pytest.approx(expected.to_dict(), abs=1e-9)


def test_rating_iterations_do_not_broadcast_factors(spark, monkeypatch):
    plans = []

    def capture_plan_and_stage(df):
        plans.append(executed_plan(df))
        return stage(df)

    monkeypatch.setattr("hoopline.models.ratings.stage", capture_plan_and_stage)
    assert (
        rate_players_and_opponents(
            make_daily_game_logs(spark, [10, 14, 9], [3, 5])
        ).count()
        == 3
    )
    assert any("Join" in plan for plan in plans) and not any(
        "Broadcast" in plan for plan in plans
    )


def test_ratings_are_empty_without_positive_points(spark):
    assert rate_players_and_opponents(
        make_daily_game_logs(spark, [0, 0], [None, -1])
    ).isEmpty()


def test_shrinkage_strength_maximises_the_likelihood(spark, folder):
    fits = projections.fit_shrinkage_strength(spark, folder).collect()
    assert len(fits) == 4
    for stat, player_count, league_mean, best_k in fits:
        totals = run_sql(
            folder,
            f"""SELECT count(*) AS games, sum({stat})::BIGINT AS total FROM ({common_sql.CAREERS})
            WHERE games_played_entering >= 3 AND {stat} >= 0 AND player_id IS NOT NULL GROUP BY player_id""",
        ).to_pandas()
        assert (player_count, league_mean) == pytest.approx(
            (len(totals), totals.total.sum() / totals.games.sum())
        )
        grid = [best_k * 0.99999, best_k * 1.00001, *np.geomspace(0.01, 1000, 30)]
        assert log_likelihood(best_k, league_mean, totals) >= max(
            log_likelihood(k, league_mean, totals) for k in grid
        )


def log_likelihood(prior_strength, league_mean, totals):
    prior_shape = prior_strength * league_mean
    log_normalizer = prior_shape * math.log(prior_strength) - math.lgamma(prior_shape)
    return math.fsum(
        log_normalizer
        + math.lgamma(prior_shape + total)
        - (prior_shape + total) * math.log(prior_strength + games)
        for games, total in zip(totals.games, totals.total)
    )


def test_shrinkage_strength_is_clamped_to_search_bounds(spark):
    def fit_strengths(*careers):
        return [
            row.shrinkage_games
            for row in fit_prior_strength(
                make_daily_game_logs(spark, *careers), ["points"]
            ).collect()
        ]

    assert fit_strengths([5] * 9, [5] * 12) == pytest.approx([1000])
    assert fit_strengths([0] * 9, [0] * 9, [900] * 9) == pytest.approx([0.01])
    assert fit_strengths([0] * 9) == []


def fit_glm_newton(
    design, outcome, inverse_link, variance, penalty, initial_coefficients
):
    coefficients = np.array(initial_coefficients, dtype=float)
    for _ in range(100):
        fitted = inverse_link(design @ coefficients)
        hessian = design.T * variance(fitted) @ design + np.diag(penalty)
        coefficients += np.linalg.solve(
            hessian, design.T @ (outcome - fitted) - penalty * coefficients
        )
    return coefficients


def test_poisson_regression_finds_maximum_likelihood_coefficients(
    spark, folder, tmp_path
):
    rows = run_sql(
        folder, f"FROM ({features_sql.TRAINING_MATRIX}) WHERE points >= 0"
    ).to_pandas()
    design = np.column_stack(
        [np.ones(len(rows)), np.log1p(rows[list(COUNT_MODEL_INPUTS)].clip(lower=0))]
    )
    expected = fit_glm_newton(
        design,
        rows.points.to_numpy(),
        np.exp,
        lambda rate: rate,
        np.zeros(5),
        [2, 0, 0, 0, 0],
    )

    terms = projections.poisson_regression(
        spark, folder, str(tmp_path / "model")
    ).collect()

    assert [term.coefficient for term in terms] == pytest.approx(expected, abs=1e-7)
    assert {term.train_rows for term in terms} == {len(rows)}
    features_df = features.next_game_features(spark, folder)
    assert (
        PipelineModel.load(str(tmp_path / "model"))
        .transform(features_df)
        .where("projected_mean <= 0")
        .isEmpty()
    )


def test_recalibration_trains_on_earlier_seasons_only(spark, folder, tmp_path):
    quotes = run_sql(
        folder,
        f"""SELECT quote_id, y, least(greatest(p, 0.001), 0.999) AS raw, year(game_start) >= 2025 AS later
        FROM ({backtest_sql.DECIDED_CLOSING_QUOTES}) ORDER BY quote_id""",
    ).to_pandas()
    design = np.column_stack(
        [np.ones(len(quotes)), np.log(quotes.raw / (1 - quotes.raw))]
    )

    def logistic(value):
        return 1 / (1 + np.exp(-value))

    is_train = ~quotes.later
    coefs = fit_glm_newton(
        design[is_train],
        quotes.y[is_train].to_numpy(),
        logistic,
        lambda p: p * (1 - p),
        np.arange(2),
        [0, 0],
    )

    result_df = backtest.recalibrate_probabilities(
        spark, folder, str(tmp_path / "model")
    )

    rows = result_df.orderBy("quote_id").toPandas()
    assert list(rows.quote_id) == list(quotes.quote_id[quotes.later])
    np.testing.assert_allclose(
        rows.calibrated_prob, logistic(design[quotes.later] @ coefs), rtol=0, atol=1e-9
    )
    rescored_df = Recalibration.load(spark, str(tmp_path / "model")).apply(
        result_df.drop("calibrated_prob")
    )
    assert_same_rows(rescored_df, result_df)


def test_recalibration_requires_both_classes(spark):
    assert (
        Recalibration.fit(
            spark.createDataFrame([(0.4, True), (0.7, True)], ["raw_prob", "went_over"])
        )
        is None
    )


def test_recalibration_stays_finite_under_perfect_separation(spark):
    train_df = spark.createDataFrame(
        [(0.001, False)] * 500 + [(0.999, True)], ["raw_prob", "went_over"]
    )
    calibrated_df = Recalibration.fit(train_df).apply(train_df)
    assert calibrated_df.selectExpr("sum(calibrated_prob)").first()[0] == pytest.approx(
        1, abs=1e-9
    )
