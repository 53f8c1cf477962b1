"""Tests that joint stake sizing matches known optima and accounts for correlation between bets."""

import numpy as np
import pandas as pd
import pytest

from hoopline.functions import portfolio
from hoopline.functions.portfolio import (
    CorrelationFactors,
    optimize_stakes,
    simulate_returns,
)
from hoopline.models.joint_stakes import estimate_correlation_factors, size_bets_jointly
from hoopline.plans.betting import joint_game_stakes
from hoopline.sources.tables import create_small_dataframe
from tests.support import assert_same_rows

BET_SCHEMA = """game_id bigint, player_id bigint, team string, stat_index bigint, quote_id bigint, side string,
    odds bigint, prob_win double, prob_lose double, ev double"""


def make_even_money_bets(spark, *bets):
    """Build a DataFrame of even-money bets from (game_id, player_id, team, stat_index, prob_win) tuples."""
    rows = [
        (*bet, quote_id, "over", 100, prob_win, 1 - prob_win, 2 * prob_win - 1)
        for quote_id, (*bet, prob_win) in enumerate(bets)
    ]
    return create_small_dataframe(spark, rows, BET_SCHEMA)


def test_correlation_reduces_total_stake(spark):
    stat_correlations = np.array([[1, 0.95, 0], [0.95, 1, 0], [0, 0, 1.0]])
    factors = CorrelationFactors.from_correlations(
        stat_correlations, teammates=np.diag([0, 0, 0.95])
    )
    cases = {
        "two lines on one stat": [(1, "AAA", 0), (1, "AAA", 0)],
        "related stats": [(1, "AAA", 0), (1, None, 1)],
        "teammates": [(1, "AAA", 2), (2, "AAA", 2)],
        "opponents": [(1, "AAA", 2), (2, "BBB", 2)],
        "alone": [(1, None, 0)],
    }
    bets_df = make_even_money_bets(
        spark,
        *(
            (game_id, *bet, 0.6)
            for game_id, case in enumerate(cases.values())
            for bet in case
        ),
    )
    stake_by_game = dict(
        size_bets_jointly(bets_df, factors, budget=0.9)
        .groupBy("game_id")
        .sum("game_fraction")
        .collect()
    )
    stake_by_case = {name: stake_by_game[game_id] for game_id, name in enumerate(cases)}

    assert (
        stake_by_case["alone"],
        stake_by_case["two lines on one stat"],
    ) == pytest.approx((0.2, 0.2), abs=0.002)
    assert (
        0.2 < stake_by_case["related stats"] < 0.25
        and 0.2 < stake_by_case["teammates"] < 0.25
    )
    assert stake_by_case["opponents"] == pytest.approx(0.385, abs=0.03)


def test_optimized_stakes_match_or_beat_grid_search():
    returns = np.where(
        np.random.default_rng(1).random((3, 500)) < [[0.7], [0.6], [0.3]], 1.2, -1.0
    )
    grid = np.stack(np.meshgrid(*[np.linspace(0, 0.4, 21)] * 3), axis=-1).reshape(-1, 3)
    best_grid_growth = (
        np.log1p(grid[grid.sum(axis=1) <= 0.4] @ returns).mean(axis=1).max()
    )
    stakes = optimize_stakes(returns, budget=0.4)
    assert stakes.min() >= 0 and stakes.sum() <= 0.4 + 1e-12
    assert np.log1p(stakes @ returns).mean() >= best_grid_growth - 1e-6


def test_simulated_returns_preserve_expected_value_at_extreme_probabilities():
    bet_data = {
        "prob_win": [1 - 1e-7, 1e-5, 0.4321],
        "prob_lose": [1e-7, 1 - 1e-5, 0.4],
        "payout": [0.1, 2e5, 1.0],
    }
    bets_pdf = pd.DataFrame(bet_data).assign(
        side=["over", "under", "under"], stat_index=0, team_seed=1, player_seed=2
    )
    returns = simulate_returns(
        bets_pdf, CorrelationFactors.from_correlations(np.eye(1), np.zeros((1, 1)))
    )
    assert returns.mean(axis=1) == pytest.approx(
        list(bets_pdf.prob_win * bets_pdf.payout - bets_pdf.prob_lose), abs=1e-12
    )


def test_optimize_stakes_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(portfolio, "_MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        optimize_stakes(np.array([[1.0, 1.0, -1.0]]), budget=0.9)


def test_batched_sizing_matches_unbatched_growth(spark):
    same_stat_bets = [(1, 0, "AAA", 0, 0.6 - line / 1000) for line in range(10)]
    independent_bets = [(1, player_id, "BBB", 0, 0.53) for player_id in range(1, 10)]
    bets_df = make_even_money_bets(
        spark, *same_stat_bets, *independent_bets, (2, 1, "CCC", 0, 0.6)
    )
    factors = CorrelationFactors.from_correlations(np.eye(1), np.zeros((1, 1)))

    def compute_growth_by_game(batch_size):
        return dict(
            size_bets_jointly(bets_df, factors, batch_size=batch_size)
            .select("game_id", "game_growth")
            .collect()
        )

    assert compute_growth_by_game(5) == pytest.approx(
        compute_growth_by_game(100), abs=1e-4
    )


def test_estimates_known_correlations_from_game_logs(spark):
    def build_noise_sql(*keys):
        return f"pmod(xxhash64({', '.join(keys)}), 11)"

    players_df = spark.range(20_000).selectExpr(
        "id AS log_id", "id div 5 AS game_id", "id % 5 AS player_id"
    )
    logs_df = players_df.selectExpr(
        "*",
        "'AAA' AS team",
        "30 AS minutes",
        f"{build_noise_sql('game_id')} + {build_noise_sql('log_id', '1')} AS points",
        f"{build_noise_sql('log_id', '1')} AS threes",
    )
    factors = estimate_correlation_factors(logs_df, ["points", "threes"])
    teammate_correlations = factors.team @ factors.team
    np.testing.assert_allclose(teammate_correlations, [[0.5, 0], [0, 0]], atol=0.03)
    np.testing.assert_allclose(
        teammate_correlations + factors.own @ factors.own,
        [[1, 0.707], [0.707, 1]],
        atol=0.03,
    )


def test_joint_game_stakes_are_within_bankroll_and_deterministic(
    spark, awkward_dir, tmp_path
):
    stakes = joint_game_stakes(spark, awkward_dir, str(tmp_path)).toArrow()
    rejection_reasons = {
        row.reason for row in spark.read.parquet(f"{tmp_path}/left_out").collect()
    }
    assert rejection_reasons >= {
        "implausible_line",
        "implausible_odds",
        "no_game_id",
        "no_rate",
        "other_market",
    }
    bets_pdf = stakes.to_pandas()
    assert not bets_pdf.empty and not bets_pdf.duplicated(["quote_id", "side"]).any()
    assert (bets_pdf[["ev", "stake_share", "game_growth"]] > 0).all(
        axis=None
    ) and bets_pdf.line.between(0, 100).all()
    assert (
        bets_pdf.stake_share.sum() <= 1 + 1e-9
        and bets_pdf.groupby("game_id").game_fraction.sum().max() <= 0.5 + 1e-9
    )
    assert_same_rows(joint_game_stakes(spark, awkward_dir), stakes)
