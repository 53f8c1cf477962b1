"""Growth-optimal (Kelly) stake sizing for a bounded batch of bets on one game."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd

NUM_SCENARIOS = 2048

_TOLERANCE = 1e-6
_MAX_STEPS = 5000


class CorrelationFactors(NamedTuple):
    """Factor loadings that map independent team and player noise to a player's correlated stats."""

    team: np.ndarray
    own: np.ndarray

    @classmethod
    def from_correlations(
        cls, same_player: np.ndarray, teammates: np.ndarray
    ) -> CorrelationFactors:
        team = _covariance_sqrt(teammates)
        return cls(team, _covariance_sqrt(same_player - team @ team))


def _covariance_sqrt(covariance: np.ndarray) -> np.ndarray:
    """Return the symmetric square root of the nearest positive semidefinite matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return eigenvectors * np.sqrt(eigenvalues.clip(min=0)) @ eigenvectors.T


def simulate_returns(bets: pd.DataFrame, factors: CorrelationFactors) -> np.ndarray:
    """Simulate the profit per unit stake for each bet (rows) and scenario (columns) under a Gaussian copula.

    Noise is seeded by team and player, so every task generates the same scenarios. Each stat's scenarios are
    ranked so that they represent equal-probability strata. A stratum that spans an outcome boundary gets its
    mean profit, which preserves every bet's exact expected value even when an outcome is very unlikely.
    """

    @cache
    def sample_noise(seed: int) -> np.ndarray:
        return np.random.default_rng(seed).standard_normal(
            (len(factors.own), NUM_SCENARIOS)
        )

    stat_indices = bets["stat_index"].to_numpy()
    ranks = np.empty((len(bets), NUM_SCENARIOS))
    for (team_seed, player_seed), row_indices in bets.groupby(
        ["team_seed", "player_seed"]
    ).indices.items():
        latent = factors.team @ sample_noise(team_seed) + factors.own @ sample_noise(
            player_seed
        )
        ranks[row_indices] = latent.argsort().argsort()[stat_indices[row_indices]]
    outcome_ranks = np.where(
        bets[["side"]] == "under", NUM_SCENARIOS - 1 - ranks, ranks
    )
    loss_fraction = (
        bets[["prob_lose"]].to_numpy() * NUM_SCENARIOS - outcome_ranks
    ).clip(0, 1)
    win_fraction = (
        bets[["prob_win"]].to_numpy() * NUM_SCENARIOS
        - (NUM_SCENARIOS - 1 - outcome_ranks)
    ).clip(0, 1)
    return win_fraction * bets[["payout"]].to_numpy() - loss_fraction


def compute_growth_gradient(returns: np.ndarray, wealth: np.ndarray) -> np.ndarray:
    """Return the gradient of expected log wealth with respect to the stakes."""
    return returns @ (1 / wealth) / len(wealth)


def optimize_stakes(returns: np.ndarray, budget: float) -> np.ndarray:
    """Find the non-negative stakes that maximise expected log wealth and sum to at most ``budget``.

    Uses projected gradient ascent with Barzilai-Borwein step sizes. The objective is concave, so the
    gradient bounds the optimality gap, and iteration stops once that bound is below the tolerance.
    """
    stakes = np.zeros(len(returns))
    wealth = np.ones(returns.shape[1])
    gradient = compute_growth_gradient(returns, wealth)
    step_size = 1.0
    objective_history = [0.0]
    for _ in range(_MAX_STEPS):
        if budget * max(gradient.max(), 0) - gradient @ stakes < _TOLERANCE:
            return stakes
        stake_delta = (
            _project_onto_budget(stakes + step_size * gradient, budget) - stakes
        )
        wealth_delta = stake_delta @ returns
        while np.log(wealth + wealth_delta).mean() < min(objective_history[-10:]):
            stake_delta = stake_delta / 2
            wealth_delta = wealth_delta / 2
        stakes = stakes + stake_delta
        wealth = wealth + wealth_delta
        prev_gradient = gradient
        gradient = compute_growth_gradient(returns, wealth)
        step_size = np.clip(
            stake_delta
            @ stake_delta
            / max(stake_delta @ (prev_gradient - gradient), 1e-300),
            1e-9,
            1e6,
        )
        objective_history.append(np.log(wealth).mean())
    raise RuntimeError(f"the stakes did not converge in {_MAX_STEPS} steps")


def _project_onto_budget(stakes: np.ndarray, budget: float) -> np.ndarray:
    """Return the nearest non-negative stakes that sum to at most ``budget``."""
    thresholds = (np.sort(stakes)[::-1].cumsum() - budget) / np.arange(
        1, len(stakes) + 1
    )
    return np.maximum(stakes - max(thresholds.max(), 0), 0)
