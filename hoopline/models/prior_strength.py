"""Estimate each stat's prior strength, in league-average games, by maximum marginal likelihood."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from hoopline.config import COUNT_STATS, MIN_HISTORY_GAMES
from hoopline.functions.columns import with_sql_columns, aliased_exprs
from hoopline.functions.distributions import digamma, log_gamma
from hoopline.operators.careers import number_games
from hoopline.sources.tables import create_small_dataframe
from hoopline.sources.workspace import materialize

WEIGHT_RANGE = (0.01, 1000.0)

_GRID_STEPS = 32
_REFINEMENTS = 2

# Per-player gamma-Poisson log likelihood at weight k, and its derivative with respect to k.
_LOG_LIKELIHOOD_SQL = f"""{log_gamma("posterior")} - {log_gamma("prior")} + prior * ln(k) - posterior * ln(k + games)"""
_GRADIENT_SQL = f"""league_mean * ({digamma("posterior")} - {digamma("prior")} - log1p(games / k))
    + (league_mean * games - total) / (k + games)"""


def fit_prior_strength(
    logs: DataFrame, stats: Sequence[str] = COUNT_STATS
) -> DataFrame:
    """Fit the ``shrinkage_games`` weight that maximises the likelihood of the player totals for each stat.

    Players with the same game count and total are aggregated. A coarse grid search brackets the global
    maximum for all stats in one pass, then finer grids locate the root of the gradient.
    """
    player_counts = materialize(
        number_games(logs.filter("player_id IS NOT NULL"), stats)
        .filter(f"games_played_entering >= {MIN_HISTORY_GAMES}")
        .unpivot("player_id", list(stats), "stat", "value")
        .filter("value >= 0")
        .groupBy("player_id", "stat")
        .agg(*aliased_exprs(games="count(*)", total="sum(double(value))"))
        .groupBy("stat", "games", "total")
        .agg(*aliased_exprs(players="count(*)"))
    )
    league_stats = (
        player_counts.groupBy("stat")
        .agg(
            *aliased_exprs(
                players="sum(players)",
                league_mean="sum(players * total) / sum(players * games)",
            )
        )
        .filter("league_mean > 0")
        .collect()
    )
    weights = _search_best_weights(
        player_counts, {row.stat: row.league_mean for row in league_stats}
    )
    rows = [(*row, weights[row.stat]) for row in league_stats]
    schema = "stat string, players bigint, league_mean double, shrinkage_games double"
    return create_small_dataframe(logs.sparkSession, rows, schema)


def _search_best_weights(
    player_counts: DataFrame, league_means: Mapping[str, float]
) -> dict[str, float]:
    """Grid search the weights in log space, narrowing each stat's bracket on every pass."""
    brackets = {stat: tuple(map(math.log, WEIGHT_RANGE)) for stat in league_means}
    for stat, (grid, log_likelihood) in _sum_on_grid(
        player_counts, league_means, brackets, _LOG_LIKELIHOOD_SQL
    ).items():
        peak_index = int(log_likelihood.argmax())
        brackets[stat] = (
            grid[max(peak_index - 1, 0)],
            grid[min(peak_index + 1, _GRID_STEPS)],
        )
    weights = {}
    for _ in range(_REFINEMENTS):
        for stat, (grid, gradient) in _sum_on_grid(
            player_counts, league_means, brackets, _GRADIENT_SQL
        ).items():
            right = int(np.clip((gradient > 0).sum(), 1, _GRID_STEPS))
            brackets[stat] = grid[right - 1], grid[right]
            if gradient[right - 1] > 0 >= gradient[right]:
                log_weight = np.interp(
                    0, -gradient[right - 1 : right + 1], brackets[stat]
                )
            else:
                log_weight = grid[right] if gradient[right] > 0 else grid[right - 1]
            weights[stat] = float(np.clip(math.exp(log_weight), *WEIGHT_RANGE))
    return weights


def _sum_on_grid(
    player_counts: DataFrame,
    league_means: Mapping[str, float],
    brackets: Mapping[str, Sequence[float]],
    term_sql: str,
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Return a uniform log-weight grid over each stat's bracket and ``term_sql`` summed over players at each point."""
    grids = {
        stat: np.linspace(*bracket, _GRID_STEPS + 1)
        for stat, bracket in brackets.items()
    }
    rows = [
        (stat, league_means[stat], np.exp(grid).tolist())
        for stat, grid in grids.items()
    ]
    grid_df = create_small_dataframe(
        player_counts.sparkSession,
        rows,
        "stat string, league_mean double, weights array<double>",
    )
    grid_points = player_counts.join(grid_df, "stat").selectExpr(
        "*", "posexplode(weights) AS (step, k)"
    )
    terms = with_sql_columns(
        grid_points, prior="k * league_mean", posterior="k * league_mean + total"
    )
    sums = sorted(
        terms.groupBy("stat", "step")
        .agg(*aliased_exprs(value=f"sum(players * ({term_sql}))"))
        .collect()
    )
    return {
        stat: (grid, np.array([row.value for row in sums if row.stat == stat]))
        for stat, grid in grids.items()
    }
