"""Joint player and opponent ratings, each adjusted for the strength of the other.

A game's expected value is the product of the league mean, the player factor and the opponent factor. With one
side fixed, the other is computed by a join and an aggregation, so the two are updated alternately. This alone
converges slowly, because scaling a league's player factors up and its opponent factors down barely changes the fit.
Each iteration therefore starts from the combination of recent iterates that minimises the residual
(Anderson acceleration). Factors use shuffle joins, since a broadcast would route them through the driver
on every iteration; only the inner products of the residuals are collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Observation

from hoopline.config import DEFAULT_TARGET, SHRINKAGE_GAMES
from hoopline.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    quoted,
    sql_double,
)
from hoopline.sources.tables import create_small_dataframe
from hoopline.sources.workspace import cached, stage

_RATINGS_SCHEMA = (
    "kind string, player_id bigint, opponent string, log_rows bigint, factor double"
)
_TOLERANCE = 1e-10
_HISTORY_SIZE = 12
_MAX_STEPS = 200
_MATCHUPS_PER_TASK = 1_000_000


def rate_players_and_opponents(
    logs: DataFrame,
    target: str = DEFAULT_TARGET,
    shrinkage_games: float = SHRINKAGE_GAMES,
) -> DataFrame:
    """Estimate a ``factor`` for each player and opponent, shrunk toward 1 by ``shrinkage_games``."""
    valid_logs = logs.filter(
        f"player_id IS NOT NULL AND opponent IS NOT NULL AND {quoted(target)} >= 0"
    )
    aggregates = aliased_exprs(
        log_rows="count(*)", total=f"sum(double({quoted(target)}))"
    )
    matchups = stage(valid_logs.groupBy("player_id", "opponent").agg(*aggregates))
    league_stats = matchups.agg(
        *aliased_exprs(matchups="count(*)", mean="sum(total) / sum(log_rows)")
    ).first()
    if not league_stats.mean:
        return create_small_dataframe(logs.sparkSession, [], _RATINGS_SCHEMA)
    matchups = with_sql_columns(
        matchups, total=f"total / {sql_double(league_stats.mean)}"
    )
    weight = sql_double(shrinkage_games)
    num_partitions = max(
        logs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(league_stats.matchups / _MATCHUPS_PER_TASK),
    )
    partitioned_by = {
        key: matchups.repartition(num_partitions, key)
        for key in ("player_id", "opponent")
    }

    def update_factors(
        group_key: str, fixed_factors: DataFrame, join_key: str
    ) -> DataFrame:
        """Update one side. Matchups are pre-partitioned by the join key, so only factors and partial sums are shuffled."""
        factor_sql = f"(sum(total) + {weight}) / (sum(log_rows * factor) + {weight})"
        joined = partitioned_by[join_key].join(
            fixed_factors.select(join_key, "factor").hint("shuffle_hash"), join_key
        )
        return joined.groupBy(group_key).agg(
            *aliased_exprs(log_rows="sum(log_rows)", factor=factor_sql)
        )

    with cached(partitioned_by["player_id"]), cached(partitioned_by["opponent"]):
        return stage(
            _run_alternating_updates(
                update_factors, partitioned_by["opponent"].select("opponent").distinct()
            )
        )


def _run_alternating_updates(
    rate: Callable[[str, DataFrame, str], DataFrame], opponents: DataFrame
) -> DataFrame:
    # State per opponent: the next log-factor estimate, plus recent iterates and residuals, newest first.
    empty_history = "cast(array() AS array<double>)"
    state = with_sql_columns(
        opponents, guess="0D", results=empty_history, errors=empty_history
    )
    gram_matrix = np.zeros((0, 0))
    for _ in range(_MAX_STEPS):
        players = rate(
            "player_id", with_sql_columns(state, factor="exp(guess)"), "opponent"
        )
        state, max_residual, gram_matrix = _record_iteration(
            rate("opponent", players, "player_id"), state, gram_matrix
        )
        if max_residual < _TOLERANCE:
            return _union_ratings(rate("player_id", state, "opponent"), state)
        mixing_weights = enumerate(_solve_mixing_weights(gram_matrix))
        state = with_sql_columns(
            state,
            guess=" + ".join(
                f"{sql_double(weight)} * results[{lag}]"
                for lag, weight in mixing_weights
            ),
        )
    raise RuntimeError(f"the ratings did not converge in {_MAX_STEPS} steps")


def _record_iteration(
    ratings: DataFrame, state: DataFrame, gram_matrix: np.ndarray
) -> tuple[DataFrame, float, np.ndarray]:
    """Stage an iteration and return the new state, its maximum absolute residual and the residual Gram matrix."""
    history_size = min(len(gram_matrix) + 1, _HISTORY_SIZE)
    updated = with_sql_columns(
        ratings.join(state.drop("log_rows", "factor").hint("shuffle_hash"), "opponent"),
        results=f"slice(array_prepend(results, ln(factor)), 1, {history_size})",
        errors=f"slice(array_prepend(errors, ln(factor) - guess), 1, {history_size})",
    )
    inner_products = {
        f"product{lag}": f"sum(errors[0] * errors[{lag}])"
        for lag in range(history_size)
    }
    observation = Observation()
    staged = stage(
        updated.observe(
            observation, *aliased_exprs(inner_products, largest="max(abs(errors[0]))")
        )
    )
    metrics = observation.get
    gram_matrix = np.pad(gram_matrix, (1, 0))[:history_size, :history_size]
    gram_matrix[0, :] = gram_matrix[:, 0] = [metrics[name] for name in inner_products]
    return staged, metrics["largest"], gram_matrix


def _solve_mixing_weights(gram_matrix: np.ndarray) -> Sequence[float]:
    """Return weights that sum to 1 and minimise the combined residual. Residuals decay fast, so are normalised first."""
    scale = 1 / np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    weights = scale * np.linalg.solve(cosines, scale)
    return weights / weights.sum()


def _union_ratings(players: DataFrame, opponents: DataFrame) -> DataFrame:
    ratings = with_sql_columns(players, kind="'player'").unionByName(
        with_sql_columns(opponents, kind="'opponent'"), allowMissingColumns=True
    )
    return ratings.select("kind", "player_id", "opponent", "log_rows", "factor")
