"""Joint Kelly sizing of all bets on a game, accounting for correlated outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hoopline.functions import odds, portfolio
from hoopline.functions.columns import with_sql_columns, aliased_exprs, quoted
from hoopline.functions.portfolio import CorrelationFactors
from hoopline.operators.careers import PLAYER_GAME_KEYS
from hoopline.operators.skew import repartition_for_compute, join_lookup
from hoopline.operators.teammates import ROSTER_KEYS, get_appearances
from hoopline.sources.workspace import materialize, stage

_BET_KEY = ["quote_id", "side"]
_MIN_STAKE = 1e-9
_MIN_GAIN = 1e-4
_MAX_PASSES = 100


def estimate_correlation_factors(
    logs: DataFrame, stats: Sequence[str]
) -> CorrelationFactors:
    """Estimate same-player and teammate correlations of ``stats`` from residuals around each player's mean.

    Teammate cross products are the products of roster sums minus the same-player products, which avoids a self-join.
    """
    appearances = materialize(get_appearances(logs, *stats).dropna(subset=list(stats)))
    indexes = range(len(stats))
    index_pairs = list(product(indexes, indexes))
    means = appearances.groupBy("player_id").agg(
        *aliased_exprs({f"mean{i}": f"avg({quoted(stats[i])})" for i in indexes})
    )
    residuals = with_sql_columns(
        join_lookup(appearances, means, ["player_id"]),
        {
            f"off{i}": f"({quoted(stats[i])} - mean{i}) / sqrt(greatest(mean{i}, 0.5D))"
            for i in indexes
        },
    )
    roster_sums = residuals.groupBy(*ROSTER_KEYS).agg(
        *aliased_exprs({f"sum{i}": f"sum(off{i})" for i in indexes}, size="count(*)"),
        *aliased_exprs(
            {f"own{i}_{j}": f"sum(off{i} * off{j})" for i, j in index_pairs}
        ),
    )
    same_player_sql = ", ".join(
        f"try_divide(sum(own{i}_{j}), sum(size))" for i, j in index_pairs
    )
    teammate_sql = ", ".join(
        f"try_divide(sum(sum{i} * sum{j} - own{i}_{j}), sum(size * (size - 1D)))"
        for i, j in index_pairs
    )
    moments = np.array(
        roster_sums.selectExpr(
            f"array({same_player_sql})", f"array({teammate_sql})"
        ).first(),
        dtype=float,
    )
    same_player_cov, teammate_cov = np.nan_to_num(moments).reshape(
        2, len(stats), len(stats)
    )
    same_player_cov += 1e-9 * np.eye(len(stats))
    scale = np.sqrt(np.outer(same_player_cov.diagonal(), same_player_cov.diagonal()))
    # Round off floating-point noise from Spark's nondeterministic summation order so reruns sample the same scenarios.
    return CorrelationFactors.from_correlations(
        (same_player_cov / scale).round(6), (teammate_cov / scale).round(6)
    )


def size_bets_jointly(
    bets: DataFrame,
    correlations: CorrelationFactors,
    budget: float = 0.5,
    batch_size: int = 256,
) -> DataFrame:
    """Return the bets with a positive stake, adding the bankroll ``game_fraction`` that maximises ``game_growth``.

    Bets require ``stat_index`` and ``team`` in addition to ids, odds and probabilities. Each game's total stake is
    capped at ``budget``. To limit task size on heavily quoted games, a task optimises only the currently staked
    bets and the top ``batch_size`` candidates. The remaining bets are evaluated in parallel, and the game is
    re-optimised until none of them would increase growth.
    """
    if not 0 < budget < 1:
        raise ValueError("budget must be between 0 and 1")
    candidates = _prepare_bets(materialize(bets), batch_size)
    large_game_bets = candidates.where("chunks > 1")
    staked = _size_each_game(
        _select_top_bets(with_sql_columns(candidates, slope="ev"), batch_size),
        correlations,
        budget,
    )
    if not large_game_bets.isEmpty():
        staked = _optimize_with_overflow_bets(
            staked, large_game_bets, correlations, budget, batch_size
        )
    return staked.select(*bets.columns, "game_fraction", "game_growth")


def _prepare_bets(bets: DataFrame, batch_size: int) -> DataFrame:
    """Add payouts and random seeds, and hash each game's bets into chunks of about ``batch_size``."""
    teams = bets.groupBy(*PLAYER_GAME_KEYS).agg(
        *aliased_exprs(plays_for="coalesce(max(team), string(player_id))")
    )
    chunk_counts = bets.groupBy("game_id").agg(
        *aliased_exprs(chunks=f"ceil(count(*) / {batch_size})")
    )
    prepared = with_sql_columns(
        join_lookup(
            join_lookup(bets, teams, PLAYER_GAME_KEYS), chunk_counts, ["game_id"]
        ),
        payout=odds.payout("odds"),
        team_seed="shiftrightunsigned(xxhash64(game_id, plays_for), 1)",
        player_seed="shiftrightunsigned(xxhash64(game_id, player_id), 1)",
        chunk="pmod(xxhash64(quote_id), chunks)",
    )
    return materialize(prepared.drop("plays_for"))


def _select_top_bets(bets: DataFrame, limit: int) -> DataFrame:
    ranked = with_sql_columns(
        bets,
        place="row_number() OVER (PARTITION BY game_id ORDER BY slope DESC, quote_id, side)",
    )
    return ranked.where(f"place <= {limit}").drop("place", "slope")


def _size_each_game(
    working_set: DataFrame, correlations: CorrelationFactors, budget: float
) -> DataFrame:
    def size_game(game_bets: pd.DataFrame) -> pd.DataFrame:
        game_bets = game_bets.sort_values(_BET_KEY)
        returns = portfolio.simulate_returns(game_bets, correlations)
        stakes = portfolio.optimize_stakes(returns, budget)
        sized = game_bets.assign(
            game_fraction=stakes, game_growth=np.log1p(stakes @ returns).mean()
        )
        return sized[stakes > _MIN_STAKE]

    schema = with_sql_columns(working_set, game_fraction="0D", game_growth="0D").schema
    return stage(
        repartition_for_compute(working_set, "game_id")
        .groupBy("game_id")
        .applyInPandas(size_game, schema)
    )


def _optimize_with_overflow_bets(
    staked: DataFrame,
    large_game_bets: DataFrame,
    correlations: CorrelationFactors,
    budget: float,
    batch_size: int,
) -> DataFrame:
    """Re-optimise the games in ``large_game_bets`` until no unstaked bet would increase growth."""
    converged_dfs = []
    for _ in range(_MAX_PASSES):
        unstaked = stage(
            join_lookup(
                large_game_bets, staked.select(*_BET_KEY), _BET_KEY, "left_anti"
            )
        )
        improving = _find_improving_bets(unstaked, staked, correlations, budget)
        if improving.isEmpty():
            return reduce(DataFrame.union, converged_dfs, staked)
        pending_games = improving.select("game_id").distinct()
        converged_dfs.append(
            join_lookup(staked, pending_games, ["game_id"], "left_anti")
        )
        large_game_bets = stage(
            join_lookup(large_game_bets, pending_games, ["game_id"], "left_semi")
        )
        current_bets = join_lookup(
            staked, pending_games, ["game_id"], "left_semi"
        ).select(*large_game_bets.columns)
        staked = _size_each_game(
            current_bets.union(_select_top_bets(improving, batch_size)),
            correlations,
            budget,
        )
    raise RuntimeError(f"the stakes did not settle in {_MAX_PASSES} passes")


def _find_improving_bets(
    unstaked: DataFrame,
    staked: DataFrame,
    correlations: CorrelationFactors,
    budget: float,
) -> DataFrame:
    """Return unstaked bets whose marginal growth, added as ``slope``, exceeds that of the current allocation."""

    def evaluate_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        stakes = chunk.pop("game_fraction").to_numpy()
        returns = portfolio.simulate_returns(chunk, correlations)
        gradient = portfolio.compute_growth_gradient(returns, 1 + stakes @ returns)
        shadow_price = stakes @ gradient / budget
        return chunk.assign(slope=gradient)[
            (stakes == 0) & (gradient > shadow_price + _MIN_GAIN)
        ]

    keys = ["game_id", "chunk"]
    staked_per_chunk = join_lookup(
        unstaked.select(*keys).distinct(),
        staked.drop("chunk", "game_growth"),
        ["game_id"],
        "inner",
    )
    chunks = repartition_for_compute(
        with_sql_columns(unstaked, game_fraction="0D").unionByName(staked_per_chunk),
        *keys,
    ).groupBy(*keys)
    return stage(
        chunks.applyInPandas(
            evaluate_chunk, with_sql_columns(unstaked, slope="0D").schema
        )
    )
