"""Adjustments to the shrinkage baseline for playing time, opponent strength and overdispersion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from hoopline.config import DEFAULT_TARGET, SHRINKAGE_GAMES
from hoopline.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    quoted,
    sql_double,
)
from hoopline.functions.distributions import gamma_poisson_cdf
from hoopline.models.shrinkage import ShrinkageModel, training_aggregates
from hoopline.operators.careers import (
    validate_logs,
    number_games,
    number_games_from_latest,
)
from hoopline.operators.pricing import with_outcome_probabilities
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import materialize


def project_per_minute(
    logs: DataFrame,
    target: str = DEFAULT_TARGET,
    recent_games: int = 5,
    shrinkage_games: float = SHRINKAGE_GAMES,
) -> DataFrame:
    """Multiply each player's shrunk per-minute rate by recent average minutes, so projections track role changes."""
    validate_logs(logs, target)
    played_filter = f"FILTER (WHERE minutes > 0 AND {quoted(target)} IS NOT NULL)"
    agg_exprs = aliased_exprs(
        games=f"count(*) {played_filter}",
        scored=f"coalesce(sum(double({quoted(target)})) {played_filter}, 0)",
        played=f"coalesce(sum(double(minutes)) {played_filter}, 0)",
        expected_minutes=f"avg(minutes) FILTER (WHERE games_ago <= {recent_games})",
    )
    games = number_games_from_latest(
        logs.filter("player_id IS NOT NULL"), ["minutes", target]
    )
    players = materialize(games.groupBy("player_id").agg(*agg_exprs))
    weight = sql_double(shrinkage_games)
    prior = players.selectExpr(
        *(
            f"{weight} * try_divide(sum({name}), sum(games))"
            for name in ("scored", "played")
        )
    )
    prior_target, prior_minutes = map(sql_double, prior.first())
    rate = f"try_divide(scored + {prior_target}, played + {prior_minutes})"
    return players.select(
        "player_id",
        *aliased_exprs(
            {f"{target}_per_minute": rate}, expected_minutes="expected_minutes"
        ),
        *aliased_exprs(projected_mean=f"{rate} * expected_minutes"),
    )


def project_against_opponents(
    quotes: DataFrame, logs: DataFrame, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Add ``base_mean``, the ``opponent_factor`` of each quote's opponent, and their product ``adjusted_mean``.

    The factor is the ratio of the total an opponent allowed to the expected total of the players it faced,
    shrunk toward 1 using the same number of league-average games as the player rates.
    """
    validate_logs(logs, target)
    agg_exprs = training_aggregates(target)
    games = number_games(logs, ["opponent", target])
    matchups = materialize(
        games.groupBy("player_id", "opponent").agg(*aliased_exprs(agg_exprs))
    )
    player_totals = matchups.groupBy("player_id").agg(
        *aliased_exprs({name: f"sum({name})" for name in agg_exprs})
    )
    model = ShrinkageModel.from_totals(materialize(player_totals)).checked()
    prior = sql_double(model.shrinkage_games * model.league_mean)
    factor = f"try_divide(sum(target_sum) + {prior}, sum(target_count * poisson_mean) + {prior})"
    rates = model.rates.select("player_id", "poisson_mean")
    factors = (
        join_lookup(matchups, rates, ["player_id"], match_nulls=True)
        .groupBy("opponent")
        .agg(*aliased_exprs(factor=factor))
    )
    projections = model.project(quotes).withColumnRenamed("projected_mean", "base_mean")
    return with_sql_columns(
        join_lookup(projections, factors, ["opponent"]),
        opponent_factor="coalesce(factor, 1D)",
        adjusted_mean="base_mean * coalesce(factor, 1D)",
    ).drop("factor")


def estimate_pooled_dispersion(logs: DataFrame, target: str = DEFAULT_TARGET) -> float:
    """Estimate the pooled within-player variance-to-mean ratio over games played, with a lower bound of 1."""
    return estimate_pooled_dispersions(logs, [target])[target]


def estimate_pooled_dispersions(
    logs: DataFrame, stats: Sequence[str]
) -> dict[str, float]:
    """Compute ``estimate_pooled_dispersion`` for multiple stats in a single pass."""
    moment_exprs, ratio_exprs = {}, {}
    for index, stat in enumerate(stats):
        column = quoted(stat)
        moment_exprs[f"variance{index}"] = f"(count({column}) - 1) * var_samp({column})"
        moment_exprs[f"mean{index}"] = f"(count({column}) - 1) * avg({column})"
        ratio_exprs[stat] = (
            f"greatest(1D, try_divide(sum(variance{index}), sum(mean{index})))"
        )
    by_player = logs.filter("player_id IS NOT NULL AND minutes > 0").groupBy(
        "player_id"
    )
    return (
        by_player.agg(*aliased_exprs(moment_exprs))
        .agg(*aliased_exprs(ratio_exprs))
        .first()
        .asDict()
    )


def with_probabilities_by_market(
    quotes: DataFrame, dispersions: Mapping[str, float]
) -> DataFrame:
    """Like ``with_dispersed_probabilities``, with a dispersion per market. A dispersion of 1 is the Poisson limit."""
    rate_cases = (
        f"WHEN '{market}' THEN {sql_double(1 / max(ratio - 1, 1e-9))}"
        for market, ratio in dispersions.items()
    )
    quotes_with_rate = with_sql_columns(
        quotes, _rate=f"CASE market {' '.join(rate_cases)} END"
    )
    cdf = partial(gamma_poisson_cdf, shape="projected_mean * _rate", rate="_rate")
    return with_outcome_probabilities(quotes_with_rate, cdf).drop("_rate")


def with_dispersed_probabilities(quotes: DataFrame, dispersion: float) -> DataFrame:
    """Add outcome probabilities for a count distribution with variance ``dispersion`` times ``projected_mean``."""
    if dispersion <= 1:
        return with_outcome_probabilities(quotes)
    rate = sql_double(1 / (dispersion - 1))
    return with_outcome_probabilities(
        quotes, lambda count: gamma_poisson_cdf(count, f"projected_mean * {rate}", rate)
    )
