"""Empirical Bayes baseline that shrinks each player's average toward the league mean.

A player's rate is ``(player total + k * league mean) / (player games + k)``, the posterior mean of a Poisson
rate under a gamma prior with a weight of ``k`` games. Only games after a player's minimum history are used
for training. A game with a null target counts toward ``games`` but does not contribute to any sum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hoopline.config import MIN_HISTORY_GAMES, SHRINKAGE_GAMES, ScoringConfig
from hoopline.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    quoted,
    sql_double,
)
from hoopline.functions.distributions import gamma_poisson_cdf
from hoopline.operators.careers import validate_logs, number_games, parse_game_dates
from hoopline.operators.pricing import with_outcome_probabilities
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import materialize

LEAGUE_MEAN = "try_divide(sum(double(target_sum)), sum(target_count))"
DEFAULT_WEIGHT = sql_double(SHRINKAGE_GAMES)


def shrunk_rate_sql(
    weight: str = DEFAULT_WEIGHT,
    league_mean: str = "league_mean",
    games: str = "games",
    total: str = "target_sum",
) -> str:
    """Build the SQL for a player's rate, falling back to the league mean for null totals or no training games."""
    return f"if({games} > 0, ({total} + {weight} * {league_mean}) / ({games} + {weight}), {league_mean})"


def training_aggregates(
    target: str, min_history: int | str = MIN_HISTORY_GAMES
) -> dict[str, str]:
    """Return the SQL aggregates that compute training totals over a player's numbered games."""
    is_training_game = f"games_played_entering >= {min_history}"
    training_value = f"if({is_training_game}, {quoted(target)}, NULL)"
    return {
        "games": f"count_if({is_training_game})",
        "target_sum": f"coalesce(sum({training_value}), 0)",
        "target_count": f"count({training_value})",
    }


@dataclass(frozen=True)
class ShrinkageModel:
    """Distributed per-player training totals and the league mean used as the shrinkage target."""

    totals: DataFrame
    league_mean: float | None
    shrinkage_games: float = SHRINKAGE_GAMES

    @classmethod
    def fit(
        cls, logs: DataFrame, config: ScoringConfig = ScoringConfig()
    ) -> ShrinkageModel:
        validate_logs(logs, config.target)
        parsed_logs = parse_game_dates(logs, config.date_format)
        games = number_games(
            parsed_logs, [config.target], tie_breakers=config.tie_breakers
        )
        aggregates = aliased_exprs(
            training_aggregates(config.target, config.min_history_games)
        )
        totals = materialize(games.groupBy("player_id").agg(*aggregates))
        return cls.from_totals(totals, config.shrinkage_games).checked()

    @classmethod
    def from_totals(
        cls, totals: DataFrame, shrinkage_games: float = SHRINKAGE_GAMES
    ) -> ShrinkageModel:
        """Build a model from a stored table of per-player ``training_aggregates``."""
        return cls(totals, totals.selectExpr(LEAGUE_MEAN).first()[0], shrinkage_games)

    def checked(self) -> ShrinkageModel:
        """Return this model, or raise ``ValueError`` if the league mean is missing or not finite."""
        if self.league_mean is None or not math.isfinite(self.league_mean):
            raise ValueError(
                "the league mean is undefined: there are no usable training rows"
            )
        return self

    def rate(self, games: str = "games", total: str = "target_sum") -> str:
        """Return ``shrunk_rate_sql`` for the given columns, using this model's parameters."""
        return shrunk_rate_sql(
            sql_double(self.shrinkage_games), sql_double(self.league_mean), games, total
        )

    @property
    def rates(self) -> DataFrame:
        """Each player's totals, the league mean, and the rate as ``poisson_mean``."""
        means = aliased_exprs(
            league_mean=sql_double(self.league_mean), poisson_mean=self.rate()
        )
        return self.totals.select("player_id", "games", "target_sum", *means)

    @property
    def projections(self) -> DataFrame:
        """The ``projected_mean`` for every non-null ``player_id``."""
        players = self.totals.filter("player_id IS NOT NULL")
        return players.select("player_id", *aliased_exprs(projected_mean=self.rate()))

    def project(self, quotes: DataFrame) -> DataFrame:
        """Add ``projected_mean``. Unknown and null players fall back to the league mean."""
        return self._with_totals(quotes).drop("_games", "_total")

    def project_modelled(self, quotes: DataFrame) -> DataFrame:
        """Like ``project``, but keep only players with at least one training game."""
        return self._with_totals(quotes).filter("_games > 0").drop("_games", "_total")

    def price_with_uncertainty(self, quotes: DataFrame) -> DataFrame:
        """Add the projection, its standard deviation ``mean_sd``, and posterior predictive outcome probabilities."""
        prior_total = sql_double(self.shrinkage_games * self.league_mean)
        posterior = with_sql_columns(
            self._with_totals(quotes),
            _shape=f"greatest(0D, coalesce(_total, 0) + {prior_total})",
            _rate=f"nullif(coalesce(_games, 0) + {sql_double(self.shrinkage_games)}, 0)",
        )
        with_stddev = with_sql_columns(posterior, mean_sd="sqrt(_shape) / _rate")
        priced = with_outcome_probabilities(
            with_stddev, lambda count: gamma_poisson_cdf(count, "_shape", "_rate")
        )
        return priced.drop("_games", "_total", "_shape", "_rate")

    def _with_totals(self, quotes: DataFrame) -> DataFrame:
        totals = self.totals.selectExpr(
            "player_id", "games AS _games", "target_sum AS _total"
        )
        return with_sql_columns(
            join_lookup(quotes, totals, ["player_id"]),
            projected_mean=self.rate("_games", "_total"),
        )


@dataclass(frozen=True)
class ShrinkageFamily:
    """Shrinkage models stored in a single table, one per value of ``keys`` (e.g. league, stat or setting)."""

    keys: Sequence[str]
    totals: DataFrame
    league_means: DataFrame

    @classmethod
    def fit(
        cls,
        games: DataFrame,
        keys: Sequence[str],
        target: str,
        min_history: int | str = MIN_HISTORY_GAMES,
    ) -> ShrinkageFamily:
        """Fit on numbered games. ``min_history`` can be a column name if it varies by model."""
        aggregates = aliased_exprs(training_aggregates(target, min_history))
        totals = materialize(games.groupBy(*keys, "player_id").agg(*aggregates))
        means = (
            totals.groupBy(*keys)
            .agg(*aliased_exprs(league_mean=LEAGUE_MEAN))
            .filter("league_mean IS NOT NULL")
        )
        return cls(keys, totals, materialize(means))

    def rates(self, weight: str = DEFAULT_WEIGHT) -> DataFrame:
        """Return the totals with ``league_mean`` and ``poisson_mean``, both null for models with no league mean."""
        return with_sql_columns(
            join_lookup(self.totals, self.league_means, self.keys),
            poisson_mean=shrunk_rate_sql(weight),
        )

    def with_totals(self, df: DataFrame) -> DataFrame:
        """Join the league mean and player totals to each row, dropping rows whose model has no league mean."""
        with_means = join_lookup(df, self.league_means, self.keys, "inner")
        return join_lookup(
            with_means, self.totals.drop("target_count"), [*self.keys, "player_id"]
        )

    def project(self, quotes: DataFrame, weight: str = DEFAULT_WEIGHT) -> DataFrame:
        """Add ``projected_mean`` from the model matching each quote's ``keys``."""
        projected = with_sql_columns(
            self.with_totals(quotes), projected_mean=shrunk_rate_sql(weight)
        )
        return projected.drop("league_mean", "games", "target_sum")
