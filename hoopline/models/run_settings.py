"""Score multiple configurations at once, with one model per stat or per row of a run settings table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopline.config import COUNT_STATS, DEFAULT_TARGET, MIN_HISTORY_GAMES
from hoopline.functions.columns import with_sql_columns, aliased_exprs
from hoopline.models.shrinkage import DEFAULT_WEIGHT, ShrinkageFamily
from hoopline.operators.careers import number_games
from hoopline.operators.skew import join_lookup

SUPPORTED_STATS = ("minutes", *COUNT_STATS)

# SQL predicates that a run's settings must satisfy, keyed by the reason reported on failure.
RUN_VALIDATION_RULES = {
    "unsupported_model_type": "model_type = 'poisson'",
    "unknown_stat": f"target_stat IN {SUPPORTED_STATS}",
    "empty_market": "market != ''",
    "window_below_1": "coalesce(array_min(rolling_windows), 1) >= 1",
    "history_below_1": "min_history_games >= 1",
    "bad_shrinkage": "shrinkage_games >= 0 AND shrinkage_games < double('Infinity')",
}

_MODEL_KEYS = ["target_stat", "min_history_games"]


def unpivot_games_by_stat(logs: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Number the games, then unpivot to ``target_stat`` and ``value``, so each career is sorted only once."""
    games = number_games(logs, stats)
    return games.unpivot(
        ["player_id", "games_played_entering"], list(stats), "target_stat", "value"
    )


def fit_per_stat(logs: DataFrame, stats: Sequence[str]) -> ShrinkageFamily:
    """Fit one model per ``target_stat`` with the default settings."""
    return ShrinkageFamily.fit(
        unpivot_games_by_stat(logs, stats), ["target_stat"], "value"
    )


def validate_runs(settings: DataFrame) -> DataFrame:
    """Apply defaults and add ``reason``: the first validation rule that a run fails, or null."""
    with_defaults = with_sql_columns(
        settings,
        target_stat=f"coalesce(target_stat, '{DEFAULT_TARGET}')",
        market=f"coalesce(market, target_stat, '{DEFAULT_TARGET}')",
        model_type="coalesce(model_type, 'poisson')",
        min_history_games=f"coalesce(min_history_games, {MIN_HISTORY_GAMES})",
        shrinkage_games=f"coalesce(shrinkage_games, {DEFAULT_WEIGHT})",
    )
    when_clauses = " ".join(
        f"WHEN NOT ({predicate}) THEN '{reason}'"
        for reason, predicate in RUN_VALIDATION_RULES.items()
    )
    return with_sql_columns(with_defaults, reason=f"CASE {when_clauses} END")


def project_runs(
    runs: DataFrame, logs: DataFrame, quotes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return quote projections for every valid run, and the runs that produce no rows with their reasons.

    Runs that differ only in market or weight share one set of training totals.
    """
    valid_runs = runs.filter("reason IS NULL").select(
        "config_id", "market", "shrinkage_games", *_MODEL_KEYS
    )
    model_configs = valid_runs.select(*_MODEL_KEYS).distinct()
    training_df = join_lookup(
        unpivot_games_by_stat(logs, SUPPORTED_STATS),
        model_configs,
        ["target_stat"],
        "inner",
    )
    models = ShrinkageFamily.fit(training_df, _MODEL_KEYS, "value", "min_history_games")
    projected = models.project(
        join_lookup(quotes, valid_runs, ["market"], "inner"), weight="shrinkage_games"
    )

    quote_counts = quotes.groupBy("market").agg(*aliased_exprs(quotes="count(*)"))
    run_diagnostics = join_lookup(
        join_lookup(runs, models.league_means, _MODEL_KEYS), quote_counts, ["market"]
    )
    reason_sql = "coalesce(reason, nvl2(league_mean, NULL, 'no_training_rows'), nvl2(quotes, NULL, 'no_quotes'))"
    return projected, run_diagnostics.select(
        "config_id", *aliased_exprs(reason=reason_sql)
    ).filter("reason IS NOT NULL")
