"""Settle quotes against box scores and compare lines with a player's past games."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopline.config import COUNT_STATS
from hoopline.functions import odds
from hoopline.functions.columns import with_sql_columns, quoted
from hoopline.operators.careers import (
    PLAYER_GAME_KEYS,
    get_latest_box_scores,
    number_games_from_latest,
)
from hoopline.operators.cumulative import aggregate_measures, with_prior_totals
from hoopline.operators.quotes import get_offered_sides
from hoopline.operators.skew import join_lookup


def outcome_sql(actual: str) -> str:
    """Return SQL for a quote's outcome, which is ``void`` if the player did not play or the stat is missing."""
    return f"""CASE WHEN {actual} IS NULL OR minutes IS NULL OR minutes <= 0 THEN 'void'
        WHEN {actual} > line THEN 'over' WHEN {actual} < line THEN 'under' ELSE 'push' END"""


def settle(
    quotes: DataFrame, logs: DataFrame, stats: Sequence[str] = COUNT_STATS
) -> DataFrame:
    """Add ``actual``, ``outcome`` and the profit of a one-unit stake on each side, using the latest box score.

    A quote's market determines which column in ``stats`` it is graded on.
    """
    stat_columns = list(dict.fromkeys(["minutes", *stats]))
    box_scores = get_latest_box_scores(logs, stat_columns).drop("log_id", "source_rows")
    market_cases = " ".join(f"WHEN '{stat}' THEN {quoted(stat)}" for stat in stats)
    actuals = with_sql_columns(
        join_lookup(quotes, box_scores, PLAYER_GAME_KEYS),
        actual=f"if(minutes > 0, CASE market {market_cases} END, NULL)",
    )
    graded = with_sql_columns(actuals, outcome=outcome_sql("actual")).drop(
        *stat_columns
    )

    def profit_sql(side: str) -> str:
        return f"""CASE WHEN {side}_odds IS NULL THEN NULL
            WHEN outcome = '{side}' THEN {odds.payout(f"{side}_odds")}
            WHEN outcome = '{odds.OPPOSITE_SIDE[side]}' THEN -1D ELSE 0D END"""

    return with_sql_columns(
        graded,
        {f"profit_{side}": profit_sql(side) for side in get_offered_sides(quotes)},
    )


def with_hit_counts(
    quotes: DataFrame,
    logs: DataFrame,
    stats: Sequence[str] = COUNT_STATS,
    recent_games: int = 10,
) -> DataFrame:
    """Add over, push and under counts against each quote's line for the player's recent games and full career."""
    recent_period = f"last{recent_games}"
    line_keys = ["player_id", "market", "line"]
    periods = [recent_period, "career"]
    stat_values = (
        number_games_from_latest(logs.filter("player_id IS NOT NULL"), stats)
        .unpivot(["player_id", "games_ago"], list(stats), "market", "value")
        .filter("value IS NOT NULL")
    )
    games = with_sql_columns(
        stat_values,
        {recent_period: f"int(games_ago <= {recent_games})"},
        career="1",
        line="double(value)",
    )
    value_counts = aggregate_measures(games, quotes, line_keys, periods)
    count_exprs = {}
    for period in periods:
        total_expr = f"sum({period}) OVER (PARTITION BY player_id, market)"
        count_exprs[f"{period}_over"] = f"{total_expr} - {period} - {period}_before"
        count_exprs[f"{period}_push"] = period
        count_exprs[f"{period}_under"] = f"{period}_before"
    hit_counts = with_sql_columns(
        with_prior_totals(value_counts, ["player_id", "market"], "line", periods),
        count_exprs,
    )
    return join_lookup(
        quotes, hit_counts.filter("asked").select(*line_keys, *count_exprs), line_keys
    ).fillna(0, list(count_exprs))
