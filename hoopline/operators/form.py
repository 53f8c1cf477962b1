"""Form features: a player's previous game, career average and rolling averages.

Features for historical games use earlier games only, which prevents target leakage.
Windows count games rather than days; a null takes up a row in the window but is excluded from the mean.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hoopline.config import DEFAULT_TARGET, ROLLING_WINDOWS
from hoopline.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    select_columns,
    quoted,
    require_columns,
)
from hoopline.operators.careers import (
    LOG_COLUMNS,
    validate_logs,
    number_games,
    number_games_from_latest,
)
from hoopline.operators.quotes import BOARD_COLUMNS
from hoopline.operators.sequences import HistorySpec, previous_value, trailing_mean
from hoopline.operators.skew import join_lookup

# Maps each next-game output column to its source column in the player's latest game log.
LATEST_GAME_DETAILS = {
    "player_name": "player_name",
    "team": "team",
    "opponent_prev": "opponent",
    "last_game_date": "game_date",
}


def get_form_stats(target: str) -> list[str]:
    """Return the stats that need form features when projecting ``target``."""
    return list(dict.fromkeys(["minutes", target]))


def get_feature_names(
    target: str = DEFAULT_TARGET, windows: Sequence[int] = ROLLING_WINDOWS
) -> list[str]:
    """Return the names of the numeric form features, in the order used by every table and model."""
    if min(windows, default=1) < 1:
        raise ValueError("rolling windows must each be at least 1")
    stats = get_form_stats(target)
    return [
        "games_played_entering",
        *(f"{stat}_{suffix}" for suffix in ("prev", "player_avg") for stat in stats),
        *(
            f"{stat}_roll{window}"
            for window in dict.fromkeys(windows)
            for stat in reversed(stats)
        ),
    ]


def entering_form(
    logs: DataFrame,
    target: str = DEFAULT_TARGET,
    windows: Sequence[int] = ROLLING_WINDOWS,
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """Add the player's pregame form features to every log row."""
    validate_logs(logs, target)
    columns = [*logs.columns, *get_feature_names(target, windows)]
    return select_columns(
        _with_form(logs, get_form_stats(target), windows, tie_breakers), columns
    )


def pregame_form_with_games_ago(
    logs: DataFrame,
    target: str,
    windows: Sequence[int],
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``entering_form``, but also add ``games_ago`` so that ``next_game_aggregates`` needs no extra window."""
    return _with_form(
        logs, get_form_stats(target), windows, tie_breakers, number_games_from_latest
    )


def pregame_form_by_stat(
    logs: DataFrame, stats: Sequence[str], windows: Sequence[int] = ROLLING_WINDOWS
) -> DataFrame:
    """Return one row of pregame form per game and stat. All stats are computed in one pass, then unpivoted."""
    suffixes = ["prev", "player_avg", *(f"roll{window}" for window in windows)]
    stat_structs = [
        f"struct('{stat}' AS stat, log_id, {quoted(stat)} AS actual, "
        + ", ".join(f"{quoted(f'{stat}_{suffix}')} AS {suffix}" for suffix in suffixes)
        + ")"
        for stat in stats
    ]
    games = _with_form(
        select_columns(logs, ["player_id", "game_date", "log_id", *stats]),
        stats,
        windows,
    )
    return games.selectExpr(
        "player_id",
        "games_played_entering",
        f"inline(array({', '.join(stat_structs)}))",
    )


def _with_form(
    logs: DataFrame,
    stats: Sequence[str],
    windows: Sequence[int],
    tie_breakers: Sequence[str] | None = None,
    numbering_fn: Callable[..., DataFrame] = number_games,
) -> DataFrame:
    cumulative_exprs = {}
    recent_features = {}
    average_exprs = {}
    for index, stat in enumerate(stats):
        cumulative_exprs[f"_sum{index}"] = f"double({quoted(stat)})"
        cumulative_exprs[f"_count{index}"] = f"int({quoted(stat)} IS NOT NULL)"
        recent_features[f"{stat}_prev"] = previous_value(stat)
        recent_features.update(
            {f"{stat}_roll{window}": trailing_mean(stat, window) for window in windows}
        )
        # The career average is null if the stat was null in the previous game.
        average_exprs[f"{stat}_player_avg"] = (
            f"nvl2({quoted(f'{stat}_prev')}, _sum{index} / _count{index}, NULL)"
        )
    games = numbering_fn(
        logs,
        logs.columns,
        history=HistorySpec(earlier=cumulative_exprs, recent=recent_features),
        tie_breakers=tie_breakers,
    )
    return with_sql_columns(games, average_exprs).drop(*cumulative_exprs)


def next_game_form(
    logs: DataFrame,
    target: str = DEFAULT_TARGET,
    windows: Sequence[int] = ROLLING_WINDOWS,
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per player with the form features for their next game."""
    validate_logs(logs, target)
    games = number_games_from_latest(logs, [*LOG_COLUMNS, target], tie_breakers)
    return games.groupBy("player_id").agg(
        *aliased_exprs(next_game_aggregates(target, windows))
    )


def next_game_aggregates(target: str, windows: Sequence[int]) -> dict[str, str]:
    """Return the ``next_game_form`` columns as SQL aggregates over one player's games. Requires ``games_ago``."""

    def latest_value_expr(column: str) -> str:
        return f"max(if(games_ago = 1, {quoted(column)}, NULL))"

    features = {"games_played_entering": "count(*)"}
    for stat in get_form_stats(target):
        value = f"double({quoted(stat)})"
        features[f"{stat}_prev"] = latest_value_expr(stat)
        features[f"{stat}_player_avg"] = f"avg({value})"
        features.update(
            {
                f"{stat}_roll{n}": f"avg(if(games_ago <= {n}, {value}, NULL))"
                for n in windows
            }
        )
    details = {
        name: latest_value_expr(column) for name, column in LATEST_GAME_DETAILS.items()
    }
    return details | {
        name: features[name] for name in get_feature_names(target, windows)
    }


def form_from_recent_games(target: str, windows: Sequence[int]) -> dict[str, str]:
    """Return the form features as SQL expressions over a running career summary.

    The summary has ``games``, each stat's ``_sum`` and ``_count``, and the array ``recent_games``,
    newest first and at least as long as the longest window.
    """
    features = {"games_played_entering": "games"}
    for stat in get_form_stats(target):
        values = f"recent_games.{quoted(stat)}"
        features[f"{stat}_prev"] = f"get({values}, 0)"
        features[f"{stat}_player_avg"] = (
            f"try_divide({quoted(f'{stat}_sum')}, {quoted(f'{stat}_count')})"
        )
        for window in windows:
            non_null_values = f"array_compact(slice({values}, 1, {window}))"
            total = f"aggregate({non_null_values}, 0D, (total, value) -> total + value)"
            features[f"{stat}_roll{window}"] = (
                f"try_divide({total}, size({non_null_values}))"
            )
    return {name: features[name] for name in get_feature_names(target, windows)}


def summary_increment_exprs(target: str) -> dict[str, str]:
    """Return the per-game increment for each total in the running summary used by ``form_from_recent_games``."""
    increments = {"games": "1L"}
    for stat in get_form_stats(target):
        increments[f"{stat}_sum"] = f"double({quoted(stat)})"
        increments[f"{stat}_count"] = f"bigint({quoted(stat)} IS NOT NULL)"
    return increments


def join_player_form(board: DataFrame, players: DataFrame) -> DataFrame:
    """Left join the board to ``players``. Quotes with an unknown or missing player get nulls.

    If column names collide, the board's column keeps its name and the player's gets the suffix ``_hist``.
    """
    require_columns(board, BOARD_COLUMNS, "prop_board")
    reserved_names = {name.lower() for name in board.columns} - {"player_id"}
    renames = {
        name: f"{name}_hist"
        for name in players.columns
        if name.lower() in reserved_names
    }
    return join_lookup(board, players.withColumnsRenamed(renames), ["player_id"])
