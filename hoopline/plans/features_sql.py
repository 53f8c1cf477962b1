"""DuckDB reference queries for the feature jobs."""

from __future__ import annotations

from hoopline.plans.common_sql import (
    CAREERS,
    DATED_LOGS,
    FEATURE_COLUMNS,
    unpivot_stats,
)

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def entering_form(games: str) -> str:
    rolling_exprs = ", ".join(
        f"avg({stat}) OVER (career ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING) AS {stat}_roll{window_size}"
        for window_size in (3, 5, 10)
        for stat in ("points", "minutes")
    )
    return f"""
    SELECT * EXCLUDE (games_ago),
        lag(minutes) OVER career AS minutes_prev,
        lag(points) OVER career AS points_prev,
        CASE WHEN minutes_prev IS NOT NULL THEN avg(minutes) OVER (career {_PRECEDING_ROWS_FRAME}) END AS minutes_player_avg,
        CASE WHEN points_prev IS NOT NULL THEN avg(points) OVER (career {_PRECEDING_ROWS_FRAME}) END AS points_player_avg,
        {rolling_exprs}
    FROM ({games})
    WINDOW career AS (PARTITION BY player_id ORDER BY games_played_entering)"""


def _current_form_aggregates(target: str) -> str:
    """Build the aggregate expressions for current form features. The input must have a ``games_ago`` column."""
    rolling_exprs = ", ".join(
        f"avg({stat}) FILTER (games_ago <= {window_size}) AS {stat}_roll{window_size}"
        for window_size in (3, 5, 10)
        for stat in (target, "minutes")
    )
    return f"""
        arg_min_null(game_date, games_ago) AS last_game_date, count(log_id) AS games_played_entering,
        arg_min_null(minutes, games_ago) AS minutes_prev, arg_min_null({target}, games_ago) AS {target}_prev,
        avg(minutes) AS minutes_player_avg, avg({target}) AS {target}_player_avg, {rolling_exprs}"""


def next_game_form(target: str = "points", games: str = CAREERS) -> str:
    return f"""
    SELECT player_id, arg_min_null(player_name, games_ago) AS player_name, arg_min_null(team, games_ago) AS team,
        arg_min_null(opponent, games_ago) AS opponent_prev, {_current_form_aggregates(target)}
    FROM ({games}) GROUP BY player_id"""


def board_with_form(form: str) -> str:
    return f"""
    SELECT b.*, f.player_name AS player_name_hist, f.team AS team_hist, f.* EXCLUDE (player_id, player_name, team)
    FROM prop_board b LEFT JOIN ({form}) f ON b.player_id = f.player_id"""


TRAINING_FEATURES = entering_form(CAREERS)

NEXT_GAME_FEATURES = next_game_form()

BOARD_WITH_FEATURES = board_with_form(NEXT_GAME_FEATURES)

COMPLETE_TRAINING_ROWS = f"""
SELECT * FROM ({TRAINING_FEATURES})
WHERE games_played_entering >= 3 AND points IS NOT NULL AND points_prev IS NOT NULL AND minutes_prev IS NOT NULL
"""

TRAINING_MATRIX = f"SELECT player_id, log_id, {FEATURE_COLUMNS}, points FROM ({COMPLETE_TRAINING_ROWS})"

SCORING_MATRIX = f"""
SELECT quote_id, player_id, coalesce(COLUMNS(* EXCLUDE (quote_id, player_id)), 0)::DOUBLE
FROM (SELECT quote_id, player_id, {FEATURE_COLUMNS} FROM ({BOARD_WITH_FEATURES}) WHERE market = 'points')
"""

FEATURES_BY_STAT = f"""
SELECT player_id, games_played_entering, stat, log_id, actual,
    lag(actual) OVER career AS prev,
    CASE WHEN prev IS NOT NULL THEN avg(actual) OVER (career {_PRECEDING_ROWS_FRAME}) END AS player_avg,
    avg(actual) OVER (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS roll3,
    avg(actual) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS roll5,
    avg(actual) OVER (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS roll10
FROM ({unpivot_stats(CAREERS, "minutes", "points", "rebounds", "assists", "threes")})
WINDOW career AS (PARTITION BY player_id, stat ORDER BY games_played_entering)
"""

WEIGHTED_FORM = f"""
WITH careers AS ({CAREERS})
SELECT player_id, games_played_entering, log_id,
    sum(weight * points) / sum(weight) FILTER (points IS NOT NULL) AS points_weighted,
    sum(weight * minutes) / sum(weight) FILTER (minutes IS NOT NULL) AS minutes_weighted
FROM (
    SELECT g.player_id, g.games_played_entering, g.log_id, e.points, e.minutes,
        pow(0.5, (g.games_played_entering - e.games_played_entering) / 5) AS weight
    FROM careers g LEFT JOIN careers e
        ON g.player_id IS NOT DISTINCT FROM e.player_id AND e.games_played_entering < g.games_played_entering
)
GROUP BY ALL
"""

FORM_WHEN_QUOTED = f"""
SELECT quote_id, player_id, {_current_form_aggregates("points")}
FROM (
    SELECT q.quote_id, q.player_id, l.log_id, l.game_date, l.minutes, l.points,
        row_number() OVER (PARTITION BY q.quote_id ORDER BY l.game_date DESC NULLS LAST, l.log_id DESC) AS games_ago
    FROM (SELECT DISTINCT * FROM quote_history) q
    LEFT JOIN ({DATED_LOGS}) l ON q.player_id = l.player_id AND l.loaded_at <= q.quoted_at
    WHERE q.market = 'points' AND q.player_id IS NOT NULL AND q.quoted_at IS NOT NULL
)
GROUP BY quote_id, player_id
"""
