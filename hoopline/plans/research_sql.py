"""DuckDB reference queries for the research jobs."""

from __future__ import annotations

from hoopline.plans.backtest_sql import projected_as_of
from hoopline.plans.common_sql import (
    CAREERS,
    DATED_CAREERS,
    FEATURE_COLUMNS,
    LATEST_BOX_SCORES,
    PLAYER_RATES,
    unpivot_stats,
    poisson_cdf_sql,
)
from hoopline.plans.features_sql import COMPLETE_TRAINING_ROWS

_SCORED_GAMES = f"""
SELECT player_id, game_date AS game_day, points AS actual FROM ({DATED_CAREERS})
WHERE player_id IS NOT NULL AND points IS NOT NULL
"""

MONTHLY_ERRORS = f"""
SELECT strftime(game_day, '%Y-%m') AS game_month, count(*) AS games, avg(projected_mean - actual) AS bias,
    avg(abs(projected_mean - actual)) AS mae, sqrt(avg((projected_mean - actual) ** 2)) AS rmse,
    sqrt(avg((m - actual) ** 2)) AS league_rmse
FROM ({projected_as_of(_SCORED_GAMES)}) GROUP BY ALL
"""

WINDOW_ERRORS = f"""
WITH tests AS (
    SELECT stat, actual, list_reverse(list(actual) OVER (career ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)) AS earlier
    FROM ({unpivot_stats(CAREERS, "minutes", "points", "rebounds", "assists")})
    WINDOW career AS (PARTITION BY player_id, stat ORDER BY games_played_entering)
    QUALIFY games_played_entering >= 3 AND actual IS NOT NULL AND earlier[1] IS NOT NULL
), errors AS (
    SELECT *, list_avg(earlier[1:window_games]) - actual AS miss
    FROM (SELECT *, unnest(range(1, 21)) AS window_games FROM tests)
)
SELECT stat, window_games, count(*) AS games, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
FROM errors GROUP BY ALL
"""

SHRINKAGE_ERRORS = f"""
WITH careers AS (
    SELECT *, unnest([1, 3, 5, 10])::BIGINT AS h FROM ({DATED_CAREERS})
), training AS (
    SELECT * FROM careers WHERE game_date < DATE '2025-01-01' AND games_played_entering >= h
), errors AS (
    SELECT h, k, m, coalesce((total + k * m) / (games + k), m) - points AS miss
    FROM (SELECT *, unnest([0, 1, 2, 4, 6, 10, 20])::BIGINT AS k FROM careers WHERE game_date >= DATE '2025-01-01')
    JOIN (SELECT h, avg(points) AS m FROM training GROUP BY h) USING (h)
    LEFT JOIN (
        SELECT h, player_id, count(*) AS games, coalesce(sum(points), 0) AS total FROM training GROUP BY ALL
    ) USING (h, player_id)
    WHERE player_id IS NOT NULL AND points IS NOT NULL AND m IS NOT NULL
)
SELECT h AS min_history_games, k AS shrinkage_games, m AS league_mean, count(*) AS test_games,
    avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
FROM errors GROUP BY ALL
"""

PLAYER_DISPERSION = f"""
SELECT player_id, stat, count(*) AS games, avg(actual) AS stat_mean, var_samp(actual) AS stat_variance,
    CASE WHEN stat_mean > 0 THEN stat_variance / stat_mean END AS dispersion,
    count(*) FILTER (actual = 0) / games AS zero_share
FROM ({unpivot_stats("FROM game_logs", "points", "rebounds", "assists", "threes")})
WHERE player_id IS NOT NULL AND minutes > 0 AND actual IS NOT NULL
GROUP BY player_id, stat HAVING games >= 2
"""

POISSON_FIT = f"""
SELECT points_total, sum(matching)::BIGINT AS observed,
    fsum(counted * (if(points_total = 40, 1, {poisson_cdf_sql("points_total", "poisson_mean")})
        - {poisson_cdf_sql("points_total - 1", "poisson_mean")})) AS expected
FROM (
    SELECT poisson_mean, points_total, count(*) AS counted,
        count(*) FILTER (least(points, 40) = points_total) AS matching
    FROM (SELECT *, unnest(range(41)) AS points_total FROM ({CAREERS})) g
    JOIN ({PLAYER_RATES}) r ON g.player_id IS NOT DISTINCT FROM r.player_id
    WHERE games_played_entering >= 3 AND points >= 0
    GROUP BY ALL
)
GROUP BY points_total
"""

_FEATURE_VALUES = f"""
UNPIVOT (
    SELECT player_id, games_played_entering AS game, game_date, points, {FEATURE_COLUMNS} FROM ({COMPLETE_TRAINING_ROWS})
) ON COLUMNS(* EXCLUDE (player_id, game, game_date))::DOUBLE INTO NAME feature VALUE x
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS ({_FEATURE_VALUES})
SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS games,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b ON a.player_id IS NOT DISTINCT FROM b.player_id AND a.game = b.game AND a.feature < b.feature
GROUP BY ALL
"""

FEATURE_DRIFT = f"""
SELECT feature, count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows,
    avg(x) FILTER (is_old) AS old_mean, avg(x) FILTER (NOT is_old) AS new_mean,
    CASE WHEN old_rows > 0 AND new_rows > 0 THEN max(abs(old_share - new_share)) END AS ks_distance
FROM (
    SELECT *, game_date < DATE '2025-01-01' AS is_old,
        count(*) FILTER (is_old) OVER up_to / count(*) FILTER (is_old) OVER whole AS old_share,
        count(*) FILTER (NOT is_old) OVER up_to / count(*) FILTER (NOT is_old) OVER whole AS new_share
    FROM ({_FEATURE_VALUES}) WHERE game_date IS NOT NULL AND feature != 'points'
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY round(x, 9))
)
GROUP BY feature
"""

REST_AND_VENUE_SPLITS = f"""
SELECT least(game_date - previous_date, 5) AS rest_days,
    CASE WHEN team = home_team THEN 'home' WHEN team = away_team THEN 'away' ELSE 'unknown' END AS venue,
    count(*) AS games, avg(points) AS mean_points, avg(points - form) AS mean_surprise
FROM (
    SELECT *, lag(game_date) OVER career AS previous_date,
        avg(points) OVER (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS form
    FROM ({CAREERS}) WINDOW career AS (PARTITION BY player_id ORDER BY games_played_entering)
) LEFT JOIN games USING (game_id)
WHERE player_id IS NOT NULL AND points - form IS NOT NULL AND game_date - previous_date IS NOT NULL
GROUP BY ALL
"""

_APPEARANCES = f"SELECT * FROM ({LATEST_BOX_SCORES}) WHERE minutes > 0 AND points IS NOT NULL AND team IS NOT NULL"

TEAMMATE_CORRELATIONS = f"""
WITH played AS ({_APPEARANCES})
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS games,
    covar_samp(a.points, b.points) AS covariance,
    CASE WHEN count(DISTINCT a.points) > 1 AND count(DISTINCT b.points) > 1 THEN corr(a.points, b.points)
    END AS correlation
FROM played a JOIN played b USING (game_id, team) WHERE a.player_id < b.player_id
GROUP BY ALL HAVING games >= 10
"""

ABSENCE_SPLITS = f"""
WITH played AS (
    {_APPEARANCES} AND game_date IS NOT NULL
), spans AS (
    SELECT team, player_id AS teammate_id, min(game_date) AS first_day, max(game_date) AS last_day
    FROM played GROUP BY ALL
), splits AS (
    SELECT p.*, teammate_id, t.player_id IS NOT NULL AS together
    FROM played p
    JOIN spans s ON p.team = s.team AND p.player_id != teammate_id AND p.game_date BETWEEN first_day AND last_day
    LEFT JOIN played t ON t.player_id = teammate_id AND t.game_id = p.game_id AND t.team = p.team
)
SELECT team, player_id, teammate_id,
    count(*) FILTER (together) AS games_with, count(*) FILTER (NOT together) AS games_without,
    avg(points) FILTER (together) AS points_with, avg(points) FILTER (NOT together) AS points_without,
    avg(minutes) FILTER (together) AS minutes_with, avg(minutes) FILTER (NOT together) AS minutes_without
FROM splits GROUP BY ALL HAVING games_with >= 3 AND games_without >= 3
"""
