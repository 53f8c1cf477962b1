"""DuckDB reference queries for the data-quality jobs."""

from __future__ import annotations

from hoopline.plans.common_sql import DATED_LOGS, LATEST_BOX_SCORES

CONFORMED_LOGS = f"""
SELECT l.*, row_number() OVER (PARTITION BY player_id ORDER BY game_date NULLS FIRST, log_id) AS game_no, source_rows
FROM ({LATEST_BOX_SCORES}) l
JOIN (SELECT player_id, game_id, count(*) AS source_rows FROM game_logs GROUP BY ALL) USING (player_id, game_id)
"""

RECOVERED_DATES = """
WITH records AS (
    SELECT DISTINCT log_id, player_id, game_id,
        CASE WHEN regexp_full_match(game_date, '[0-9]{4}(-[0-9]{1,2}){2}')
            THEN try_cast(game_date AS date) END AS own_date,
        CASE WHEN regexp_full_match(game_date, '[0-9]{4}(-[0-9]{2}){2}[ T][0-9]{2}(:[0-5][0-9]){2}([.][0-9]{1,6})?')
            AND game_date[12:13] < '24' THEN try_cast(game_date AS timestamp) END AS own_time
    FROM game_logs
), dated AS (
    SELECT log_id, player_id, game_id, coalesce(own_date, own_time::date, game_start::date) AS game_date,
        coalesce(own_time, CASE WHEN game_start::date = game_date THEN game_start END) AS game_time,
        CASE WHEN own_date IS NOT NULL THEN 'date' WHEN own_time IS NOT NULL THEN 'datetime'
            WHEN game_start IS NOT NULL THEN 'schedule' ELSE 'none' END AS date_source
    FROM records LEFT JOIN games USING (game_id)
)
SELECT *,
    row_number() OVER (PARTITION BY player_id ORDER BY game_date NULLS FIRST, game_time NULLS FIRST, log_id) AS game_no
FROM dated
"""

LOG_PROBLEMS = f"""
WITH logs AS ({DATED_LOGS}), checks AS (
    SELECT log_id, player_id, game_id,
        count(*) OVER (PARTITION BY log_id) > 1 AS copied,
        EXISTS (
            FROM logs o WHERE o.player_id = l.player_id AND o.game_id = l.game_id AND o.log_id != l.log_id
        ) AS repeated_game,
        EXISTS (
            FROM logs o WHERE o.player_id = l.player_id AND o.game_date = l.game_date AND o.game_id != l.game_id
        ) AS same_date,
        game_date IS NULL AS bad_date,
        player_id IS NULL AS no_player,
        NOT EXISTS (FROM games g WHERE g.game_id = l.game_id) AS unknown_game,
        points IS NULL AND minutes > 0 AS no_points,
        minutes < 0 OR points < 0 OR rebounds < 0 OR assists < 0 OR threes < 0 AS negative_stat,
        minutes > 60 AS long_minutes
    FROM logs l
)
SELECT DISTINCT log_id, problem, player_id, game_id
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (log_id, player_id, game_id)) INTO NAME problem VALUE applies)
WHERE applies
"""

INCOMPLETE_SIDES = """
SELECT * FROM (
    SELECT game_id, venue, team, league, game_start, (
        SELECT count(DISTINCT player_id) FROM game_logs l
        WHERE l.game_id = s.game_id AND l.team = s.team AND minutes > 0
    ) AS players
    FROM (SELECT *, 'home' AS venue, home_team AS team FROM games UNION ALL SELECT *, 'away', away_team FROM games) s
    WHERE status = 'final'
) WHERE players < 5
"""

BOARD_COVERAGE = """
SELECT sportsbook, market, count(*) AS quotes, count(*) FILTER (player_id IS NULL) AS no_player,
    count(player_id) FILTER (played = 0) AS unknown_player, count(*) FILTER (played BETWEEN 1 AND 3) AS short_history,
    count(*) FILTER (played >= 4) AS modelled, (quotes - modelled) / quotes AS fallback_share
FROM (SELECT DISTINCT *, (SELECT count(*) FROM game_logs l WHERE l.player_id = b.player_id) AS played FROM prop_board b)
GROUP BY sportsbook, market
"""

_NORMALIZED_NAME = (
    r"trim(regexp_replace(lower(strip_accents(player_name)), '[\s\pZ]+', ' ', 'g'))"
)


def resolved_names(logs_sql: str) -> str:
    return f"""
    WITH people AS (
        SELECT DISTINCT player_id, team, {_NORMALIZED_NAME} AS whole,
            whole[1] || '.' || substr(whole, length(split_part(whole, ' ', 1)) + 1) AS shortened
        FROM ({logs_sql}) WHERE whole != ''
    )
    SELECT quote_id, player_name, count(DISTINCT p.player_id) AS candidates,
        CASE WHEN candidates = 1 THEN min(p.player_id) END AS resolved_player_id
    FROM (SELECT *, {_NORMALIZED_NAME} AS spelling FROM prop_board WHERE player_id IS NULL) q
    LEFT JOIN people p ON spelling IN (whole, shortened) AND (q.team IS NULL OR q.team = p.team)
    GROUP BY quote_id, player_name"""


RESOLVED_NAMES = resolved_names("FROM game_logs")

QUARANTINED_QUOTES = """
SELECT source_table, quote_id, player_id, market, sportsbook, over_odds, under_odds,
    CASE WHEN line IS NULL THEN 'null_line' WHEN NOT isfinite(line) THEN 'non_finite_line'
        WHEN over_odds = 0 THEN 'zero_over_odds' WHEN under_odds = 0 THEN 'zero_under_odds' END AS reason
FROM (
    SELECT 'prop_board' AS source_table, * FROM prop_board
    UNION ALL BY NAME
    SELECT 'quote_history' AS source_table, * FROM quote_history
)
WHERE reason IS NOT NULL
"""
