"""DuckDB reference queries for the betting jobs."""

from __future__ import annotations

from hoopline.plans.common_sql import CAREERS, unpivot_stats, payout
from hoopline.plans.scoring_sql import SCORED_BOARD

_VALUE_BETS = f"""
WITH quotes AS (SELECT DISTINCT * FROM ({SCORED_BOARD}) WHERE games_played_entering > 3)
SELECT * FROM (
    SELECT *, 'over' AS side, over_odds AS odds, prob_over AS prob_win, ev_over AS ev FROM quotes
    UNION ALL
    SELECT *, 'under', under_odds, prob_under, ev_under FROM quotes
) WHERE ev > 1e-9
"""

TOP_VALUE_BETS = f"""
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY round(ev, 9) DESC, quote_id, side) AS place,
    quote_id, player_id, sportsbook, side, line, odds, prob_win, ev
FROM ({_VALUE_BETS}) WHERE game_id IS NOT NULL
QUALIFY place <= 5
"""

KELLY_STAKES = f"""
SELECT *, kelly_fraction / greatest(1, sum(kelly_fraction) OVER ()) AS stake_share
FROM (
    SELECT player_id, quote_id, side, line, odds, ev,
        ev / ({payout("odds")} * (prob_over + prob_under)) AS kelly_fraction
    FROM ({_VALUE_BETS})
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY round(kelly_fraction, 9) DESC, quote_id, side) = 1
)
"""

HIT_COUNTS = f"""
SELECT quote_id, q.player_id, market, line,
    count(*) FILTER (actual > line AND games_ago <= 10) AS last10_over,
    count(*) FILTER (actual = line AND games_ago <= 10) AS last10_push,
    count(*) FILTER (actual < line AND games_ago <= 10) AS last10_under,
    count(*) FILTER (actual > line) AS career_over,
    count(*) FILTER (actual = line) AS career_push,
    count(*) FILTER (actual < line) AS career_under
FROM (SELECT DISTINCT * FROM prop_board) q
LEFT JOIN ({unpivot_stats(CAREERS, "points", "rebounds", "assists", "threes")}) g
    ON q.player_id = g.player_id AND market = stat
WHERE isfinite(line) AND market IN ('points', 'rebounds', 'assists', 'threes')
GROUP BY ALL
"""
