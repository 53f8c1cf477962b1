"""DuckDB reference queries for the backtest jobs."""

from __future__ import annotations

from hoopline.plans.common_sql import (
    DATED_CAREERS,
    LATEST_BOX_SCORES,
    PRICEABLE,
    PROJECTION_COLUMNS,
    implied_probability,
    payout,
    with_pricing,
)
from hoopline.plans.markets_sql import CLOSING_LINES


def projected_as_of(query: str) -> str:
    """Extend ``query`` with the league mean ``m`` and ``projected_mean``, using games before each row's ``game_day``."""
    return f"""
    WITH asked AS ({query}), training AS (
        SELECT * FROM ({DATED_CAREERS}) WHERE games_played_entering >= 3
    ), league AS (
        SELECT game_day, avg(points) AS m
        FROM (SELECT DISTINCT game_day FROM asked) JOIN training ON game_date < game_day
        GROUP BY ALL HAVING m IS NOT NULL
    ), own AS (
        SELECT player_id, game_day, count(*) AS games, coalesce(sum(points), 0) AS total
        FROM (SELECT DISTINCT player_id, game_day FROM asked) JOIN training USING (player_id)
        WHERE game_date < game_day GROUP BY ALL
    )
    SELECT asked.*, m, coalesce((total + 6 * m) / (games + 6), m) AS projected_mean
    FROM asked JOIN league USING (game_day) LEFT JOIN own USING (player_id, game_day)"""


def _profit_sql(side: str) -> str:
    return f"""CASE WHEN {side}_odds IS NULL THEN NULL WHEN outcome IN ('push', 'void') THEN 0
        WHEN outcome = '{side}' THEN {payout(f"{side}_odds")} ELSE -1 END"""


_POINTS_QUOTES = f"""
SELECT DISTINCT *, game_start::DATE AS game_day FROM quote_history WHERE market = 'points' AND {PRICEABLE}
"""

PRICED_ARCHIVE = with_pricing(projected_as_of(_POINTS_QUOTES))

WALK_FORWARD_SCORES = f"SELECT quote_id, player_id, line, {PROJECTION_COLUMNS}, ev_over, ev_under FROM ({PRICED_ARCHIVE})"

SETTLED_QUOTES = f"""
SELECT quote_id, player_id, game_id, market, line,
    CASE WHEN minutes > 0 THEN CASE market
        WHEN 'points' THEN points WHEN 'rebounds' THEN rebounds WHEN 'assists' THEN assists ELSE threes
    END END AS actual,
    CASE WHEN actual IS NULL THEN 'void' WHEN actual > line THEN 'over' WHEN actual = line THEN 'push' ELSE 'under'
    END AS outcome,
    {_profit_sql("over")} AS profit_over, {_profit_sql("under")} AS profit_under
FROM (SELECT DISTINCT * FROM quote_history) LEFT JOIN ({LATEST_BOX_SCORES}) USING (player_id, game_id)
WHERE {PRICEABLE} AND market IN ('points', 'rebounds', 'assists', 'threes')
"""


def _graded_quotes_sql(snapshot: str) -> str:
    return f"""
    SELECT p.*, s.outcome, s.profit_over, s.profit_under
    FROM ({PRICED_ARCHIVE}) p JOIN ({SETTLED_QUOTES}) s USING (quote_id)
    WHERE quote_id IN (SELECT {snapshot}_quote_id FROM ({CLOSING_LINES}))"""


BET_LEDGER = f"""
SELECT quote_id, game_id, player_id, sportsbook, game_day,
    CASE WHEN ev_under IS NULL OR round(ev_over, 9) >= round(ev_under, 9) THEN 'over' ELSE 'under' END AS side,
    line, if(side = 'over', over_odds, under_odds) AS odds, edge_to_line, if(side = 'over', ev_over, ev_under) AS ev,
    CASE WHEN outcome IN ('push', 'void') THEN outcome WHEN outcome = side THEN 'win' ELSE 'loss' END AS bet_result,
    if(side = 'over', profit_over, profit_under) AS profit
FROM ({_graded_quotes_sql("open")}) WHERE ev > 1e-9
"""

RETURNS_BY_EDGE = f"""
SELECT side, least(floor(round(abs(edge_to_line), 9)), 5)::BIGINT AS edge_band, count(*) AS bets,
    count(*) FILTER (bet_result = 'win') AS wins, count(*) FILTER (bet_result = 'loss') AS losses,
    count(*) FILTER (bet_result = 'push') AS pushes, count(*) FILTER (bet_result = 'void') AS voids,
    sum(b.profit) AS profit, avg(b.profit) FILTER (bet_result != 'void') AS roi,
    avg(ev) FILTER (bet_result != 'void') AS mean_ev
FROM ({BET_LEDGER}) b GROUP BY ALL
"""

BANKROLL_CURVE = f"""
SELECT *, greatest(0, max(running_profit) OVER (PARTITION BY sportsbook ORDER BY game_day)) AS peak,
    peak - running_profit AS drawdown
FROM (
    SELECT *, sum(profit) OVER (PARTITION BY sportsbook ORDER BY game_day) AS running_profit
    FROM (SELECT sportsbook, game_day, count(*) AS bets, sum(profit) AS profit FROM ({BET_LEDGER}) GROUP BY ALL)
)
"""

CLOSING_LINE_VALUE = f"""
SELECT sportsbook, side, count(*) AS bets, count(*) FILTER (gain > 0) AS moved_for,
    count(*) FILTER (gain = 0) AS unmoved, count(*) FILTER (gain < 0) AS moved_against,
    avg(gain) AS mean_gain, median(gain) AS median_gain
FROM (
    SELECT b.sportsbook, side, if(side = 'over', 1, -1) * (close_line - open_line) AS gain
    FROM ({BET_LEDGER}) b JOIN ({CLOSING_LINES}) ON quote_id = open_quote_id
)
GROUP BY ALL
"""

DECIDED_CLOSING_QUOTES = f"""
SELECT *, prob_over / (prob_over + prob_under) AS p, (outcome = 'over')::INT AS y
FROM ({_graded_quotes_sql("close")}) WHERE projected_mean > 0 AND outcome IN ('over', 'under')
"""

CALIBRATION_TABLE = f"""
SELECT least(floor(10 * p), 9)::BIGINT AS bin, count(*) AS quotes, avg(p) AS mean_forecast, avg(y) AS over_rate,
    avg((p - y) ** 2) AS brier
FROM ({DECIDED_CLOSING_QUOTES}) GROUP BY ALL
"""

FORECAST_SCORES = f"""
SELECT sportsbook, count(*) AS quotes, avg((own - y) ** 2) AS model_brier, avg((book - y) ** 2) AS market_brier,
    -avg(y * ln(own) + (1 - y) * ln(1 - own)) AS model_log_loss,
    -avg(y * ln(book) + (1 - y) * ln(1 - book)) AS market_log_loss
FROM (
    SELECT sportsbook, y, least(greatest(p, 1e-6), 1 - 1e-6) AS own,
        {implied_probability("over_odds")} / ({implied_probability("over_odds")} + {implied_probability("under_odds")}) AS fair,
        least(greatest(fair, 1e-6), 1 - 1e-6) AS book
    FROM ({DECIDED_CLOSING_QUOTES}) WHERE over_odds IS NOT NULL AND under_odds IS NOT NULL
)
GROUP BY ALL
"""

BLEND_SCORES = f"""
WITH quotes AS (
    SELECT sportsbook, y, p, {implied_probability("over_odds")} / ({implied_probability("over_odds")} + {implied_probability("under_odds")}) AS fair,
        game_day >= DATE '2025-01-01' AS later
    FROM ({DECIDED_CLOSING_QUOTES}) WHERE fair IS NOT NULL
), weights AS (
    SELECT sportsbook, least(greatest(sum((p - fair) * (y - fair)) / sum((p - fair) ** 2), 0), 1) AS best
    FROM quotes WHERE NOT later AND p != fair GROUP BY ALL
)
SELECT sportsbook, count(*) FILTER (NOT later) AS train_quotes, count(*) FILTER (later) AS test_quotes, model_weight,
    avg((fair - y) ** 2) FILTER (later) AS market_brier, avg((p - y) ** 2) FILTER (later) AS model_brier,
    avg((model_weight * p + (1 - model_weight) * fair - y) ** 2) FILTER (later) AS blend_brier
FROM (SELECT *, coalesce(best, 0) AS model_weight FROM quotes LEFT JOIN weights USING (sportsbook))
GROUP BY ALL
"""
