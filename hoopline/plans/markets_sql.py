"""DuckDB reference queries for the market reports."""

from __future__ import annotations

from hoopline.plans.common_sql import (
    HAS_PROP_AND_BOOK,
    PRICEABLE,
    PROP_BOOK_KEYS,
    implied_probability,
    payout,
)

_ACTIVE_QUOTES = f"""
SELECT *, {implied_probability("over_odds")} AS over_cost, {implied_probability("under_odds")} AS under_cost
FROM prop_board WHERE {PRICEABLE} AND {HAS_PROP_AND_BOOK}
QUALIFY row_number() OVER (PARTITION BY {PROP_BOOK_KEYS}, line ORDER BY quoted_at DESC NULLS LAST, quote_id DESC) = 1
"""


def _best_offer_sql(side: str) -> str:
    return f"""
    SELECT * FROM ({_ACTIVE_QUOTES}) WHERE {side}_odds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id, market, line ORDER BY {side}_cost, quote_id) = 1"""


QUOTE_PAYOUTS = f"""
SELECT *, {payout("over_odds")} AS payout_over, {payout("under_odds")} AS payout_under,
    1 / (1 + payout_over) AS implied_prob_over, 1 / (1 + payout_under) AS implied_prob_under,
    implied_prob_over + implied_prob_under - 1 AS margin, implied_prob_over / (1 + margin) AS fair_prob_over
FROM (SELECT DISTINCT quote_id, over_odds, under_odds FROM quote_history)
WHERE coalesce(over_odds, 1) != 0 AND coalesce(under_odds, 1) != 0
"""

BEST_PRICES = f"""
SELECT game_id, player_id, market, line, books, o.over_odds AS best_over_odds, o.sportsbook AS over_book,
    u.under_odds AS best_under_odds, u.sportsbook AS under_book
FROM (SELECT game_id, player_id, market, line, count(*) AS books FROM ({_ACTIVE_QUOTES}) GROUP BY ALL)
LEFT JOIN ({_best_offer_sql("over")}) o USING (game_id, player_id, market, line)
LEFT JOIN ({_best_offer_sql("under")}) u USING (game_id, player_id, market, line)
"""

CONSENSUS_LINES = f"""
SELECT game_id, player_id, market, count(*) AS books, median(line) AS consensus_line,
    min(line) AS low_line, max(line) AS high_line
FROM (
    SELECT * FROM ({_ACTIVE_QUOTES}) WHERE over_odds IS NOT NULL AND under_odds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {PROP_BOOK_KEYS} ORDER BY round(abs(over_cost - under_cost), 9), line) = 1
)
GROUP BY ALL
"""

ARBITRAGE_PAIRS = f"""
SELECT game_id, player_id, market, o.line AS over_line, u.line AS under_line, o.quote_id AS over_quote_id,
    u.quote_id AS under_quote_id, o.over_cost + u.under_cost AS total_cost, 1 / total_cost - 1 AS arb_return
FROM ({_best_offer_sql("over")}) o JOIN ({_best_offer_sql("under")}) u USING (game_id, player_id, market)
WHERE o.line <= u.line AND total_cost < 0.999999999
"""

CLOSING_LINES = f"""
SELECT {PROP_BOOK_KEYS}, count(DISTINCT quote_id) AS quotes,
    first(quote_id ORDER BY quoted_at, quote_id) AS open_quote_id,
    first(line ORDER BY quoted_at, quote_id) AS open_line,
    last(quote_id ORDER BY quoted_at, quote_id) AS close_quote_id,
    last(line ORDER BY quoted_at, quote_id) AS close_line,
    last(over_odds ORDER BY quoted_at, quote_id) AS close_over_odds,
    last(under_odds ORDER BY quoted_at, quote_id) AS close_under_odds,
    min(line) AS low_line, max(line) AS high_line
FROM quote_history WHERE {PRICEABLE} AND {HAS_PROP_AND_BOOK} AND quoted_at < game_start
GROUP BY ALL
"""

SPORTSBOOK_MARGINS = f"""
SELECT sportsbook, market, quote_month, count(*) AS quotes, avg(margin) AS mean_margin, median(margin) AS median_margin
FROM (
    SELECT DISTINCT *, strftime(quoted_at, '%Y-%m') AS quote_month,
        {implied_probability("over_odds")} + {implied_probability("under_odds")} - 1 AS margin
    FROM quote_history
    WHERE sportsbook IS NOT NULL AND market IS NOT NULL AND quoted_at IS NOT NULL AND over_odds != 0 AND under_odds != 0
)
GROUP BY ROLLUP (sportsbook, market, quote_month)
"""

MOVE_LEADERS = f"""
WITH moves AS (
    SELECT *, sign(line - lag(line) OVER (PARTITION BY {PROP_BOOK_KEYS} ORDER BY quoted_at, quote_id)) AS direction
    FROM quote_history WHERE {HAS_PROP_AND_BOOK} AND isfinite(line) AND quoted_at < game_start
), lags AS (
    SELECT sportsbook, (moved_at - min(moved_at) OVER same_move) / 1e6 AS behind
    FROM (
        SELECT {PROP_BOOK_KEYS}, direction, min(epoch_us(quoted_at)) AS moved_at
        FROM moves WHERE direction != 0 GROUP BY ALL
    )
    WINDOW same_move AS (PARTITION BY game_id, player_id, market, direction)
    QUALIFY count(*) OVER same_move > 1
)
SELECT sportsbook, count(*) AS moves, count(*) FILTER (behind = 0) AS led, led / moves AS lead_share,
    avg(behind) FILTER (behind > 0) AS mean_lag_seconds
FROM lags GROUP BY sportsbook
"""
