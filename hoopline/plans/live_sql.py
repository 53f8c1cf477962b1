"""DuckDB reference queries for the streaming jobs' output tables after all input is processed."""

from __future__ import annotations

from hoopline.plans.common_sql import (
    HAS_PROP_AND_BOOK,
    LATEST_BOX_SCORES,
    PRICEABLE,
    PROJECTION_COLUMNS,
    PROP_BOOK_KEYS,
    VALUE_COLUMNS,
    with_pricing,
    with_projected_mean,
    rates,
)
from hoopline.plans.features_sql import next_game_form

_QUOTES = "SELECT DISTINCT * FROM quote_history"
_PRICEABLE_POINTS_QUOTES = f"{_QUOTES} WHERE market = 'points' AND {PRICEABLE}"

LIVE_PRICES = f"""
SELECT quote_id, player_id, line, {PROJECTION_COLUMNS}, {VALUE_COLUMNS} FROM ({with_pricing(with_projected_mean(_PRICEABLE_POINTS_QUOTES))})
"""

CURRENT_BOARD = f"""
SELECT {PROP_BOOK_KEYS}, quote_id, line, over_odds, under_odds, quoted_at
FROM quote_history WHERE {PRICEABLE} AND {HAS_PROP_AND_BOOK} AND quoted_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {PROP_BOOK_KEYS} ORDER BY quoted_at DESC, quote_id DESC) = 1
"""

FEED_ACTIVITY = f"""
SELECT sportsbook, date_trunc('hour', quoted_at) AS hour_start, count(*) AS quotes,
    count(*) FILTER (over_odds IS NULL AND under_odds IS NULL) AS suspended,
    count(*) FILTER (delay > 60) AS late, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(quoted_at)) / 1e6 AS delay FROM ({_QUOTES}))
WHERE quoted_at IS NOT NULL GROUP BY ALL
"""

LINE_MOVES = f"""
SELECT quote_id, {PROP_BOOK_KEYS}, quoted_at, line, lag(quote_id) OVER series AS prev_quote_id,
    lag(line) OVER series AS prev_line, line - prev_line AS line_change
FROM ({_QUOTES}) WHERE {HAS_PROP_AND_BOOK} AND quoted_at IS NOT NULL AND isfinite(line)
WINDOW series AS (PARTITION BY {PROP_BOOK_KEYS} ORDER BY quoted_at, quote_id)
QUALIFY abs(line_change) >= 1
"""

LIVE_FORM = next_game_form()

LIVE_RATES = rates()

LIVE_OUTCOMES = f"""
SELECT quote_id, player_id, game_id, line, log_id, points AS actual,
    CASE WHEN log_id IS NULL THEN 'pending' WHEN points IS NULL OR coalesce(minutes, 0) <= 0 THEN 'void'
        WHEN points > line THEN 'over' WHEN points = line THEN 'push' ELSE 'under' END AS outcome
FROM ({_QUOTES}) LEFT JOIN ({LATEST_BOX_SCORES}) USING (player_id, game_id)
WHERE market = 'points' AND player_id IS NOT NULL AND game_id IS NOT NULL AND isfinite(line)
"""
