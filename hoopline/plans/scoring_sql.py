"""DuckDB reference queries for the scoring jobs."""

from __future__ import annotations

from hoopline.plans.common_sql import (
    CAREERS,
    PRICEABLE,
    PROJECTION_COLUMNS,
    VALUE_COLUMNS,
    unpivot_stats,
    with_pricing,
    with_projected_mean,
    rates,
    with_probabilities,
)
from hoopline.plans.features_sql import (
    BOARD_WITH_FEATURES,
    board_with_form,
    next_game_form,
)

_CAREERS_WITH_PRA = f"SELECT *, points + rebounds + assists AS pra FROM ({CAREERS})"


def _scored_board(target: str) -> str:
    board_sql = board_with_form(next_game_form(target, _CAREERS_WITH_PRA))
    quotes_sql = (
        f"SELECT * FROM ({board_sql}) WHERE market = '{target}' AND {PRICEABLE}"
    )
    return with_pricing(
        with_projected_mean(quotes_sql, rates(target, _CAREERS_WITH_PRA))
    )


def _scored_labels(stat: str) -> str:
    quotes_sql = f"SELECT * FROM prop_board JOIN market_labels USING (market) WHERE target_stat = '{stat}' AND {PRICEABLE}"
    return f"""
    SELECT quote_id, player_id, market, target_stat, line, {PROJECTION_COLUMNS}, {VALUE_COLUMNS}
    FROM ({with_pricing(with_projected_mean(quotes_sql, rates(stat, _CAREERS_WITH_PRA)))}) WHERE projected_mean IS NOT NULL"""


SHRUNK_RATES = rates()

SCORED_BOARD = _scored_board("points")

SCORED_PRA_BOARD = _scored_board("pra")

_LABELLED_LINES = f"""
SELECT quote_id, player_id, market, line, player_name_hist AS player_name, team_hist AS team
FROM ({BOARD_WITH_FEATURES}) WHERE market = 'player_points' AND isfinite(line)
"""

SCORED_LABELLED_MARKET = with_probabilities(with_projected_mean(_LABELLED_LINES))

SCORED_MARKETS = " UNION ALL ".join(
    map(_scored_labels, ["points", "rebounds", "assists", "threes", "pra"])
)

_PROJECTED_RUNS = f"""
WITH runs AS (
    SELECT config_id, coalesce(target_stat, 'points') AS stat, coalesce(market, stat) AS label,
        coalesce(min_history_games, 3) AS h, coalesce(shrinkage_games, 6) AS k
    FROM run_configs
    WHERE coalesce(model_type, 'poisson') = 'poisson' AND label != '' AND h >= 1 AND isfinite(k) AND k >= 0
        AND coalesce(list_min(rolling_windows), 1) >= 1
), training AS (
    SELECT * FROM runs JOIN ({unpivot_stats(CAREERS, "minutes", "points", "rebounds", "assists", "threes")}) USING (stat)
    WHERE games_played_entering >= h
), leagues AS (
    SELECT config_id, avg(actual) AS m FROM training GROUP BY ALL HAVING m IS NOT NULL
), players AS (
    SELECT config_id, player_id, count(*) AS games, coalesce(sum(actual), 0) AS total FROM training GROUP BY ALL
)
SELECT *, coalesce((total + k * m) / (games + k), m) AS projected_mean
FROM runs JOIN leagues USING (config_id)
JOIN (SELECT DISTINCT * FROM prop_board WHERE {PRICEABLE}) ON market = label
LEFT JOIN players USING (config_id, player_id)
"""

SCORED_RUNS = f"SELECT config_id, quote_id, {PROJECTION_COLUMNS}, ev_over, ev_under FROM ({with_pricing(_PROJECTED_RUNS)})"
