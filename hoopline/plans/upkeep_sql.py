"""DuckDB reference queries for the maintenance jobs."""

from __future__ import annotations

from hoopline.plans.common_sql import (
    DATED_LOGS,
    FEATURE_COLUMNS,
    HAS_PROP_AND_BOOK,
    PRICEABLE,
    PROP_BOOK_KEYS,
    VALID_DATE,
    careers_sql,
    with_pricing,
    with_projected_mean,
    rates,
    with_probabilities,
)
from hoopline.plans.features_sql import TRAINING_FEATURES, entering_form
from hoopline.plans.quality_sql import resolved_names

_BOX_SCORE_COLUMNS = "game_id, player_id, game_date, player_name, team, opponent, minutes, points, rebounds, assists, threes"

CORRECTED_LOGS = f"""
WITH winners AS (
    SELECT * FROM stat_corrections WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT log_id, {_BOX_SCORE_COLUMNS}, NULL::BIGINT AS correction_id FROM game_logs ANTI JOIN winners USING (game_id, player_id)
UNION ALL
SELECT (SELECT max(log_id) FROM game_logs l WHERE l.game_id = w.game_id AND l.player_id = w.player_id),
    {_BOX_SCORE_COLUMNS}, correction_id
FROM winners w WHERE change_kind = 'upsert'
"""

_POINTS_QUOTES = (
    f"SELECT DISTINCT * FROM prop_board WHERE market = 'points' AND {PRICEABLE}"
)
_CORRECTED_CAREERS = careers_sql(
    f"SELECT * REPLACE ({VALID_DATE} AS game_date) FROM ({CORRECTED_LOGS})",
    ties="log_id NULLS FIRST, game_id",
)

RESCORED_QUOTES = f"""
SELECT quote_id, b.player_id, b.line,
    EXISTS (
        FROM stat_corrections c WHERE c.player_id = b.player_id AND change_kind IN ('upsert', 'delete')
    ) AS corrected,
    b.projected_mean AS mean_before, a.projected_mean AS mean_after,
    b.prob_over AS prob_over_before, a.prob_over AS prob_over_after
FROM ({with_probabilities(with_projected_mean(_POINTS_QUOTES))}) b
JOIN ({with_probabilities(with_projected_mean(_POINTS_QUOTES, rates(games=_CORRECTED_CAREERS)))}) a USING (quote_id)
"""

_REPAIRED_LOGS = f"""
SELECT * REPLACE ({VALID_DATE} AS game_date) FROM ({CORRECTED_LOGS}) WHERE player_id IS NOT NULL AND game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY log_id DESC) = 1
"""

_REPAIRED_QUOTES = f"""
SELECT {PROP_BOOK_KEYS}, line, quoted_at, quote_id, over_odds, under_odds, resolved_player_id IS NOT NULL AS id_recovered
FROM (
    SELECT * REPLACE (coalesce(player_id, resolved_player_id) AS player_id)
    FROM prop_board LEFT JOIN ({resolved_names(_REPAIRED_LOGS)}) USING (quote_id)
)
WHERE market = 'points' AND {PRICEABLE} AND {HAS_PROP_AND_BOOK}
QUALIFY row_number() OVER (PARTITION BY {PROP_BOOK_KEYS}, line ORDER BY quoted_at DESC NULLS LAST, quote_id DESC) = 1
"""

SCORED_REPAIRED_BOARD = with_pricing(
    with_projected_mean(
        _REPAIRED_QUOTES, rates(games=careers_sql(_REPAIRED_LOGS, "log_id NULLS FIRST"))
    )
)

_BACKFILLED_FEATURES = entering_form(
    careers_sql(f"{DATED_LOGS} WHERE loaded_at < TIMESTAMP '2025-08-01'")
)
_CHANGE_CONDITION = " OR ".join(
    f"abs(n.{column} - o.{column}) > 1e-9 OR (n.{column} IS NULL) != (o.{column} IS NULL)"
    for column in ["log_id", *map(str.strip, FEATURE_COLUMNS.split(","))]
)

FEATURE_CHANGES = f"""
SELECT player_id, change_kind, log_id, game_date, {FEATURE_COLUMNS}
FROM (
    SELECT n.*, if(o.log_id IS NULL, 'insert', 'update') AS change_kind
    FROM ({TRAINING_FEATURES}) n LEFT JOIN ({_BACKFILLED_FEATURES}) o
        ON n.player_id IS NOT DISTINCT FROM o.player_id AND n.games_played_entering = o.games_played_entering
    WHERE {_CHANGE_CONDITION}
)
"""
