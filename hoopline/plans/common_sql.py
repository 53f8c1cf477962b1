"""DuckDB SQL fragments shared by the reference queries of several jobs.

The queries favour readability over speed and use different formulas from the Spark jobs where possible,
so that they provide an independent check of the results.
"""

from __future__ import annotations

PRICEABLE = (
    "isfinite(line) AND coalesce(over_odds, 1) != 0 AND coalesce(under_odds, 1) != 0"
)
PROP_BOOK_KEYS = "game_id, player_id, market, sportsbook"
HAS_PROP_AND_BOOK = "game_id IS NOT NULL AND player_id IS NOT NULL AND market IS NOT NULL AND sportsbook IS NOT NULL"
PROJECTION_COLUMNS = "projected_mean, prob_under, prob_push, prob_over, edge_to_line"
VALUE_COLUMNS = "implied_prob_over, ev_over, implied_prob_under, ev_under"

FEATURE_COLUMNS = """games_played_entering, minutes_prev, points_prev, minutes_player_avg, points_player_avg,
    points_roll3, minutes_roll3, points_roll5, minutes_roll5, points_roll10, minutes_roll10"""

VALID_DATE = "if(regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(game_date AS DATE), NULL)"

DATED_LOGS = f"SELECT * REPLACE ({VALID_DATE} AS game_date) FROM game_logs"

LATEST_BOX_SCORES = f"""
SELECT * FROM ({DATED_LOGS}) WHERE player_id IS NOT NULL AND game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY log_id DESC) = 1
"""


def careers_sql(
    logs: str = DATED_LOGS, ties: str = "log_id", player: str = "player_id"
) -> str:
    """Build a query that adds ``games_played_entering`` and ``games_ago`` to logs with parsed dates."""
    return f"""
    SELECT *,
        row_number() OVER (PARTITION BY {player} ORDER BY game_date NULLS FIRST, {ties}) - 1 AS games_played_entering,
        count(*) OVER (PARTITION BY {player}) - games_played_entering AS games_ago
    FROM ({logs})"""


CAREERS = careers_sql()
DATED_CAREERS = careers_sql(f"SELECT * FROM ({DATED_LOGS}) WHERE game_date IS NOT NULL")


def unpivot_stats(query: str, *stats: str) -> str:
    """Unpivot the ``stats`` columns of ``query`` into ``stat`` (name) and ``actual`` (value)."""
    return " UNION ALL ".join(
        f"SELECT *, '{stat}' AS stat, {stat} AS actual FROM ({query})" for stat in stats
    )


def rates(target: str = "points", games: str = CAREERS) -> str:
    """Build a query for each player's training totals and shrinkage rate estimate."""
    return f"""
    SELECT player_id,
        count(*) FILTER (games_played_entering >= 3) AS games,
        coalesce(sum({target}) FILTER (games_played_entering >= 3), 0)::BIGINT AS target_sum,
        any_value(overall) AS league_mean,
        (target_sum + 6 * league_mean) / (games + 6) AS poisson_mean
    FROM (SELECT *, avg({target}) FILTER (games_played_entering >= 3) OVER () AS overall FROM ({games}))
    GROUP BY player_id"""


PLAYER_RATES = rates()


def with_projected_mean(quotes: str, player_rates: str = PLAYER_RATES) -> str:
    """Build a query that adds ``projected_mean`` to ``quotes``."""
    return f"""
    WITH player_rates AS ({player_rates})
    SELECT q.*, coalesce(r.poisson_mean, (SELECT max(league_mean) FROM player_rates)) AS projected_mean
    FROM ({quotes}) q LEFT JOIN player_rates r ON q.player_id = r.player_id"""


def payout(odds: str) -> str:
    return f"(CASE WHEN {odds} > 0 THEN {odds} / 1e2 ELSE 1e2 / abs({odds}) END)"


def implied_probability(odds: str) -> str:
    return f"(1 / (1 + {payout(odds)}))"


def poisson_cdf_sql(count: str, mean: str = "projected_mean") -> str:
    term = f"exp(i * ln({mean}) - {mean} - lgamma(i + 1))"
    return f"""(CASE WHEN {count} < 0 THEN 0e0 WHEN {mean} <= 0 THEN 1e0 ELSE
        least(1e0, list_sum([{term} FOR i IN range(least({count}, 3 * {mean} + 100)::BIGINT + 1)])) END)"""


def with_probabilities(quotes: str) -> str:
    """Build a query that adds outcome probabilities and edge to ``quotes``, which must have ``projected_mean``."""
    return f"""
    SELECT * EXCLUDE (below, at_most), below AS prob_under, at_most - below AS prob_push,
        1 - at_most AS prob_over, projected_mean - line AS edge_to_line
    FROM (
        SELECT *, {poisson_cdf_sql("ceil(line) - 1")} AS below, {poisson_cdf_sql("floor(line)")} AS at_most
        FROM ({quotes})
    )"""


def with_expected_values(quotes: str) -> str:
    """Build a query that adds each side's implied probability and EV to ``quotes`` with outcome probabilities."""
    return f"""
    SELECT *,
        {implied_probability("over_odds")} AS implied_prob_over, {payout("over_odds")} * prob_over - prob_under AS ev_over,
        {implied_probability("under_odds")} AS implied_prob_under, {payout("under_odds")} * prob_under - prob_over AS ev_under
    FROM ({quotes})"""


def with_pricing(quotes: str) -> str:
    return with_expected_values(with_probabilities(quotes))
