"""DuckDB reference queries for the projection jobs."""

from __future__ import annotations

from hoopline.plans.common_sql import (
    CAREERS,
    DATED_LOGS,
    PLAYER_RATES,
    PRICEABLE,
    careers_sql,
    poisson_cdf_sql,
    with_projected_mean,
    with_expected_values,
)

_PROJECTIONS = f"SELECT player_id, poisson_mean AS projected_mean FROM ({PLAYER_RATES}) WHERE player_id IS NOT NULL"

PROBABILITY_LADDER = f"""
SELECT player_id, threshold, projected_mean, {poisson_cdf_sql("threshold")} AS prob_at_most
FROM (SELECT *, unnest(range(-1, 41)) AS threshold FROM ({_PROJECTIONS}))
"""

FAIR_LINES = f"""
SELECT player_id, projected_mean, n + 5e-1 AS fair_line, p AS prob_over,
    CASE WHEN p > 0.5 THEN -100 * p / (1 - p) ELSE 100 * (1 - p) / p END AS fair_over_odds,
    CASE WHEN p < 0.5 THEN -100 * (1 - p) / p ELSE 100 * p / (1 - p) END AS fair_under_odds
FROM (
    SELECT *, 1 - {poisson_cdf_sql("n")} AS p
    FROM (SELECT *, unnest(range(projected_mean::BIGINT + 10)) AS n FROM ({_PROJECTIONS}) WHERE projected_mean > 0)
)
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY abs(p - 0.5), n) = 1
"""


def _negative_binomial_cdf_sql(count_expr: str) -> str:
    pmf_expr = "exp(lgamma(a + i) - lgamma(a) - lgamma(i + 1) + a * ln(n / (n + 1)) - i * ln(n + 1))"
    return f"""(CASE WHEN {count_expr} < 0 THEN 0e0 WHEN a <= 0 THEN 1e0
        ELSE list_sum([{pmf_expr} FOR i IN range(least({count_expr}, 3 * a / n + 2000)::BIGINT + 1)]) END)"""


_NEGATIVE_BINOMIAL_PROBABILITIES = f"""
    {_negative_binomial_cdf_sql("ceil(line) - 1")} AS prob_under,
    {_negative_binomial_cdf_sql("floor(line)")} - prob_under AS prob_push,
    1 - prob_under - prob_push AS prob_over
"""

PREDICTIVE_PRICES = f"""
WITH player_rates AS ({PLAYER_RATES})
SELECT quote_id, player_id, line, a / n AS projected_mean, sqrt(greatest(a, 0)) / n AS mean_sd,
    {_NEGATIVE_BINOMIAL_PROBABILITIES}
FROM (
    SELECT DISTINCT quote_id, player_id, line, coalesce(games, 0) + 6 AS n,
        coalesce(target_sum, 0) + 6 * (SELECT max(league_mean) FROM player_rates) AS a
    FROM prop_board LEFT JOIN player_rates USING (player_id)
    WHERE market = 'points' AND isfinite(line)
)
"""

_POINTS_QUOTES = f"""
SELECT DISTINCT quote_id, player_id, line, over_odds, under_odds FROM prop_board WHERE market = 'points' AND {PRICEABLE}
"""

OVERDISPERSED_PRICES = with_expected_values(f"""
WITH played AS (
    SELECT points, avg(points) OVER player AS usual, count(*) OVER player AS games
    FROM game_logs WHERE player_id IS NOT NULL AND minutes > 0 AND points IS NOT NULL
    WINDOW player AS (PARTITION BY player_id)
), quotes AS (
    SELECT *, (SELECT fsum((points - usual) ** 2) / fsum(usual * (games - 1) / games) FROM played) AS dispersion
    FROM ({with_projected_mean(_POINTS_QUOTES)})
)
SELECT * EXCLUDE (a, n), {_NEGATIVE_BINOMIAL_PROBABILITIES}
FROM (SELECT *, 1 / (dispersion - 1) AS n, projected_mean * n AS a FROM quotes)
""")

_LEAGUE_LOGS = (
    f"SELECT * FROM ({DATED_LOGS}) JOIN games USING (game_id) WHERE league IS NOT NULL"
)

RATES_BY_LEAGUE = f"""
SELECT league, player_id, count(*) FILTER (trains) AS games, any_value(m) AS league_mean,
    (coalesce(sum(points) FILTER (trains), 0) + 6 * league_mean) / (games + 6) AS poisson_mean
FROM (
    SELECT *, games_played_entering >= 3 AS trains, avg(points) FILTER (trains) OVER (PARTITION BY league) AS m
    FROM ({careers_sql(_LEAGUE_LOGS, player="league, player_id")})
)
GROUP BY league, player_id
"""

PER_MINUTE_PROJECTIONS = f"""
SELECT player_id,
    (coalesce(sum(points) FILTER (usable), 0) + 6 * any_value(mean_points))
        / (coalesce(sum(minutes) FILTER (usable), 0) + 6 * any_value(mean_minutes)) AS points_per_minute,
    avg(minutes) FILTER (games_ago <= 5) AS expected_minutes,
    points_per_minute * expected_minutes AS projected_mean
FROM (
    SELECT *, minutes > 0 AND points IS NOT NULL AS usable,
        avg(points) FILTER (usable) OVER () AS mean_points, avg(minutes) FILTER (usable) OVER () AS mean_minutes
    FROM ({CAREERS}) WHERE player_id IS NOT NULL
)
GROUP BY player_id
"""

OPPONENT_ADJUSTED_PROJECTIONS = f"""
WITH factors AS (
    SELECT opponent,
        (sum(points) + 6 * max(league_mean)) / nullif(sum(poisson_mean) + 6 * max(league_mean), 0) AS factor
    FROM ({CAREERS}) g JOIN ({PLAYER_RATES}) r ON g.player_id IS NOT DISTINCT FROM r.player_id
    WHERE games_played_entering >= 3 AND points IS NOT NULL
    GROUP BY opponent
)
SELECT quote_id, player_id, opponent, projected_mean AS base_mean, coalesce(factor, 1) AS opponent_factor,
    base_mean * opponent_factor AS adjusted_mean
FROM ({with_projected_mean("SELECT DISTINCT * FROM prop_board WHERE market = 'points'")}) LEFT JOIN factors USING (opponent)
"""
