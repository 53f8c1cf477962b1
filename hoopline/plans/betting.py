"""Betting jobs for the current prop board: bet selection, stake sizing and hit rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.config import COUNT_STATS, DEFAULT_TARGET
from hoopline.functions.columns import with_sql_columns
from hoopline.models.adjustments import (
    estimate_pooled_dispersions,
    with_probabilities_by_market,
)
from hoopline.models.joint_stakes import estimate_correlation_factors, size_bets_jointly
from hoopline.models.run_settings import fit_per_stat
from hoopline.models.shrinkage import ShrinkageModel
from hoopline.operators.careers import with_pra
from hoopline.operators.markets import project_from_market, get_active_quotes
from hoopline.operators.pricing import price_quotes, with_expected_values
from hoopline.operators.quotes import (
    FINITE_LINE,
    REQUIRED_KEY_RULES,
    PRICE_COLUMNS,
    PROP_KEYS,
    PROP_BOOK_KEYS,
    deduplicate_quotes,
    filter_by_market,
    filter_priceable,
    quarantine_invalid_quotes,
)
from hoopline.operators.settlement import with_hit_counts
from hoopline.operators.skew import join_lookup
from hoopline.operators.staking import (
    select_top_bets_per_game,
    select_best_price_per_outcome,
    select_kelly_bet_per_player,
    find_value_bets,
    with_stake_shares,
)
from hoopline.sources.tables import read_table
from hoopline.sources.workspace import resolve_output_dir

# Reject obvious data errors: unrealistic lines, such as the placeholder 999.5, and odds between -100 and 100.
PLAUSIBILITY_RULES = {
    "implausible_line": "line > 0 AND line <= 100",
    "implausible_odds": "least(abs(over_odds), abs(under_odds), 100) = 100",
}


def top_value_bets(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the points bets with the highest expected value for each upcoming game."""
    return select_top_bets_per_game(
        _find_points_value_bets(spark, data_dir, "game_id", "sportsbook"), places
    ).select(
        "game_id",
        "place",
        "quote_id",
        "player_id",
        "sportsbook",
        "side",
        "line",
        "odds",
        "prob_win",
        "ev",
    )


def kelly_stakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bankroll shares for one points bet per player, since bets on the same player are highly correlated."""
    return with_stake_shares(
        select_kelly_bet_per_player(_find_points_value_bets(spark, data_dir)),
        "kelly_fraction",
    )


def joint_game_stakes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    game_budget: float = 0.5,
) -> DataFrame:
    """Size each game's bets jointly to maximize bankroll growth, returning one row per staked bet.

    Candidates are the best active prices with positive expected value, on any stat with a player-specific
    rate, priced using the game-to-game dispersion in the logs. Lines on the same stat share its outcome, and
    correlations between stats and teammates are estimated from the logs. Quotes that cannot be evaluated or
    that fail ``PLAUSIBILITY_RULES`` are quarantined in ``left_out`` with the reason.

    ``game_fraction`` is the stake for the game in isolation, and ``game_growth`` is the expected log
    growth of all its stakes. ``stake_share`` scales the stakes of all games to fit one bankroll.
    """
    stats = (*COUNT_STATS, "pra")
    logs = with_pra(read_table(spark, data_dir, "game_logs"))
    rates = fit_per_stat(logs, stats).rates().filter("games > 0")
    projections = rates.selectExpr(
        "target_stat AS market", "player_id", "poisson_mean AS projected_mean"
    )
    valid_quotes = quarantine_invalid_quotes(
        join_lookup(
            read_table(spark, data_dir, "prop_board"),
            projections,
            ["market", "player_id"],
        ),
        f"{resolve_output_dir(spark, output_dir, 'joint-stakes')}/left_out",
        **REQUIRED_KEY_RULES,
        other_market=f"market IN {stats}",
        **PLAUSIBILITY_RULES,
        no_rate="projected_mean IS NOT NULL",
    )
    quotes = get_active_quotes(valid_quotes, "team", "projected_mean")
    bets = find_value_bets(
        with_expected_values(
            with_probabilities_by_market(
                quotes, estimate_pooled_dispersions(logs, stats)
            )
        )
    )
    output_columns = [
        *PROP_KEYS,
        "line",
        "side",
        "quote_id",
        "sportsbook",
        "odds",
        "prob_win",
        "prob_lose",
        "ev",
    ]
    candidates = with_sql_columns(
        select_best_price_per_outcome(bets.select(*output_columns, "team")),
        stat_index=f"array_position(array{stats}, market) - 1",
    )
    sized_bets = size_bets_jointly(
        candidates, estimate_correlation_factors(logs, stats), game_budget
    )
    return with_stake_shares(
        sized_bets.select(*output_columns, "game_fraction", "game_growth"),
        "game_fraction",
    )


def off_market_bets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_books: int = 3,
) -> DataFrame:
    """Find active quotes in any market with positive expected value at the mean implied by other sportsbooks.

    This needs no logs, so it finds stale and mistyped quotes on players and stats that no model covers.
    With fewer than ``min_books`` other sportsbooks, a single outlier could set the median. Such quotes, and
    those that cannot be priced or lack required keys, are quarantined in ``left_out`` with the reason.
    """
    projected_quotes = project_from_market(
        *(read_table(spark, data_dir, name) for name in ("prop_board", "market_labels"))
    )
    quarantine_path = f"{resolve_output_dir(spark, output_dir, 'off-market')}/left_out"
    valid_quotes = quarantine_invalid_quotes(
        projected_quotes,
        quarantine_path,
        **REQUIRED_KEY_RULES,
        too_few_books=f"books >= greatest({min_books}, 1)",
    )
    return find_value_bets(
        price_quotes(get_active_quotes(valid_quotes, "books", "projected_mean"))
    ).selectExpr(
        "quote_id",
        *PROP_BOOK_KEYS,
        "line",
        "side",
        "odds",
        "books",
        "projected_mean AS market_mean",
        "prob_win",
        "ev",
    )


def recent_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's overs, pushes and unders against the current line, for the last ten games and full career."""
    quotes = filter_by_market(
        read_table(spark, data_dir, "prop_board"), *COUNT_STATS
    ).filter(FINITE_LINE)
    logs = read_table(spark, data_dir, "game_logs")
    return with_hit_counts(
        deduplicate_quotes(quotes, "player_id", "market", "line"), logs
    )


def _find_points_value_bets(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Find points bets with positive expected value, excluding projections that fall back to the league mean."""
    quotes = filter_priceable(
        filter_by_market(read_table(spark, data_dir, "prop_board"), DEFAULT_TARGET)
    )
    model = ShrinkageModel.fit(read_table(spark, data_dir, "game_logs"))
    return find_value_bets(
        price_quotes(
            model.project_modelled(
                deduplicate_quotes(quotes, "player_id", *PRICE_COLUMNS, *columns)
            )
        )
    )
