"""Reports on sportsbook prices that do not require a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.operators import markets
from hoopline.operators.pricing import with_payouts
from hoopline.operators.quotes import (
    BOARD_COLUMNS,
    PROP_KEYS,
    PROP_BOOK_KEYS,
    deduplicate_quotes,
    validate_quotes,
)
from hoopline.sources.tables import read_table


def quote_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each historical quote's odds to payouts, implied probabilities, margin and no-vig probability."""
    odds = read_table(spark, data_dir, "quote_history").select(
        "quote_id", "over_odds", "under_odds"
    )
    return with_payouts(validate_quotes(odds).distinct())


def best_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best active over and under prices, and their sportsbooks, for each prop and line on the board."""
    return markets.get_best_offers(
        read_table(spark, data_dir, "prop_board")
    ).selectExpr(
        *PROP_KEYS,
        "line",
        "books",
        "best_over.odds AS best_over_odds",
        "best_over.sportsbook AS over_book",
        "best_under.odds AS best_under_odds",
        "best_under.sportsbook AS under_book",
    )


def consensus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consensus line and the range of lines across books for each prop on the board."""
    return markets.compute_consensus_lines(read_table(spark, data_dir, "prop_board"))


def arbitrage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find over/under arbitrage pairs on the board, including middles across lines."""
    return markets.find_arbitrage_pairs(read_table(spark, data_dir, "prop_board"))


def market_implied_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the implied Poisson mean of each two-sided quote on the board, to make different lines comparable."""
    quotes = deduplicate_quotes(
        read_table(spark, data_dir, "prop_board"),
        *BOARD_COLUMNS,
        "over_odds",
        "under_odds",
    )
    return markets.with_implied_means(quotes).drop("over_odds", "under_odds")


def closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's opening and closing quote for every prop in the quote history."""
    return markets.get_opening_and_closing_quotes(
        read_table(spark, data_dir, "quote_history")
    ).selectExpr(
        *PROP_BOOK_KEYS,
        "quotes",
        "opening.quote_id AS open_quote_id",
        "opening.line AS open_line",
        "closing.quote_id AS close_quote_id",
        "closing.line AS close_line",
        "closing.over_odds AS close_over_odds",
        "closing.under_odds AS close_under_odds",
        "low_line",
        "high_line",
    )


def line_move_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each book moves its line first, and its mean lag when it follows."""
    return markets.compute_move_leaders(read_table(spark, data_dir, "quote_history"))


def sportsbook_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate margins by sportsbook, market and month, with rollup subtotals."""
    return markets.compute_margin_rollup(read_table(spark, data_dir, "quote_history"))


def approx_distinct_props(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players and props that each book covers, by month and overall."""
    return markets.estimate_coverage(read_table(spark, data_dir, "quote_history"))


def approx_most_quoted_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players with the most price updates in the quote history, with approximate counts."""
    return markets.estimate_most_quoted_players(
        read_table(spark, data_dir, "quote_history")
    )
