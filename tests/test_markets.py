"""Tests for market operators, using small prop boards that can be verified by hand."""

from datetime import datetime
from statistics import NormalDist

import pytest

from hoopline.models.adjustments import estimate_pooled_dispersion
from hoopline.operators.markets import (
    find_arbitrage_pairs,
    get_best_offers,
    compute_consensus_lines,
    compute_move_leaders,
    get_opening_and_closing_quotes,
    with_implied_means,
)
from hoopline.plans.betting import off_market_bets
from hoopline.sources.tables import create_small_dataframe
from tests.samples import make_daily_game_logs
from tests.support import outcome_probabilities

BOARD_SCHEMA = """quote_id bigint, game_id bigint, player_id bigint, market string, quoted_at timestamp_ntz,
    sportsbook string, line double, over_odds bigint, under_odds bigint"""


def make_single_prop_board(spark, *quotes, player=1, market="steals"):
    """Build a prop board from (sportsbook, line, over_odds, under_odds) tuples, timestamped in order a minute apart."""
    rows = [
        (i, 1, player, market, datetime(2025, 9, 1, 12, i), *quote)
        for i, quote in enumerate(quotes)
    ]
    return create_small_dataframe(spark, rows, BOARD_SCHEMA)


def test_best_offers_exclude_withdrawn_prices_and_break_ties_by_first_quote(spark):
    quotes = [
        ("a", 9.5, 150, -200),
        ("b", 9.5, -100, None),
        ("c", 9.5, 100, None),
        ("a", 9.5, None, None),
    ]
    offer = get_best_offers(make_single_prop_board(spark, *quotes)).first()
    assert (offer.books, offer.best_over.sportsbook, offer.best_under) == (3, "b", None)


def test_arbitrage_pairs_include_middles_and_exclude_gaps(spark):
    quotes = [
        ("a", 9.5, 105, -130),
        ("b", 10.5, -130, 105),
        ("c", 8.5, -300, 200),
        ("d", 9.5, None, -105),
    ]
    pairs = find_arbitrage_pairs(make_single_prop_board(spark, *quotes)).collect()
    assert [(pair.over_line, pair.under_line) for pair in pairs] == [(9.5, 10.5)]


def test_off_market_bets_selects_outlier_quotes(spark, tmp_path):
    consensus_quotes = [(book, 9.5, -110, -110) for book in "abc"]
    outliers = [
        ("stale", 7.5, -110, -110),
        ("typo", 999.5, -110, -110),
        ("overs", 8.0, 100, None),
        ("bad", 1.5, 0, 100),
    ]
    too_few_books_df = make_single_prop_board(spark, *outliers, player=2)
    board_df = (
        make_single_prop_board(spark, *consensus_quotes)
        .union(make_single_prop_board(spark, *outliers, market="Player_Steals "))
        .union(too_few_books_df)
    )
    board_df.write.parquet(f"{tmp_path}/prop_board.parquet")
    labels_df = create_small_dataframe(
        spark, [("player_steals", "steals")], "market string, target_stat string"
    )
    labels_df.write.parquet(f"{tmp_path}/market_labels.parquet")

    bets = off_market_bets(spark, str(tmp_path), f"{tmp_path}/kept").collect()

    book_counts = {f"{bet.sportsbook} {bet.side}": bet.books for bet in bets}
    assert (
        book_counts == {"overs over": 5, "stale over": 4, "typo under": 4}
        and len(bets) == 3
    )
    for bet in bets:
        assert outcome_probabilities(bet.market_mean, 9.5)[0] == pytest.approx(0.5)
        assert bet.prob_win == pytest.approx(
            outcome_probabilities(bet.market_mean, bet.line)[
                2 if bet.side == "over" else 0
            ]
        )
    rejection_counts = dict(
        spark.read.parquet(f"{tmp_path}/kept/left_out")
        .groupBy("reason")
        .count()
        .collect()
    )
    assert rejection_counts == {"too_few_books": 3, "zero_over_odds": 2}
    assert (
        not off_market_bets(spark, str(tmp_path), min_books=1)
        .filter("player_id = 2")
        .isEmpty()
    )


def test_consensus_uses_most_balanced_active_line_per_sportsbook(spark):
    quotes = [
        ("a", 9.5, -110, -110),
        ("a", 7.5, -250, 190),
        ("b", 12.5, -110, -110),
        ("b", 12.5, None, -110),
    ]
    quotes += [
        ("b", 10.5, -130, 110),
        ("c", 13.0, 100, -120),
        ("overs", 20.5, 100, None),
    ]
    assert compute_consensus_lines(make_single_prop_board(spark, *quotes)).first()[
        3:
    ] == (3, 10.5, 9.5, 13.0)


def test_opening_closing_and_move_leaders_ignore_quotes_after_game_start(spark):
    lines = [
        ("a", 9.5),
        ("b", 9.5),
        ("a", 11.5),
        ("a", 10.5),
        ("b", 10.5),
        ("b", 8.5),
        ("a", 30.5),
    ]
    history_df = make_single_prop_board(spark, *((*line, -110, -110) for line in lines))
    history_df = history_df.union(history_df).selectExpr(
        "*", "TIMESTAMP_NTZ '2025-09-01 12:05:00' AS game_start"
    )

    summary = (
        get_opening_and_closing_quotes(history_df).filter("sportsbook = 'a'").first()
    )
    assert (
        summary.quotes,
        summary.opening.line,
        summary.closing.line,
        summary.high_line,
    ) == (3, 9.5, 10.5, 11.5)
    assert sorted(map(tuple, compute_move_leaders(history_df).collect())) == [
        ("a", 1, 1, 1.0, None),
        ("b", 1, 0, 0.0, 120.0),
    ]


def test_implied_means_are_accurate_for_very_large_lines(spark):
    lines = [4e6 + 0.5, 9e8 + 0.5, 2e9 + 0.5, 1e11 + 0.5, 1e300]
    solved_quotes = (
        with_implied_means(
            make_single_prop_board(spark, *(("a", line, -300, 300) for line in lines))
        )
        .orderBy("line")
        .collect()
    )
    # The implied mean is a gamma distribution quantile, which this expansion approximates to within 1 / sqrt(line).
    z_score = NormalDist().inv_cdf(0.75)
    expected = [
        line + 0.5 + z_score * (line + 0.5) ** 0.5 + (z_score**2 - 1) / 3
        for line in lines
    ]
    assert [quote.implied_mean for quote in solved_quotes] == pytest.approx(
        expected, rel=1e-15, abs=1e-3
    )


def test_dispersion_is_pooled_within_players_and_floored_at_one(spark):
    assert estimate_pooled_dispersion(
        make_daily_game_logs(spark, [0, 10], [20, 30], [99], [None])
    ) == pytest.approx(100 / 30)
    assert (
        estimate_pooled_dispersion(make_daily_game_logs(spark, [5, 5, 5]))
        == estimate_pooled_dispersion(make_daily_game_logs(spark, [None]))
        == 1
    )
