"""Tests that approximate results match the exact ones within their stated error bounds."""

import numpy as np
import pytest

from hoopline.analysis.backtest import bootstrap_return_intervals
from hoopline.operators.markets import estimate_coverage, estimate_most_quoted_players
from hoopline.plans import backtest, backtest_sql, markets
from hoopline.plans.common_sql import HAS_PROP_AND_BOOK
from tests.support import assert_same_rows, run_sql


def test_edge_percentiles_are_within_rank_error(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"SELECT sportsbook, list(edge_to_line) FROM ({backtest_sql.PRICED_ARCHIVE}) GROUP BY 1",
    )
    edges_by_book = dict(zip(*exact.to_pydict().values()))
    estimates = backtest.approx_edge_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * len(edges_by_book)
    for book, percentile, quote_count, edge in estimates:
        values = np.array(edges_by_book[book])
        assert quote_count == len(values)
        assert (values < edge - 1e-9).sum() <= (
            percentile / 100 + 0.001
        ) * quote_count + 1
        assert (values <= edge + 1e-9).sum() >= (
            percentile / 100 - 0.001
        ) * quote_count - 1


def test_small_distinct_counts_are_exact(spark, awkward_dir):
    exact_sql = f"""
        SELECT sportsbook, strftime(quoted_at, '%Y-%m') AS quote_month, count(*) AS quote_rows,
            count(DISTINCT player_id) AS players, count(DISTINCT (game_id, player_id, market)) AS props
        FROM quote_history WHERE {HAS_PROP_AND_BOOK} AND quoted_at IS NOT NULL GROUP BY ROLLUP (1, 2)"""
    assert_same_rows(
        markets.approx_distinct_props(spark, awkward_dir),
        run_sql(awkward_dir, exact_sql),
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    quotes_df = spark.range(300_000).selectExpr(
        "'book' AS sportsbook",
        "TIMESTAMP_NTZ '2025-06-01' AS quoted_at",
        "id AS game_id",
        "id div 3 AS player_id",
        "'points' AS market",
    )
    counts_df = estimate_coverage(quotes_df).drop("quote_rows")
    assert [(row.players, row.props) for row in counts_df.collect()] == [
        pytest.approx((100_000, 300_000), rel=0.03)
    ] * 3
    assert_same_rows(
        estimate_coverage(quotes_df.union(quotes_df).repartition(5)).drop("quote_rows"),
        counts_df,
    )


def test_most_quoted_players_match_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT player_id, count(*) AS quote_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
        FROM quote_history WHERE player_id IS NOT NULL GROUP BY 1 QUALIFY quote_rows >= 0.0015 * total_rows"""
    assert_same_rows(
        markets.approx_most_quoted_players(spark, data_dir),
        run_sql(data_dir, exact_sql),
    )


def test_finds_frequent_players_when_cardinality_exceeds_sketch_capacity(spark):
    quotes_df = spark.range(500_000).selectExpr(
        "if(id % 5 = 0, -(id % 500), id) AS player_id"
    )
    frequent_players = estimate_most_quoted_players(quotes_df).collect()
    assert {row.player_id for row in frequent_players} == set(range(0, -500, -5))
    assert all(abs(row.quote_rows - 1000) < 190 for row in frequent_players)


def test_return_intervals_contain_exact_roi(spark, data_dir):
    exact_sql = f"""
        SELECT sportsbook, count(*) AS bets, count(DISTINCT game_id) AS games, avg(profit) AS roi
        FROM ({backtest_sql.BET_LEDGER}) WHERE bet_result != 'void' GROUP BY 1"""
    intervals = backtest.backtest_return_interval(spark, data_dir).toArrow()
    assert_same_rows(
        intervals.drop_columns(["roi_low", "roi_high"]), run_sql(data_dir, exact_sql)
    )
    assert all(
        row["roi_low"] - 1e-9 <= row["roi"] <= row["roi_high"] + 1e-9
        for row in intervals.to_pylist()
    )


def test_correlated_bets_do_not_narrow_bootstrap_interval(spark):
    ledger_df = spark.range(8000).selectExpr(
        "'book' AS sportsbook",
        "id % 400 AS game_id",
        "'win' AS bet_result",
        "if(id % 2 = 0, 1D, -1D) AS profit",
    )
    interval_df = bootstrap_return_intervals(ledger_df)
    assert tuple(interval_df.first())[3:] == pytest.approx(
        (0, -1.96 / 20, 1.96 / 20), abs=0.015
    )
    assert_same_rows(bootstrap_return_intervals(ledger_df.repartition(3)), interval_df)
