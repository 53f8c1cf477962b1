"""Backtests on the quote archive. Each forecast only uses games played before the date it predicts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.analysis import backtest
from hoopline.config import COUNT_STATS, DEFAULT_TARGET, HOLDOUT_START
from hoopline.functions.columns import with_sql_columns
from hoopline.models.recalibration import Recalibration
from hoopline.operators.pricing import PROJECTION_COLUMNS
from hoopline.operators.quotes import (
    PRICE_COLUMNS,
    deduplicate_quotes,
    filter_by_market,
    validate_quotes,
)
from hoopline.operators.settlement import settle
from hoopline.sources.tables import read_table, write_table
from hoopline.sources.workspace import materialize, resolve_output_dir


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every archived points quote with the shrinkage model, using only data from before its game day."""
    return _price_archive(spark, data_dir).select(
        "quote_id", "player_id", "line", *PROJECTION_COLUMNS, "ev_over", "ev_under"
    )


def approx_edge_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of each sportsbook's historical edges, within 0.1% rank error, to help spot outliers."""
    edges = F.percentile_approx(
        "edge_to_line", [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    edges_by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), edges
    )
    return (
        _price_archive(spark, data_dir, "sportsbook")
        .groupBy("sportsbook")
        .agg(F.count("*").alias("quotes"), edges_by_percentile.alias("edges"))
        .selectExpr("sportsbook", "quotes", "explode(edges) AS (pct, edge)")
        .select("sportsbook", "pct", "quotes", "edge")
    )


def settle_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle every archived quote on a box-score stat, adding its outcome and the per-unit profit on each side."""
    history, logs = _read_archive(spark, data_dir)
    quotes = deduplicate_quotes(
        validate_quotes(filter_by_market(history, *COUNT_STATS)),
        "player_id",
        "game_id",
        "market",
        *PRICE_COLUMNS,
    )
    return settle(quotes, logs).drop("over_odds", "under_odds")


def backtest_bets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the bets that the model would have placed at opening points lines, with their results.

    The ledger is also written out, so the ledger reports in ``analysis.backtest`` can be run on the saved table.
    """
    ledger_dir = resolve_output_dir(spark, output_dir, "bet-ledger")
    return write_table(_build_ledger(spark, data_dir), ledger_dir, replace=True).drop(
        "line_gain"
    )


def backtest_returns_by_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize returns by edge to the line, to check whether larger edges earn more."""
    return backtest.summarize_returns_by_edge(_build_ledger(spark, data_dir))


def bankroll_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backtest's daily cumulative profit and drawdown per sportsbook."""
    return backtest.compute_daily_bankroll(_build_ledger(spark, data_dir))


def closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line movement for and against the model's bets between open and close."""
    return backtest.summarize_line_movement(_build_ledger(spark, data_dir))


def backtest_return_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the return per sportsbook, allowing for correlated bets within a game."""
    return backtest.bootstrap_return_intervals(_build_ledger(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's over probabilities at the close with observed over rates."""
    return backtest.build_calibration_table(
        backtest.get_settled_closing_quotes(*_read_archive(spark, data_dir))
    )


def model_versus_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of the model's forecasts with that of each sportsbook's closing prices."""
    return backtest.score_forecasts(
        backtest.get_settled_closing_quotes(*_read_archive(spark, data_dir))
    )


def model_market_blend(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Fit a blend of the model and each sportsbook's closing price, and evaluate it on a holdout season."""
    return backtest.score_blended_forecasts(
        backtest.get_settled_closing_quotes(*_read_archive(spark, data_dir)),
        holdout_start,
    )


def recalibrate_probabilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Fit a calibrator for the over probabilities on earlier seasons and apply it to the holdout seasons.

    The calibrator is saved for ``Recalibration.load``. The result is empty unless the training data has both outcomes.
    """
    quotes = materialize(
        backtest.get_settled_closing_quotes(*_read_archive(spark, data_dir)).selectExpr(
            "quote_id",
            "went_over",
            "least(greatest(forecast, 0.001D), 0.999D) AS raw_prob",
            f"game_day >= DATE '{holdout_start}' AS held_out",
        )
    )
    holdout_quotes = quotes.filter("held_out").drop("held_out")
    calibrator = Recalibration.fit(quotes.filter("NOT held_out"))
    if calibrator is None:
        return with_sql_columns(
            holdout_quotes.filter("false"), calibrated_prob="double(NULL)"
        )
    calibrator.save(spark, resolve_output_dir(spark, output_dir, "recalibration"))
    return calibrator.apply(holdout_quotes)


def _read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "quote_history"), read_table(
        spark, data_dir, "game_logs"
    )


def _price_archive(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    history, logs = _read_archive(spark, data_dir)
    valid_quotes = validate_quotes(filter_by_market(history, DEFAULT_TARGET))
    quotes = deduplicate_quotes(
        valid_quotes, "player_id", "game_start", *PRICE_COLUMNS, *columns
    )
    return backtest.price_quotes_before_game(quotes, logs)


def _build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.build_opening_bet_ledger(*_read_archive(spark, data_dir))
