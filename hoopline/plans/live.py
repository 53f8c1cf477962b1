"""Streaming jobs that process all available input and then return their output table.

Rerunning a job with the same ``output_dir`` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.operators.pricing import PROJECTION_COLUMNS, VALUE_COLUMNS
from hoopline.scorer import PropScorer
from hoopline.sources.filesystem import exists
from hoopline.sources.tables import read_feed, read_table
from hoopline.sources.workspace import resolve_output_dir
from hoopline.streaming.players import LiveForm, LiveRates
from hoopline.streaming.quotes import CurrentBoard, FeedActivity, LineMoves, LivePricing
from hoopline.streaming.settlement import LiveSettlement


def stream_score_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer_path: str | None = None,
) -> DataFrame:
    """Price points quotes as they arrive.

    If ``scorer_path`` is not set, the first run fits a scorer and saves it in the output directory. Later runs
    load it, so that all prices in the table come from the same model.
    """
    output_path = resolve_output_dir(spark, output_dir, "live-prices")
    if scorer_path is None:
        scorer_path = f"{output_path}/scorer"
        if not exists(spark, scorer_path):
            PropScorer.fit(read_table(spark, data_dir, "game_logs")).save(scorer_path)
    job = LivePricing(spark, output_path, scorer_path)
    job.start(read_feed(spark, data_dir, "quote_history")).awaitTermination()
    return job.scored.read().select(
        "quote_id", "player_id", "line", *PROJECTION_COLUMNS, *VALUE_COLUMNS
    )


def stream_current_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each book's latest quote for every prop."""
    job = CurrentBoard(spark, resolve_output_dir(spark, output_dir, "current-board"))
    job.start(read_feed(spark, data_dir, "quote_history")).awaitTermination()
    return job.board.read()


def stream_quote_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly metrics for each book's feed: volume, suspended prices and late arrivals."""
    job = FeedActivity(spark, resolve_output_dir(spark, output_dir, "feed-activity"))
    job.start(read_feed(spark, data_dir, "quote_history")).awaitTermination()
    return job.hours.read()


def stream_line_moves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag line moves of a point or more, which often signal injury or lineup news."""
    job = LineMoves(spark, resolve_output_dir(spark, output_dir, "line-moves"))
    job.start(read_feed(spark, data_dir, "quote_history")).awaitTermination()
    return job.moves.read()


def stream_player_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update every player's next-game features as box scores arrive, including late-arriving ones."""
    job = LiveForm(spark, resolve_output_dir(spark, output_dir, "live-form"))
    job.start(read_feed(spark, data_dir, "game_logs")).awaitTermination()
    return job.features()


def stream_player_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the shrinkage model incrementally as box scores arrive, without refitting on the full history."""
    job = LiveRates(spark, resolve_output_dir(spark, output_dir, "live-rates"))
    job.start(read_feed(spark, data_dir, "game_logs")).awaitTermination()
    return job.model().rates


def stream_settlement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Settle points quotes against box scores, regardless of which arrives first."""
    job = LiveSettlement(
        spark, resolve_output_dir(spark, output_dir, "live-settlement")
    )
    job.start(
        read_feed(spark, data_dir, "quote_history"),
        read_feed(spark, data_dir, "game_logs"),
    ).awaitTermination()
    return job.outcomes.read()
