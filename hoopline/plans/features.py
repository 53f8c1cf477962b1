"""Feature tables for training, scoring and research."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hoopline.config import COUNT_STATS, DEFAULT_TARGET, ROLLING_WINDOWS, ScoringConfig
from hoopline.functions.columns import aliased_exprs, select_columns
from hoopline.models.boosted import (
    NO_TRAINING_ROWS_MESSAGE,
    get_model_features,
    build_training_rows,
    zero_fill_exprs,
)
from hoopline.operators.form import (
    join_player_form,
    entering_form,
    pregame_form_by_stat,
    next_game_form,
)
from hoopline.operators.point_in_time import compute_form_as_of_quotes
from hoopline.operators.quotes import filter_by_market
from hoopline.operators.recency import compute_ewma_form
from hoopline.sources.tables import read_table, write_table
from hoopline.sources.workspace import resolve_output_dir


def training_features(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    windows: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Return every game log with the player's pregame form features, computed from earlier games only."""
    return entering_form(read_table(spark, data_dir, "game_logs"), target, windows)


def next_game_features(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    windows: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Return one row per player, with form features up to and including the latest game."""
    return next_game_form(read_table(spark, data_dir, "game_logs"), target, windows)


def attach_board_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each player's current points and minutes features to the full board, across all markets."""
    return join_player_form(
        read_table(spark, data_dir, "prop_board"), next_game_features(spark, data_dir)
    )


def training_matrix(
    spark: SparkSession, data_dir: str, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Return the complete rows used to train the boosted model, with columns ordered as IDs, features, label."""
    train_df = build_training_rows(read_table(spark, data_dir, "game_logs"), config)
    matrix = select_columns(
        train_df, ["player_id", "log_id", *get_model_features(config), config.target]
    )
    if matrix.isEmpty():
        raise ValueError(NO_TRAINING_ROWS_MESSAGE)
    return matrix


def scoring_matrix(
    spark: SparkSession, data_dir: str, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Return the boosted model's features for each quote in the market, in training order, with nulls filled with 0."""
    quotes = filter_by_market(
        read_table(spark, data_dir, "prop_board"), config.scored_market
    )
    player_features = next_game_features(
        spark, data_dir, config.target, config.rolling_windows
    )
    return join_player_form(quotes, player_features).select(
        "quote_id",
        "player_id",
        *aliased_exprs(zero_fill_exprs(get_model_features(config))),
    )


def multi_stat_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a long-format table of every game's pregame form features for minutes and each box-score stat."""
    features = pregame_form_by_stat(
        read_table(spark, data_dir, "game_logs"), ["minutes", *COUNT_STATS]
    )
    return write_table(
        features, resolve_output_dir(spark, output_dir, "stat-features"), replace=True
    )


def recency_weighted_form(
    spark: SparkSession, data_dir: str, half_life: int = 5
) -> DataFrame:
    """Return every game with exponentially weighted averages of points and minutes over the player's earlier games."""
    games = compute_ewma_form(
        read_table(spark, data_dir, "game_logs"), ["points", "minutes"], half_life
    )
    return games.select(
        "player_id",
        "games_played_entering",
        "log_id",
        "points_weighted",
        "minutes_weighted",
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute form features for each historical points quote, using only the logs loaded as of the quote time."""
    quotes = filter_by_market(
        read_table(spark, data_dir, "quote_history"), DEFAULT_TARGET
    )
    return compute_form_as_of_quotes(quotes, read_table(spark, data_dir, "game_logs"))
