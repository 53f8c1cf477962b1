"""Game-log analyses for tuning hyperparameters and checking model assumptions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoopline.analysis import diagnostics, evaluation
from hoopline.config import DEFAULT_TARGET, HOLDOUT_START
from hoopline.models.boosted import build_training_rows
from hoopline.operators import teammates
from hoopline.operators.form import get_feature_names
from hoopline.sources.tables import read_table


def walk_forward_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shrinkage model's monthly out-of-sample error with a league-mean baseline."""
    return evaluation.compute_monthly_errors(read_table(spark, data_dir, "game_logs"))


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stat's next-game prediction error for rolling means of 1 to 20 games."""
    stats = ["minutes", "points", "rebounds", "assists"]
    return evaluation.evaluate_rolling_windows(
        read_table(spark, data_dir, "game_logs"), stats
    )


def shrinkage_grid_search(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Compute the shrinkage model's holdout error over a grid of minimum history lengths and shrinkage weights."""
    logs = read_table(spark, data_dir, "game_logs")
    return evaluation.evaluate_shrinkage_grid(
        logs, (1, 3, 5, 10), (0, 1, 2, 4, 6, 10, 20), holdout_start
    )


def player_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance-to-mean ratio per player and stat, to find where Poisson prices are overconfident."""
    return diagnostics.compute_dispersion_by_player(
        read_table(spark, data_dir, "game_logs")
    )


def poisson_fit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each points total's observed frequency with its expected frequency under the fitted model."""
    frequencies = diagnostics.compare_observed_and_expected_totals(
        read_table(spark, data_dir, "game_logs")
    )
    return frequencies.withColumnRenamed("total", "points_total")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the form features and points, to guide feature selection."""
    training_rows = build_training_rows(read_table(spark, data_dir, "game_logs"))
    return diagnostics.compute_correlations(
        training_rows, [DEFAULT_TARGET, *get_feature_names()]
    )


def feature_drift(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Measure each feature's drift in the holdout period, to help decide when to refit."""
    training_rows = build_training_rows(read_table(spark, data_dir, "game_logs"))
    return diagnostics.measure_distribution_shift(
        training_rows,
        get_feature_names(),
        is_new=f"game_date >= DATE '{holdout_start}'",
    )


def rest_and_venue_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize points residuals against recent form, grouped by rest days and venue."""
    logs = read_table(spark, data_dir, "game_logs")
    games = read_table(spark, data_dir, "games")
    return diagnostics.summarize_residuals_by_rest_and_venue(logs, games)


def teammate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points correlations between regular teammates, for evaluating multiple bets on the same game."""
    return teammates.compute_points_correlations(
        read_table(spark, data_dir, "game_logs")
    )


def teammate_absence_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's minutes and points with and without a teammate, to assess the impact of injuries."""
    return teammates.compute_absence_splits(read_table(spark, data_dir, "game_logs"))
