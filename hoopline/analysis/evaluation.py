"""Out-of-sample forecast evaluation and hyperparameter search."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.config import DEFAULT_TARGET, HOLDOUT_START, MIN_HISTORY_GAMES
from hoopline.functions.columns import with_sql_columns, aliased_exprs, quoted
from hoopline.functions.times import month_of
from hoopline.models.shrinkage import ShrinkageFamily, shrunk_rate_sql
from hoopline.models.walk_forward import project_as_of
from hoopline.operators.careers import filter_dated_games, number_games
from hoopline.operators.sequences import HistorySpec, trailing_values


def error_aggregates(
    forecast: str, actual: str, prefix: str = "", weight: str = "1"
) -> dict[str, str]:
    """Return SQL aggregates for MAE and RMSE, counting each row as ``weight`` games."""
    error = f"({forecast} - {actual})"
    return {
        f"{prefix}mae": f"sum({weight} * abs({error})) / sum({weight})",
        f"{prefix}rmse": f"sqrt(sum({weight} * {error} * {error}) / sum({weight}))",
    }


def split_by_date(
    games: DataFrame, holdout_start: date = HOLDOUT_START
) -> tuple[DataFrame, DataFrame]:
    """Split games into train (before ``holdout_start``) and test (on or after) sets, dropping null dates."""
    is_train = f"game_date < DATE '{holdout_start}'"
    return games.filter(is_train), games.filter(f"NOT {is_train}")


def compute_monthly_errors(logs: DataFrame) -> DataFrame:
    """Compute the shrinkage model's monthly walk-forward errors, with the league mean as a baseline."""
    games = (
        filter_dated_games(logs)
        .select("player_id", "game_date", DEFAULT_TARGET)
        .dropna()
    )
    return (
        project_as_of(games, logs, "game_date")
        .groupBy(month_of("game_date").alias("game_month"))
        .agg(
            *aliased_exprs(
                games="count(*)", bias=f"avg(projected_mean - {DEFAULT_TARGET})"
            ),
            *aliased_exprs(error_aggregates("projected_mean", DEFAULT_TARGET)),
            *aliased_exprs(
                league_rmse=error_aggregates("league_mean", DEFAULT_TARGET)["rmse"]
            ),
        )
    )


def evaluate_rolling_windows(
    logs: DataFrame, stats: Sequence[str], max_window: int = 20
) -> DataFrame:
    """Compute rolling-mean errors per stat for each window size up to ``max_window``, on the same test games.

    Each row holds the cumulative sums and counts as of its last few games, so a window of any size is
    the difference between two prefix sums.
    """
    cumulative_exprs = {}
    trailing_exprs = {}
    stack_args = []
    for index, stat in enumerate(stats):
        terms = {
            f"sum{index}": f"double({quoted(stat)})",
            f"count{index}": f"int({quoted(stat)} IS NOT NULL)",
        }
        cumulative_exprs |= terms
        trailing_exprs |= {
            f"{name}_trail": trailing_values(name, max_window) for name in terms
        }
        stack_args.append(
            f"{index}, double({quoted(stat)}), sum{index}_trail, count{index}_trail"
        )

    def window_sum(window_size: str, prefix_sums: str) -> str:
        return f"(element_at({prefix_sums}, -1) - {prefix_sums}[greatest(size({prefix_sums}) - 1 - {window_size}, 0)])"

    test_games = (
        number_games(
            logs,
            stats,
            HistorySpec(
                earlier=cumulative_exprs, then=HistorySpec(recent=trailing_exprs)
            ),
        )
        .filter(f"games_played_entering >= {MIN_HISTORY_GAMES}")
        .selectExpr(
            f"stack({len(stats)}, {', '.join(stack_args)}) AS (stat, actual, sums, counts)"
        )
        .filter(f"actual IS NOT NULL AND {window_sum('1', 'counts')} = 1")
        .selectExpr("*", f"explode(sequence(1L, {max_window}L)) AS window_games")
    )
    forecast = (
        f"{window_sum('window_games', 'sums')} / {window_sum('window_games', 'counts')}"
    )
    return (
        with_sql_columns(test_games, forecast=forecast)
        .groupBy("stat", "window_games")
        .agg(*aliased_exprs(games="count(*)", **error_aggregates("forecast", "actual")))
        .withColumn("stat", F.lit(list(stats))[F.col("stat")])
    )


def evaluate_shrinkage_grid(
    logs: DataFrame,
    min_histories: Sequence[int],
    weights: Sequence[int],
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Compute the shrinkage model's holdout error for each minimum history and weight, in one pass over the logs.

    Test games are pre-aggregated by player and target value before being expanded across the parameter grid.
    """

    def explode_values(values: Sequence[int]) -> str:
        return f"explode(array({', '.join(f'{value}L' for value in values)}))"

    train_games, test_games = split_by_date(filter_dated_games(logs), holdout_start)
    train_grid = with_sql_columns(
        number_games(train_games, [DEFAULT_TARGET]),
        min_history_games=explode_values(min_histories),
    )
    models = ShrinkageFamily.fit(
        train_grid, ["min_history_games"], DEFAULT_TARGET, "min_history_games"
    )
    test_counts = (
        test_games.groupBy("player_id", DEFAULT_TARGET)
        .agg(*aliased_exprs(repeats="count(*)"))
        .dropna()
    )
    with_totals = models.with_totals(
        with_sql_columns(test_counts, min_history_games=explode_values(min_histories))
    )
    forecasts = with_sql_columns(
        with_sql_columns(with_totals, shrinkage_games=explode_values(weights)),
        forecast=shrunk_rate_sql("shrinkage_games"),
    )
    return forecasts.groupBy("min_history_games", "shrinkage_games").agg(
        *aliased_exprs(league_mean="max(league_mean)", test_games="sum(repeats)"),
        *aliased_exprs(error_aggregates("forecast", DEFAULT_TARGET, weight="repeats")),
    )
