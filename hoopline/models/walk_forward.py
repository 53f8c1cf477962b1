"""Point-in-time projections from the shrinkage model, without refitting for each date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.config import ScoringConfig
from hoopline.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    select_columns,
    quoted,
    sql_double,
)
from hoopline.models.shrinkage import shrunk_rate_sql
from hoopline.operators.careers import (
    validate_logs,
    filter_dated_games,
    get_game_order_columns,
)
from hoopline.operators.cumulative import with_prior_totals
from hoopline.operators.sequences import HistorySpec, with_history
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import materialize


def project_as_of(
    df: DataFrame,
    logs: DataFrame,
    date_col: str,
    config: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Add ``league_mean`` and ``projected_mean`` using only games dated before each row's ``date_col``.

    The model is additive, so its state on any date is a running total per player, plus a league running total
    over daily aggregates. Rows with no earlier training game in the league are dropped.
    """
    validate_logs(logs, config.target)
    as_of_dates = df.selectExpr("player_id", f"{date_col} AS game_date").distinct()
    totals = materialize(_training_totals(as_of_dates, logs, config)).withColumnRenamed(
        "game_date", date_col
    )

    player_totals = totals.selectExpr(
        "player_id", date_col, "own_games AS _games", "own_sum AS _total"
    )
    daily_totals = totals.groupBy(date_col).agg(
        *aliased_exprs(day_sum="sum(day_sum)", day_count="sum(day_count)")
    )
    league_means = (
        with_prior_totals(daily_totals, [], date_col, ["day_sum", "day_count"])
        .filter("day_count_before > 0")
        .selectExpr(date_col, "day_sum_before / day_count_before AS league_mean")
    )
    rate_sql = shrunk_rate_sql(
        sql_double(config.shrinkage_games), games="_games", total="_total"
    )
    with_totals = join_lookup(
        join_lookup(df, player_totals, ["player_id", date_col]),
        league_means,
        [date_col],
        "inner",
    )
    return with_sql_columns(with_totals, projected_mean=rate_sql).drop(
        "_games", "_total"
    )


def _training_totals(
    as_of_dates: DataFrame, logs: DataFrame, config: ScoringConfig
) -> DataFrame:
    """Return player training totals before each as-of date, plus daily league totals under a null ``player_id``.

    Each as-of date is unioned into the player's history as a placeholder row sorted before that date's games,
    so the logs are shuffled once and only the totals are output.
    """
    _, *tie_breakers = get_game_order_columns(logs, config.tie_breakers)
    games = select_columns(
        filter_dated_games(logs),
        ["player_id", "game_date", *tie_breakers, config.target],
    )
    events = with_sql_columns(games, is_game="1").unionByName(
        with_sql_columns(as_of_dates, is_game="0"), allowMissingColumns=True
    )
    has_min_history = f"games_before >= {config.min_history_games}"
    training_value = f"if({has_min_history}, double({quoted(config.target)}), NULL)"
    history = HistorySpec(
        earlier={"games_before": "is_game"},
        then=HistorySpec(
            earlier={
                "own_games": f"if({has_min_history}, is_game, 0)",
                "own_sum": training_value,
            }
        ),
    )
    timeline = with_history(
        events,
        ["player_id"],
        ["game_date", "is_game", *tie_breakers],
        history,
        sized_like=logs,
    )
    return timeline.groupBy(
        *aliased_exprs(player_id="if(is_game = 0, player_id, NULL)"), "game_date"
    ).agg(
        *aliased_exprs(
            own_games="max(own_games)",
            own_sum="max(own_sum)",
            day_sum=f"sum({training_value})",
            day_count=f"count({training_value})",
        )
    )
