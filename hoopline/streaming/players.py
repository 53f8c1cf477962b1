"""Per-player tables updated incrementally from the box-score feed, without rereading historical logs.

Form features depend on the order of only the latest few games, and the shrinkage model on only the first
few. Each stored row therefore holds those games plus running totals. This keeps the state size bounded
while still ordering late-arriving games correctly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hoopline.config import ScoringConfig
from hoopline.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    select_columns,
    quoted,
)
from hoopline.models.shrinkage import ShrinkageModel
from hoopline.operators.careers import number_games_from_latest, parse_game_dates
from hoopline.operators.form import (
    LATEST_GAME_DETAILS,
    form_from_recent_games,
    get_form_stats,
    summary_increment_exprs,
)
from hoopline.sources.workspace import materialize
from hoopline.stores.keyed_table import KeyedTable
from hoopline.streaming.runner import start_stream


class LiveForm:
    """Maintains next-game features for every player."""

    def __init__(
        self, spark: SparkSession, folder: str, config: ScoringConfig = ScoringConfig()
    ) -> None:
        self._table = KeyedTable(spark, f"{folder}/form", ["player_id"])
        self._folder = folder
        self._config = config
        latest_game_exprs = {
            name: f"recent_games[0].{column}"
            for name, column in LATEST_GAME_DETAILS.items()
        }
        self._features = latest_game_exprs | form_from_recent_games(
            config.target, config.rolling_windows
        )

    def start(self, logs: DataFrame, interval: str | None = None) -> StreamingQuery:
        games = _select_game_columns(
            logs,
            ["player_name", "team", "opponent", *get_form_stats(self._config.target)],
        )
        return start_stream(games, self._apply, self._folder, interval)

    def features(self) -> DataFrame:
        """Return the features as of the last committed batch."""
        return select_columns(self._table.read(), ["player_id", *self._features])

    def _apply(self, games: DataFrame, batch_id: int) -> None:
        if self._table.has_applied(batch_id):
            return
        exprs = summary_increment_exprs(self._config.target)
        is_recent = f"games_ago <= {max(self._config.rolling_windows, default=1)}"
        # Totals cover all games, so each game is counted once, on arrival.
        increments = {name: f"if(is_new, {expr}, NULL)" for name, expr in exprs.items()}
        summaries = _merge_batch(
            self._table, games, "recent_games", is_recent, increments
        )
        self._table.upsert(with_sql_columns(summaries, self._features), batch_id)


class LiveRates:
    """Maintains the shrinkage model. Each batch updates only its own players; the league mean is computed on read."""

    def __init__(
        self, spark: SparkSession, folder: str, config: ScoringConfig = ScoringConfig()
    ) -> None:
        self._table = KeyedTable(spark, f"{folder}/totals", ["player_id"])
        self._folder = folder
        self._config = config

    def start(self, logs: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(
            _select_game_columns(logs, [self._config.target]),
            self._apply,
            self._folder,
            interval,
        )

    def model(self) -> ShrinkageModel:
        """Return the model as of the last committed batch, ready for scoring."""
        return ShrinkageModel.from_totals(
            self._table.read(), self._config.shrinkage_games
        )

    def _apply(self, games: DataFrame, batch_id: int) -> None:
        if self._table.has_applied(batch_id):
            return
        lacks_history = f"games_played_entering < {self._config.min_history_games}"
        target = quoted(self._config.target)
        # Totals cover only training games, so each game is counted once, when it first has enough prior games.
        exprs = {
            "games": "1L",
            "target_sum": target,
            "target_count": f"bigint({target} IS NOT NULL)",
        }
        increments = {
            name: f"if({lacks_history}, NULL, {expr})" for name, expr in exprs.items()
        }
        self._table.upsert(
            _merge_batch(self._table, games, "first_games", lacks_history, increments),
            batch_id,
        )


def _select_game_columns(logs: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Select the per-game columns with the sort keys first, so that game structs sort chronologically."""
    return select_columns(
        parse_game_dates(logs), ["player_id", "game_date", "log_id", *value_columns]
    )


def _merge_batch(
    table: KeyedTable,
    batch_df: DataFrame,
    array_column: str,
    retain_where: str,
    increments: Mapping[str, str],
) -> DataFrame:
    """Return updated state rows for the players in a batch.

    New and stored games are ranked together. Games matching ``retain_where`` are collected into
    ``array_column``, newest first. ``increments`` are summed over all ranked games and added to the stored totals.
    """
    games = materialize(with_sql_columns(batch_df, is_new="true"))
    stored = table.rows_matching(games, ["player_id"])
    if stored is not None:
        stored = materialize(
            select_columns(stored, ["player_id", array_column, *increments])
        )
        games = games.unionByName(
            stored.selectExpr("player_id", f"inline({array_column})", "false AS is_new")
        )
    game_fields = ", ".join(
        quoted(name) for name in batch_df.columns if name != "player_id"
    )
    contribution_exprs = aliased_exprs(
        increments, game=f"if({retain_where}, struct({game_fields}), NULL)"
    )
    contributions = number_games_from_latest(games, games.columns).select(
        "player_id", *contribution_exprs
    )
    if stored is not None:
        contributions = contributions.unionByName(
            stored.drop(array_column), allowMissingColumns=True
        )
    totals = {name: f"coalesce(sum({quoted(name)}), 0)" for name in increments}
    return contributions.groupBy("player_id").agg(
        *aliased_exprs(
            {array_column: "sort_array(collect_list(game), false)", **totals}
        )
    )
