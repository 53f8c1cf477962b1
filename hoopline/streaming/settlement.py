"""Streaming settlement from the quote and box-score feeds, whose records may arrive in either order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hoopline.config import DEFAULT_TARGET
from hoopline.functions.columns import aliased_exprs, quoted
from hoopline.operators.careers import (
    HAS_PLAYER_AND_GAME,
    PLAYER_GAME_KEYS,
    get_latest_box_scores,
)
from hoopline.operators.quotes import FINITE_LINE, filter_by_market
from hoopline.operators.settlement import outcome_sql
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import materialize
from hoopline.stores.keyed_table import KeyedTable
from hoopline.streaming.runner import start_stream

_QUOTE_COLUMNS = ("quote_id", *PLAYER_GAME_KEYS, "line")
_BOX_SCORE_COLUMNS = (*PLAYER_GAME_KEYS, "log_id", "minutes", "actual")


class LiveSettlement:
    """Settles quotes for one stat. Outcomes are ``pending`` until the box score arrives and are recomputed if it is resent.

    A stream-stream join can neither wait indefinitely nor retract a result, so both feeds are unioned
    into one stream and each batch is joined to the stored rows from the other feed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stat: str = DEFAULT_TARGET
    ) -> None:
        self.outcomes = KeyedTable(
            spark, f"{folder}/outcomes", ["quote_id"], cluster_by="game_id"
        )
        self._box_scores = KeyedTable(
            spark, f"{folder}/box_scores", PLAYER_GAME_KEYS, cluster_by="game_id"
        )
        self._folder = folder
        self._stat = stat

    def start(
        self, quotes: DataFrame, logs: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        market_quotes = (
            filter_by_market(quotes, self._stat)
            .filter(FINITE_LINE)
            .selectExpr(*_QUOTE_COLUMNS)
        )
        box_scores = logs.selectExpr(
            *PLAYER_GAME_KEYS, "log_id", "minutes", f"{quoted(self._stat)} AS actual"
        )
        events = market_quotes.unionByName(box_scores, allowMissingColumns=True).filter(
            HAS_PLAYER_AND_GAME
        )
        return start_stream(events, self._apply, self._folder, interval)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df)
        new_quotes = events.filter("quote_id IS NOT NULL").selectExpr(*_QUOTE_COLUMNS)
        new_logs = events.filter("log_id IS NOT NULL").selectExpr(*_BOX_SCORE_COLUMNS)

        logs = _union_with_stored(
            new_logs, self._box_scores.rows_matching(events, PLAYER_GAME_KEYS)
        )
        box_scores = materialize(
            get_latest_box_scores(logs, ["minutes", "actual"]).drop("source_rows")
        )
        quotes = _union_with_stored(
            new_quotes, self.outcomes.rows_matching(new_logs, PLAYER_GAME_KEYS)
        ).distinct()
        outcomes = join_lookup(quotes, box_scores, PLAYER_GAME_KEYS).select(
            *_QUOTE_COLUMNS,
            "log_id",
            "actual",
            *aliased_exprs(outcome=f"nvl2(log_id, {outcome_sql('actual')}, 'pending')"),
        )
        self.outcomes.upsert(outcomes, batch_id)
        self._box_scores.upsert(box_scores, batch_id)


def _union_with_stored(new_df: DataFrame, stored_df: DataFrame | None) -> DataFrame:
    return (
        new_df if stored_df is None else new_df.union(stored_df.select(*new_df.columns))
    )
