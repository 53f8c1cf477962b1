"""Tables updated incrementally from the quote feed.

None of these jobs sets a watermark: late quotes are always processed, and duplicates are detected no
matter how long after the original they arrive. ``CurrentBoard`` and ``FeedActivity`` keep the required
streaming state in RocksDB.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hoopline.functions.columns import aliased_exprs, sql_double
from hoopline.functions.times import seconds_between, start_of_hour
from hoopline.operators.markets import with_line_changes
from hoopline.operators.pricing import price_quotes
from hoopline.operators.quotes import (
    FINITE_LINE,
    HAS_PROP_AND_BOOK,
    PRICE_COLUMNS,
    PROP_BOOK_KEYS,
    deduplicate_quotes,
    filter_by_market,
    filter_priceable,
    refused,
)
from hoopline.operators.skew import join_lookup
from hoopline.scorer import PropScorer
from hoopline.sources.workspace import materialize
from hoopline.stores.keyed_table import KeyedTable
from hoopline.streaming.runner import start_stream, upsert_updates

_HAS_SERIES_KEYS = f"{HAS_PROP_AND_BOOK} AND quoted_at IS NOT NULL"


class LivePricing:
    """Prices quotes in a saved scorer's market and quarantines those that cannot be priced.

    Each batch is upserted into tables keyed by ``quote_id``, so a duplicate in a later batch overwrites
    the original and the stream remains stateless.
    """

    def __init__(self, spark: SparkSession, folder: str, scorer_path: str) -> None:
        self.scored = KeyedTable(spark, f"{folder}/scored", ["quote_id"])
        self.quarantined = KeyedTable(spark, f"{folder}/quarantined", ["quote_id"])
        self._scorer = PropScorer.load(spark, scorer_path)
        self._folder = folder

    def start(self, quotes: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(
            filter_by_market(quotes, self._scorer.config.scored_market),
            self._apply,
            self._folder,
            interval,
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantined.upsert(refused(batch_df).distinct(), batch_id)
        projected = self._scorer.project(filter_priceable(batch_df).distinct()).select(
            *batch_df.columns, "projected_mean"
        )
        self.scored.upsert(price_quotes(projected), batch_id)


class CurrentBoard:
    """Maintains the latest quote per prop and sportsbook. A late-arriving quote never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.board = KeyedTable(spark, f"{folder}/board", PROP_BOOK_KEYS)
        self._folder = folder

    def start(self, quotes: DataFrame, interval: str | None = None) -> StreamingQuery:
        latest_quotes = (
            filter_priceable(quotes)
            .filter(_HAS_SERIES_KEYS)
            .groupBy(*PROP_BOOK_KEYS)
            .agg(
                *aliased_exprs(
                    latest=f"max(struct(quoted_at, quote_id, {', '.join(PRICE_COLUMNS)}))"
                )
            )
            .selectExpr(
                *PROP_BOOK_KEYS,
                *(
                    f"latest.{name}"
                    for name in ("quote_id", *PRICE_COLUMNS, "quoted_at")
                ),
            )
        )
        return upsert_updates(latest_quotes, self.board, self._folder, interval)


class FeedActivity:
    """Counts quotes, suspended prices and late arrivals per sportsbook and clock hour."""

    def __init__(
        self, spark: SparkSession, folder: str, late_after_seconds: float = 60
    ) -> None:
        self.hours = KeyedTable(spark, f"{folder}/hours", ["sportsbook", "hour_start"])
        self._folder = folder
        self._late_after = sql_double(late_after_seconds)

    def start(self, quotes: DataFrame, interval: str | None = None) -> StreamingQuery:
        events = quotes.filter("quoted_at IS NOT NULL").select(
            "quote_id",
            "sportsbook",
            start_of_hour("quoted_at").alias("hour_start"),
            seconds_between("quoted_at", "received_at").alias("delay"),
            *aliased_exprs(is_suspended="over_odds IS NULL AND under_odds IS NULL"),
        )
        metric_exprs = aliased_exprs(
            quotes="count(*)",
            suspended="count_if(is_suspended)",
            late=f"count_if(delay > {self._late_after})",
            max_delay_seconds="max(delay)",
        )
        deduplicated = events.mapInArrow(
            _deduplicate_locally, events.schema
        ).dropDuplicates(["quote_id"])
        hourly_metrics = deduplicated.groupBy(*self.hours.keys).agg(*metric_exprs)
        return upsert_updates(hourly_metrics, self.hours, self._folder, interval)


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch. Streaming ``dropDuplicates`` alone would shuffle all of a quote's duplicates to one task."""
    for batch in batches:
        yield batch.take(np.unique(batch["quote_id"], return_index=True)[1])


class LineMoves:
    """Tracks quotes whose line differs from the sportsbook's previous quote by at least ``min_change``.

    A late quote can fall anywhere in its time series, so the series are stored in a table rather than in one
    task's state. Each batch re-sorts the affected series and inserts, updates or deletes their line moves.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_change: float = 1.0
    ) -> None:
        self.moves = KeyedTable(
            spark, f"{folder}/moves", ["quote_id"], cluster_by="game_id"
        )
        self._series = KeyedTable(
            spark, f"{folder}/series", ["quote_id"], cluster_by="game_id"
        )
        self._folder = folder
        self._is_move = f"coalesce(abs(line_change) >= {sql_double(min_change)}, false)"

    def start(self, quotes: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_stream(
            quotes.filter(f"{_HAS_SERIES_KEYS} AND {FINITE_LINE}"),
            self._apply,
            self._folder,
            interval,
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_quotes = materialize(
            deduplicate_quotes(batch_df, *PROP_BOOK_KEYS, "quoted_at", "line")
        )
        stored_quotes = self._series.rows_matching(new_quotes, PROP_BOOK_KEYS)
        if stored_quotes is None:
            changes = with_line_changes(new_quotes)
        else:
            series = with_line_changes(
                materialize(new_quotes.unionByName(stored_quotes).distinct())
            )
            stored_moves = self.moves.rows_matching(
                new_quotes, PROP_BOOK_KEYS
            ).selectExpr("quote_id", "prev_quote_id AS _was")
            has_changed = (
                f"if({self._is_move}, prev_quote_id, NULL) IS DISTINCT FROM _was"
            )
            changes = (
                join_lookup(series, stored_moves, ["quote_id"])
                .filter(has_changed)
                .drop("_was")
            )
        self.moves.upsert(changes, batch_id, delete_where=f"NOT {self._is_move}")
        self._series.upsert(new_quotes, batch_id)
