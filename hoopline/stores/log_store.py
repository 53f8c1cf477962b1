"""Game log storage that supports incremental ingestion and official corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopline.config import COUNT_STATS
from hoopline.functions.columns import with_sql_columns, aliased_exprs
from hoopline.operators.careers import PLAYER_GAME_KEYS
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import materialize
from hoopline.stores.keyed_table import KeyedTable

BOX_SCORE_COLUMNS = (
    "game_date",
    "player_name",
    "team",
    "opponent",
    "minutes",
    *COUNT_STATS,
)
IS_CHANGE = "change_kind IN ('upsert', 'delete')"

_RECORD_COLUMNS = ("log_id", "game_id", "player_id", *BOX_SCORE_COLUMNS)
_MAX_COPIES_PER_CHUNK = 100_000


class LogStore:
    """Game log store in which the latest correction for a player-game replaces all of its rows.

    Records and the latest corrections are stored separately and merged on read, so neither an older
    change nor a late-arriving record can overwrite a correction, regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._records = KeyedTable(spark, f"{path}/records", ["log_id"])
        self._corrections = KeyedTable(spark, f"{path}/corrections", PLAYER_GAME_KEYS)

    def take_in(self, logs: DataFrame) -> None:
        """Ingest records that are new or whose duplicate count in ``logs`` exceeds the stored count. Skip the rest."""
        records = logs.groupBy(*_RECORD_COLUMNS).agg(*aliased_exprs(copies="count(*)"))
        _upsert_if_greater(self._records, records, "copies")

    def merge(self, corrections: DataFrame) -> None:
        """Apply a batch of upserts and deletes in a single commit. Skip the write if the batch has no newer changes."""
        change_struct = f"struct(issued_at, correction_id, change_kind, {', '.join(BOX_SCORE_COLUMNS)})"
        latest = (
            corrections.filter(IS_CHANGE)
            .groupBy(*PLAYER_GAME_KEYS)
            .agg(*aliased_exprs(change=f"max({change_struct})"))
        )
        _upsert_if_greater(
            self._corrections,
            latest.select(*PLAYER_GAME_KEYS, "change.*"),
            "struct(issued_at, correction_id)",
        )

    def read(self) -> DataFrame:
        """Return the current logs, including duplicates, with the ``correction_id`` of each corrected row."""
        records = self._records.read()
        if self._corrections.version() is None:
            return _expand_duplicates(records)
        corrections = self._corrections.read()
        superseded = join_lookup(
            records.select(*PLAYER_GAME_KEYS, "log_id"),
            corrections,
            PLAYER_GAME_KEYS,
            "left_semi",
        )
        max_log_ids = superseded.groupBy(*PLAYER_GAME_KEYS).agg(
            *aliased_exprs(log_id="max(log_id)")
        )
        corrected = join_lookup(
            corrections.filter("change_kind = 'upsert'"), max_log_ids, PLAYER_GAME_KEYS
        )
        uncorrected = _expand_duplicates(
            join_lookup(records, corrections, PLAYER_GAME_KEYS, "left_anti")
        )
        return uncorrected.union(corrected.select(uncorrected.columns))


def _upsert_if_greater(
    table: KeyedTable, updates: DataFrame, ordering_expr: str
) -> None:
    """Upsert rows whose key is new or whose ``ordering_expr`` value exceeds that of the stored row."""
    if table.version() is None:
        table.upsert(updates, version=0)
        return
    stored = table.read().select(*table.keys, *aliased_exprs(_stored=ordering_expr))
    changes = materialize(
        join_lookup(updates, stored, table.keys).filter(
            f"_stored IS NULL OR {ordering_expr} > _stored"
        )
    )
    if not changes.isEmpty():
        table.upsert(changes.drop("_stored"), table.version() + 1)


def _expand_duplicates(records: DataFrame) -> DataFrame:
    """Repeat each record ``copies`` times, exploding in two stages to bound the array size for large counts."""
    chunks = with_sql_columns(
        records, lot=f"explode(sequence(0, copies - 1, {_MAX_COPIES_PER_CHUNK}))"
    )
    expanded = with_sql_columns(
        chunks,
        copy=f"explode(sequence(1, least(copies - lot, {_MAX_COPIES_PER_CHUNK})))",
    )
    return expanded.select(
        *_RECORD_COLUMNS, *aliased_exprs(correction_id="bigint(NULL)")
    )
