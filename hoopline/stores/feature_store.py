"""A table of training features, refreshed incrementally for players with new logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hoopline.config import DEFAULT_TARGET, ROLLING_WINDOWS
from hoopline.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    select_columns,
    quoted,
)
from hoopline.operators.careers import parse_game_dates
from hoopline.operators.form import entering_form, get_feature_names, get_form_stats
from hoopline.operators.skew import find_hot_keys, join_lookup
from hoopline.sources.workspace import materialize
from hoopline.stores.keyed_table import KeyedTable

_KEYS = ("player_id", "games_played_entering")


class FeatureStore:
    """Stores the ``entering_form`` features for all logs ingested so far.

    A player is stale when they have more rows in the logs than in the table, so rows with a tied or older
    ``loaded_at`` are never missed. Rows and the high-water mark are committed atomically, so an interrupted
    or repeated refresh cannot lose or duplicate data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        target: str = DEFAULT_TARGET,
        windows: Sequence[int] = ROLLING_WINDOWS,
    ) -> None:
        # A player's rows would span every bucket, so more buckets would add a shuffle per write and prune no reads.
        self._table = KeyedTable(spark, path, _KEYS, buckets=1)
        self._target = target
        self._windows = windows

    def read(self) -> DataFrame:
        return self._table.read()

    def loaded_until(self) -> datetime | None:
        """Return the ``loaded_at`` high-water mark, or ``None`` before the first refresh."""
        progress = self._table.progress()
        return progress and datetime.fromisoformat(progress)

    def refresh(
        self, logs: DataFrame, loaded_before: datetime | None = None
    ) -> DataFrame:
        """Ingest the logs loaded before ``loaded_before`` (all logs by default) and return the changed rows.

        ``change_kind`` is ``insert`` or ``update``. A late-arriving game shifts all of that player's later rows.
        """
        loaded_logs = (
            logs.filter(f"loaded_at < TIMESTAMP_NTZ '{loaded_before}'")
            if loaded_before
            else logs
        )
        high_water_mark = (
            loaded_logs.selectExpr("max(loaded_at)").first()[0] or datetime.min
        ).isoformat()
        version = self._table.version()
        if version is None:
            self._table.upsert(self._form(loaded_logs), 0, progress=high_water_mark)
            return with_sql_columns(self.read(), change_kind="'insert'")

        form_df = self._form_of(
            materialize(self._outdated_players(loaded_logs)), loaded_logs
        )
        recomputed_df = materialize(
            form_df.filter("_since IS NULL OR game_date >= _since").drop("_since")
        )
        changes = materialize(
            self._differences(
                recomputed_df, self._table.rows_matching(recomputed_df, _KEYS)
            )
        )
        if not changes.isEmpty():
            self._table.upsert(
                changes.drop("change_kind"), version + 1, progress=high_water_mark
            )
        return changes

    def _outdated_players(self, logs: DataFrame) -> DataFrame:
        """Return players with unprocessed logs and their earliest affected date, ``_since`` (null means all rows).

        Form features only depend on earlier games, so rows before the first newly loaded game are unchanged as long
        as the player's other logs match the table. A row count detects undated or backdated additions among those
        logs, and a checksum detects edits.
        """
        input_columns = ["game_date", "log_id", *get_form_stats(self._target)]
        source_df, stored_df = (
            select_columns(df, ["player_id", "loaded_at", *input_columns])
            for df in (logs, self.read())
        )
        signed_df = with_sql_columns(parse_game_dates(source_df), _sign="1L").union(
            with_sql_columns(stored_df, _sign="-1L")
        )
        is_new = f"loaded_at > TIMESTAMP_NTZ '{self.loaded_until()}' AND game_date IS NOT NULL"
        aggs = aliased_exprs(
            unseen="sum(_sign)",
            first_new_day=f"min(if({is_new}, game_date, NULL))",
            others_unseen=f"sum(if({is_new}, 0, _sign))",
            others_checksum=f"sum(if({is_new}, 0, _sign * hash({', '.join(map(quoted, input_columns))})))",
        )
        since_exprs = aliased_exprs(
            _since="if(others_unseen = 0 AND others_checksum = 0, first_new_day, NULL)"
        )
        return (
            signed_df.groupBy("player_id")
            .agg(*aggs)
            .filter("unseen > 0")
            .select("player_id", *since_exprs)
        )

    def _form(self, logs: DataFrame) -> DataFrame:
        return entering_form(logs, self._target, self._windows)

    def _form_of(self, players: DataFrame, logs: DataFrame) -> DataFrame:
        """Compute form features for ``players``, keeping ``_since``. Hot keys use a join Spark can split for skew."""
        hot_keys = find_hot_keys(logs, ["player_id"])
        if hot_keys is None:
            return self._form(_get_player_logs(players, logs))
        regular_logs, skewed_logs = hot_keys.split(logs)
        matched_skewed_logs = join_lookup(
            skewed_logs, players, ["player_id"], "inner", match_nulls=True
        )
        return self._form(_get_player_logs(players, regular_logs)).unionByName(
            self._form(matched_skewed_logs)
        )

    def _differences(self, recomputed_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        features = [
            quoted(name) for name in get_feature_names(self._target, self._windows)
        ]
        previous_df = stored_df.selectExpr(
            *_KEYS, f"struct(log_id, {', '.join(features)}) AS _old"
        )
        equality_checks = [
            f"coalesce(abs(double({name}) - _old.{name}) <= 1e-9, {name} <=> _old.{name})"
            for name in features
        ]
        is_unchanged = " AND ".join(["log_id <=> _old.log_id", *equality_checks])
        changed_df = join_lookup(
            recomputed_df, previous_df, _KEYS, match_nulls=True
        ).filter(f"NOT ({is_unchanged})")
        return with_sql_columns(
            changed_df, change_kind="nvl2(_old, 'update', 'insert')"
        ).drop("_old")


def _get_player_logs(players: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the logs for ``players``, partitioned so that a per-player window needs no extra shuffle.

    A null-safe join would partition them differently, so rows with a null ``player_id`` are kept by a filter.
    The shuffle hash join holds one row per player in each task and needs no sort, so only the window sorts.
    """
    predicate = "_listed"
    if not players.filter("player_id IS NULL").isEmpty():
        predicate += " OR player_id IS NULL"
    flagged_players = with_sql_columns(players, _listed="true").hint("shuffle_hash")
    return select_columns(
        logs.join(flagged_players, "player_id", "left").filter(predicate),
        [*logs.columns, *players.columns],
    )
