"""Build player careers from raw logs: parse dates, order games deterministically and deduplicate box scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType, StringType

from hoopline.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    select_columns,
    quoted,
    require_columns,
)
from hoopline.functions.parsing import (
    parse_datetime,
    parse_strictly,
    parse_unpadded_date,
)
from hoopline.operators.sequences import HistorySpec, with_history
from hoopline.operators.skew import join_lookup

# Required game log columns, in addition to the target stat.
LOG_COLUMNS = ("game_date", "player_id", "player_name", "team", "opponent", "minutes")

PLAYER_GAME_KEYS = ("player_id", "game_id")
HAS_PLAYER_AND_GAME = "player_id IS NOT NULL AND game_id IS NOT NULL"


def validate_logs(logs: DataFrame, target: str, also: Sequence[str] = ()) -> None:
    """Validate that the logs have the required columns and a numeric ``target``."""
    require_columns(logs, [*LOG_COLUMNS, target, *also], "game_logs")
    if not isinstance(logs.schema[target].dataType, NumericType):
        raise ValueError(f"the target column {target} is not numeric")


def parse_game_dates(logs: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse a string ``game_date`` column. Unparseable values become null and their rows are kept."""
    if not isinstance(logs.schema["game_date"].dataType, StringType):
        return logs
    return logs.withColumn("game_date", parsed_game_date(date_format))


def parsed_game_date(date_format: str | None = None) -> Column:
    """Return an expression that parses the ``game_date`` string according to ``ScoringConfig.date_format``."""
    if date_format == "detect":
        return F.coalesce(
            parse_unpadded_date("game_date").cast("timestamp_ntz"),
            parse_datetime("game_date"),
        )
    if date_format == "iso":
        return parse_strictly("game_date", "timestamp_ntz")
    return (
        F.try_to_date("game_date", date_format)
        if date_format
        else parse_strictly("game_date", "date")
    )


def filter_dated_games(logs: DataFrame) -> DataFrame:
    """Return the logs with a valid ``game_date``."""
    return parse_game_dates(logs).filter("game_date IS NOT NULL")


def with_pra(logs: DataFrame) -> DataFrame:
    """Add ``pra`` (points + rebounds + assists), which is null if any component is null."""
    return with_sql_columns(logs, pra="points + rebounds + assists")


def get_game_order_columns(
    logs: DataFrame, tie_breakers: Sequence[str] | None = None
) -> list[str]:
    """Return the sort columns for a player's games: the date (nulls first), then the tie-breakers.

    Tie-breakers default to ``log_id``. If that column is absent, the remaining atomic columns are used,
    so the order is deterministic regardless of input partitioning.
    """
    if tie_breakers is not None:
        return ["game_date", *tie_breakers]
    if "log_id" in logs.columns:
        return ["game_date", "log_id"]
    atomic_cols = {
        field.name for field in logs.schema if isinstance(field.dataType, AtomicType)
    }
    return ["game_date", *sorted(atomic_cols - {"game_date", "player_id"})]


def number_games(
    logs: DataFrame,
    columns: Sequence[str],
    history: HistorySpec = HistorySpec(),
    *,
    tie_breakers: Sequence[str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Select the player, sort columns and ``columns``, adding ``games_played_entering`` and any ``history`` columns.

    Every row counts as a game, including duplicates, and rows with a null ``player_id`` form one career.
    ``within`` adds partition columns, so games are numbered separately for each of their values.
    """
    partition_cols = [*within, "player_id"]
    order_cols = get_game_order_columns(logs, tie_breakers)
    games = select_columns(
        parse_game_dates(logs), [*partition_cols, *order_cols, *columns]
    )
    return with_history(
        games,
        partition_cols,
        order_cols,
        replace(history, position="games_played_entering"),
    )


def number_games_from_latest(
    logs: DataFrame,
    columns: Sequence[str],
    tie_breakers: Sequence[str] | None = None,
    history: HistorySpec = HistorySpec(),
) -> DataFrame:
    """Like ``number_games``, also adding ``games_ago``, which is 1 for a player's latest game."""
    games = number_games(
        logs,
        columns,
        replace(history, overall={"_career_games": "1"}),
        tie_breakers=tie_breakers,
    )
    return with_sql_columns(
        games, games_ago="_career_games - games_played_entering"
    ).drop("_career_games")


def get_latest_box_scores(logs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by player and game, taking ``columns`` from the highest ``log_id`` and counting ``source_rows``."""
    latest_values = {name: f"max_by({quoted(name)}, log_id)" for name in columns}
    return (
        logs.filter(HAS_PLAYER_AND_GAME)
        .groupBy(*PLAYER_GAME_KEYS)
        .agg(
            *aliased_exprs(latest_values, log_id="max(log_id)", source_rows="count(*)")
        )
    )


def conform_logs(logs: DataFrame) -> DataFrame:
    """Deduplicate logs by player and game, parse dates and add the career sequence number ``game_no``."""
    value_cols = [
        name for name in logs.columns if name not in (*PLAYER_GAME_KEYS, "log_id")
    ]
    games = parse_game_dates(get_latest_box_scores(logs, value_cols))
    numbered = with_history(
        games,
        ["player_id"],
        get_game_order_columns(logs),
        HistorySpec("game_no"),
        sized_like=logs,
    )
    return numbered.selectExpr(
        *map(quoted, logs.columns), "game_no + 1 AS game_no", "source_rows"
    )


def recover_dates(logs: DataFrame, games: DataFrame) -> DataFrame:
    """Return one row per ``log_id`` with its best available date and time and career sequence number ``game_no``.

    ``date_source`` records the origin of ``game_date``: the log's ``date`` or ``datetime``, falling back to
    ``schedule``, then ``none``. Ambiguous formats such as ``05/06/2025`` are not parsed. ``game_time`` comes from the
    log, or from the scheduled start if that falls on ``game_date``. Null dates and times sort first, ties are broken
    by ``log_id``, and rows with a null ``player_id`` form one career.
    """
    records = logs.select("log_id", *PLAYER_GAME_KEYS, "game_date").distinct()
    parsed = records.withColumns(
        {"day": parse_unpadded_date("game_date"), "moment": parse_datetime("game_date")}
    )
    with_dates = with_sql_columns(
        join_lookup(parsed, games.select("game_id", "game_start"), ["game_id"]),
        game_date="coalesce(day, date(moment), date(game_start))",
        date_source="""CASE WHEN day IS NOT NULL THEN 'date' WHEN moment IS NOT NULL THEN 'datetime'
            WHEN game_start IS NOT NULL THEN 'schedule' ELSE 'none' END""",
    )
    time_exprs = aliased_exprs(
        game_time="coalesce(moment, if(date(game_start) = game_date, game_start, NULL))"
    )
    with_times = with_dates.select(
        "log_id", *PLAYER_GAME_KEYS, "game_date", *time_exprs, "date_source"
    )
    order_cols = ["game_date", "game_time", "log_id"]
    return with_sql_columns(
        with_history(
            with_times,
            ["player_id"],
            order_cols,
            HistorySpec("game_no"),
            sized_like=logs,
        ),
        game_no="game_no + 1",
    )
