"""Data-quality jobs that clean and audit the input feeds before modelling."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from hoopline.config import DEFAULT_TARGET
from hoopline.functions.columns import aliased_exprs
from hoopline.operators import quality
from hoopline.operators.careers import (
    HAS_PLAYER_AND_GAME,
    validate_logs,
    conform_logs,
    recover_dates,
)
from hoopline.operators.quotes import deduplicate_quotes, filter_priceable, refused
from hoopline.sources.tables import read_table, write_report, write_table
from hoopline.sources.workspace import resolve_output_dir

logger = logging.getLogger(__name__)


def conform_game_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write model-ready ``game_logs``: dates parsed, rows deduplicated by player and game, and sorted.

    Rows with a null player or game ID are quarantined in ``set_aside``.
    """
    output_path = resolve_output_dir(spark, output_dir, "conformed-logs")
    logs = read_table(spark, data_dir, "game_logs")
    validate_logs(logs, DEFAULT_TARGET, also=["log_id", "game_id"])
    write_report(
        logs.filter(f"NOT ({HAS_PLAYER_AND_GAME})"),
        f"{output_path}/set_aside",
        "log rows lack a player or game",
    )
    return write_table(
        conform_logs(logs).orderBy("player_id", "game_no"),
        f"{output_path}/game_logs",
        replace=True,
    )


def recover_game_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each log record's date, falling back to the schedule, and number each player's games chronologically.

    Writes the result to ``game_dates``, and the counts of unparseable and still-null dates to ``summary``.
    """
    output_path = resolve_output_dir(spark, output_dir, "recovered-dates")
    recovered = recover_dates(
        read_table(spark, data_dir, "game_logs"), read_table(spark, data_dir, "games")
    )
    game_dates = write_table(recovered, f"{output_path}/game_dates", replace=True)
    count_exprs = aliased_exprs(
        unreadable="count_if(date_source IN ('schedule', 'none'))",
        undated="count_if(date_source = 'none')",
    )
    unparseable_count, null_date_count = write_table(
        game_dates.agg(*count_exprs), f"{output_path}/summary", replace=True
    ).first()
    if unparseable_count:
        logger.warning(
            "%d game dates were unreadable, and %d of them stay null",
            unparseable_count,
            null_date_count,
        )
    return game_dates


def audit_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log records that violate the feature jobs' assumptions, with one row per failed check."""
    return quality.find_log_issues(
        read_table(spark, data_dir, "game_logs"), read_table(spark, data_dir, "games")
    )


def missing_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per finished game and team with missing or incomplete box scores."""
    return quality.find_incomplete_rosters(
        read_table(spark, data_dir, "games"), read_table(spark, data_dir, "game_logs")
    )


def board_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each sportsbook's quotes that would fall back to the league mean, with counts by reason."""
    return quality.compute_model_coverage(
        read_table(spark, data_dir, "prop_board"),
        read_table(spark, data_dir, "game_logs"),
    )


def resolve_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve missing player IDs on board quotes by name, where the game logs give an unambiguous match."""
    unidentified = read_table(spark, data_dir, "prop_board").filter("player_id IS NULL")
    quotes = deduplicate_quotes(unidentified, "player_name", "team")
    return quality.match_players_by_name(
        quotes, read_table(spark, data_dir, "game_logs")
    ).drop("team")


def quarantine_bad_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the board and quote history into ``passed`` and ``quarantined`` quotes, and return the latter.

    Quarantined quotes are written with all columns plus the rejection reason. A rerun overwrites both outputs.
    """
    output_path = resolve_output_dir(spark, output_dir, "screened-quotes")
    report_columns = [
        "quote_id",
        "player_id",
        "market",
        "sportsbook",
        "over_odds",
        "under_odds",
        "reason",
    ]
    reports = []
    for table_name in ("prop_board", "quote_history"):
        quotes = read_table(spark, data_dir, table_name)
        write_table(
            filter_priceable(quotes), f"{output_path}/passed/{table_name}", replace=True
        )
        quarantined = write_report(
            refused(quotes),
            f"{output_path}/quarantined/{table_name}",
            "quotes quarantined",
        )
        reports.append(
            quarantined.selectExpr(f"'{table_name}' AS source_table", *report_columns)
        )
    return reduce(DataFrame.union, reports)
