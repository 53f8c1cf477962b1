"""Data quality checks for issues in logs and boards that would otherwise silently affect the models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.config import COUNT_STATS, MIN_HISTORY_GAMES
from hoopline.functions.columns import with_sql_columns, aliased_exprs
from hoopline.functions.names import normalize_name_column, abbreviate_first_name
from hoopline.operators.careers import PLAYER_GAME_KEYS, parse_game_dates
from hoopline.operators.quotes import deduplicate_quotes
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import materialize

# Row-level checks: maps each issue to the SQL condition that flags a log record.
RECORD_QUALITY_CHECKS = {
    "bad_date": "game_date IS NULL",
    "no_player": "player_id IS NULL",
    "no_points": "points IS NULL AND minutes > 0",
    "negative_stat": f"least(minutes, {', '.join(COUNT_STATS)}) < 0",
    "long_minutes": "minutes > 60",
}

PLAYERS_ON_COURT = 5


def find_log_issues(logs: DataFrame, games: DataFrame) -> DataFrame:
    """Return one row per log record and issue. Conflicts are found by aggregation rather than pairwise comparison.

    The logs are scanned once and materialized as one narrow row per record.
    """
    row_checks = ", ".join(
        f"if({condition}, '{issue}', NULL)"
        for issue, condition in RECORD_QUALITY_CHECKS.items()
    )
    grouped_logs = parse_game_dates(logs).groupBy(
        "log_id",
        *PLAYER_GAME_KEYS,
        "game_date",
        *aliased_exprs(own=f"concat_ws(' ', {row_checks})"),
    )
    records = materialize(grouped_logs.count())

    def find_conflicts(keys: list[str], column: str) -> DataFrame:
        """Return the records that share non-null ``keys`` with a record that has a different value in ``column``."""
        non_null_records = records.dropna(subset=[*keys, column])
        conflicting_keys = (
            non_null_records.groupBy(*keys)
            .agg(*aliased_exprs(differs=f"min({column}) < max({column})"))
            .filter("differs")
        )
        return join_lookup(non_null_records, conflicting_keys, keys, "left_semi")

    records_by_issue = {
        "copied": records.filter("count > 1"),
        "repeated_game": find_conflicts(["player_id", "game_id"], "log_id"),
        "same_date": find_conflicts(["player_id", "game_date"], "game_id"),
        "unknown_game": join_lookup(
            records, games.select("game_id"), ["game_id"], "left_anti"
        ),
    }
    flagged_dfs = [
        with_sql_columns(
            records.filter("own != ''"), problem="explode(split(own, ' '))"
        )
    ]
    flagged_dfs += [
        with_sql_columns(df, problem=f"'{issue}'")
        for issue, df in records_by_issue.items()
    ]
    return reduce(
        DataFrame.union,
        (df.selectExpr("log_id", "problem", *PLAYER_GAME_KEYS) for df in flagged_dfs),
    )


def find_incomplete_rosters(games: DataFrame, logs: DataFrame) -> DataFrame:
    """Find the teams in finished games that have fewer than ``PLAYERS_ON_COURT`` players with logged minutes."""
    game_teams = games.filter("status = 'final'").selectExpr(
        "game_id",
        "stack(2, 'home', home_team, 'away', away_team) AS (venue, team)",
        "league",
        "game_start",
    )
    rosters = (
        logs.filter("minutes > 0")
        .groupBy("game_id", "team")
        .agg(*aliased_exprs(players="count(DISTINCT player_id)"))
    )
    player_counts = join_lookup(game_teams, rosters, ["game_id", "team"]).fillna(
        0, ["players"]
    )
    return player_counts.filter(f"players < {PLAYERS_ON_COURT}")


def compute_model_coverage(
    board: DataFrame, logs: DataFrame, min_history: int = MIN_HISTORY_GAMES
) -> DataFrame:
    """Count the quotes that get a player-specific rate, and the fallbacks by reason, per book and market."""
    game_counts = logs.groupBy("player_id").agg(*aliased_exprs(games="count(*)"))
    quotes = join_lookup(
        deduplicate_quotes(board, "sportsbook", "market", "player_id"),
        game_counts,
        ["player_id"],
    )
    coverage = quotes.groupBy("sportsbook", "market").agg(
        *aliased_exprs(
            quotes="count(*)",
            no_player="count_if(player_id IS NULL)",
            unknown_player="count_if(player_id IS NOT NULL AND games IS NULL)",
            short_history=f"count_if(games <= {min_history})",
            modelled=f"count_if(games > {min_history})",
        )
    )
    return with_sql_columns(coverage, fallback_share="(quotes - modelled) / quotes")


def match_players_by_name(quotes: DataFrame, logs: DataFrame) -> DataFrame:
    """Add the number of ``candidates`` matching a quote's name and team, and the player id if the match is unique.

    Every logged name is indexed in full and abbreviated form, with its team and with a null team, so that
    matching is a single many-to-one join.
    """
    players = (
        logs.filter("player_id IS NOT NULL")
        .select("player_id", "player_name", "team")
        .distinct()
    )
    name_index = (
        players.withColumn("name", normalize_name_column("player_name"))
        .withColumn(
            "_spelling", F.explode(F.array("name", abbreviate_first_name("name")))
        )
        .filter("_spelling != ''")
        .selectExpr("player_id", "_spelling", "explode(array(team, NULL)) AS team")
        .groupBy("_spelling", "team")
        .agg(
            *aliased_exprs(
                candidates="count(DISTINCT player_id)",
                resolved_player_id="min(player_id)",
            )
        )
    )
    normalized_quotes = quotes.withColumn(
        "_spelling", normalize_name_column("player_name")
    )
    return with_sql_columns(
        join_lookup(
            normalized_quotes, name_index, ["_spelling", "team"], match_nulls=True
        ),
        candidates="coalesce(candidates, 0)",
        resolved_player_id="if(candidates = 1, resolved_player_id, NULL)",
    ).drop("_spelling")
