"""Teammate correlations and with/without splits, computed from shared games."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.functions.columns import with_sql_columns, aliased_exprs
from hoopline.operators.careers import filter_dated_games, get_latest_box_scores
from hoopline.operators.cumulative import aggregate_measures, with_prior_totals
from hoopline.operators.sequences import HistorySpec, with_history
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import materialize

ROSTER_KEYS = ["game_id", "team"]

# A roster larger than any real team indicates a placeholder game or team, and is never fully self-joined.
MAX_ROSTER_SIZE = 32

_TEAM_PLAYER_KEYS = ["team", "player_id"]
_MEASURES = ["games", "points", "minutes"]


def get_appearances(logs: DataFrame, *columns: str) -> DataFrame:
    """Return the latest box score for each game in which a player logged minutes for a known team."""
    box_scores = get_latest_box_scores(
        logs, list(dict.fromkeys(["team", "minutes", "points", *columns]))
    )
    return box_scores.filter(
        "minutes > 0 AND points IS NOT NULL AND team IS NOT NULL"
    ).drop("log_id", "source_rows")


def find_shared_games(
    played: DataFrame,
    min_shared: int,
    max_roster: int = MAX_ROSTER_SIZE,
    *,
    by_line_up: bool = False,
) -> DataFrame:
    """Return the shared games of each pair ``player_a < player_b``, with other columns in structs ``a`` and ``b``.

    Results are complete for pairs with at least ``min_shared`` shared games; other pairs may be
    incomplete. A normal roster yields a bounded number of pairs per player. Oversized rosters are only
    searched for candidate pairs: those who share a normal roster, or an oversized one that is not among
    the ``min_shared - 1`` largest of either player. Every qualifying pair meets one of these conditions.

    Rows are partitioned by game, so a pair appears in nearly every partition, each with its own partial aggregate
    for it. ``by_line_up`` returns the same rows, but co-locates a pair's normal-roster games in a few partitions.
    """
    struct_fields = ", ".join(
        name for name in played.columns if name not in (*ROSTER_KEYS, "player_id")
    )
    members = played.selectExpr(
        *ROSTER_KEYS, "player_id", f"struct({struct_fields}) AS details"
    )
    oversized_rosters = materialize(
        members.groupBy(*ROSTER_KEYS).count().filter(f"count > {max_roster}")
    )
    if oversized_rosters.isEmpty():
        return _build_teammate_pairs(members, by_line_up)

    normal_pairs = _build_teammate_pairs(
        join_lookup(members, oversized_rosters, ROSTER_KEYS, "left_anti"), by_line_up
    )
    oversized_members = materialize(
        join_lookup(
            members,
            with_sql_columns(oversized_rosters, largest_first="-count"),
            ROSTER_KEYS,
            "inner",
        )
    )
    ranked = with_history(
        oversized_members,
        ["player_id"],
        ["largest_first", *ROSTER_KEYS],
        HistorySpec("larger_rosters"),
    )
    candidate_games = normal_pairs.unionByName(
        _build_teammate_pairs(ranked.filter(f"larger_rosters >= {min_shared - 1}"))
    )
    candidate_pairs = candidate_games.select("player_a", "player_b").distinct()
    with_player_a = join_lookup(
        candidate_pairs, _alias_join_side(oversized_members, "a"), ["player_a"], "inner"
    )
    return normal_pairs.unionByName(
        join_lookup(
            with_player_a,
            _alias_join_side(oversized_members, "b"),
            [*ROSTER_KEYS, "player_b"],
            "inner",
        )
    )


def _alias_join_side(members: DataFrame, side: str) -> DataFrame:
    return members.selectExpr(
        *ROSTER_KEYS, f"player_id AS player_{side}", f"details AS {side}"
    )


def _build_teammate_pairs(members: DataFrame, by_line_up: bool = False) -> DataFrame:
    if by_line_up:
        with_player_a = _collect_lineups(members).selectExpr(
            *ROSTER_KEYS, "inline(players)", "players"
        )
        pairs = with_player_a.selectExpr("*", "inline(players) AS (player_b, b)").drop(
            "players"
        )
    else:
        pairs = _alias_join_side(members, "a").join(
            _alias_join_side(members, "b"), ROSTER_KEYS
        )
    return pairs.filter("player_a < player_b")


def _collect_lineups(members: DataFrame) -> DataFrame:
    """Collect each roster into a ``players`` array and co-locate similar rosters. Rosters must not be oversized.

    Rows are partitioned by team and lowest player id. Partitioning by team alone would not spread out a huge team.
    """
    return (
        _alias_join_side(members.dropna(subset=ROSTER_KEYS), "a")
        .repartition(*ROSTER_KEYS)
        .groupBy(*ROSTER_KEYS)
        .agg(
            *aliased_exprs(
                players="collect_list(struct(player_a, a))",
                first_player="min(player_a)",
            )
        )
        .hint("rebalance", "team", "first_player")
    )


def compute_points_correlations(
    logs: DataFrame, min_shared: int = 10, max_roster: int = MAX_ROSTER_SIZE
) -> DataFrame:
    """Compute points covariance and correlation for each teammate pair with at least ``min_shared`` shared games."""
    played = materialize(get_appearances(logs).drop("minutes"))
    both_have_variance = (
        "min(a.points) < max(a.points) AND min(b.points) < max(b.points)"
    )
    covariance = "covar_samp(a.points, b.points)"
    correlation = f"if({both_have_variance}, {covariance} / (stddev_samp(a.points) * stddev_samp(b.points)), NULL)"
    return (
        find_shared_games(played, min_shared, max_roster)
        .groupBy("player_a", "player_b")
        .agg(
            *aliased_exprs(
                games="count(*)", covariance=covariance, correlation=correlation
            )
        )
        .filter(f"games >= {min_shared}")
    )


def compute_absence_splits(
    logs: DataFrame, min_games: int = 3, max_roster: int = MAX_ROSTER_SIZE
) -> DataFrame:
    """Compute a player's mean points and minutes with and without each teammate, during that teammate's tenure.

    Games without the teammate are never enumerated. Their totals are the player's totals over the teammate's
    tenure on the team, derived from running sums, minus the shared games.
    """
    played = materialize(filter_dated_games(get_appearances(logs, "game_date")))
    shared_totals = materialize(_shared_game_totals(played, min_games, max_roster))
    absence_exprs = {
        f"{name}_apart": f"before_day_after.{name} - before_first_day.{name} - {name}"
        for name in _MEASURES
    }
    splits = with_sql_columns(
        _with_totals_at_span_ends(shared_totals, played), absence_exprs
    )
    return splits.filter(f"games_apart >= {min_games}").selectExpr(
        *_TEAM_PLAYER_KEYS,
        "teammate_id",
        "games AS games_with",
        "games_apart AS games_without",
        "points / games AS points_with",
        "points_apart / games_apart AS points_without",
        "minutes / games AS minutes_with",
        "minutes_apart / games_apart AS minutes_without",
    )


def _shared_game_totals(
    played: DataFrame, min_games: int, max_roster: int
) -> DataFrame:
    """Return the teammate's tenure and the player's shared-game totals within it, per team, player and teammate."""

    def pair_struct_sql(player_side: str, teammate_side: str) -> str:
        return f"""struct(player_{player_side} AS player_id, player_{teammate_side} AS teammate_id,
            {player_side}.game_date, {player_side}.points, {player_side}.minutes, {teammate_side}.first_day, {teammate_side}.day_after)"""

    tenures = played.groupBy(*_TEAM_PLAYER_KEYS).agg(
        *aliased_exprs(first_day="min(game_date)", day_after="max(game_date) + 1")
    )
    return (
        find_shared_games(
            join_lookup(played, tenures, _TEAM_PLAYER_KEYS),
            min_games,
            max_roster,
            by_line_up=True,
        )
        .selectExpr(
            "team",
            f"inline(array({pair_struct_sql('a', 'b')}, {pair_struct_sql('b', 'a')}))",
        )
        .filter("game_date >= first_day AND game_date < day_after")
        .groupBy(*_TEAM_PLAYER_KEYS, "teammate_id", "first_day", "day_after")
        .agg(
            *aliased_exprs(
                games="count(*)", points="sum(points)", minutes="sum(minutes)"
            )
        )
        .filter(f"games >= {min_games}")
    )


def _with_totals_at_span_ends(pairs: DataFrame, played: DataFrame) -> DataFrame:
    """Add the player's running totals for the team as structs ``before_first_day`` and ``before_day_after``."""
    boundary_dates = pairs.selectExpr(
        *_TEAM_PLAYER_KEYS, "explode(array(first_day, day_after)) AS game_date"
    )
    daily_totals = aggregate_measures(
        with_sql_columns(played, games="1"),
        boundary_dates,
        [*_TEAM_PLAYER_KEYS, "game_date"],
        _MEASURES,
    )
    running_totals = with_prior_totals(
        daily_totals, _TEAM_PLAYER_KEYS, "game_date", _MEASURES
    ).filter("asked")
    struct_fields = ", ".join(f"{name}_before AS {name}" for name in _MEASURES)
    for boundary in ("first_day", "day_after"):
        boundary_totals = running_totals.selectExpr(
            *_TEAM_PLAYER_KEYS,
            f"game_date AS {boundary}",
            f"struct({struct_fields}) AS before_{boundary}",
        )
        pairs = join_lookup(pairs, boundary_totals, [*_TEAM_PLAYER_KEYS, boundary])
    return pairs
