"""Point-in-time form features that account for late-arriving and out-of-order logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopline.config import DEFAULT_TARGET, ROLLING_WINDOWS
from hoopline.functions.columns import with_sql_columns, aliased_exprs, quoted
from hoopline.operators.careers import validate_logs, parse_game_dates
from hoopline.operators.form import (
    form_from_recent_games,
    get_form_stats,
    summary_increment_exprs,
)
from hoopline.operators.sequences import HistorySpec, with_history
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import materialize


def compute_form_as_of_quotes(
    quotes: DataFrame,
    logs: DataFrame,
    target: str = DEFAULT_TARGET,
    windows: Sequence[int] = ROLLING_WINDOWS,
    block_size: int = 128,
) -> DataFrame:
    """Compute the player's form for each distinct quote, using logs loaded at or before ``quoted_at``.

    Load and quote events are unioned into one timeline per player, which gives the game count and running
    totals as of each quote. Recent games are computed once for all quotes with the same loaded games.
    """
    validate_logs(logs, target, also=["log_id", "loaded_at"])
    increments = summary_increment_exprs(target)
    game_struct = (
        f"struct(game_date, log_id, {', '.join(map(quoted, get_form_stats(target)))})"
    )
    load_events = parse_game_dates(logs).select(
        "player_id", *aliased_exprs(increments, moment="loaded_at", game=game_struct)
    )
    quote_events = quotes.filter("quoted_at IS NOT NULL").selectExpr(
        "player_id", "quoted_at AS moment", "quote_id"
    )
    events = load_events.unionByName(quote_events, allowMissingColumns=True).filter(
        "player_id IS NOT NULL"
    )

    # A load event has a null quote_id, so it sorts before a quote with the same timestamp.
    history_spec = HistorySpec(
        earlier={f"known_{name}": quoted(name) for name in increments}
    )
    ordered_events = with_history(
        events, ["player_id"], ["moment", "quote_id"], history_spec
    )
    totals = aliased_exprs({name: quoted(f"known_{name}") for name in increments})
    timeline = materialize(
        ordered_events.select("player_id", "quote_id", "game", *totals)
    )

    quote_totals = timeline.filter("game IS NULL")
    snapshots = quote_totals.groupBy("player_id", "games").agg(
        *aliased_exprs(
            {name: f"max({quoted(name)})" for name in increments if name != "games"}
        )
    )
    loaded_games = timeline.filter("game IS NOT NULL").selectExpr(
        "player_id", "games AS place", "array(game) AS latest"
    )
    max_games = quote_totals.selectExpr("coalesce(max(games), 0)").first()[0]
    summaries = _with_latest_games(
        snapshots, loaded_games, max(windows, default=1), max_games, block_size
    )
    features = aliased_exprs(
        last_game_date="get(recent_games, 0).game_date",
        **form_from_recent_games(target, windows),
    )
    player_form = summaries.select("player_id", "games", *features)
    distinct_quotes = quote_totals.select("quote_id", "player_id", "games").distinct()
    return join_lookup(distinct_quotes, player_form, ["player_id", "games"]).drop(
        "games"
    )


def _with_latest_games(
    snapshots: DataFrame,
    items: DataFrame,
    num_recent: int,
    max_games: int,
    block_size: int,
) -> DataFrame:
    """Add ``recent_games``: the ``num_recent`` latest games by date among the player's items with ``place < games``.

    Items are grouped into blocks of bounded size. Each snapshot is joined to its own block, and all
    earlier blocks are handled by recursing on the block summaries.
    """

    def latest_games_expr(games_array: str) -> str:
        return f"slice(sort_array({games_array}, false), 1, {num_recent})"

    blocks = (
        with_sql_columns(items, block=f"place div {block_size}")
        .groupBy("player_id", "block")
        .agg(*aliased_exprs(members="collect_list(struct(place, latest))"))
    )
    snapshots_with_block = with_sql_columns(snapshots, block=f"games div {block_size}")
    joined = join_lookup(snapshots_with_block, blocks, ["player_id", "block"])
    candidates = "coalesce(flatten(filter(members, member -> member.place < games).latest), array())"
    if max_games >= block_size:
        earlier_blocks = _with_latest_games(
            snapshots_with_block.filter("block > 0")
            .selectExpr("player_id", "block AS games")
            .distinct(),
            blocks.select(
                "player_id",
                *aliased_exprs(
                    place="block", latest=latest_games_expr("flatten(members.latest)")
                ),
            ),
            num_recent,
            max_games // block_size,
            block_size,
        )
        carryover = earlier_blocks.selectExpr(
            "player_id", "games AS block", "recent_games AS carried"
        )
        joined = join_lookup(joined, carryover, ["player_id", "block"])
        candidates = f"concat({candidates}, coalesce(carried, array()))"
    return with_sql_columns(joined, recent_games=latest_games_expr(candidates)).drop(
        "block", "members", "carried"
    )
