"""Exponentially weighted moving average (EWMA) form: a smooth alternative to fixed-length windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopline.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    quoted,
    sql_double,
)
from hoopline.operators.careers import number_games
from hoopline.operators.sequences import PRECEDING_ROWS_FRAME
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import materialize

# Weights grow by 2^100 over a segment: far from overflow, yet enough to make older segments negligible.
_HALF_LIVES_PER_SEGMENT = 100


def compute_ewma_form(
    logs: DataFrame, stats: Sequence[str], half_life: int = 5
) -> DataFrame:
    """Return numbered games with ``<stat>_weighted``: the EWMA of earlier values, with ``half_life`` in games.

    Growing the weights over a career instead of decaying them gives the same mean and needs only running
    sums. Weights reset in each segment of games to avoid overflow. For the rare career that spans
    several segments, the sums from earlier segments are carried over.
    """
    if half_life < 1:
        raise ValueError("half_life must be at least 1")
    segment_size = _HALF_LIVES_PER_SEGMENT * half_life
    weight = f"pow(2, games_played_entering % {segment_size} / {sql_double(half_life)})"
    terms = {}
    for index, stat in enumerate(stats):
        terms[f"_sum{index}"] = f"{quoted(stat)} * {weight}"
        terms[f"_weight{index}"] = f"nvl2({quoted(stat)}, {weight}, NULL)"

    def with_weighted_terms(df: DataFrame) -> DataFrame:
        return with_sql_columns(
            number_games(df, stats),
            terms,
            _stretch=f"games_played_entering div {segment_size}",
        )

    window = f"PARTITION BY player_id, _stretch ORDER BY games_played_entering {PRECEDING_ROWS_FRAME}"
    sums = with_sql_columns(
        with_weighted_terms(logs),
        {name: f"coalesce(sum({name}) OVER ({window}), 0)" for name in terms},
    )

    long_careers = materialize(
        logs.groupBy("player_id").count().filter(f"count > {segment_size}")
    )
    if not long_careers.isEmpty():
        long_career_logs = join_lookup(
            logs, long_careers, ["player_id"], "left_semi", match_nulls=True
        )
        carryover = _compute_carryover_sums(
            with_weighted_terms(long_career_logs), list(terms)
        )
        sums = join_lookup(sums, carryover, ["player_id", "_stretch"], match_nulls=True)
        sums = with_sql_columns(
            sums, {name: f"{name} + coalesce({name}_carried, 0)" for name in terms}
        )

    means = {
        f"{stat}_weighted": f"try_divide(_sum{index}, _weight{index})"
        for index, stat in enumerate(stats)
    }
    return with_sql_columns(sums, means).drop(
        "_stretch", *terms, *(f"{name}_carried" for name in terms)
    )


def _compute_carryover_sums(games: DataFrame, term_columns: Sequence[str]) -> DataFrame:
    """For each segment, sum the two most recent earlier segments with a value, rescaled to this segment's weights.

    Decay across a gap of empty segments is capped at two segments. By then any newer value dominates the
    carryover sums, and until one arrives their ratio must be preserved instead of underflowing to 0 / 0.
    """
    segment_totals = games.groupBy("player_id", "_stretch").agg(
        *aliased_exprs({name: f"sum({name})" for name in term_columns})
    )

    def carryover_expr(name: str) -> str:
        entry = f"nvl2({name}, struct(_stretch AS stretch, {name} AS total), NULL)"
        window = "PARTITION BY player_id ORDER BY _stretch"
        lag1, lag2 = (
            f"(lag({entry}, {offset}) IGNORE NULLS OVER ({window}))"
            for offset in (1, 2)
        )
        rescaled_lag2 = f"{lag2}.total * pow(2, {_HALF_LIVES_PER_SEGMENT} * ({lag2}.stretch - {lag1}.stretch))"
        decay = (
            f"pow(2, -{_HALF_LIVES_PER_SEGMENT} * least(_stretch - {lag1}.stretch, 2))"
        )
        return f"coalesce(({lag1}.total + coalesce({rescaled_lag2}, 0)) * {decay}, 0)"

    return segment_totals.select(
        "player_id",
        "_stretch",
        *aliased_exprs(
            {f"{name}_carried": carryover_expr(name) for name in term_columns}
        ),
    )
