"""Select and size bets from priced quotes.

Values are rounded to nine decimals for ranking only, so that floating-point noise cannot reorder bets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.functions import odds
from hoopline.functions.columns import with_sql_columns, aliased_exprs, sql_double
from hoopline.operators.quotes import PROP_KEYS, get_offered_sides
from hoopline.sources.workspace import materialize

# Expected value only counts as positive if it exceeds floating-point rounding error.
HAS_POSITIVE_EV = "ev > 1e-9"


def find_value_bets(priced_quotes: DataFrame) -> DataFrame:
    """Return one row per quote side with positive expected value, including its odds and probabilities."""
    side_exprs = [
        f"'{side}', {side}_odds, prob_{side}, prob_{odds.OPPOSITE_SIDE[side]}, ev_{side}"
        for side in get_offered_sides(priced_quotes)
    ]
    bets = priced_quotes.selectExpr(
        "*",
        f"stack({len(side_exprs)}, {', '.join(side_exprs)}) AS (side, odds, prob_win, prob_lose, ev)",
    )
    return bets.filter(HAS_POSITIVE_EV)


def select_top_bets_per_game(bets: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` bets per game by expected value, with their rank in ``place``.

    Spark applies the limit on each executor before the shuffle, so a heavily quoted game does not cause skew.
    """
    window = "PARTITION BY game_id ORDER BY round(ev, 9) DESC, quote_id, side"
    ranked = with_sql_columns(
        bets.filter("game_id IS NOT NULL"), place=f"row_number() OVER ({window})"
    )
    return with_sql_columns(ranked.filter(f"place <= {places}"), place="bigint(place)")


def select_best_price_per_outcome(bets: DataFrame) -> DataFrame:
    """Return the best-priced bet for each prop, line and side."""
    outcome_keys = [*PROP_KEYS, "line", "side"]
    struct_fields = ", ".join(name for name in bets.columns if name not in outcome_keys)
    agg_exprs = aliased_exprs(
        bet=f"min_by(struct({struct_fields}), struct(-ev, quote_id))"
    )
    return bets.groupBy(*outcome_keys).agg(*agg_exprs).select(*outcome_keys, "bet.*")


def select_kelly_bet_per_player(bets: DataFrame) -> DataFrame:
    """Return the bet with the largest Kelly fraction for each player, treating a push as a refund."""
    sized_bets = with_sql_columns(
        bets, kelly_fraction=f"ev / ({odds.payout('odds')} * (prob_win + prob_lose))"
    )
    bet_struct = "struct(-round(kelly_fraction, 9) AS rank, quote_id, side, line, odds, ev, kelly_fraction)"
    return (
        sized_bets.groupBy("player_id")
        .agg(*aliased_exprs(bet=f"min({bet_struct})"))
        .select("player_id", "bet.*")
        .drop("rank")
    )


def with_stake_shares(bets: DataFrame, fraction_column: str) -> DataFrame:
    """Add ``stake_share``: the value of ``fraction_column``, scaled down if total stakes exceed the bankroll."""
    materialized = materialize(bets)
    divisor = materialized.selectExpr(f"greatest(1D, sum({fraction_column}))").first()[
        0
    ]
    return with_sql_columns(
        materialized, stake_share=f"{fraction_column} / {sql_double(divisor)}"
    )
