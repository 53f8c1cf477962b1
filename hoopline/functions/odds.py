"""Convert American odds to payouts, probabilities and expected values.

Each function takes and returns SQL expression strings, so the results can be nested and used in ``where``,
``selectExpr`` or ``F.expr``. Null odds mean that a side is not offered and odds of 0 are invalid;
both yield null.
"""

from __future__ import annotations

OPPOSITE_SIDE = {"over": "under", "under": "over"}


def payout(odds: str) -> str:
    """Return the profit on a winning one-unit stake: 1.5 at +150, and 100/110 at -110."""
    return f"CASE WHEN {odds} > 0 THEN {odds} / 100D WHEN {odds} < 0 THEN -100D / {odds} END"


def break_even_probability(odds: str) -> str:
    """Return the implied probability: the win rate needed to break even at these odds."""
    return f"(1 / (1 + {payout(odds)}))"


def expected_profit(odds: str, win: str, lose: str) -> str:
    """Return the expected profit of a one-unit stake, given win and loss probabilities. Pushes are refunded."""
    return f"({payout(odds)} * {win} - {lose})"


def bookmaker_margin(
    over_odds: str = "over_odds", under_odds: str = "under_odds"
) -> str:
    """Return the overround (vig): the sum of both sides' implied probabilities minus 1."""
    return f"({break_even_probability(over_odds)} + {break_even_probability(under_odds)} - 1)"


def fair_over_probability(
    over_odds: str = "over_odds", under_odds: str = "under_odds"
) -> str:
    """Return the no-vig probability of the over, removing the margin proportionally from both sides."""
    return f"({break_even_probability(over_odds)} / ({break_even_probability(over_odds)} + {break_even_probability(under_odds)}))"


def fair_odds(probability: str) -> str:
    """Convert a probability to unrounded no-vig American odds."""
    prob_sql = f"({probability})"
    return (
        f"if({prob_sql} > 0.5D, try_divide(-100 * {prob_sql}, 1 - {prob_sql}),"
        f" try_divide(100 * (1 - {prob_sql}), {prob_sql}))"
    )
