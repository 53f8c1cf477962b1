"""Derive outcome probabilities, expected values, ladders and fair lines from a projected mean."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions import odds
from hoopline.functions.columns import with_sql_columns
from hoopline.functions.distributions import poisson_cdf
from hoopline.operators.quotes import FINITE_LINE, get_offered_sides

PROBABILITY_COLUMNS = ("prob_under", "prob_push", "prob_over")
PROJECTION_COLUMNS = ("projected_mean", *PROBABILITY_COLUMNS, "edge_to_line")
VALUE_COLUMNS = ("implied_prob_over", "ev_over", "implied_prob_under", "ev_under")


def _projected_cdf(count: str) -> str:
    return poisson_cdf(count, "projected_mean")


def with_outcome_probabilities(
    quotes: DataFrame, cdf: Callable[[str], str] = _projected_cdf
) -> DataFrame:
    """Add the under, push and over probabilities for ``line``. They are null if the line is not finite.

    The count is Poisson with ``projected_mean``, unless another ``cdf`` is given. Only an integer line can
    push, so the CDF is evaluated just once for other lines.
    """
    cdf_points = (
        f"if({FINITE_LINE}, array_distinct(array(ceil(line) - 1D, floor(line))), NULL)"
    )
    quotes_with_cdf = with_sql_columns(
        quotes, _at_most=f"transform({cdf_points}, _count -> {cdf('_count')})"
    )
    prob_under = "element_at(_at_most, 1)"
    prob_at_most = "element_at(_at_most, -1)"
    probabilities = with_sql_columns(
        quotes_with_cdf,
        prob_under=prob_under,
        prob_push=f"{prob_at_most} - {prob_under}",
        prob_over=f"1 - {prob_at_most}",
    )
    return probabilities.drop("_at_most")


def with_edge(quotes: DataFrame) -> DataFrame:
    """Add ``edge_to_line``, which is positive where the projection favours the over."""
    return with_sql_columns(quotes, edge_to_line="projected_mean - line")


def with_expected_values(quotes: DataFrame) -> DataFrame:
    """Add the break-even probability and expected profit of each side that has an odds column."""
    value_exprs = {}
    for side in get_offered_sides(quotes):
        odds_column = f"{side}_odds"
        opposite_side = odds.OPPOSITE_SIDE[side]
        value_exprs[f"implied_prob_{side}"] = odds.break_even_probability(odds_column)
        value_exprs[f"ev_{side}"] = odds.expected_profit(
            odds_column, win=f"prob_{side}", lose=f"prob_{opposite_side}"
        )
    return with_sql_columns(quotes, value_exprs)


def price_quotes(quotes: DataFrame) -> DataFrame:
    """Add probabilities, edge and expected values from ``projected_mean``, the line and any odds. Preserves row order."""
    return (
        quotes.transform(with_outcome_probabilities)
        .transform(with_edge)
        .transform(with_expected_values)
    )


def rank_by_edge(quotes: DataFrame) -> DataFrame:
    """Order projected quotes by signed edge: the strongest overs first and the strongest unders last.

    Call this before pricing: a global sort reads its input twice, and the edge needs no probabilities. The last
    sort key only mitigates skew, by letting many identical quotes be split across tasks.
    """
    return quotes.orderBy(
        F.expr("projected_mean - line").desc(),
        "player_id",
        "line",
        F.spark_partition_id(),
    )


def with_payouts(quotes: DataFrame) -> DataFrame:
    """Add payouts, break-even probabilities, margin and margin-free probability, derived from the odds alone."""
    return with_sql_columns(
        quotes,
        payout_over=odds.payout("over_odds"),
        payout_under=odds.payout("under_odds"),
        implied_prob_over=odds.break_even_probability("over_odds"),
        implied_prob_under=odds.break_even_probability("under_odds"),
        margin=odds.bookmaker_margin(),
        fair_prob_over=odds.fair_over_probability(),
    )


def build_probability_ladder(
    projections: DataFrame, min_threshold: int, max_threshold: int
) -> DataFrame:
    """Return one row per projection and integer ``threshold`` in the inclusive range, with ``prob_at_most``."""
    thresholds = with_sql_columns(
        projections, threshold=f"explode(sequence({min_threshold}L, {max_threshold}L))"
    )
    return with_sql_columns(thresholds, prob_at_most=_projected_cdf("threshold"))


def with_fair_line(projections: DataFrame) -> DataFrame:
    """For each positive mean, add the half-point line with over probability closest to 0.5, and its margin-free odds.

    A Poisson median lies within 1 of the mean, so only four lines are candidates. Ties go to the lower line.
    """
    counts = (
        "sequence(greatest(0, floor(projected_mean) - 2), floor(projected_mean) + 1)"
    )
    candidates = f"transform({counts}, n -> struct(n + 0.5D AS line, 1 - {_projected_cdf('n')} AS chance))"
    nearest = f"array_min(transform({candidates}, c -> struct(abs(c.chance - 0.5D) AS gap, c AS candidate)))"
    fair_lines = with_sql_columns(
        projections.filter("projected_mean > 0"), _fair=f"{nearest}.candidate"
    )
    return with_sql_columns(
        fair_lines,
        fair_line="_fair.line",
        prob_over="_fair.chance",
        fair_over_odds=odds.fair_odds("_fair.chance"),
        fair_under_odds=odds.fair_odds("1 - _fair.chance"),
    ).drop("_fair")
