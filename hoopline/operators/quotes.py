"""Quote validation: filter to priceable quotes and report why the others are rejected.

A quote needs a finite line, and non-zero odds on the sides that it offers. Everything else is accepted,
including negative or huge lines, missing odds and unknown players.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import with_sql_columns, require_columns
from hoopline.functions.odds import OPPOSITE_SIDE
from hoopline.sources.tables import write_report

logger = logging.getLogger(__name__)

# Required board columns; odds are optional.
BOARD_COLUMNS = ("player_id", "market", "line")

PRICE_COLUMNS = ("line", "over_odds", "under_odds")
PROP_KEYS = ("game_id", "player_id", "market")
PROP_BOOK_KEYS = (*PROP_KEYS, "sportsbook")

# Spark orders NaN above infinity, so this range also excludes NaN, and it supports predicate pushdown.
FINITE_LINE = "line > double('-Infinity') AND line < double('Infinity')"
TWO_SIDED = "over_odds != 0 AND under_odds != 0"
HAS_PROP_AND_BOOK = " AND ".join(f"{column} IS NOT NULL" for column in PROP_BOOK_KEYS)

# Not-null rules that a quote must pass to be a book's active quote, keyed by rejection reason.
REQUIRED_KEY_RULES = {
    f"no_{column}": f"{column} IS NOT NULL" for column in PROP_BOOK_KEYS
}


def get_offered_sides(quotes: DataFrame) -> list[str]:
    """Return the sides (``over``, ``under``) for which the table has an odds column."""
    return [side for side in OPPOSITE_SIDE if f"{side}_odds" in quotes.columns]


def filter_by_market(quotes: DataFrame, *markets: str) -> DataFrame:
    """Return the quotes whose market label exactly matches one of ``markets``."""
    return quotes.filter(F.col("market").isin(*markets))


def deduplicate_quotes(quotes: DataFrame, *columns: str) -> DataFrame:
    """Select ``quote_id`` and ``columns`` and drop duplicates. Redelivered records are exact copies."""
    return quotes.selectExpr("quote_id", *columns).distinct()


def _get_validation_rules(quotes: DataFrame) -> dict[str, str]:
    """Map each rejection reason that applies to the table's columns to the condition a valid quote must meet."""
    line_rules = (
        {"null_line": "line IS NOT NULL", "non_finite_line": FINITE_LINE}
        if "line" in quotes.columns
        else {}
    )
    return line_rules | {
        f"zero_{side}_odds": f"{side}_odds IS DISTINCT FROM 0"
        for side in get_offered_sides(quotes)
    }


def filter_priceable(quotes: DataFrame) -> DataFrame:
    """Return the quotes that can be priced."""
    return quotes.filter(" AND ".join(_get_validation_rules(quotes).values()))


def with_rejection_reason(quotes: DataFrame, **extra_rules: str) -> DataFrame:
    """Add ``reason``: the first rule that a quote fails. Pricing rules are checked before ``extra_rules``."""
    rules = _get_validation_rules(quotes) | extra_rules
    cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in rules.items()
    )
    return with_sql_columns(quotes, reason=f"CASE {cases} END")


def refused(quotes: DataFrame, **extra_rules: str) -> DataFrame:
    """Return the quotes that cannot be priced or fail ``extra_rules``, with all columns and their ``reason``."""
    return with_rejection_reason(quotes, **extra_rules).filter("reason IS NOT NULL")


def quarantine_invalid_quotes(
    quotes: DataFrame, report_path: str, **extra_rules: str
) -> DataFrame:
    """Write the rejected quotes to a report and return the valid ones."""
    write_report(refused(quotes, **extra_rules), report_path, "quotes left out")
    return (
        with_rejection_reason(quotes, **extra_rules)
        .filter("reason IS NULL")
        .drop("reason")
    )


def report_rejections(quotes: DataFrame) -> dict[str | None, int]:
    """Count quotes by rejection reason, with priceable ones under ``None``, and log the rejection counts."""
    counts = dict(with_rejection_reason(quotes).groupBy("reason").count().collect())
    rejections = sorted((reason, count) for reason, count in counts.items() if reason)
    if rejections:
        logger.warning(
            "refused quotes: %s",
            ", ".join(f"{count} {reason}" for reason, count in rejections),
        )
    return counts


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """Log the rejection counts and return the quotes that can be priced."""
    report_rejections(quotes)
    return filter_priceable(quotes)


def validate_market_quotes(
    board: DataFrame, market: str, *, strict: bool = False
) -> DataFrame:
    """Like ``validate_quotes`` for one market. Raises if it has no quotes or, if ``strict``, on any rejection."""
    require_columns(board, BOARD_COLUMNS, "prop_board")
    quotes = filter_by_market(board, market)
    counts = report_rejections(quotes)
    if not counts:
        raise ValueError(f"the board has no quote in the market {market!r}")
    reasons = sorted(filter(None, counts))
    if strict and reasons:
        raise ValueError(
            f"the board has quotes that cannot be priced: {', '.join(reasons)}"
        )
    return filter_priceable(quotes)
