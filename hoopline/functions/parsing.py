"""Strict parsing of string columns. Values that do not exactly match the expected format become null.

A plain cast is too permissive for feed data: it parses ``2025`` as 1 January and ``NaN`` as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopline.functions.columns import quoted

PATTERNS_BY_TYPE = {
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9.]+)?(Z|[+-][0-9:]+)?)?",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(\.[0-9]+)?",
}

_UNPADDED_DATE_PATTERN = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_DATETIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def parse_strictly(column: str, data_type: str) -> Column:
    """Parse a string column as one of the types in ``PATTERNS_BY_TYPE``; ``string`` returns it unchanged."""
    if data_type == "string":
        return F.expr(quoted(column))
    return _parse(column, PATTERNS_BY_TYPE[data_type], data_type)


def parse_unpadded_date(column: str) -> Column:
    """Parse a ``yyyy-MM-dd`` date with optional zero padding on the month and day."""
    return _parse(column, _UNPADDED_DATE_PATTERN, "date")


def parse_datetime(column: str) -> Column:
    """Parse a zero-padded date, a space or ``T``, and ``HH:mm:ss`` with up to six decimals and no time zone."""
    return _parse(column, _DATETIME_PATTERN, "timestamp_ntz")


def _parse(column: str, pattern: str, data_type: str) -> Column:
    quoted_col = quoted(column)
    return F.expr(
        rf"if({quoted_col} RLIKE r'\A{pattern}\z', try_cast({quoted_col} AS {data_type}), NULL)"
    )
