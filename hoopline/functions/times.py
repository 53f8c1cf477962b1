"""Column functions for ``timestamp_ntz`` values that do not depend on the session time zone.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts
times that fall into a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_of(column: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring_index(F.col(column).cast("date").cast("string"), "-", 2)


def start_of_hour(column: str) -> Column:
    midnight = F.col(column).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(column))


def seconds_between(start: str, end: str) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return (F.col(end) - F.col(start)).cast("decimal(20, 6)").cast("double")
