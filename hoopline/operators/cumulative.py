"""Cumulative sums and exact medians, computed on pre-aggregated data instead of raw rows.

Computing as-of totals with a range join compares every query row with every event for its key. Instead,
queries and events are unioned, aggregated per key and sort value, and summed cumulatively. The work is
linear, and each window holds one row per distinct date or value regardless of how many rows share it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopline.functions.columns import with_sql_columns, aliased_exprs
from hoopline.operators.sequences import PRECEDING_ROWS_FRAME, HistorySpec, with_history
from hoopline.sources.workspace import materialize


def aggregate_measures(
    events: DataFrame,
    queries: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` by ``group_cols``. Every group in ``queries`` is included and flagged as ``asked``."""
    query_rows = queries.selectExpr(*group_cols, "true AS asked")
    combined = events.selectExpr(*group_cols, "false AS asked", *measures).unionByName(
        query_rows, allowMissingColumns=True
    )
    sums = {name: f"coalesce(sum({name}), 0)" for name in measures}
    return combined.groupBy(*group_cols).agg(
        *aliased_exprs(sums, asked="bool_or(asked)")
    )


def with_prior_totals(
    totals: DataFrame, keys: Sequence[str], order_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_before``: the sum over preceding rows, partitioned by ``keys`` and ordered by ``order_col``."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window = f"{partition_clause} ORDER BY {order_col} {PRECEDING_ROWS_FRAME}"
    return with_sql_columns(
        totals,
        {
            f"{name}_before": f"coalesce(sum({name}) OVER ({window}), 0)"
            for name in measures
        },
    )


def describe_counts(
    counts: DataFrame, keys: Sequence[str], value: str, **extra_aggregates: str
) -> DataFrame:
    """Compute each group's ``count``, ``mean`` and exact ``median`` from the ``count`` of each distinct ``value``.

    The median is derived from cumulative counts, so no task holds all the values of a group.
    ``extra_aggregates`` are additional SQL aggregates over the counts.
    """
    history = HistorySpec(earlier={"_below": "count"}, overall={"_all": "count"})
    cumulative_counts = with_history(materialize(counts), keys, [value], history)
    is_median_row = "2 * _below <= _all AND 2 * (_below + count) >= _all"
    return cumulative_counts.groupBy(*keys).agg(
        *aliased_exprs(
            extra_aggregates,
            count="sum(count)",
            mean=f"try_divide(sum({value} * count), sum(count))",
            median=f"avg(if({is_median_row}, {value}, NULL))",
        )
    )
