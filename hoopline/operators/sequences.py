"""Window calculations over ordered groups that stay parallel under key skew.

A window sends each group to a single task. That works for a player's career, but not for a placeholder
id or a record duplicated a million times. Normal groups use a single window here. Skewed groups are
range-partitioned into blocks: totals are carried between blocks as offsets, and each block gets a
copy of the few preceding rows for lookbacks. Both paths produce the same values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.columns import with_sql_columns, aliased_exprs, quoted
from hoopline.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    join_lookup,
    get_max_group_rows,
    get_shuffle_partitions,
)
from hoopline.sources.workspace import materialize

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_BLOCKS_PER_SHUFFLE_PARTITION = 4


@dataclass(frozen=True)
class Lookback:
    """A window function that reads at most ``depth`` preceding rows, with ``{}`` as the placeholder for ``column``."""

    column: str
    depth: int
    function: str
    frame: str = ""

    def over(self, window: str) -> str:
        return (
            f"{self.function.format(quoted(self.column))} OVER ({window} {self.frame})"
        )


def previous_value(column: str) -> Lookback:
    """Return a lookback for the column's value in the previous row."""
    return Lookback(column, 1, "lag({})")


def trailing_mean(column: str, num_rows: int) -> Lookback:
    """Return a lookback that averages the non-null values in up to ``num_rows`` preceding rows."""
    return Lookback(
        column,
        num_rows,
        "avg(double({}))",
        f"ROWS BETWEEN {num_rows} PRECEDING AND 1 PRECEDING",
    )


def trailing_values(column: str, num_rows: int) -> Lookback:
    """Return a lookback for the non-null values in the current and up to ``num_rows`` preceding rows, oldest first."""
    return Lookback(
        column,
        num_rows,
        "collect_list({})",
        f"ROWS BETWEEN {num_rows} PRECEDING AND CURRENT ROW",
    )


@dataclass(frozen=True)
class HistorySpec:
    """The window columns to compute within each group, keyed by output column name.

    Attributes:
        position: Name of the column that holds the number of preceding rows.
        earlier: SQL expressions to sum over all preceding rows; 0 if there is nothing to sum.
        overall: SQL expressions to sum over the whole group.
        recent: Window functions with a bounded lookback.
        then: Further columns that depend on these, computed with the same ordering and no extra shuffle.
    """

    position: str = "rows_before"
    earlier: Mapping[str, str] = field(default_factory=dict)
    overall: Mapping[str, str] = field(default_factory=dict)
    recent: Mapping[str, Lookback] = field(default_factory=dict)
    then: HistorySpec | None = None


def with_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    spec: HistorySpec,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add the columns in ``spec``, partitioned by ``keys`` and ordered ascending with nulls first.

    Null keys form a group. Group sizes are estimated in a separate short job. Pass ``sized_like`` to
    estimate them from a cheaper DataFrame with the same keys.
    """
    hot_keys = find_hot_keys(df if sized_like is None else sized_like, keys)
    if hot_keys is None:
        return _with_history_single_window(df, _window_spec_sql(keys, order_by), spec)
    normal_df, skewed_df = hot_keys.split(df)
    spark = df.sparkSession
    num_blocks = min(
        math.ceil(hot_keys.rows / get_max_group_rows(spark)),
        _BLOCKS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(spark),
    )
    # Blocks are contiguous ranges, so the number of (group, block) segments is at most blocks plus groups.
    skewed_result = _with_history_across_blocks(
        _partition_into_blocks(skewed_df, keys, order_by, num_blocks),
        keys,
        order_by,
        spec,
        num_blocks + hot_keys.groups,
    )
    return _with_history_single_window(
        normal_df, _window_spec_sql(keys, order_by), spec
    ).unionByName(skewed_result.drop("_block", "_row"))


def _window_spec_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {', '.join(map(quoted, order_by))}"


def _preceding_sum_exprs(exprs: Mapping[str, str], window: str) -> dict[str, str]:
    return {
        name: f"coalesce(sum({sql}) OVER ({window} {PRECEDING_ROWS_FRAME}), 0)"
        for name, sql in exprs.items()
    }


def _group_sum_exprs(exprs: Mapping[str, str], window: str) -> dict[str, str]:
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return {
        name: f"sum({sql}) OVER ({window} {unbounded_frame})"
        for name, sql in exprs.items()
    }


def _cumulative_exprs(spec: HistorySpec, window: str) -> dict[str, str]:
    return {
        spec.position: f"row_number() OVER ({window}) - 1L",
        **_preceding_sum_exprs(spec.earlier, window),
    }


def _lookback_exprs(spec: HistorySpec, window: str) -> dict[str, str]:
    return {name: lookback.over(window) for name, lookback in spec.recent.items()}


def _with_history_single_window(
    df: DataFrame, window: str, spec: HistorySpec
) -> DataFrame:
    exprs = (
        _cumulative_exprs(spec, window)
        | _group_sum_exprs(spec.overall, window)
        | _lookback_exprs(spec, window)
    )
    result = with_sql_columns(df, exprs)
    return (
        _with_history_single_window(result, window, spec.then) if spec.then else result
    )


def _with_history_across_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    spec: HistorySpec,
    max_segments: int,
) -> DataFrame:
    result = _look_back_across_blocks(
        _accumulate_across_blocks(blocks, keys, order_by, spec, max_segments),
        keys,
        spec,
    )
    return (
        _with_history_across_blocks(
            materialize(result), keys, order_by, spec.then, max_segments
        )
        if spec.then
        else result
    )


def _partition_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], num_blocks: int
) -> DataFrame:
    """Range-partition the rows, adding the partition id as ``_block`` and a unique row id as ``_row``.

    Using the source partition as the last sort key lets a range boundary fall between identical rows. Boundaries
    are sampled, so the result is materialized: all downstream steps must see the same ranges.
    """
    with_source = df.withColumn("_source", F.spark_partition_id())
    partitioned = with_source.repartitionByRange(
        num_blocks, *map(quoted, [*keys, *order_by, "_source"])
    ).drop("_source")
    return materialize(
        partitioned.withColumns(
            {"_block": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _accumulate_across_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    spec: HistorySpec,
    max_segments: int,
) -> DataFrame:
    """Compute row positions and sums within each block, then offset them by the totals of preceding blocks."""
    block_keys = [*keys, "_block"]
    running_exprs = {spec.position: "1", **spec.earlier}
    sum_exprs = {
        name: f"sum({sql})" for name, sql in {**running_exprs, **spec.overall}.items()
    }
    block_totals = blocks.groupBy(*block_keys).agg(*aliased_exprs(sum_exprs))
    offset_window = _window_spec_sql(keys, ["_block"])
    offsets = block_totals.select(
        *block_keys,
        *aliased_exprs(
            _preceding_sum_exprs(
                {f"_offset_{name}": quoted(name) for name in running_exprs},
                offset_window,
            )
        ),
        *aliased_exprs(
            _group_sum_exprs(
                {name: quoted(name) for name in spec.overall}, offset_window
            )
        ),
    )
    local_sums = with_sql_columns(
        blocks,
        _cumulative_exprs(spec, _window_spec_sql(block_keys, [*order_by, "_row"])),
    )
    joined = join_lookup(
        local_sums,
        broadcast_if_small(offsets, max_segments),
        block_keys,
        match_nulls=True,
    )
    result = with_sql_columns(
        joined,
        {
            name: f"{quoted(name)} + {quoted('_offset_' + name)}"
            for name in running_exprs
        },
    )
    return result.drop(*(f"_offset_{name}" for name in running_exprs))


def _look_back_across_blocks(
    df: DataFrame, keys: Sequence[str], spec: HistorySpec
) -> DataFrame:
    """Compute lookbacks over fixed-size chunks of rows, copying each chunk's last rows into the next as overlap."""
    if not spec.recent:
        return df
    max_depth = max(lookback.depth for lookback in spec.recent.values())
    chunk_size = max(max_depth, get_max_group_rows(df.sparkSession))
    position = quoted(spec.position)
    chunk_id_expr = f"{position} div {chunk_size}"
    chunks = with_sql_columns(
        df,
        _run=f"explode(sequence({chunk_id_expr}, ({position} + {max_depth}) div {chunk_size}))",
    )
    window = _window_spec_sql([*keys, "_run"], [spec.position])
    with_lookbacks = with_sql_columns(
        chunks, {name: lookback.over(window) for name, lookback in spec.recent.items()}
    )
    return with_lookbacks.filter(f"_run = {chunk_id_expr}").drop("_run")
