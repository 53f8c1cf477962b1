"""Hot key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.functions.columns import (
    with_sql_columns,
    aliased_exprs,
    select_columns,
    quoted,
)
from hoopline.sources.workspace import stage

# Session setting: groups with more rows than this are split across multiple tasks.
MAX_GROUP_ROWS_SETTING = "spark.hoopline.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 25_000

# Up to this many hot keys are inlined in the query plan. Above that, they stay in a DataFrame and a join routes the rows.
MAX_LISTED_KEYS = 1000

MAX_BROADCAST_ROWS = 1_000_000

_SAMPLED_ROWS_AT_LIMIT = 100
_COALESCE_PARTITION_LIMIT = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """The key ``hashes`` of skewed groups, the number of such ``groups``, and their estimated total ``rows``."""

    key_hash: str
    hashes: Sequence[int] | DataFrame
    groups: int
    rows: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with normal keys and rows with hot keys, in that order."""
        if isinstance(self.hashes, DataFrame):
            hashed_df = with_sql_columns(df, _hash=self.key_hash)
            lookup_df = broadcast_if_small(self.hashes, self.groups)
            return tuple(
                join_lookup(hashed_df, lookup_df, ["_hash"], how).drop("_hash")
                for how in ("left_anti", "left_semi")
            )
        is_hot_key = F.expr(
            f"{self.key_hash} IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )
        return df.filter(~is_hot_key), df.filter(is_hot_key)


def get_max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys from a small sample of the key columns, or return ``None`` if no group is oversized.

    The estimated group sizes only decide how rows are routed. They never affect results.
    """
    max_group_rows = get_max_group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_group_rows)
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    key_counts = (
        select_columns(df, keys)
        .sample(fraction, seed=1)
        .groupBy(*aliased_exprs(_hash=key_hash))
        .count()
    )
    hot_key_counts = key_counts.filter(f"count > {max_group_rows * fraction}")
    top_keys = hot_key_counts.orderBy(F.desc("count")).take(MAX_LISTED_KEYS + 1)
    if not top_keys:
        return None
    if len(top_keys) <= MAX_LISTED_KEYS:
        hashes, counts = zip(*top_keys)
        return HotKeys(key_hash, hashes, len(hashes), int(sum(counts) / fraction))
    staged_counts = stage(hot_key_counts)
    num_groups, num_sampled_rows = staged_counts.selectExpr(
        "count(*)", "sum(count)"
    ).first()
    return HotKeys(
        key_hash,
        staged_counts.select("_hash"),
        num_groups,
        int(num_sampled_rows / fraction),
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per join key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits the skewed partitions of
    ``df``. Skew join optimization only applies if the join shares no shuffle with an adjacent aggregate or
    join, so partitioning is hidden on its inputs and output. Column order is preserved, with ``df`` first.
    """
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items()
    )
    joined = _hide_partitioning(df).join(
        _hide_partitioning(lookup_df.withColumnsRenamed(aliases)),
        F.expr(condition),
        how,
    )
    return _hide_partitioning(joined.drop(*aliases.values()))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is small enough; otherwise return it unchanged."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to increase parallelism before a step that is expensive relative to its input size.

    The partition count differs from the session default so that Spark cannot reuse an earlier, coalesced shuffle.
    """
    return df.repartition(2 * get_shuffle_partitions(df.sparkSession), *keys)


def _hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without changing partitions or moving data."""
    return df if df.isStreaming else df.coalesce(_COALESCE_PARTITION_LIMIT)
