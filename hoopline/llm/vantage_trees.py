"""Exact search for all pairs of 64-bit fingerprints within a Hamming distance, using vantage-point trees.

Each node partitions fingerprints by distance from a vantage point. By the triangle inequality, two fingerprints'
distances to that point differ by at most the distance between them. The inner branch extends that far past the
boundary, so every close pair shares a branch and no cross-branch comparisons are needed.
The top levels are fitted on a sample and route fingerprints to shards; each shard's subtree is built in a task.

A three-bit overlap would replicate a quarter of the rows at every level. However, a pair within distance three is
within distance one on at least one 32-bit half, so two trees are used, one per half, with the smaller overlap.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoopline.llm.sampling import bounded_sample
from hoopline.operators.skew import repartition_for_compute, get_shuffle_partitions

MAX_SHARD_ROWS = 1_000_000
MAX_SAMPLE_ROWS = 2_000_000

_MIN_SHARD_ROWS = 2048
_SAMPLES_PER_SHARD = 64
_LEAF_ROWS = 256
_VANTAGE_TRIALS = 3
_COMPARISON_BATCH_SIZE = 1 << 20
_HALF_MASKS = (0xFFFFFFFF00000000, 0x00000000FFFFFFFF)

Pairs = tuple[np.ndarray, np.ndarray]


class Split(NamedTuple):
    """A split by distance to ``vantage`` on the ``mask`` bits: inner if <= ``inner_limit``, outer if > ``boundary``."""

    vantage: int
    mask: int
    boundary: int
    inner_limit: int

    def sides(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.bitwise_count((fingerprints ^ self.vantage) & self.mask)
        return distances <= self.inner_limit, distances > self.boundary


def find_close_pairs(
    fingerprints_df: DataFrame, max_distance: int, shard_rows: int | None = None
) -> DataFrame:
    """Find all pairs ``left < right`` within ``max_distance``. Expects materialized, distinct ``fingerprint`` values."""

    def find_shard_pairs(fingerprints: np.ndarray, half_mask: int) -> Iterator[Pairs]:
        return _search_tree(fingerprints, half_mask, max_distance)

    pairs = _search_shards(fingerprints_df, max_distance, shard_rows, find_shard_pairs)
    return pairs.selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right"
    ).distinct()


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, shard_rows: int | None = None
) -> DataFrame:
    """Find edges with the same connected components as ``find_close_pairs``, at most one per fingerprint per shard."""

    def find_shard_edges(fingerprints: np.ndarray, half_mask: int) -> Iterator[Pairs]:
        fingerprints, parents = np.sort(fingerprints), np.arange(len(fingerprints))
        for pairs in _search_tree(fingerprints, half_mask, max_distance):
            _union(parents, *np.searchsorted(fingerprints, pairs))
        roots = fingerprints[_find_roots(parents, np.arange(len(fingerprints)))]
        yield roots[roots != fingerprints], fingerprints[roots != fingerprints]

    return _search_shards(fingerprints_df, max_distance, shard_rows, find_shard_edges)


@dataclass(frozen=True)
class ShardTrees:
    """The top levels of both trees as arrays indexed by node. Nodes 0 and 1 are the roots, and each leaf is a shard.

    A node's outer child is stored immediately after its inner child.
    """

    halves: np.ndarray
    splits: np.ndarray
    inner_children: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_rows: float, max_distance: int) -> ShardTrees:
        nodes = []
        level = [(half_mask, sample) for half_mask in _HALF_MASKS]
        while level:
            first_child = len(nodes) + len(level)
            next_level = []
            for half_mask, fingerprints in level:
                split = (
                    _choose_split(fingerprints, half_mask, max_distance)
                    if len(fingerprints) > leaf_rows
                    else None
                )
                nodes.append(
                    (half_mask, split, first_child + len(next_level))
                    if split
                    else (half_mask, Split(0, 0, 0, 0), 0)
                )
                next_level += (
                    [
                        (half_mask, fingerprints[side])
                        for side in split.sides(fingerprints)
                    ]
                    if split
                    else []
                )
            level = next_level
        half_masks, splits, inner_children = zip(*nodes)
        return cls(
            np.array(half_masks, np.uint64),
            np.array(splits, np.uint64),
            np.array(inner_children),
        )

    def route(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of shard ids and fingerprints, routing all fingerprints one tree level at a time."""
        nodes, fingerprints = np.repeat(
            np.arange(len(_HALF_MASKS)), len(fingerprints)
        ), np.tile(fingerprints, len(_HALF_MASKS))
        while len(nodes):
            children = self.inner_children[nodes]
            is_leaf = children == 0
            yield nodes[is_leaf], fingerprints[is_leaf]
            inner, outer = (
                side & ~is_leaf
                for side in Split(*self.splits[nodes].T).sides(fingerprints)
            )
            nodes = np.concatenate([children[inner], children[outer] + 1])
            fingerprints = np.concatenate([fingerprints[inner], fingerprints[outer]])


def _search_shards(
    fingerprints_df: DataFrame,
    max_distance: int,
    shard_rows: int | None,
    search: Callable[[np.ndarray, int], Iterator[Pairs]],
) -> DataFrame:
    """Partition fingerprints into overlapping shards and run ``search`` on each. Shard size does not affect the result."""
    fingerprints_df = fingerprints_df.select("fingerprint")
    row_count = fingerprints_df.count()
    rows_per_partition = row_count // get_shuffle_partitions(
        fingerprints_df.sparkSession
    )
    shard_rows = shard_rows or min(
        max(rows_per_partition, _MIN_SHARD_ROWS), MAX_SHARD_ROWS
    )
    sample_rows = min(
        math.ceil(row_count * _SAMPLES_PER_SHARD / shard_rows), MAX_SAMPLE_ROWS
    )
    sample = _to_uint64_fingerprints(
        bounded_sample(fingerprints_df, "fingerprint", sample_rows).toArrow()
    )
    trees = ShardTrees.fit(
        np.sort(sample), shard_rows * len(sample) / max(row_count, 1), max_distance
    )
    half_masks = trees.halves

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_ids, fingerprints in trees.route(_to_uint64_fingerprints(batch)):
                yield pa.record_batch(
                    {"shard": shard_ids, "fingerprint": fingerprints.view(np.int64)}
                )

    def search_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fingerprints = np.concatenate(
            [_to_uint64_fingerprints(batch) for batch in batches]
        )
        for left, right in search(fingerprints, int(half_masks[key[0].as_py()])):
            yield pa.record_batch(
                {"left": left.view(np.int64), "right": right.view(np.int64)}
            )

    sharded = repartition_for_compute(
        fingerprints_df.mapInArrow(assign_shards, "shard long, fingerprint long"),
        "shard",
    )
    return sharded.groupBy("shard").applyInArrow(search_shard, "left long, right long")


def _to_uint64_fingerprints(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _choose_split(
    fingerprints: np.ndarray, half_mask: int, max_distance: int
) -> Split | None:
    """Return the candidate split needing the fewest comparisons, or ``None`` if the fingerprints are too close to split.

    Falls back to all 64 bits with the full overlap if the bits in ``half_mask`` do not separate them well.
    """
    count = len(fingerprints)
    best_split = None
    best_cost = 0.95
    for mask, overlap in (
        (half_mask, max_distance // 2),
        (sum(_HALF_MASKS), max_distance),
    ):
        for vantage in fingerprints[
            count // (2 * _VANTAGE_TRIALS) :: count // _VANTAGE_TRIALS + 1
        ].tolist():
            distance_cdf = (
                np.bincount(
                    np.bitwise_count((fingerprints ^ vantage) & mask),
                    minlength=65 + overlap,
                ).cumsum()
                / count
            )
            costs = distance_cdf[overlap:] ** 2 + (1 - distance_cdf[:65]) ** 2
            boundary = int(costs.argmin())
            if costs[boundary] < best_cost:
                best_split = Split(vantage, mask, boundary, boundary + overlap)
                best_cost = costs[boundary]
            if best_cost < 0.75:
                return best_split
    return best_split


def _search_tree(
    fingerprints: np.ndarray, half_mask: int, max_distance: int
) -> Iterator[Pairs]:
    """Build a shard's subtree depth-first and yield the close pairs in each leaf. May yield duplicate pairs."""
    stack = [fingerprints]
    while stack:
        fingerprints = stack.pop()
        split = (
            _choose_split(fingerprints, half_mask, max_distance)
            if len(fingerprints) > _LEAF_ROWS
            else None
        )
        if split:
            stack += [fingerprints[side] for side in split.sides(fingerprints)]
            continue
        batch_rows = max(_COMPARISON_BATCH_SIZE // len(fingerprints), 1)
        for start in range(0, len(fingerprints), batch_rows):
            remaining = fingerprints[start:]
            left, right = np.nonzero(
                np.bitwise_count(remaining[:batch_rows, None] ^ remaining)
                <= max_distance
            )
            in_upper_triangle = left < right
            if in_upper_triangle.any():
                yield remaining[left[in_upper_triangle]], remaining[
                    right[in_upper_triangle]
                ]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find the roots of ``nodes`` in a disjoint-set forest, applying path halving in place."""
    while ((node_parents := parents[nodes]) != nodes).any():
        parents[nodes] = parents[node_parents]
        nodes = parents[nodes]
    return nodes


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
