"""Compact blocks of binned training rows on the executors, and the histograms used to choose tree splits."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

# Small enough for a block's working arrays to fit in a CPU core's cache.
BLOCK_ROWS = 50_000

_MAX_ROWS_PER_TASK = 20_000_000
_EDGE_SAMPLE_ROWS = 50_000
_MAX_PAIRED_WIDTH = 64

# Bin indices with shape (features, rows), sampling keys and residuals for a batch of rows.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def compute_bin_edges(df: DataFrame, num_rows: int, max_bins: int) -> list[np.ndarray]:
    """Compute the thresholds that divide each feature into at most ``max_bins`` roughly equal-frequency bins.

    ``df`` has ``key`` and ``label`` followed by the features. As in MLlib, quantiles are estimated from a bounded
    sample. Rows are sampled by key, so the result does not depend on partitioning or row order.
    """
    stride = math.ceil(num_rows / _EDGE_SAMPLE_ROWS)
    sample = df.filter(f"pmod(key, {stride}) = 0").drop("key", "label").toArrow()
    edges = []
    for column in sample.columns:
        values, counts = np.unique(np.nan_to_num(column.to_numpy()), return_counts=True)
        split_indices = np.arange(len(values) - 1)
        if len(values) > max_bins:
            midranks = counts.cumsum() - counts / 2
            upper_indices = np.searchsorted(
                midranks, np.arange(1, max_bins) * counts.sum() / max_bins
            )
            split_indices = np.unique(np.clip(upper_indices - 1, 0, len(values) - 2))
        edges.append(values[split_indices] / 2 + values[split_indices + 1] / 2)
    return edges


def to_bins(features: Sequence[np.ndarray], edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return bin indices with shape (features, rows). A value's bin index is the number of edges below it."""
    return np.array(list(map(np.searchsorted, edges, features)), _bin_dtype(edges))


def _bin_dtype(edges: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def build_binned_blocks(
    df: DataFrame, num_rows: int, edges: Sequence[np.ndarray]
) -> RDD[Block]:
    """Convert ``df`` to blocks partitioned evenly across the cluster's cores, initializing residuals to the labels."""
    record_dtype = np.dtype(
        [
            ("bins", _bin_dtype(edges), (len(edges),)),
            ("keys", np.uint32),
            ("residuals", np.float64),
        ]
    )

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, labels, *features = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            records = np.empty(batch.num_rows, record_dtype)
            records["keys"], records["residuals"] = keys >> 32, labels
            records["bins"] = to_bins(features, edges).T
            yield pa.record_batch({"records": [records.tobytes()]})

    def deserialize_block(buffer: bytearray) -> Block:
        records = np.frombuffer(buffer, record_dtype)
        return tuple(records[name].T.copy() for name in record_dtype.names)

    def deserialize_partition(rows: Iterable[Row]) -> Iterator[Block]:
        buffer = bytearray()
        for row in rows:
            buffer += row.records
            if len(buffer) >= BLOCK_ROWS * record_dtype.itemsize:
                yield deserialize_block(buffer)
                buffer = bytearray()
        if buffer:
            yield deserialize_block(buffer)

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, math.ceil(num_rows / BLOCK_ROWS)),
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
    )
    return (
        df.mapInArrow(serialize_batches, "records binary")
        .repartition(num_partitions)
        .rdd.mapPartitions(deserialize_partition)
    )


class Histograms:
    """Row counts and residual sums per node, feature and bin.

    Scatter-adds dominate training time, so each one performs four updates: a cell stores both count and sum as a
    complex number, and features with few bins are paired in joint histograms whose marginals give the per-feature ones.
    """

    def __init__(self, nodes: int, features: int, num_bins: int) -> None:
        self.width = num_bins
        num_pairs = features // 2 if num_bins <= _MAX_PAIRED_WIDTH else 0
        self.paired = np.zeros((num_pairs, nodes + 1, num_bins, num_bins), complex)
        self.single = np.zeros((features - 2 * num_pairs, nodes + 1, num_bins), complex)
        self.cell_type = np.min_scalar_type(
            (nodes + 1) * num_bins * (num_bins if num_pairs else 1)
        )

    def add(
        self, bins: np.ndarray, node_indices: np.ndarray, residuals: np.ndarray
    ) -> None:
        """Add each row to its node's histograms. ``node_indices`` is 1-based; rows with index 0 are ignored."""
        increments = np.empty(len(residuals), complex)
        increments.real, increments.imag = 1, residuals
        offsets = node_indices.astype(self.cell_type) * self.width
        num_pairs = len(self.paired)
        for histogram, first_bins, second_bins in zip(
            self.paired, bins, bins[num_pairs:]
        ):
            cell_indices = offsets + first_bins
            cell_indices *= self.width
            cell_indices += second_bins
            np.add.at(histogram.ravel(), cell_indices.astype(np.intp), increments)
        for histogram, feature_bins in zip(self.single, bins[2 * num_pairs :]):
            np.add.at(
                histogram.ravel(), (offsets + feature_bins).astype(np.intp), increments
            )

    def totals(self) -> np.ndarray:
        """Return the row counts and residual sums as an array with shape (nodes, 2, features, bins)."""
        joint = self.paired[:, 1:]
        cells = np.concatenate(
            [joint.sum(axis=3), joint.sum(axis=2), self.single[:, 1:]]
        ).swapaxes(0, 1)
        return np.stack([cells.real, cells.imag], axis=1)
