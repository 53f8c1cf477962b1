"""Distributed connected components for graphs that do not fit on one machine.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The edge count never grows, and a path of length n converges in O(log n) iterations. Adjacency
lists are never collected: each node's minimum neighbour is computed by partial aggregation and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.functions.columns import aliased_exprs
from hoopline.operators.skew import join_lookup
from hoopline.sources.workspace import stage


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (``left``, ``right``) edges, map each non-root ``node`` to ``root``, the smallest node in its component."""
    edges = stage(
        input_edges.filter("left != right").select(
            *aliased_exprs(high="greatest(left, right)", low="least(left, right)")
        )
    )
    while True:
        edges = stage(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.toDF("node", "root")


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(*aliased_exprs(smallest="min(low)"))
        .withColumnRenamed("high", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(edges, _get_min_neighbours(edges, "low"), ["low"])
    return joined_df.select("high", *aliased_exprs(low="coalesce(smallest, low)"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = join_lookup(edges, _get_min_neighbours(edges, "high"), ["high"])
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(*aliased_exprs(tangled="bool_or(is_high) AND count(*) > 1"))
        .filter("tangled")
        .isEmpty()
    )
