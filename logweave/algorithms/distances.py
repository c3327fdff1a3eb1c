"""Shortest-path distances using breadth-first search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from logweave.algorithms.links import both_ways
from logweave.operators.shaping import union_all
from logweave.operators.skew import lookup
from logweave.sources.scratch import save


def compute_hop_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each `node` with its `hops` from the nearest start node, or null if unreachable.

    Edges are undirected and are scanned once per hop, so they should be materialized. A visited
    neighbor of the frontier can only be in the last two levels, so earlier levels are not checked.
    """
    symmetric_edges = both_ways(edges)
    levels = [save(start_nodes.select("node", lit(0).alias("hops")))]
    while levels[-1].count:
        frontier = levels[-1].rows.selectExpr("node AS src")
        neighbors = lookup(symmetric_edges, frontier, "src", "left_semi").selectExpr(
            "dst AS node"
        )
        visited = [level.rows for level in levels[-2:]]
        unvisited = _merge_min_hops([neighbors, *visited]).filter("hops IS NULL")
        levels.append(save(unvisited.withColumn("hops", lit(len(levels)))))
    return _merge_min_hops(
        [symmetric_edges.selectExpr("src AS node"), *(level.rows for level in levels)]
    )


def _merge_min_hops(dfs: list[DataFrame]) -> DataFrame:
    return union_all(dfs).groupBy("node").agg(F.min("hops").alias("hops"))
