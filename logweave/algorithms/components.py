"""Connected components using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from logweave.algorithms.links import both_ways
from logweave.operators.skew import lookup
from logweave.sources.scratch import save


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `leader`, an arbitrary representative of its component.

    Each iteration merges every node into its neighbor with the smallest hash. This removes a
    constant fraction of the nodes regardless of topology, so even a long chain needs only a
    logarithmic number of iterations, each on a smaller graph than the last.
    """
    remaining, leader_mappings = save(edges), []
    while remaining.count or not leader_mappings:
        leaders = save(
            _min_hash_neighbors(remaining.rows, salt=len(leader_mappings))
        ).rows
        leader_mappings.append(leaders)
        contracted = save(contract_edges(remaining.rows, leaders))
        remaining.discard()
        remaining = contracted
    return resolve_final_leaders(leader_mappings)


def resolve_final_leaders(leader_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings to resolve each original `node` to its final `leader`."""
    *earlier_mappings, resolved = leader_mappings
    for leaders in reversed(earlier_mappings):
        joined = lookup(leaders, resolved.toDF("leader", "final"), "leader", "left")
        resolved = joined.selectExpr("node", "coalesce(final, leader) AS leader")
    return resolved


def _min_hash_neighbors(edges: DataFrame, salt: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return expr(
            f"named_struct('hash', xxhash64({salt}, {endpoint}), 'node', {endpoint})"
        )

    min_hash_node = least(sort_key("src"), F.min(sort_key("dst")))["node"]
    return both_ways(edges).groupBy("src").agg(min_hash_node).toDF("node", "leader")


def contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("src", "dst"):
        edges = lookup(edges, leaders.toDF(endpoint, f"new_{endpoint}"), endpoint)
    ordered = edges.selectExpr("least(new_src, new_dst)", "greatest(new_src, new_dst)")
    return ordered.toDF("src", "dst").filter("src != dst").distinct()
