"""K-core computation using iterative peeling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from logweave.algorithms.links import both_ways
from logweave.operators.shaping import union_all
from logweave.operators.skew import lookup
from logweave.sources.scratch import save


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return each `node` in the k-core with its `degree` and `core_degree`.

    The k-core is the largest subgraph in which every node has at least `k` edges. Edges must be
    undirected and distinct. Each iteration removes all nodes with degree below `k` and aggregates
    only their edges to decrement their neighbors' degrees. The materialized edge list is rewritten
    once half of it has been removed, so an iteration scans at most twice the remaining edges.
    """
    saved_edges = save(edges)
    is_below_k = col("core_degree") < k
    metric_exprs = {"weak": count_if(is_below_k), "ends": F.sum("core_degree")}
    degrees = both_ways(saved_edges.rows).groupBy("src").count()
    degrees = degrees.selectExpr(
        "src AS node", "count AS degree", "count AS core_degree"
    )
    active = save(degrees, **metric_exprs)
    while active.metrics["weak"]:
        if active.metrics["ends"] <= saved_edges.count:
            saved_edges, stale = (
                save(_induced_subgraph(saved_edges.rows, active.rows)),
                saved_edges,
            )
            stale.discard()
        removed = active.rows.filter(is_below_k).selectExpr("node AS src")
        decrements = lookup(
            both_ways(saved_edges.rows), removed, "src", "left_semi"
        ).selectExpr("dst AS node", "-1L AS core_degree")
        updated_degrees = (
            union_all([active.rows.filter(~is_below_k), decrements])
            .groupBy("node")
            .agg(expr("max(degree) AS degree"), expr("sum(core_degree) AS core_degree"))
        )
        next_active = save(updated_degrees.filter("degree IS NOT NULL"), **metric_exprs)
        active.discard()
        active = next_active
    return active.rows


def _induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges, nodes.selectExpr(f"node AS {endpoint}"), endpoint, "left_semi"
        )
    return edges
