"""PageRank with a fixed number of iterations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from logweave.operators.shaping import union_all
from logweave.operators.skew import lookup
from logweave.sources.scratch import save


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its `rank`, starting from uniform ranks. Edges must be distinct.

    Dangling nodes distribute their rank across all nodes. Each iteration propagates rank along one
    edge and adds a uniform amount to every node, so the result is a weighted sum of the mass that
    reaches a node via walks of length 0, 1, 2, ... Propagation stops once no longer walks exist:
    a graph of depth two takes three Spark passes, however many iterations are requested.
    """
    edges = save(edges).rows
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, leaves)")
    nodes = save(endpoints.groupBy("node").agg(expr("count_if(leaves) AS out_degree")))
    non_dangling = nodes.rows.filter("out_degree > 0")

    walks = [nodes.rows.selectExpr("node", "1D AS mass")]
    totals = [float(max(nodes.count, 1))]
    while len(walks) <= iterations:
        contribs = (
            walks[-1].join(non_dangling, "node").selectExpr("node", "mass / out_degree")
        )
        incoming = (
            lookup(edges, contribs.toDF("src", "mass"), "src")
            .groupBy("dst")
            .sum("mass")
        )
        walk = save(incoming.toDF("node", "mass"), total=F.sum("mass"))
        if not walk.count:
            break
        walks.append(walk.rows)
        totals.append(walk.metrics["total"])

    weights = _walk_weights(totals, iterations, damping)
    weighted = union_all(
        walk.withColumn("mass", col("mass") * weight)
        for walk, weight in zip(walks, weights)
    )
    return weighted.groupBy("node").agg(F.sum("mass").alias("rank"))


def _walk_weights(
    totals: Sequence[float], iterations: int, damping: float
) -> list[float]:
    """Compute the weight of each walk length, redistributing unpropagated rank uniformly."""
    weights = [1 / totals[0]]
    for _ in range(iterations):
        damped = [damping * weight for weight in weights[: len(totals) - 1]]
        residual = 1 - sum(weight * total for weight, total in zip(damped, totals[1:]))
        weights = [residual / totals[0], *damped]
    return weights
