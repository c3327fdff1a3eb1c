"""Community detection in a bipartite graph using label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from logweave.operators.skew import lookup
from logweave.sources.scratch import save


def propagate_labels(
    edges: DataFrame,
    member_col: str,
    seed_col: str,
    max_iterations: int,
    weight: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the `community` of each node in `member_col` and of each node in `seed_col`.

    Each seed node is initially labeled with its own id. In each iteration, every member node takes
    the most frequent label among its neighbors, then every seed node does the same; ties go to the
    largest label. The two sides alternate because synchronous updates can oscillate indefinitely.
    Iteration stops early once no label changes. Edges must be distinct and should be materialized.
    Each edge counts as one vote, or as the value of its `weight` column if one is given.
    """

    def vote(labels: DataFrame, source_col: str, target_col: str) -> DataFrame:
        grouped = lookup(edges, labels, source_col).groupBy(target_col, "community")
        votes = grouped.agg(F.sum(weight or lit(1)).alias("votes"))
        top_label = expr("max(struct(votes, community)).community AS community")
        return votes.groupBy(target_col).agg(top_label)

    seed_labels = save(
        edges.select(seed_col, col(seed_col).alias("community")).distinct()
    )
    for _ in range(max_iterations - 1):
        new_labels = vote(
            vote(seed_labels.rows, seed_col, member_col), member_col, seed_col
        )
        old_labels = seed_labels.rows.select(seed_col, col("community").alias("before"))
        updated = save(
            new_labels.join(old_labels, seed_col),
            moved=expr("count_if(community != before)"),
        )
        seed_labels.discard()
        seed_labels = updated
        if not seed_labels.metrics["moved"]:
            break
    member_labels = vote(seed_labels.rows, seed_col, member_col)
    return member_labels, vote(member_labels, member_col, seed_col)
