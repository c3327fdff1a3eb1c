"""Recommend papers using community-based collaborative filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, coalesce, col, desc, expr, lit

from logweave.algorithms.communities import propagate_labels
from logweave.operators.ranking import top_per_group
from logweave.operators.skew import lookup
from logweave.operators.unseen import top_unseen_items
from logweave.sources.scratch import save

# A user or paper is a hub if its degree exceeds this multiple of the mean degree.
_HUB_FACTOR = 4


def recommend_papers(
    interactions: DataFrame, top_k: int = 10, iterations: int = 5
) -> DataFrame:
    """Return the `top_k` best papers that each user has not taken, ranked by `place`.

    `interactions` holds distinct (`user_id`, `paper_id`) pairs. Users follow courses, which label
    propagation detects as communities. Papers are ranked by popularity within the user's
    community, falling back to global popularity. Users are never scored against all papers, so
    the cost scales with the number of edges.
    """
    edges = save(_with_vote_weights(interactions)).rows
    communities, _ = propagate_labels(
        edges, "user_id", "paper_id", iterations, weight="votes"
    )
    # Each user gets two candidate lists: their community's and the global one.
    user_lists = save(
        communities.selectExpr(
            "user_id AS reader",
            "explode(array(named_struct('overall', false, 'community', community),"
            " named_struct('overall', true, 'community', 0L))) AS list",
        )
    ).rows
    seen = edges.selectExpr("user_id AS reader", "paper_id AS item")
    item_counts = lookup(seen, user_lists, "reader").groupBy("list", "item").count()
    candidates = top_unseen_items(
        item_counts, [desc("count"), "item"], user_lists, seen, top_k
    )
    deduped = candidates.groupBy("reader", "item").agg(
        expr("min(struct(list, place)) AS offer")
    )
    recommendations = top_per_group(deduped, ["reader"], ["offer"], top_k, "place")
    return recommendations.selectExpr("reader AS user_id", "place", "item AS paper_id")


def _with_vote_weights(interactions: DataFrame) -> DataFrame:
    """Down-weight hub edges so that a paper everyone takes does not merge all communities."""
    edges = save(interactions)
    weighted = edges.rows.withColumn("votes", lit(1e6))
    for id_col in ("user_id", "paper_id"):
        degrees = save(edges.rows.groupBy(id_col).count())
        hub_threshold = _HUB_FACTOR * edges.count / max(degrees.count, 1)
        hubs = degrees.rows.filter(col("count") > hub_threshold)
        damped = col("votes") * coalesce(hub_threshold / col("count"), lit(1))
        weighted = (
            lookup(weighted, hubs, id_col, "left")
            .withColumn("votes", damped)
            .drop("count")
        )
    return weighted.withColumn("votes", ceil("votes"))
