"""Transitive closure of a layered graph, with path counts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from logweave.operators.skew import HotKeys, find_hot_keys, lookup, salted_join
from logweave.sources.scratch import save


def ancestors_by_level(edges: DataFrame, levels: Sequence[str]) -> dict[str, DataFrame]:
    """Return the ancestors of the nodes at each level below the first, keyed by level.

    `edges` holds distinct `parent` and `child` pairs with the parent's `label`, and should be
    materialized. Each result has `ancestor_label`, `ancestor`, `descendant`, `depth` and `paths`.
    Path counts are summed level by level, without enumerating the paths.
    """
    hot_keys = find_hot_keys(edges, "parent", fans_out=True)
    closure: dict[str, DataFrame] = {}
    for upper, lower in pairwise(levels):
        level_edges = edges.filter(col("label") == upper)
        closure[lower] = level_edges.selectExpr(
            "label AS ancestor_label",
            "parent AS ancestor",
            "child AS descendant",
            "1 AS depth",
            "1L AS paths",
        )
        if upper in closure:
            closure[upper] = save(closure[upper]).rows
            closure[lower] = closure[lower].unionByName(
                _propagate_ancestors(level_edges, closure[upper], hot_keys)
            )
    return closure


def _propagate_ancestors(
    edges: DataFrame, ancestors: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the ancestors that each child inherits from its parents.

    Parents with many children are salted across tasks. Only children with multiple parents need
    their path counts aggregated, so most of the result is never shuffled.
    """
    parent_ancestors = ancestors.withColumnRenamed("descendant", "parent")
    with_counts = lookup(
        edges, edges.groupBy("child").agg(expr("count(*) AS parents")), "child"
    )

    def join_ancestors(df: DataFrame) -> DataFrame:
        return salted_join(
            df, parent_ancestors, "parent", hot_keys, spread="child"
        ).selectExpr(
            "ancestor_label",
            "ancestor",
            "child AS descendant",
            "depth + 1 AS depth",
            "paths",
        )

    multi_parent_paths = (
        join_ancestors(with_counts.filter("parents > 1"))
        .groupBy("ancestor_label", "ancestor", "descendant", "depth")
        .agg(F.sum("paths").alias("paths"))
    )
    return join_ancestors(with_counts.filter("parents = 1")).unionByName(
        multi_parent_paths
    )
