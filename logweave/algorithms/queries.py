"""Graph algorithm queries over a directory of Parquet tables.

Nodes are derived from the endpoints of current edges and are not joined to their own tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from logweave.algorithms import components, distances
from logweave.algorithms.closure import ancestors_by_level
from logweave.algorithms.communities import propagate_labels
from logweave.algorithms.k_core import k_core as peel
from logweave.algorithms.links import build_edge_list
from logweave.algorithms.page_rank import page_rank as rank_nodes
from logweave.graph.curriculum import (
    NAME_COLUMN_BY_LABEL,
    prepare_bank_rows,
    build_hierarchy_edges,
)
from logweave.operators.shaping import union_all
from logweave.operators.skew import lookup
from logweave.sources.scratch import save
from logweave.sources.tables import Tables

_USER = ("User", "user_id")
_PAPER = ("Paper", "paper_id")


def _user_paper_edges(tables: Tables) -> DataFrame:
    return build_edge_list(tables.current("users_papers"), _USER, _PAPER)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the user-paper graph, each labeled by its minimum user id."""
    members = save(
        components.connected_components(
            _user_paper_edges(Tables.in_folder(spark, data_dir))
        )
    ).rows
    component_stats = members.groupBy("leader").agg(
        expr("min(node.id) FILTER (WHERE node.label = 'User') AS component"),
        expr("count(*) AS component_size"),
    )
    return lookup(members, component_stats, "leader").select(
        "node.*", "component", "component_size"
    )


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users, papers and questions with 20 iterations of PageRank."""
    tables = Tables.in_folder(spark, data_dir)
    edge_dfs = [
        _user_paper_edges(tables),
        build_edge_list(
            tables.current("users_questions"), _USER, ("Question", "question_id")
        ),
        build_edge_list(tables.current("questions"), ("Question", "id"), _PAPER),
    ]
    return rank_nodes(union_all(edge_dfs)).select("node.*", "rank")


def hops_from_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from the lowest-id school to every user, paper and school."""
    tables = Tables.in_folder(spark, data_dir)
    memberships = build_edge_list(
        tables.current("school_users"), _USER, ("School", "school_id")
    )
    edges = save(memberships.unionByName(_user_paper_edges(tables))).rows
    start_node = (
        edges.filter("dst.label = 'School'").agg(F.min("dst").alias("node")).dropna()
    )
    return distances.compute_hop_distances(edges, start_node).select("node.*", "hops")


def k_core(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Find the k-core: users and papers that each have at least `k` edges within the core."""
    core = peel(_user_paper_edges(Tables.in_folder(spark, data_dir)), k)
    return core.select("node.*", "degree", "core_degree")


def curriculum_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every ancestor-descendant pair in the curriculum with its path count."""
    bank_df = prepare_bank_rows(Tables.in_folder(spark, data_dir).read("question_bank"))
    by_level = ancestors_by_level(
        save(build_hierarchy_edges(bank_df)).rows, list(NAME_COLUMN_BY_LABEL)
    )
    pairs = union_all(
        ancestors.withColumn("descendant_label", lit(label))
        for label, ancestors in by_level.items()
    )
    return pairs.select(
        "ancestor_label", "ancestor", "descendant_label", "descendant", "depth", "paths"
    )
