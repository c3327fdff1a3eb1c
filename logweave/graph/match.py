"""Match nodes by their properties and traverse their edges.

Ids are compared as strings, so '007' does not match '7'. An id may be shared by several nodes, in
which case all of them match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from logweave.graph.model import Endpoint, Graph
from logweave.operators.shaping import drop_null_rows
from logweave.operators.skew import SaltedPartitioner, lookup, filter_with_parent


def match_nodes(graph: Graph, label: str, /, **properties: str) -> DataFrame:
    """Return the nodes with this label whose properties equal the given values."""
    nodes = graph.nodes(label)
    if not properties.keys() <= set(nodes.columns):
        return nodes.limit(0)
    for name, value in properties.items():
        nodes = nodes.filter(col(name) == value)
    return nodes


def as_endpoint(nodes: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Select each node's label, key and id under the column names of an edge endpoint."""
    return nodes.select("label", "key", "id").toDF(*endpoint)


def resolve_endpoint(
    df: DataFrame,
    graph: Graph,
    endpoint: Endpoint,
    label: str,
    id_column: str,
    dealer: SaltedPartitioner | None = None,
) -> DataFrame:
    """Join each row to every `label` node whose id equals `id_column`, dropping unmatched rows.

    If given, `dealer` must be keyed on this endpoint's id and controls how the result is partitioned.
    """
    keyed_df = df.withColumn(endpoint.id, col(id_column))
    nodes = as_endpoint(graph.nodes(label), endpoint)
    return (
        dealer.join(keyed_df, nodes) if dealer else lookup(keyed_df, nodes, endpoint.id)
    )


def resolve_polymorphic(
    df: DataFrame, graph: Graph, endpoint: Endpoint, label_column: str, id_column: str
) -> DataFrame:
    """Like `resolve_endpoint`, but read each row's node label from `label_column`."""
    keyed_df = df.withColumns(
        {endpoint.label: col(label_column), endpoint.id: col(id_column)}
    )
    return lookup(
        keyed_df,
        as_endpoint(drop_null_rows(graph.nodes(), ["id"]), endpoint),
        [endpoint.id, endpoint.label],
    )


def filter_by_parent(
    df: DataFrame, graph: Graph, label: str, id_column: str
) -> DataFrame:
    """Keep rows whose `id_column` references a `label` node, once each even if several nodes match."""
    return filter_with_parent(df, id_column, graph.nodes(label).select("id").distinct())


def neighbors(
    graph: Graph, start_nodes: DataFrame, edge_type: str, shown: str
) -> DataFrame:
    """Return the outgoing edges of one type from `start_nodes`.

    Adds a `neighbor` column holding the `shown` property of each edge's target node.
    """
    start_keys = start_nodes.selectExpr("key AS src_key")
    outgoing_edges = lookup(graph.edges(edge_type), start_keys, "src_key", "left_semi")
    nodes = graph.nodes()
    neighbor_column = shown if shown in nodes.columns else lit(None).cast("string")
    return lookup(
        outgoing_edges,
        nodes.select("key", neighbor_column).toDF("dst_key", "neighbor"),
        "dst_key",
    )
