"""Profile a graph. Counts are partially aggregated before the shuffle, even for high-degree nodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from logweave.graph.loads import ALL_LOADS, Load
from logweave.graph.model import Graph
from logweave.operators.shaping import create_local_df, union_all
from logweave.operators.skew import flag_parent
from logweave.sources.csv_files import string_schema


def graph_totals(graph: Graph, loads: Sequence[Load] = ALL_LOADS) -> DataFrame:
    """Return the `total` by `kind` and `name`, with 0 for declared labels and types that are empty."""
    declared = [
        {"kind": kind, "name": name}
        for load in loads
        for kind, names in (("node", load.labels), ("edge", load.edge_types))
        for name in names
    ]
    dfs = [
        create_local_df(graph.spark, declared, string_schema(["kind", "name"])),
        graph.nodes().selectExpr("'node' AS kind", "label AS name", "true AS found"),
        graph.edges().selectExpr("'edge' AS kind", "type AS name", "true AS found"),
    ]
    return union_all(dfs).groupBy("kind", "name").agg(expr("count(found) AS total"))


def graph_schema(graph: Graph) -> DataFrame:
    """Return the edge count, distinct endpoint counts and max degrees per edge type and label pair."""
    group_keys = ["src_label", "edge_type", "dst_label"]
    endpoints = graph.edges().selectExpr(
        "src_label",
        "type AS edge_type",
        "dst_label",
        "stack(2, true, src_key, false, dst_key) AS (leaves, node)",
    )
    degrees = endpoints.groupBy(*group_keys, "leaves", "node").agg(
        expr("count(*) AS fan")
    )
    return degrees.groupBy(*group_keys).agg(
        expr("sum(fan) FILTER (WHERE leaves) AS edges"),
        expr("count_if(leaves) AS sources"),
        expr("count_if(NOT leaves) AS targets"),
        expr("max(fan) FILTER (WHERE leaves) AS max_out"),
        expr("max(fan) FILTER (WHERE NOT leaves) AS max_in"),
    )


def node_degrees(graph: Graph) -> DataFrame:
    """Return each node's `out_degree` and `in_degree`, counting parallel edges; 0 if it has none."""
    endpoints = graph.edges().selectExpr(
        "stack(2, true, src_label, src_key, src_id, false, dst_label, dst_key, dst_id)"
        " AS (leaves, label, key, id)"
    )
    combined_df = union_all([endpoints, graph.nodes().select("label", "key", "id")])
    return combined_df.groupBy("label", "key", "id").agg(
        expr("count_if(leaves) AS out_degree"),
        expr("count_if(NOT leaves) AS in_degree"),
    )


def graph_integrity(graph: Graph) -> DataFrame:
    """Count `total` elements, `repeated` keys and `dangling` edge endpoints by `kind` and `name`.

    In a valid graph the last two are always 0.
    """
    node_keys = graph.nodes().select(col("key").alias("id")).distinct()
    edges = graph.edges().select("type", "key", "src_key", "dst_key")
    for endpoint in ("src", "dst"):
        edges = flag_parent(edges, f"{endpoint}_key", node_keys, f"has_{endpoint}")
    elements = union_all(
        [
            graph.nodes().selectExpr(
                "'node' AS kind", "label AS name", "key", "0 AS loose"
            ),
            edges.selectExpr(
                "'edge' AS kind",
                "type AS name",
                "key",
                "2 - int(has_src) - int(has_dst) AS loose",
            ),
        ]
    )
    return elements.groupBy("kind", "name").agg(
        expr("count(*) AS total"),
        expr("count(*) - count(DISTINCT key) AS repeated"),
        expr("sum(loose) AS dangling"),
    )


def graph_drift(graph: Graph, fresh_graph: Graph) -> DataFrame:
    """Compare a graph with a freshly built one, to help decide when a rebuild is due.

    Counts by `kind` and `name` the elements that are `unchanged` (in both graphs), `outdated` (only
    in `graph`) and `missing` (only in `fresh_graph`).
    """

    def select_keys(input_graph: Graph, flag_column: str) -> list[DataFrame]:
        return [
            input_graph.nodes().selectExpr(
                "'node' AS kind", "label AS name", "key", f"1 AS {flag_column}"
            ),
            input_graph.edges().selectExpr(
                "'edge' AS kind", "type AS name", "key", f"1 AS {flag_column}"
            ),
        ]

    grouped = union_all(
        [*select_keys(graph, "old"), *select_keys(fresh_graph, "new")]
    ).groupBy("kind", "name", "key")
    presence_df = grouped.agg(
        expr("count(old) > 0 AS old"), expr("count(new) > 0 AS new")
    )
    return presence_df.groupBy("kind", "name").agg(
        expr("count_if(old AND new) AS unchanged"),
        expr("count_if(NOT new) AS outdated"),
        expr("count_if(NOT old) AS missing"),
    )
