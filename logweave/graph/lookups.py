"""Bucketed lookup tables for a stored graph: nodes by label and id or name, edges by endpoint."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, xxhash64

from logweave.graph.stored import StoredGraph
from logweave.operators.skew import find_hot_keys
from logweave.parallel import run_concurrently
from logweave.sources.files import Folder
from logweave.sources.keyed import BucketedTable


class GraphLookups:
    """Bucketed copies of the current graph, stored in its directory for reuse by later runs.

    A node is looked up by its `label` and the `value` of one `property`: its id, or its name if it
    has no id. After a load changes the graph, `ensure` rebuilds the tables.
    """

    def __init__(self, graph: StoredGraph):
        store = graph.store
        paths = (
            path
            for name in ("nodes", "edges")
            if name in store
            for path in store.paths(name)
        )
        listing = "\n".join(path.removeprefix(store.root) for path in paths)
        self._graph = graph
        self._state = hashlib.sha256(listing.encode()).hexdigest()[:32]
        self._folder = Folder(graph.spark, f"{store.root}/_lookups")
        root = f"{self._folder.path}/{self._state}"
        self.nodes = BucketedTable(graph.spark, f"{root}/nodes", ["value"])
        self.leaving = BucketedTable(graph.spark, f"{root}/leaving", ["src_key"])
        self.reaching = BucketedTable(graph.spark, f"{root}/reaching", ["dst_key"])

    def ensure(self) -> None:
        """Write any of the three lookup tables that do not exist yet."""
        nodes = self._graph.nodes()
        name_expr = "name" if "name" in nodes.columns else "NULL"
        lookup_exprs = [
            f"coalesce(id, {name_expr}) AS value",
            "IF(id IS NULL, 'name', 'id') AS property",
        ]

        def ensure_table(table: BucketedTable) -> None:
            df = (
                nodes.selectExpr("*", *lookup_exprs)
                if table is self.nodes
                else self._graph.edges()
            )
            if not table.exists():
                table.ensure(df, find_hot_keys(df, table.keys[0]))

        run_concurrently(
            self._graph.spark, ensure_table, [self.nodes, self.leaving, self.reaching]
        )

    def find(self, requests: DataFrame) -> DataFrame:
        """Join each request (`label`, `property`, `value`) to its matching nodes, as a `node` struct.

        An unmatched request is kept once, with a null `node`.
        """
        nodes = self.nodes.read().selectExpr("value AS _value", "struct(*) AS node")
        # Use arithmetic so these do not become equi-join keys, which would stop Spark using the buckets.
        match_condition = "int(label = node.label) + int(property = node.property) > 1"
        return requests.join(
            nodes, expr(f"value = _value AND {match_condition}"), "left"
        ).drop("_value")

    def with_degrees(self, df: DataFrame) -> DataFrame:
        """Add `out_edges` and `in_edges` counts for each `node`, or 0 where it is null."""
        for edges, degree_column in (
            (self.leaving, "out_edges"),
            (self.reaching, "in_edges"),
        ):
            (join_key,) = edges.keys
            # Give rows without a node non-matching keys, to avoid skew from null join keys.
            placeholder_key = xxhash64("value").cast("string").cast("binary")
            keyed_df = df.withColumn(join_key, coalesce("node.key", placeholder_key))
            df = (
                edges.totals_for(keyed_df, **{degree_column: count("*")})
                .drop(join_key)
                .fillna(0, [degree_column])
            )
        return df

    def unused_paths(self) -> list[str]:
        """Return the lookup directories of earlier graph versions, for a retention policy to delete."""
        stale_versions = [name for name in self._folder.names() if name != self._state]
        return [f"{self._folder.path}/{name}" for name in stale_versions]
