"""Graph storage: nodes partitioned by label, edges partitioned by type, and quarantined rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from logweave.graph.loads import SourceTables, Load
from logweave.graph.merge import create_nodes, created_key_parts
from logweave.graph.model import EDGE_SCHEMA, NODE_SCHEMA, Graph, ElementSchema
from logweave.operators.shaping import create_empty_df
from logweave.parallel import run_concurrently
from logweave.sources.store import PARTITION_COLUMN, StagedWrite, TableStore


class StoredGraph(Graph):
    """A graph stored in a directory. Reads see the snapshot at open time plus its own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def labels(self) -> list[str]:
        return self.store.parts("nodes")

    def edge_types(self) -> list[str]:
        return self.store.parts("edges")

    def nodes(self, *labels: str) -> DataFrame:
        return self._read("nodes", labels, NODE_SCHEMA)

    def edges(self, *types: str) -> DataFrame:
        return self._read("edges", types, EDGE_SCHEMA)

    @property
    def run_number(self) -> int:
        return self.store.note("run", {}).get("number", 0)

    def rejected(self, load_name: str) -> DataFrame:
        """Return a load's quarantined rows in full, with the rejection reason in `null_columns`."""
        return self.store.read(quarantine_table_name(load_name))

    def reset(self) -> None:
        """Clear the graph and its quarantine tables. Streaming loads and exports start over."""
        self.store.clear(notes={"run": {}})

    def create_nodes(
        self, df: DataFrame, schema: ElementSchema, run_number: int, *row_key: str
    ) -> DataFrame:
        """Insert one node per row without deduplicating, and return the rows with their `key`."""
        self.store.commit(
            self.stage_nodes(
                create_nodes(df, schema, run_number, *row_key), [schema.name]
            )
        )
        return df.withColumn(
            "key", expr(schema.node(*created_key_parts(run_number, row_key))["key"])
        )

    def stage_nodes(self, nodes: DataFrame, labels: Sequence[str]) -> StagedWrite:
        """Stage new nodes for a later commit. Each node's label must be in `labels`."""
        return self._stage("nodes", nodes, "label", labels)

    def stage_edges(self, edges: DataFrame, types: Sequence[str]) -> StagedWrite:
        """Stage new edges for a later commit. Each edge's type must be in `types`."""
        return self._stage("edges", edges, "type", types)

    def stage_load(self, load: Load, source_tables: SourceTables) -> list[StagedWrite]:
        """Stage a load's new nodes, new edges and rejected rows for a single commit.

        A snapshot contains all of a table's invalid rows, so it overwrites that table's quarantine.
        Any other batch appends to it.
        """
        additions = load.additions(self, source_tables)
        writes = []
        if additions.nodes is not None:
            writes.append(partial(self.stage_nodes, additions.nodes, load.labels))
        if additions.edges is not None:
            writes.append(partial(self.stage_edges, additions.edges, load.edge_types))
        if additions.rejected is not None:
            table = quarantine_table_name(load.name)
            writes.append(
                partial(
                    self.store.stage,
                    table,
                    additions.rejected,
                    replace=source_tables.snapshots,
                )
            )
        return run_concurrently(self.spark, lambda write: write(), writes)

    def _read(
        self, table: str, partitions: Sequence[str], schema: StructType
    ) -> DataFrame:
        if table not in self.store:
            return create_empty_df(self.spark, schema)
        return self.store.read(table, partitions or None)

    def _stage(
        self, table: str, df: DataFrame, partition_by: str, partitions: Sequence[str]
    ) -> StagedWrite:
        """Stage files sorted by the merge and match lookup columns so that scans can skip pages."""
        sort_columns = [name for name in ("id", "dst_id", "name") if name in df.columns]
        if len(partitions) == 1:
            return self.store.stage(
                table, df.sortWithinPartitions(*sort_columns, "key"), part=partitions[0]
            )
        partitioned_df = df.withColumn(PARTITION_COLUMN, col(partition_by))
        return self.store.stage(
            table, partitioned_df.sortWithinPartitions(PARTITION_COLUMN, *sort_columns)
        )


def quarantine_table_name(load_name: str) -> str:
    """Return the name of the table that stores a load's rejected rows."""
    return f"rejected_{load_name}"
