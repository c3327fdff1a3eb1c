"""Graph task: export fresh snapshots and merge them and the question bank into the graph."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from logweave.graph.build import load_graph, get_pending_loads
from logweave.graph.loads import (
    ENTITY_LOADS,
    BankLoad,
    SourceTables,
    Load,
    RandomConceptLoad,
    resolve_loads,
)
from logweave.graph.stored import StoredGraph
from logweave.plans.export import MANIFEST, export_snapshots, read_export
from logweave.plans.sync import Sync, SyncReport
from logweave.schemas import QUESTION_BANK_SCHEMA
from logweave.sources.csv_files import read_csv
from logweave.sources.logs import LogStore
from logweave.sources.scratch import scratch_path
from logweave.sources.store import TableStore
from logweave.sources.tables import Tables

REBUILD = "rebuild"


class Warehouse:
    """Storage for the three pipeline stages under one root: `logs`, `exports` and `graph`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.logs = LogStore(spark, f"{root}/logs")
        self.exports = TableStore(spark, f"{root}/exports")
        self.graph = StoredGraph(spark, f"{root}/graph")

    def tables(self) -> Tables:
        """Return the version logs, accessible by table name."""
        return Tables(self.spark, self.logs.read)


@dataclass(frozen=True)
class GraphTask:
    """Configures and runs a graph update.

    The 'rebuild' task clears the graph first, so it reflects only the current state. Any other
    task is incremental, so changed entities appear alongside their earlier versions. `bank` is the
    question bank's CSV file or folder. With `concept_seed`, every question also gets a random
    concept link. With `strict`, a null merge property fails its table's load instead of sending
    the row to quarantine.
    """

    task: str
    bank: str | None = None
    concept_seed: int | None = None
    strict: bool = False
    entity_loads: Sequence[Load] = ENTITY_LOADS

    def loads(self) -> list[Load]:
        """Return this task's loads, in order."""
        bank_loads = [BankLoad()] if self.bank else []
        concept_loads = (
            [] if self.concept_seed is None else [RandomConceptLoad(self.concept_seed)]
        )
        return [*self.entity_loads, *bank_loads, *concept_loads]

    def run(
        self, warehouse: Warehouse, logs: Tables | None = None, resume: bool = True
    ) -> None:
        """Export `logs` (by default the warehouse's) and load the graph from the exported files.

        The exports are gzipped, which costs no parallelism because the files are not splittable
        anyway. With `resume`, an interrupted run of the same task continues from existing exports.
        """
        graph = warehouse.graph
        exports = warehouse.exports
        loads = self.loads()
        if not (resume and get_pending_loads(graph, self.task, loads)):
            if self.task == REBUILD:
                graph.reset()
            names = [load.name for load in self.entity_loads]
            export_snapshots(
                logs or warehouse.tables(), exports, names, compression="gzip"
            )

        def read_source(name: str) -> DataFrame:
            if name == BankLoad.name:
                return read_csv(warehouse.spark, self.bank, QUESTION_BANK_SCHEMA.names)
            return read_export(exports, name)

        with ExitStack() as cleanup:

            def read_and_persist(name: str) -> DataFrame:
                """Persist a load's source so it is parsed once for nodes, edges and quarantine."""
                df = read_source(name).persist(StorageLevel.DISK_ONLY)
                cleanup.callback(df.unpersist)
                return df

            load_graph(
                graph,
                SourceTables(read_and_persist, snapshots=True),
                loads,
                self.task,
                self.strict,
                resume,
            )


def build_direct_feed(logs: Tables) -> SourceTables:
    """Provide the export snapshots directly to the graph loads, without writing CSV files."""
    return SourceTables(
        lambda name: MANIFEST[name](logs) if name in MANIFEST else logs.read(name), True
    )


def build_scratch_graph(logs: Tables, *load_names: str) -> StoredGraph:
    """Build a graph in the shared scratch folder from the named loads and their dependencies."""
    graph = StoredGraph(logs.spark, scratch_path(logs.spark, "graph"))
    load_graph(graph, build_direct_feed(logs), resolve_loads(*load_names))
    return graph


def open_stored_graph(spark: SparkSession, folder: str) -> StoredGraph | None:
    """Open the warehouse's stored graph, or return None if it does not exist."""
    graph = StoredGraph(spark, f"{folder}/graph")
    return graph if graph.store.tables() or graph.store.generation else None


def open_or_build_graph(
    spark: SparkSession, folder: str, *load_names: str
) -> StoredGraph:
    """Open the warehouse's graph, falling back to a scratch graph built from the named loads."""
    return open_stored_graph(spark, folder) or build_scratch_graph(
        Tables.in_folder(spark, folder), *load_names
    )


def sync_to_graph(
    warehouse: Warehouse,
    sync: Sync,
    task: GraphTask,
    run_time: datetime | None = None,
    full: bool = False,
) -> list[SyncReport]:
    """Run all three stages: sources to logs, logs to CSV exports, and exports to the graph."""
    reports = sync.run(run_time, full)
    unchanged = not any(report.appended for report in reports)
    task.run(warehouse, Tables(warehouse.spark, sync.logs.read), resume=unchanged)
    return reports
