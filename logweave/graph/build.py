"""Run loads in order to populate a stored graph or build a graph view."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from logweave.graph.loads import SourceTables, Load
from logweave.graph.model import GraphView
from logweave.graph.stored import StoredGraph, quarantine_table_name
from logweave.operators.constraints import ConstraintError
from logweave.parallel import run_with_ordered_finish
from logweave.sources.store import StagedWrite

log = logging.getLogger(__name__)


def get_pending_loads(
    graph: StoredGraph, task: str, loads: Sequence[Load]
) -> list[str]:
    """Return the loads left by an interrupted run with the same task and loads, if there is one."""
    run = graph.store.note("run", {})
    is_same_run = run.get("task") == task and run.get("loads") == [
        load.name for load in loads
    ]
    return list(run["pending"]) if is_same_run else []


def load_graph(
    graph: StoredGraph,
    sources: SourceTables,
    loads: Sequence[Load],
    task: str = "update",
    strict: bool = False,
    resume: bool = True,
) -> None:
    """Run loads into a stored graph, committing each one atomically.

    A load is staged as soon as its dependencies are committed, and loads commit in the order given.
    Each commit also checkpoints the pending loads, so an interrupted run resumes where it stopped.
    With `strict`, a rejected row fails its table's load: only the quarantine table is committed,
    and the run is not resumable, since resuming would fail on the same rows.
    """
    load_names = [load.name for load in loads]
    pending = get_pending_loads(graph, task, loads) if resume else []
    run = {
        "number": graph.run_number + (0 if pending else 1),
        "task": task,
        "loads": load_names,
    }

    def commit(writes: Sequence[StagedWrite], remaining: Sequence[str]) -> None:
        graph.store.commit(*writes, notes={"run": {**run, "pending": list(remaining)}})
        pending[:] = remaining

    def finish_load(load: Load, writes: list[StagedWrite]) -> None:
        quarantine_writes = [
            write for write in writes if write.table == quarantine_table_name(load.name)
        ]
        if strict and (
            rejected_count := sum(write.count for write in quarantine_writes)
        ):
            commit(quarantine_writes, [])
            raise ConstraintError(
                f"{load.name}: {rejected_count} rows have a null merge property, so none was loaded; "
                f"see {quarantine_table_name(load.name)} in {graph.store.root}"
            )
        commit(writes, [name for name in pending if name != load.name])
        log.info(
            "loaded %s: %s", load.name, {write.table: write.count for write in writes}
        )

    if not pending:
        commit([], load_names)
    run_with_ordered_finish(
        graph.spark,
        [load for load in loads if load.name in pending],
        prepare=lambda load: graph.stage_load(load, sources),
        finish=finish_load,
        ready=lambda load: set(pending).isdisjoint(load.needs),
    )


def build_graph_view(
    spark: SparkSession, sources: SourceTables, loads: Sequence[Load]
) -> GraphView:
    """Return a lazy view of the graph these loads would build from scratch, without storing it."""
    view = GraphView(spark)
    for load in loads:
        result = load.additions(view, sources)
        nodes = [(load.labels, result.nodes)] if load.labels else []
        edges = [(load.edge_types, result.edges)] if load.edge_types else []
        view = GraphView(
            spark, [*view.node_pieces, *nodes], [*view.edge_pieces, *edges]
        )
    return view
