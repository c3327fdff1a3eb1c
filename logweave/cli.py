"""Sync operational tables into version logs, export snapshots, and build a property graph."""

from __future__ import annotations

import json
import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from logweave.catalog import QUERIES, get_query_description
from logweave.graph.delivery import export_graph
from logweave.graph.loads import BankLoad
from logweave.graph.lookups import GraphLookups
from logweave.graph.profile import graph_totals
from logweave.graph.shapes import LOOKUP_INDEXES
from logweave.plans.export import export_snapshots, publish_exports
from logweave.plans.graph_task import GraphTask, Warehouse, sync_to_graph
from logweave.plans.purge import purge_hard_deletes
from logweave.plans.sync import Sync
from logweave.plans.upkeep import compact_log
from logweave.quality.freshness import audit_sync, sync_backlog
from logweave.quality.keys import enforce_keys
from logweave.schemas import HARD_DELETES_SCHEMA, INPUT_SCHEMAS, LOG_SCHEMAS
from logweave.session import build_session
from logweave.sources.bolt import Bolt
from logweave.sources.databases import located_sources
from logweave.sources.graph_database import LiveDatabase, Outbox
from logweave.sources.logs import ControlRow, read_control_rows, default_control_rows
from logweave.sources.scratch import clear_scratch
from logweave.streaming.runner import read_file_stream
from logweave.streaming.versions import AppendToLog, MergeIntoGraph

PASSWORD_ENV_VAR = "LOGWEAVE_GRAPH_PASSWORD"


def init(warehouse: Warehouse, args: Namespace) -> None:
    """Add or replace rows of the control table, which lists the tables to sync."""
    if args.database:
        rows = default_control_rows(args.database)
    elif args.control.endswith(".json"):
        rows = map(ControlRow.from_json, json.loads(Path(args.control).read_text()))
    else:
        rows = read_control_rows(warehouse.spark.read.parquet(args.control))
    warehouse.logs.set_control(rows)


def sync(warehouse: Warehouse, args: Namespace) -> None:
    """Append every source's new and changed rows to its log."""
    _build_sync(warehouse, args).run(args.run_time, args.full, args.table)


def reload(warehouse: Warehouse, args: Namespace) -> None:
    """Drop one log and load it afresh from its source."""
    _build_sync(warehouse, args).reload(args.table, args.run_time)


def backlog(warehouse: Warehouse, args: Namespace) -> None:
    """Count what the next sync would fetch from each source, without fetching it."""
    _write_or_show(
        sync_backlog(warehouse.logs.control(), _build_sync(warehouse, args).sources),
        args.output,
    )


def audit(warehouse: Warehouse, args: Namespace) -> None:
    """List the ids whose log and source differ, such as hard deletes and missed edits."""
    _write_or_show(audit_sync(_build_sync(warehouse, args)), args.output)


def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Take in the files that arrived since the last run: Parquet changes, or question bank CSV."""
    if args.table == BankLoad.name:
        job = MergeIntoGraph(warehouse.graph, BankLoad())
        format = "csv"
    else:
        job = AppendToLog(warehouse.logs, args.table, LOG_SCHEMAS[args.table])
        format = "parquet"
    job.catch_up(
        read_file_stream(warehouse.spark, args.inbox, INPUT_SCHEMAS[args.table], format)
    )


def export(warehouse: Warehouse, args: Namespace) -> None:
    """Write the nine CSV snapshots, into the warehouse or to fixed addresses for other programs."""
    if args.publish:
        publish_exports(warehouse.tables(), args.publish)
    else:
        export_snapshots(warehouse.tables(), warehouse.exports)


def graph(warehouse: Warehouse, args: Namespace) -> None:
    """Export the snapshots and merge them into the graph."""
    _task(args).run(warehouse, resume=not args.start_over)


def run(warehouse: Warehouse, args: Namespace) -> None:
    """Sync, export and load the graph in one go."""
    sync_to_graph(
        warehouse, _build_sync(warehouse, args), _task(args), args.run_time, args.full
    )


def deliver(warehouse: Warehouse, args: Namespace) -> None:
    """Write the graph to a graph database or an outbox. After a rebuild, the target is emptied."""
    if args.outbox:
        target = Outbox(warehouse.spark, args.outbox)
    else:
        connect = partial(Bolt, args.bolt, args.user, os.environ[PASSWORD_ENV_VAR])
        target = LiveDatabase(args.bolt, connect, args.connections)
    _write_or_show(export_graph(warehouse.graph, target, LOOKUP_INDEXES))


def index(warehouse: Warehouse, args: Namespace) -> None:
    """Lay the graph out for lookups by id, name and edge ends, unless that has been done."""
    GraphLookups(warehouse.graph).ensure()


def purge(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite the logs without a journal's hard-deleted rows and those that depend on them."""
    journal = warehouse.spark.read.schema(HARD_DELETES_SCHEMA).parquet(args.journal)
    _write_or_show(purge_hard_deletes(warehouse.logs, journal), args.output)


def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Rewrite a log without its replayed versions, or gather the graph's scattered files."""
    if args.table in LOG_SCHEMAS:
        compact_log(warehouse.logs, args.table)
    else:
        warehouse.graph.store.consolidate(args.table)


def status(warehouse: Warehouse, args: Namespace) -> None:
    """Show the checkpoints, the graph's totals, the exports, and the folders no longer in use."""
    _write_or_show(warehouse.logs.control_table().drop("source_columns"))
    _write_or_show(graph_totals(warehouse.graph).orderBy("kind", "name"))
    for name in warehouse.exports.tables():
        print("export", name, *warehouse.exports.paths(name))
    stores = (warehouse.logs, warehouse.exports, warehouse.graph.store)
    for holder in (*stores, GraphLookups(warehouse.graph)):
        for path in holder.unused_paths():
            print("unused", path)


def query(warehouse: Warehouse, args: Namespace) -> None:
    """Run a ready-made query over a warehouse or a folder of Parquet tables."""
    _write_or_show(QUERIES[args.name](warehouse.spark, warehouse.root), args.output)


def _build_sync(warehouse: Warehouse, args: Namespace) -> Sync:
    given = dict(pair.split("=", 1) for pair in args.source)
    sources = located_sources(warehouse.spark, warehouse.logs.control(), given)
    validate = enforce_keys(warehouse.logs) if args.enforce_keys else None
    return Sync(warehouse.logs, sources, validate=validate)


def _task(args: Namespace) -> GraphTask:
    return GraphTask(args.task, args.bank, args.concept_seed, args.strict)


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(50, truncate=60)


def build_parser() -> ArgumentParser:
    """One sub-command for each job above, described by its docstring."""
    sources = ArgumentParser(add_help=False)
    sources.add_argument(
        "--source",
        action="append",
        default=[],
        metavar="DB=LOCATION",
        help="a database's JDBC URL or Parquet folder; by default the environment variable DB",
    )
    sources.add_argument(
        "--run-time", type=datetime.fromisoformat, help="the sources' clock now"
    )
    sources.add_argument(
        "--enforce-keys", action="store_true", help="block orphans and repeats"
    )

    full = ArgumentParser(add_help=False)
    full.add_argument(
        "--full", action="store_true", help="fetch all rows, ignoring checkpoints"
    )

    task = ArgumentParser(add_help=False)
    task.add_argument(
        "-t", "--task", required=True, help="'rebuild' empties the graph first"
    )
    task.add_argument("--bank", help="the CSV file or folder of the question bank")
    task.add_argument(
        "--concept-seed", type=int, help="link each question to a random concept"
    )
    task.add_argument(
        "--strict", action="store_true", help="fail on a null merge property"
    )

    output = ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="a new Parquet folder; otherwise a preview is printed"
    )

    parser = ArgumentParser(prog="logweave", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *options: ArgumentParser) -> ArgumentParser:
        about = action.__doc__
        added = commands.add_parser(
            action.__name__, parents=options, help=about, description=about
        )
        added.add_argument(
            "warehouse", help="the folder that holds logs, exports and graph"
        )
        added.set_defaults(action=action)
        return added

    listing = command(init).add_mutually_exclusive_group(required=True)
    listing.add_argument(
        "--database", metavar="DB", help="sync all ten tables from this database"
    )
    listing.add_argument(
        "--control", help="a JSON list, or a Parquet table, of control rows"
    )
    command(sync, sources, full).add_argument(
        "--table", action="append", help="only this log"
    )
    command(reload, sources).add_argument("table", choices=LOG_SCHEMAS)
    command(backlog, sources, output)
    command(audit, sources, output)
    command(purge, output).add_argument(
        "journal", help="a Parquet table of hard deletes"
    )
    arrivals = command(ingest)
    arrivals.add_argument("table", choices=[*LOG_SCHEMAS, BankLoad.name])
    arrivals.add_argument("inbox", help="the folder in which files arrive")
    command(export).add_argument(
        "--publish", metavar="ROOT", help="to ROOT/import/TABLE.csv"
    )
    command(graph, task).add_argument(
        "--start-over", action="store_true", help="do not resume"
    )
    command(run, sources, full, task)
    delivery = command(deliver)
    target = delivery.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--bolt", metavar="URI", help=f"with the password in {PASSWORD_ENV_VAR}"
    )
    target.add_argument("--outbox", metavar="FOLDER")
    delivery.add_argument("--user")
    delivery.add_argument("--connections", type=int, default=8)
    command(compact).add_argument("table", choices=[*LOG_SCHEMAS, "nodes", "edges"])
    command(index)
    command(status)
    asking = command(query, output)
    asking.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    asking.formatter_class = RawDescriptionHelpFormatter
    asking.epilog = "\n".join(
        f"{name:26}{get_query_description(name)}" for name in QUERIES
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and then remove the intermediate results that it wrote."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("logweave").setLevel(logging.INFO)
    spark = build_session(f"logweave {args.action.__name__}")
    try:
        args.action(Warehouse(spark, args.warehouse), args)
    finally:
        clear_scratch(spark)
