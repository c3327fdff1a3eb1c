"""Propagate hard deletes, which syncs cannot detect, from a deletion journal to the logs."""

from __future__ import annotations

import logging
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from logweave.operators.shaping import union_all
from logweave.operators.skew import lookup
from logweave.operators.snapshots import latest_snapshot
from logweave.parallel import run_with_ordered_finish, run_concurrently
from logweave.schemas import DELETED_ID_COLUMNS, FOREIGN_KEYS, LOG_SCHEMAS
from logweave.sources.scratch import save
from logweave.sources.store import StagedWrite, TableStore

log = logging.getLogger(__name__)


def purge_hard_deletes(logs: TableStore, journal: DataFrame) -> DataFrame:
    """Remove all versions of hard-deleted rows from the logs, cascading to dependent rows.

    The cascade follows the foreign keys of each row's current version. Returns `table_name`, `id`,
    the cascade `depth` from a journaled id and the number of `versions` removed. All logs are
    updated in one commit, and logs with nothing to purge are not rewritten.

    Superseded files are deleted only if this run wrote them. Files from earlier runs still contain
    the purged rows: they are logged as warnings, and erasure is incomplete until they are deleted.
    """
    ids_to_purge = _find_ids_to_purge(logs, journal)

    def stage_purge(table: str) -> tuple[DataFrame, list[StagedWrite]]:
        versions = logs.read(table)
        counts = versions.groupBy("id").agg(count("*").alias("versions"))
        removed = save(ids_to_purge[table].join(counts, "id"))
        report = removed.rows.select(lit(table).alias("table_name"), "*")
        if not removed.count:
            return report, []
        remaining = lookup(versions, removed.rows.select("id"), "id", "left_anti")
        return report, [logs.stage(table, remaining, replace=True)]

    reports, rewrites = zip(*run_concurrently(logs.spark, stage_purge, ids_to_purge))
    logs.commit(*(staged for staged_writes in rewrites for staged in staged_writes))
    for path in logs.sweep():
        log.warning(
            "purged rows remain on disk in %s, which an earlier run wrote", path
        )
    return union_all(reports)


def _find_ids_to_purge(logs: TableStore, journal: DataFrame) -> dict[str, DataFrame]:
    """Return each table's ids to purge with their minimum `depth`, including ids not in its log."""
    foreign_keys = {
        table: [fk for fk in FOREIGN_KEYS if fk.table == table] for table in LOG_SCHEMAS
    }
    parents = {
        table: {fk.parent for fk in foreign_keys[table]} for table in foreign_keys
    }
    ids_to_purge: dict[str, DataFrame] = {}

    def find_table_ids(table: str) -> DataFrame:
        delete_dfs = [
            journal.selectExpr(f"{DELETED_ID_COLUMNS[table]} AS id", "0 AS depth")
        ]
        if parents[table]:
            stack_args = ", ".join(
                f"'{fk.parent}', {fk.column}" for fk in foreign_keys[table]
            )
            references = latest_snapshot(logs.read(table)).selectExpr(
                "id",
                f"stack({len(foreign_keys[table])}, {stack_args}) AS (parent, parent_id)",
            )
            deleted_parents = union_all(
                ids_to_purge[parent].selectExpr(
                    f"'{parent}' AS parent", "id AS parent_id", "depth"
                )
                for parent in parents[table]
            )
            orphans = lookup(references, deleted_parents, ["parent_id", "parent"])
            delete_dfs.append(orphans.selectExpr("id", "depth + 1 AS depth"))
        deleted_ids = union_all(delete_dfs).filter("id IS NOT NULL")
        return save(deleted_ids.groupBy("id").agg(F.min("depth").alias("depth"))).rows

    run_with_ordered_finish(
        logs.spark,
        list(TopologicalSorter(parents).static_order()),
        prepare=find_table_ids,
        finish=ids_to_purge.__setitem__,
        ready=lambda table: parents[table] <= ids_to_purge.keys(),
    )
    return ids_to_purge
