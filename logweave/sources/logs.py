"""Append-only version logs, stored together with the control table that drives their sync."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, xxhash64
from pyspark.sql.types import StructType

from logweave.operators.numbering import number_by_ranges
from logweave.operators.shaping import conform_schema, create_local_df
from logweave.schemas import CONTROL_SCHEMA, FOREIGN_KEYS, LOG_SCHEMAS
from logweave.sources.store import StagedWrite, TableStore

log = logging.getLogger(__name__)

MAX_CONTROL_ROWS = 10_000


@dataclass(frozen=True)
class ControlRow:
    """Sync configuration for one source table: its columns, target log and checkpoint."""

    id: int
    source_db: str
    source_table_name: str
    source_columns: list[str]
    target_table: str
    last_id: int | None = 0
    last_fetch: datetime | None = None

    def advanced(
        self, high_watermark: int | None, run_time: datetime | None
    ) -> ControlRow:
        """Return the checkpoint after a batch whose maximum id is `high_watermark`.

        `last_id` never decreases, so a batch of updates to old rows does not trigger a refetch.
        """
        last_id = self.last_id
        if high_watermark is not None and high_watermark > max(last_id or 0, 0):
            last_id = high_watermark
        return replace(self, last_id=last_id, last_fetch=run_time or self.last_fetch)

    def to_json(self) -> dict:
        return {
            **asdict(self),
            "last_fetch": self.last_fetch and self.last_fetch.isoformat(),
        }

    @classmethod
    def from_json(cls, values: dict) -> ControlRow:
        last_fetch = values.get("last_fetch")
        return cls(
            **{
                **values,
                "last_fetch": last_fetch and datetime.fromisoformat(last_fetch),
            }
        )


def read_control_rows(control_df: DataFrame) -> list[ControlRow]:
    """Collect the control table's rows sorted by id, which is the sync order."""
    rows = control_df.select(*CONTROL_SCHEMA.names).take(MAX_CONTROL_ROWS + 1)
    if len(rows) > MAX_CONTROL_ROWS:
        raise ValueError(
            f"a control table lists at most {MAX_CONTROL_ROWS} source tables"
        )
    return sorted((ControlRow(**row.asDict()) for row in rows), key=lambda row: row.id)


def default_control_rows(source_db: str) -> list[ControlRow]:
    """Build control rows that sync every declared log from one database, parent tables first."""
    parents = {
        table: [fk.parent for fk in FOREIGN_KEYS if fk.table == table]
        for table in LOG_SCHEMAS
    }
    return [
        ControlRow(control_id, source_db, table, LOG_SCHEMAS[table].names[1:], table)
        for control_id, table in enumerate(TopologicalSorter(parents).static_order(), 1)
    ]


class LogStore(TableStore):
    """Stores one version log per table. Each batch commits atomically with its checkpoint."""

    def control(self) -> list[ControlRow]:
        """Return the control rows with their checkpoints, in sync order."""
        return [ControlRow.from_json(values) for values in self.note("control", [])]

    def control_table(self) -> DataFrame:
        """Return the control rows as a DataFrame."""
        return create_local_df(self.spark, map(asdict, self.control()), CONTROL_SCHEMA)

    def set_control(
        self,
        rows: Iterable[ControlRow],
        *staged_writes: StagedWrite,
        notes: dict | None = None,
    ) -> None:
        """Upsert control rows by id, in the same commit as `staged_writes` and `notes`."""
        self.commit(
            *staged_writes, notes={**(notes or {}), "control": self._control_with(rows)}
        )

    def last_sync_id(self, table: str) -> int:
        """Return a log's maximum `sync_id`, or 0 if it is empty, without scanning it."""
        return self.note(f"last_sync_id/{table}", 0)

    def stage_versions(
        self, table: str, batch_df: DataFrame, order_by: Sequence[str] = ("id",)
    ) -> StagedWrite:
        """Stage every row of a batch as a new version, without checking for existing versions.

        Rows are numbered after the log's last `sync_id`, sorted by `order_by` with nulls last, and
        then conformed to the log's schema. The `high_water` metric is the maximum id written.
        """
        schema = self.schema(table)
        prev_sync_id = self.last_sync_id(table)
        columns = [
            name
            for name in batch_df.columns
            if name in schema.names or name in order_by
        ]
        # Break ties with a row hash so that even rows sharing one id are spread across tasks.
        tiebreakers = [*map(asc_nulls_last, order_by[1:]), xxhash64(*columns)]
        numbered = number_by_ranges(
            batch_df.select(*columns),
            order_by[0],
            tiebreakers,
            "sync_id",
            prev_sync_id + 1,
        )
        versions_df = conform_schema(numbered.rows, schema)
        staged = self._stage_numbered(table, versions_df, last_if_empty=prev_sync_id)
        numbered.discard()
        last_sync_id = staged.notes[f"last_sync_id/{table}"]
        if not staged.count == numbered.count == last_sync_id - prev_sync_id:
            raise RuntimeError(
                f"the batch for {table} changed while it was being numbered"
            )
        return staged

    def stage_import(
        self, table: str, versions_df: DataFrame, schema: StructType
    ) -> StagedWrite:
        """Stage a full overwrite of a log with versions that already have a `sync_id`."""
        staged = self._stage_numbered(
            table, conform_schema(versions_df, schema), last_if_empty=0
        )
        return replace(staged, replace=True)

    def drop(self, table: str) -> None:
        """Drop a log, which must exist, and reset its checkpoints.

        Files written by this run are deleted. Files from earlier runs become `unused_paths`.
        """
        affected_rows = [row for row in self.control() if row.target_table == table]
        control = self._control_with(
            replace(row, last_id=0, last_fetch=None) for row in affected_rows
        )
        self.commit(
            drop=[table], notes={f"last_sync_id/{table}": 0, "control": control}
        )
        for path in self.sweep():
            log.warning(
                "the dropped log remains on disk in %s, which an earlier run wrote",
                path,
            )

    def _control_with(self, rows: Iterable[ControlRow]) -> list[dict]:
        rows_by_id = {row.id: row for row in (*self.control(), *rows)}
        return [rows_by_id[control_id].to_json() for control_id in sorted(rows_by_id)]

    def _stage_numbered(
        self, table: str, versions_df: DataFrame, last_if_empty: int
    ) -> StagedWrite:
        staged = self.stage(
            table, versions_df, last=F.max("sync_id"), high_water=F.max("id")
        )
        last_sync_id = staged.metrics["last"] if staged.count else last_if_empty
        return replace(staged, notes={f"last_sync_id/{table}": last_sync_id})
