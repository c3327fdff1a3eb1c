"""Parquet and CSV tables with atomic commits.

Spark writes each change to a new directory. The change becomes visible once a numbered commit
record lists that directory. The same record stores job progress, such as a checkpoint, so data
and progress stay consistent whenever a job stops, and readers never see partial writes.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from logweave.operators.shaping import conform_schema, create_empty_df
from logweave.sources.csv_files import write_csv, read_csv
from logweave.sources.files import Folder
from logweave.sources.scratch import observe_metrics

# Data with this column is partitioned by it. Each partition can be read or overwritten separately.
PARTITION_COLUMN = "stored_part"


class MissingTableError(LookupError):
    """Raised when a table does not exist in the store."""


@dataclass(frozen=True)
class StagedWrite:
    """Files that have been written but are not visible to readers until committed.

    `replace` is False to append, True to overwrite the table, or the partitions to overwrite.
    """

    table: str
    schema: StructType
    folders: Mapping[str, str] = field(default_factory=dict)
    replace: bool | Collection[str] = False
    format: str = "parquet"
    metrics: Mapping[str, Any] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def count(self) -> int:
        return self.metrics.get("rows", 0)


class TableStore:
    """The tables under a root directory, as of opening the store plus this instance's commits.

    Supports one writer at a time. A conflicting concurrent commit raises `FileExistsError`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._data = Folder(spark, root)
        self.root = self._data.path
        self._records = Folder(spark, f"{self.root}/_commits")
        self._superseded: set[str] = set()
        self._record = {"number": 0, "tables": {}, "notes": {}}
        if commit_files := [
            name for name in self._records.names() if name.endswith(".json")
        ]:
            self._record = json.loads(self._records.read_text(commit_files[-1]))

    def __contains__(self, table: str) -> bool:
        return table in self._record["tables"]

    def tables(self) -> list[str]:
        return list(self._record["tables"])

    def note(self, key: str, default: Any = None) -> Any:
        """Return the last committed value of a job progress key."""
        return self._record["notes"].get(key, default)

    @property
    def generation(self) -> int:
        """The number of times the store has been cleared."""
        return self.note("generation", 0)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def parts(self, table: str) -> list[str]:
        """Return the partitions that contain data, or an empty list if the table does not exist."""
        return list(self._entry(table)["folders"]) if table in self else []

    def paths(self, table: str, parts: Collection[str] | None = None) -> list[str]:
        """Return a table's data directories, for use by external readers."""
        return [
            f"{self.root}/{folder}"
            for part, folders in self._entry(table)["folders"].items()
            if parts is None or part in parts
            for folder in folders
        ]

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows of a table or selected partitions, using the declared schema."""
        format = self._entry(table)["format"]
        return self._scan(self.paths(table, parts), self.schema(table), format)

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read the rows of a staged write so they can be validated before the commit."""
        paths = [f"{self.root}/{folder}" for folder in staged.folders.values()]
        return self._scan(paths, staged.schema, staged.format)

    def stage(
        self,
        table: str,
        rows: DataFrame,
        replace: bool | Collection[str] = False,
        format: str = "parquet",
        part: str = "",
        csv_compression: str = "none",
        **metrics: Column,
    ) -> StagedWrite:
        """Write rows for a later commit, collecting `metrics` during the write. Thread-safe.

        If `rows` has no `PARTITION_COLUMN`, all rows go to the partition `part`.
        """
        staging_dir = self._data.fresh_name(f"{table}/")
        path = f"{self.root}/{staging_dir}"
        observed_df, observation = observe_metrics(rows, **metrics)
        if format == "csv":
            write_csv(observed_df, path, csv_compression)
            folders = {part: staging_dir}
        elif PARTITION_COLUMN in rows.columns:
            observed_df.write.partitionBy(PARTITION_COLUMN).parquet(path)
            folders = {
                unquote(entry.partition("=")[2]): f"{staging_dir}/{entry}"
                for entry in self._data.names(staging_dir)
                if entry.startswith(f"{PARTITION_COLUMN}=")
            }
        else:
            observed_df.write.parquet(path)
            folders = {part: staging_dir} if observation.get["rows"] else {}
        if not folders:
            self._data.remove_own(staging_dir)
        schema = StructType(
            [column for column in rows.schema if column.name != PARTITION_COLUMN]
        )
        return StagedWrite(
            table, schema.toNullable(), folders, replace, format, observation.get
        )

    def commit(
        self,
        *changes: StagedWrite,
        drop: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically drop tables, publish staged writes and record job progress."""
        tables = dict(self._record["tables"])
        all_notes = dict(self._record["notes"])
        for table in drop:
            self._entry(table)
            del tables[table]
        for change in changes:
            tables[change.table] = _apply_change(tables.get(change.table), change)
            all_notes.update(change.notes)
        version = self._record["number"] + 1
        record = {
            "number": version,
            "tables": tables,
            "notes": {**all_notes, **(notes or {})},
        }
        record_json = json.dumps(record)
        self._records.publish_text(f"{version:012d}.json", record_json)
        previous_folders = self._listed()
        self._record = json.loads(record_json)
        self._superseded |= previous_folders - self._listed()

    def ensure(self, schemas: Mapping[str, StructType]) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        if missing := [
            StagedWrite(table, schemas[table]) for table in schemas if table not in self
        ]:
            self.commit(*missing)

    def consolidate(self, table: str) -> None:
        """Compact each partition fragmented by appends into one directory of evenly sized files."""
        folders = self._entry(table)["folders"]
        compacted = [
            self.stage(
                table, self.read(table, [part]).hint("rebalance"), [part], part=part
            )
            for part in folders
            if len(folders[part]) > 1
        ]
        self.commit(*compacted)

    def clear(self, notes: Mapping[str, Any] | None = None) -> None:
        """Drop all tables and increment `generation`, so streams restart from the beginning."""
        self.commit(
            drop=self.tables(),
            notes={**(notes or {}), "generation": self.generation + 1},
        )
        self.sweep()

    def sweep(self) -> list[str]:
        """Delete the directories that this instance wrote and has since overwritten or dropped.

        Returns the paths that it superseded but an earlier run wrote. These are left on disk.
        """
        owned = set(filter(self._data.owns, self._superseded))
        for folder in owned:
            self._data.remove_own(folder)
        retained, self._superseded = self._superseded - owned, set()
        return sorted(f"{self.root}/{folder}" for folder in retained)

    def unused_paths(self) -> list[str]:
        """List orphaned directories left by earlier runs, for a retention policy to delete.

        A running job's staging directories also look orphaned, so call this with no active writer.
        """
        referenced = self._listed()
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        tables = [
            name for name in self._data.names() if not name.startswith(("_", "."))
        ]
        data_dirs = [
            f"{table}/{name}" for table in tables for name in self._data.names(table)
        ]
        candidates = [
            folder for folder in data_dirs if folder not in referenced_parents
        ] + [
            f"{folder}/{name}"
            for folder in data_dirs
            if folder in referenced_parents
            for name in self._data.names(folder)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]
        return [
            f"{self.root}/{folder}" for folder in candidates if folder not in referenced
        ]

    def _scan(self, paths: list[str], schema: StructType, format: str) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        if format == "csv":
            return conform_schema(
                read_csv(self.spark, paths, schema.names, schema.names), schema
            )
        return self.spark.read.schema(schema).parquet(*paths)

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise MissingTableError(f"no table {table!r} in {self.root}")
        return self._record["tables"][table]

    def _listed(self) -> set[str]:
        entries = self._record["tables"].values()
        return {
            name
            for entry in entries
            for names in entry["folders"].values()
            for name in names
        }


def _apply_change(entry: dict | None, change: StagedWrite) -> dict:
    """Return table metadata with a staged write applied. Adds new columns; rejects type changes."""
    schema, folders = StructType(), {}
    if entry is not None and change.replace is not True:
        schema = StructType.fromJson(entry["schema"])
        replaced = change.replace or ()
        folders = {
            part: dirs
            for part, dirs in entry["folders"].items()
            if part not in replaced
        }
    for column in change.schema:
        if column.name not in schema.names:
            schema.add(column)
        elif schema[column.name].dataType != column.dataType:
            raise TypeError(
                f"{change.table}.{column.name} is stored as {schema[column.name]}"
            )
    for part, folder in change.folders.items():
        folders[part] = [*folders.get(part, ()), folder]
    return {"format": change.format, "schema": schema.jsonValue(), "folders": folders}
