"""Unique and foreign key checks. Violations are reported; failing the sync on them is opt-in."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from logweave.functions.sql_text import string_literal
from logweave.operators.constraints import (
    find_missing_parent_keys,
    find_duplicate_keys,
    require_no_violations,
)
from logweave.operators.shaping import fan_out, union_all
from logweave.operators.skew import lookup
from logweave.schemas import FOREIGN_KEYS, UNIQUE_KEYS
from logweave.sources.scratch import save
from logweave.sources.store import TableStore
from logweave.sources.tables import Tables

_CHILD_TABLES = tuple(dict.fromkeys(key.table for key in FOREIGN_KEYS))
_PARENT_KEY_COLUMNS = ("missing_id", "parent_table")


def unique_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate values in unique key columns, with their first and last `sync_id`."""

    def unpivot_keys(table: str) -> DataFrame:
        common = {"table_name": string_literal(table), "sync_id": "sync_id"}
        keys = (
            {"column_name": string_literal(name), "key_value": name}
            for name in UNIQUE_KEYS[table]
        )
        return fan_out(tables[table], *(common | key for key in keys))

    return find_duplicate_keys(
        union_all(map(unpivot_keys, tables)),
        ["table_name", "column_name", "key_value"],
        expr("min(sync_id) AS first_sync_id"),
        expr("max(sync_id) AS last_sync_id"),
    )


def foreign_key_violations(tables: Tables) -> DataFrame:
    """Return one row for each current row and foreign key that references a missing parent.

    The missing parent keys are computed first. There are usually few of them, in which case the
    orphaned rows can be selected without another shuffle.
    """
    missing_keys = save(
        _find_missing_references(
            {table: tables.read(table) for table in _CHILD_TABLES}, tables.read
        )
    )
    references = _explode_foreign_keys(
        {table: tables.current(table) for table in _CHILD_TABLES}
    )
    return lookup(references, missing_keys.rows, _PARENT_KEY_COLUMNS, "left_semi")


def enforce_keys(logs: TableStore) -> Callable[[str, DataFrame], None]:
    """Return a sync `validate` callback that rejects batches with duplicate keys or orphaned rows.

    An id may repeat in a log, but not within a batch. Parents are looked up in the stored logs, so
    the control table must list parent tables before their children.
    """

    def validate(table: str, batch: DataFrame) -> None:
        require_no_violations(
            unique_key_violations({table: batch}), f"the {table} batch repeats keys"
        )
        if table in _CHILD_TABLES:
            missing_keys = _find_missing_references({table: batch}, logs.read)
            require_no_violations(
                missing_keys, f"the {table} batch names missing parents"
            )

    return validate


def _explode_foreign_keys(children: Mapping[str, DataFrame]) -> DataFrame:
    """Emit one row per child row and foreign key, so each table is scanned only once."""

    def build_projections(table: str) -> list[dict[str, str]]:
        return [
            {
                "table_name": string_literal(table),
                "column_name": string_literal(key.column),
                "sync_id": "sync_id",
                "id": "id",
                "parent_table": string_literal(key.parent),
                "missing_id": key.column,
            }
            for key in FOREIGN_KEYS
            if key.table == table
        ]

    return union_all(
        fan_out(df, *build_projections(table)) for table, df in children.items()
    )


def _find_missing_references(
    children: Mapping[str, DataFrame], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    parent_keys = union_all(
        read_table(parent)
        .selectExpr("id", string_literal(parent))
        .toDF(*_PARENT_KEY_COLUMNS)
        for parent in dict.fromkeys(
            key.parent for key in FOREIGN_KEYS if key.table in children
        )
    )
    return find_missing_parent_keys(
        _explode_foreign_keys(children), parent_keys, _PARENT_KEY_COLUMNS
    )
