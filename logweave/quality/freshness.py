"""Freshness checks for sync lag and for data that checkpoint-based syncs miss."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, inline, lit
from pyspark.sql.types import StructField

from logweave.functions.sql_text import fingerprint, string_literal, quoted, to_text
from logweave.operators.changes import diff_by_key, incremental_filter
from logweave.operators.shaping import conform_schema, union_all
from logweave.operators.snapshots import latest_snapshot
from logweave.plans.sync import Sync
from logweave.schemas import DAY, LOG_SCHEMAS, TIMESTAMP
from logweave.sources.databases import Source, source_table
from logweave.sources.logs import ControlRow


def sync_backlog(
    control_rows: Iterable[ControlRow], sources: Mapping[str, Source]
) -> DataFrame:
    """Return each control row's pending row count, new id count and pending high-water mark."""

    def summarize_backlog(row: ControlRow) -> DataFrame:
        pending = incremental_filter(
            source_table(sources, row), row.last_id, row.last_fetch
        )
        return pending.select(
            lit(row.target_table).alias("target_table"),
            expr("count(*) AS pending"),
            count_if(col("id") > lit(row.last_id)).alias("new_ids"),
            expr("coalesce(max(id), 0L) AS high_water"),
        )

    return union_all(map(summarize_backlog, control_rows))


def find_column_losses(
    control_rows: Iterable[ControlRow], sources: Mapping[str, Source]
) -> DataFrame:
    """Count each source column's non-null values (`filled`) and those `lost` in a full sync.

    `fate` is 'unlisted' if the control row does not fetch the column, 'undeclared' if it is missing
    from the log schema, 'cut' if it is truncated to a date, and 'kept' otherwise. `position` is the
    1-based index of its first occurrence in `source_columns`. Each source is scanned once.
    """

    def build_stats_expr(row: ControlRow, column: StructField) -> str:
        name = column.name
        log_schema = LOG_SCHEMAS[row.target_table]
        non_null_expr = lost_expr = f"count({quoted(name)})"
        if name not in row.source_columns:
            status = "unlisted"
        elif name not in log_schema.names:
            status = "undeclared"
        elif (column.dataType, log_schema[name].dataType) == (TIMESTAMP, DAY):
            status = "cut"
            lost_expr = f"count_if({quoted(name)} != date({quoted(name)}))"
        else:
            status, lost_expr = "kept", "0L"
        position = (
            "NULL" if status == "unlisted" else row.source_columns.index(name) + 1
        )
        return (
            f"struct({string_literal(row.source_table_name)} table_name, {string_literal(name)} column_name,"
            f" int({position}) position, '{status}' fate, {non_null_expr} filled, {lost_expr} lost)"
        )

    def summarize_losses(row: ControlRow) -> DataFrame:
        source = source_table(sources, row)
        stats_exprs = ", ".join(
            build_stats_expr(row, column) for column in source.schema
        )
        return source.selectExpr(f"array({stats_exprs}) AS columns").select(
            inline("columns")
        )

    return union_all(map(summarize_losses, control_rows))


def audit_sync(sync: Sync) -> DataFrame:
    """Reconcile each log's latest snapshot with its full source, by `target_table` and `id`.

    `finding` is 'never_fetched', 'deleted_at_source' or 'edit_missed'. An incremental sync misses
    all of these when the id is at or below the checkpoint and the update timestamp is stale or
    missing. Rows are compared by fingerprint.
    """
    control_rows = sync.logs.control()

    def audit_table(table: str) -> DataFrame:
        schema = sync.logs.schema(table)
        table_control_rows = [row for row in control_rows if row.target_table == table]
        fetched = union_all(sync.fetch(row, full=True) for row in table_control_rows)
        fields = [schema[name] for name in fetched.columns if name in schema.names[1:]]
        hash_expr = fingerprint(
            *(to_text(quoted(field.name), field.dataType) for field in fields)
        )
        log_hashes, source_hashes = (
            df.filter("id IS NOT NULL").selectExpr(
                "sync_id", "id", f"{hash_expr} AS content"
            )
            for df in (sync.logs.read(table), conform_schema(fetched, schema))
        )
        return diff_by_key(
            latest_snapshot(log_hashes), source_hashes.drop("sync_id")
        ).select(lit(table).alias("target_table"), "id", col("change").alias("finding"))

    findings = {
        "added": "never_fetched",
        "removed": "deleted_at_source",
        "changed": "edit_missed",
    }
    tables = dict.fromkeys(row.target_table for row in control_rows)
    return union_all(map(audit_table, tables)).replace(findings, subset=["finding"])
