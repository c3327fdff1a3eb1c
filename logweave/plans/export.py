"""Export job: take the latest snapshot of each log, enrich it, and write it as CSV."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from logweave.functions.sql_text import quoted
from logweave.functions.values import json_field
from logweave.operators.shaping import conform_schema, union_all
from logweave.operators.skew import find_hot_keys, lookup, salted_join
from logweave.operators.snapshots import latest_snapshot
from logweave.parallel import run_concurrently
from logweave.schemas import LOG_SCHEMAS
from logweave.sources.csv_files import write_csv, read_csv
from logweave.sources.files import Folder
from logweave.sources.scratch import scratch_path
from logweave.sources.store import StagedWrite, TableStore
from logweave.sources.tables import Tables

log = logging.getLogger(__name__)

# The exported paper attempt columns. `progress` is appended after these.
PAPER_ATTEMPT_COLUMNS = (
    "id",
    "score",
    "accumulate_score",
    "status",
    "teacher_id",
    "answered_count",
    "user_id",
    "paper_id",
    "deleted_at",
    "updated_at",
)


def standard_snapshot(logs: Tables, table: str) -> DataFrame:
    """Return the latest version of each entity, conformed to its log schema."""
    return latest_snapshot(conform_schema(logs.read(table), LOG_SCHEMAS[table]))


def taggings_snapshot(logs: Tables) -> DataFrame:
    """Return the latest version of each tagging, inner-joined to its tag's current name."""
    taggings = standard_snapshot(logs, "taggings")
    tag_names = logs.current("tags").selectExpr("id AS tag_id", "name")
    return lookup(taggings, tag_names, "tag_id").select(*taggings.columns, "name")


def users_questions_snapshot(logs: Tables) -> DataFrame:
    """Return the latest version of each answered question attempt, with the current answer text.

    Answer text makes up most of the data. It is shuffled once, by id, for both the snapshot and
    the join, unless an answer is shared by so many attempts that it needs salting.
    """
    attempts = standard_snapshot(logs, "users_questions")
    answers = logs.current("answers").selectExpr("id AS answer_id", "writing")
    hot_keys = find_hot_keys(
        logs.read("users_questions").filter("answer_id IS NOT NULL"), "answer_id"
    )
    answered = salted_join(attempts, answers, "answer_id", hot_keys, spread="sync_id")
    return answered.select(*attempts.columns, "writing")


def users_papers_snapshot(logs: Tables) -> DataFrame:
    """Return the latest version of each paper attempt, with `progress` from its JSON metadata."""
    progress = json_field("meta", "progress").alias("progress")
    return standard_snapshot(logs, "users_papers").select(
        *PAPER_ATTEMPT_COLUMNS, progress
    )


MANIFEST: dict[str, Callable[[Tables], DataFrame]] = {
    **{
        table: partial(standard_snapshot, table=table)
        for table in ("users", "schools", "school_users", "papers", "questions", "tags")
    },
    "users_papers": users_papers_snapshot,
    "users_questions": users_questions_snapshot,
    "taggings": taggings_snapshot,
}


def stage_export(
    exports: TableStore, name: str, df: DataFrame, compression: str = "none"
) -> StagedWrite:
    """Stage `df` as a CSV folder that replaces any existing export of that name on commit."""
    return exports.stage(
        name, df, replace=True, format="csv", csv_compression=compression
    )


def export_snapshots(
    logs: Tables,
    exports: TableStore,
    names: Iterable[str] = MANIFEST,
    compression: str = "none",
) -> None:
    """Write the named exports from the manifest and replace the previous ones in one commit."""

    def stage(name: str) -> StagedWrite:
        return stage_export(exports, name, MANIFEST[name](logs), compression)

    staged_writes = run_concurrently(logs.spark, stage, names)
    exports.commit(*staged_writes)
    exports.sweep()
    for export in staged_writes:
        log.info("exported %d rows to %s", export.count, *exports.paths(export.table))


def published_export_path(name: str) -> str:
    """Return the fixed path of a published export, relative to its root."""
    return f"import/{name}.csv"


def publish_exports(logs: Tables, root: str, names: Collection[str] = MANIFEST) -> None:
    """Publish the exports to fixed paths, for consumers that open them by name.

    All exports are staged first and then moved into place one by one, so each path holds only
    this run's rows. Previously published exports are archived under `previous/<time>/`.
    """
    folder = Folder(logs.spark, root)
    staging_dir = folder.fresh_name("_draft-")
    archive_dir = f"previous/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    run_concurrently(
        logs.spark,
        lambda name: write_csv(MANIFEST[name](logs), f"{root}/{staging_dir}/{name}"),
        names,
    )
    for name in names:
        if folder.exists(target_path := published_export_path(name)):
            folder.move(target_path, f"{archive_dir}/{name}.csv")
        folder.move(f"{staging_dir}/{name}", target_path)
    folder.remove_own(staging_dir)


def export_question_bank(tables: Tables) -> str:
    """Write the question bank table to a CSV folder for the graph task, and return the path."""
    path = scratch_path(tables.spark, "question_bank")
    write_csv(tables.read("question_bank"), path)
    return path


def read_export(exports: TableStore, name: str) -> DataFrame:
    """Read an export with all columns as strings, validating each file's header."""
    header = exports.schema(name).names
    return read_csv(exports.spark, exports.paths(name), header, header)


def count_null_and_empty_fields(df: DataFrame) -> DataFrame:
    """Return one row with the `row_count` and the counts of null and empty-string fields."""
    null_count_expr = " + ".join(
        f"count_if({quoted(column)} IS NULL)" for column in df.columns
    )
    empty_count_expr = " + ".join(
        f"count_if({quoted(column)} = '')" for column in df.columns
    )
    return df.selectExpr(
        "count(*) AS row_count",
        f"{null_count_expr} AS null_values",
        f"{empty_count_expr} AS empty_values",
    )


def describe_exports(exports: TableStore) -> DataFrame:
    """Read back each export and report its header, row count, and null and empty field counts."""

    def describe(name: str) -> DataFrame:
        df = read_export(exports, name)
        header = lit(",".join(df.columns)).alias("header")
        return count_null_and_empty_fields(df).select(
            lit(name).alias("table_name"), header, "*"
        )

    return union_all(map(describe, exports.tables()))
