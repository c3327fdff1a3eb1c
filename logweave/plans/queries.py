"""Run the export and graph jobs against a folder of Parquet tables.

Each job writes to a new path under the shared scratch folder and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from logweave.graph.profile import graph_totals
from logweave.operators import shaping
from logweave.operators.changes import project_columns
from logweave.operators.skew import HotKeys, find_hot_keys
from logweave.parallel import run_concurrently
from logweave.plans import export, graph_task
from logweave.plans.graph_task import REBUILD, GraphTask, Warehouse
from logweave.plans.upkeep import compact_log
from logweave.schemas import LOG_SCHEMAS
from logweave.sources.keyed import BucketedTable
from logweave.sources.logs import read_control_rows
from logweave.sources.scratch import scratch_path
from logweave.sources.store import TableStore
from logweave.sources.tables import Tables


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every `users` version as the sync would log it, with `email` set to null."""
    tables = Tables.in_folder(spark, data_dir)
    (config,) = read_control_rows(
        tables.read("sync_config").filter("target_table = 'users'")
    )
    projected = project_columns(
        tables.read("users"), ["sync_id", *config.source_columns]
    )
    return shaping.conform_schema(projected, LOG_SCHEMAS["users"], exclude=["email"])


def _export_to_store(spark: SparkSession, data_dir: str, *names: str) -> TableStore:
    exports = TableStore(spark, scratch_path(spark, "exports"))
    export.export_snapshots(Tables.in_folder(spark, data_dir), exports, names)
    return exports


def export_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all nine CSV exports and summarize each from its files."""
    return export.describe_exports(_export_to_store(spark, data_dir, *export.MANIFEST))


def users_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest version of each user to CSV and read it back."""
    return _export_to_store(spark, data_dir, "users").read("users")


def taggings_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest taggings with their tag names to CSV and read them back."""
    return _export_to_store(spark, data_dir, "taggings").read("taggings")


def users_questions_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest question attempts with their answers to CSV and read them back."""
    return _export_to_store(spark, data_dir, "users_questions").read("users_questions")


def users_papers_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest paper attempts with their progress to CSV and read them back."""
    return _export_to_store(spark, data_dir, "users_papers").read("users_papers")


def answers_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every `answers` version through CSV, returning all columns as strings."""
    exports = TableStore(spark, scratch_path(spark, "exports"))
    answers = Tables.in_folder(spark, data_dir).read("answers")
    conformed = shaping.conform_schema(answers, LOG_SCHEMAS["answers"])
    exports.commit(export.stage_export(exports, "answers", conformed))
    return export.read_export(exports, "answers")


def keyed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's attempt count and total points from two tables bucketed by user id."""
    tables = Tables.in_folder(spark, data_dir)
    bucket_keys = {"users": "id", "users_questions": "user_id"}

    def write_bucketed(table: str) -> BucketedTable:
        key = bucket_keys[table]
        path = scratch_path(spark, table)
        hot_keys = HotKeys() if key == "id" else find_hot_keys(tables.read(table), key)
        BucketedTable(spark, path, [key]).ensure(tables.current(table), hot_keys)
        return BucketedTable(spark, path, [key])

    users, attempts = run_concurrently(spark, write_bucketed, bucket_keys)
    user_names = (
        users.read().filter("id IS NOT NULL").selectExpr("id AS user_id", "name")
    )
    totals = attempts.totals_for(user_names, attempts=count("*"), points=F.sum("score"))
    return totals.fillna(0, ["attempts", "points"])


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the question attempts log, removing duplicate versions left by replayed syncs."""
    log = Tables.in_folder(spark, data_dir).read("users_questions")
    compacted = compact_log(
        TableStore(spark, scratch_path(spark, "logs")), "users_questions", log
    )
    return compacted.select("sync_id", "id", "score", "updated_at", "repeats")


def graph_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full rebuild task, including the CSV export, and count the stored nodes and edges."""
    tables = Tables.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    GraphTask(REBUILD, bank=export.export_question_bank(tables), concept_seed=0).run(
        warehouse, tables
    )
    return graph_totals(warehouse.graph)
