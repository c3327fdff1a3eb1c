"""Entity history queries over a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit

from logweave.operators import versions
from logweave.operators.ordered import as_of_join
from logweave.operators.shaping import union_all
from logweave.operators.skew import (
    find_hot_keys,
    flag_parent,
    lookup,
    filter_with_parent,
)
from logweave.operators.snapshots import latest_version_ids, snapshots_as_of
from logweave.parallel import run_concurrently
from logweave.schemas import HISTORY_SCHEMAS
from logweave.sources.tables import Tables

QUARTER_ENDS = (
    datetime(2024, 4, 1),
    datetime(2024, 7, 1),
    datetime(2024, 10, 1),
    datetime(2025, 1, 1),
)

_STAMPED = [
    table for table, schema in HISTORY_SCHEMAS.items() if "updated_at" in schema.names
]

# Mutable columns of the tables that have no `updated_at`.
_UNSTAMPED = {
    "tags": ("name", "tagging_count"),
    "taggings": ("tag_id", "taggable_type", "taggable_id"),
}


def _table_name_column(table: str) -> Column:
    return lit(table).alias("table_name")


def latest_snapshot(
    spark: SparkSession, data_dir: str, table: str = "users_questions"
) -> DataFrame:
    """Return the full latest record for each entity in a version log (by default, the largest)."""
    return Tables.in_folder(spark, data_dir).current(table)


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each log: version counts, current row count and the current rows' `sync_id` range."""
    tables = Tables.in_folder(spark, data_dir)

    def profile_table(table: str) -> DataFrame:
        return latest_version_ids(tables.read(table)).select(
            _table_name_column(table),
            expr("coalesce(sum(versions), 0) AS versions"),
            expr("count(*) AS current_rows"),
            expr("max(versions) AS longest_history"),
            expr("min(sync_id) AS oldest_current_sync_id"),
            expr("max(sync_id) AS last_sync_id"),
        )

    return union_all(map(profile_table, HISTORY_SCHEMAS))


def sync_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level changes that a sync misses in tables without `updated_at`."""
    tables = Tables.in_folder(spark, data_dir)
    changes = union_all(
        versions.diff_first_and_latest(tables.read(table), columns).select(
            _table_name_column(table), "*"
        )
        for table, columns in _UNSTAMPED.items()
    )
    return changes.toDF(
        "table_name", "id", "column_name", "synced_value", "source_value"
    )


def late_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return versions that arrived after a newer one, flagging those that are now current."""
    tables = Tables.in_folder(spark, data_dir)

    def find_late_versions(table: str) -> DataFrame:
        log = tables.read(table).select("sync_id", "id", "updated_at")
        return versions.late_versions(log).select(_table_name_column(table), "*")

    return union_all(run_concurrently(spark, find_late_versions, _STAMPED))


def snapshot_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = QUARTER_ENDS
) -> DataFrame:
    """Return the state of every paper attempt as of each timestamp in `moments`."""
    snapshots = snapshots_as_of(
        Tables.in_folder(spark, data_dir).read("users_papers"), moments
    )
    is_deleted = isnotnull("deleted_at").alias("deleted")
    return snapshots.select(
        "as_of", "id", "sync_id", "user_id", "paper_id", "status", "score", is_deleted
    )


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 validity periods for each user's name and email, and hence their node."""
    tracked_columns = ["name", "email"]
    users = Tables.in_folder(spark, data_dir).read("users")
    log = users.select("sync_id", "id", "updated_at", *tracked_columns)
    return versions.collapse_unchanged_versions(log, tracked_columns).selectExpr(
        "id",
        "period",
        *tracked_columns,
        "versions",
        "sync_id AS from_sync_id",
        "successor.sync_id AS to_sync_id",
        "updated_at AS valid_from",
        "successor.updated_at AS valid_to",
    )


def live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current question attempts that are not soft-deleted, directly or through a parent."""
    tables = Tables.in_folder(spark, data_dir)

    def read_active(table: str) -> DataFrame:
        return tables.current(table).filter("id IS NOT NULL AND deleted_at IS NULL")

    papers = read_active("papers")
    questions = filter_with_parent(read_active("questions"), "paper_id", papers)
    paper_attempts = filter_with_parent(read_active("users_papers"), "paper_id", papers)
    question_to_paper = questions.selectExpr("id AS question_id", "paper_id")
    question_attempts = lookup(
        read_active("users_questions"), question_to_paper, "question_id"
    )
    return (
        flag_parent(
            question_attempts, "users_paper_id", paper_attempts, "in_live_sitting"
        )
        .filter("users_paper_id IS NULL OR in_live_sitting")
        .select(
            "id",
            "sync_id",
            "user_id",
            "question_id",
            "users_paper_id",
            "score",
            "paper_id",
        )
    )


def scores_as_of_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question attempt with the question's maximum score at attempt time and now."""
    tables = Tables.in_folder(spark, data_dir)
    questions = tables.read("questions")
    attempt_columns = ["sync_id", "id", "question_id", "score"]
    join_keys = (
        tables.read("users_questions")
        .select("question_id")
        .union(questions.select("id"))
    )
    attempts_as_of = as_of_join(
        tables.current("users_questions").select(*attempt_columns, "created_at"),
        "question_id",
        "created_at",
        questions,
        ["score"],
        find_hot_keys(join_keys, "question_id"),
    )
    current_scores = tables.current("questions").selectExpr(
        "id AS question_id", "score AS full_mark_now"
    )
    return lookup(attempts_as_of, current_scores, "question_id", "left").selectExpr(
        *attempt_columns,
        "in_force.sync_id AS question_sync_id",
        "in_force.score AS full_mark_then",
        "full_mark_now",
    )
