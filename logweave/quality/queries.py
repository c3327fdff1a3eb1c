"""Entry points for running data quality checks on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from logweave.graph.curriculum import prepare_bank_rows
from logweave.plans.graph_task import build_direct_feed
from logweave.quality import conflicts, freshness, keys, losses
from logweave.schemas import UNIQUE_KEYS
from logweave.sources.logs import ControlRow, LogStore, read_control_rows
from logweave.sources.scratch import scratch_path
from logweave.sources.store import TableStore
from logweave.sources.tables import Tables

_MERGED_BY_PROPERTIES = (
    "users",
    "schools",
    "tags",
    "papers",
    "questions",
    "school_users",
    "question_bank",
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate values in unique key columns, across all versions of all tables."""
    tables = Tables.in_folder(spark, data_dir)
    return keys.unique_key_violations(
        {table: tables.read(table) for table in UNIQUE_KEYS}
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current rows that reference a missing parent."""
    return keys.foreign_key_violations(Tables.in_folder(spark, data_dir))


def check_merge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that would abort a strict load of nodes, memberships or the question bank."""
    quarantine = TableStore(spark, scratch_path(spark, "quarantine"))
    sources = build_direct_feed(Tables.in_folder(spark, data_dir))
    return losses.quarantine_invalid_rows(quarantine, sources, _MERGED_BY_PROPERTIES)


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return questions and attempts excluded from the graph, with the reason for each."""
    return losses.dropped_rows(Tables.in_folder(spark, data_dir))


def ambiguous_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return curriculum nodes that multiple distinct paths resolve to."""
    bank = Tables.in_folder(spark, data_dir).read("question_bank")
    return conflicts.ambiguous_paths(prepare_bank_rows(bank))


def attempt_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paper attempts whose score or answer count does not match their question attempts."""
    tables = Tables.in_folder(spark, data_dir)
    return conflicts.attempt_total_mismatches(
        tables.current("users_papers"), tables.current("users_questions")
    )
