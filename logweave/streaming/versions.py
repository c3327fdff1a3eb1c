"""Streaming jobs that write record versions to logs, snapshots and the graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from logweave.functions.sql_text import fingerprint, quoted, to_text
from logweave.graph.loads import SourceTables, Load
from logweave.graph.stored import StoredGraph
from logweave.operators.shaping import union_all
from logweave.plans.upkeep import AnsweredAttempts
from logweave.sources.layered import LayeredTable
from logweave.sources.logs import LogStore
from logweave.sources.ranged import RangePartitionedTable
from logweave.sources.store import StagedWrite, TableStore
from logweave.streaming.runner import StreamJob


class AppendToLog(StreamJob):
    """Streaming sync that appends every incoming row to a version log.

    The log assigns its own `sync_id`, ordered by id and then `updated_at` within a batch. Each
    row's original `sync_id` is preserved as `source_sync_id`.
    """

    def __init__(self, logs: LogStore, table: str, schema: StructType):
        super().__init__(logs, table)
        self._logs = logs
        logs.ensure(
            {table: StructType([*schema, StructField("source_sync_id", LongType())])}
        )

    def stage(self, batch_df: DataFrame) -> Sequence[StagedWrite]:
        df = batch_df.withColumnRenamed("sync_id", "source_sync_id")
        sort_keys = [
            name
            for name in ("id", "updated_at", "source_sync_id")
            if name in df.columns
        ]
        return [self._logs.stage_versions(self.name, df, sort_keys)]


class KeepLatest(StreamJob):
    """Maintain the latest version of each id by `sync_id`, along with a `versions` count."""

    def __init__(self, store: TableStore, name: str):
        super().__init__(store, name)
        self._snapshot = LayeredTable(store, name, _latest_with_version_count)

    def read(self) -> DataFrame:
        return self._snapshot.read()

    def stage(self, batch_df: DataFrame) -> Sequence[StagedWrite]:
        return self._snapshot.stage(batch_df.selectExpr("*", "1L AS versions"))


def _latest_with_version_count(rows: DataFrame) -> DataFrame:
    latest = max_by(struct(*rows.drop("versions").columns), "sync_id").alias("newest")
    merged_df = rows.groupBy("id").agg(latest, F.sum("versions").alias("versions"))
    return merged_df.select("newest.*", "versions")


class DeduplicateVersions(StreamJob):
    """Append each distinct version once, ignoring `sync_id` when deduplicating.

    A `fingerprint` is stored with each version, so deduplication never scans stored text columns.
    """

    def __init__(self, versions: RangePartitionedTable):
        super().__init__(versions.store, versions.name)
        self._versions = versions

    def stage(self, batch_df: DataFrame) -> Sequence[StagedWrite]:
        content_df = batch_df.drop("sync_id")
        text_exprs = [
            to_text(quoted(column.name), column.dataType)
            for column in content_df.schema
        ]
        fingerprinted_df = content_df.withColumn(
            "fingerprint", expr(fingerprint(*text_exprs))
        )
        return [self._versions.stage_unseen(fingerprinted_df, ["fingerprint"])]


class JoinAttemptsToAnswers(StreamJob):
    """Incrementally refresh `AnsweredAttempts` from the two streams combined by `interleave`."""

    def __init__(self, table: AnsweredAttempts):
        super().__init__(table.store, "answered_attempts")
        self._table = table

    @staticmethod
    def interleave(attempts_df: DataFrame, answers_df: DataFrame) -> DataFrame:
        """Union the two streams so that a single checkpoint tracks the offsets of both."""
        return union_all([attempts_df, answers_df.withColumn("is_answer", lit(True))])

    def stage(self, batch_df: DataFrame) -> Sequence[StagedWrite]:
        attempts_df = batch_df.filter("is_answer IS NULL")
        answers_df = batch_df.filter("is_answer")
        refresh = self._table.stage_refresh(attempts_df, answers_df)
        refresh.affected.discard()
        return refresh.staged


class MergeIntoGraph(StreamJob):
    """Run a graph load on each micro-batch, exactly as the graph task runs it on a snapshot."""

    def __init__(self, graph: StoredGraph, load: Load):
        super().__init__(graph.store, load.name)
        self._graph = graph
        self._load = load

    def stage(self, batch_df: DataFrame) -> Sequence[StagedWrite]:
        return self._graph.stage_load(self._load, SourceTables(lambda table: batch_df))
