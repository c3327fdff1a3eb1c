"""Time-based streaming aggregations: hourly change counts and study sessions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from logweave.functions.values import time_bucket_start, time_bucket_index
from logweave.operators.sessions import merge_sessions
from logweave.operators.shaping import drop_null_rows, union_all
from logweave.sources.layered import LayeredTable
from logweave.sources.ranged import IDS_PER_RANGE, RangePartitionedTable
from logweave.sources.store import StagedWrite, TableStore
from logweave.streaming.runner import StreamJob

_HOUR = timedelta(hours=1)


class HourlyChanges(StreamJob):
    """Count `versions`, distinct `entities` and `deletions` per table and hour of `updated_at`.

    The ids seen in each hour are stored, partitioned by `period`. This keeps counts exact for
    late-arriving rows while each batch reads only the partitions it touches.
    """

    def __init__(self, store: TableStore, period: timedelta = timedelta(days=32)):
        super().__init__(store, "hourly_changes")
        self._seen = RangePartitionedTable(
            store, "hourly_entities", "hour", period // _HOUR
        )

    @staticmethod
    def interleave(streams: Mapping[str, DataFrame]) -> DataFrame:
        """Union the version streams of several tables, dropping rows with a null `updated_at`."""
        return union_all(
            versions_df.filter("updated_at IS NOT NULL").select(
                lit(table).alias("table_name"),
                time_bucket_index("updated_at", _HOUR).alias("hour"),
                "id",
                "deleted_at",
            )
            for table, versions_df in streams.items()
        )

    def read(self) -> DataFrame:
        return self.store.read(self.name)

    def stage(self, batch_df: DataFrame) -> Sequence[StagedWrite]:
        entities_df = batch_df.filter("id IS NOT NULL").select(
            "id", "hour", "table_name"
        )
        staged_entities = self._seen.stage_unseen(entities_df, entities_df.columns)
        flagged_dfs = [
            batch_df.withColumn("is_version", lit(True)),
            self.store.read_staged(staged_entities).withColumn("is_entity", lit(True)),
        ]
        delta_df = (
            union_all(flagged_dfs)
            .groupBy("table_name", "hour")
            .agg(
                time_bucket_start("hour", _HOUR).alias("hour_start"),
                expr("count(is_version) AS versions"),
                expr("count(is_entity) AS entities"),
                expr("count(deleted_at) AS deletions"),
            )
        )
        combined_df = (
            union_all([delta_df, self.read()]) if self.name in self.store else delta_df
        )
        sums = [
            F.sum(name).alias(name) for name in ("versions", "entities", "deletions")
        ]
        counts_df = combined_df.groupBy("table_name", "hour_start").agg(*sums)
        # The counts table grows with time, not data volume, so it is overwritten in full.
        return [staged_entities, self.store.stage(self.name, counts_df, replace=True)]


class StudySessions(StreamJob):
    """Sessionize each user's question attempts, allowing at most `gap` of inactivity.

    Additional versions of an attempt are deduplicated. A late-arriving attempt may extend or merge
    existing sessions.
    """

    def __init__(
        self,
        store: TableStore,
        gap: timedelta = timedelta(minutes=30),
        ids_per_range: int = IDS_PER_RANGE,
    ):
        super().__init__(store, "study_sessions")
        self._events = RangePartitionedTable(store, "study_events", "id", ids_per_range)
        merge_fn = partial(merge_sessions, key="user_id", gap=gap)
        self._sessions = LayeredTable(store, self.name, merge_fn, "user_id")

    def read(self) -> DataFrame:
        return self._sessions.read().withColumnRenamed("events", "attempts")

    def stage(self, batch_df: DataFrame) -> Sequence[StagedWrite]:
        keys = ["id", "user_id", "created_at"]
        new_events = self._events.stage_unseen(
            drop_null_rows(batch_df, keys).select(*keys), keys
        )
        intervals_df = self.store.read_staged(new_events).selectExpr(
            "user_id", "created_at AS first_at", "created_at AS last_at", "1L AS events"
        )
        return [new_events, *self._sessions.stage(intervals_df)]
