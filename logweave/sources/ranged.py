"""Range-partitioned tables where a batch reads and rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod

from logweave.functions.values import bucket_index
from logweave.operators.changes import compute_key_ranges
from logweave.sources.store import PARTITION_COLUMN, StagedWrite, TableStore

IDS_PER_RANGE = 1 << 22
MAX_PARTITIONS = 4096
_WRITERS_PER_PARTITION = 64


@dataclass(frozen=True)
class RangePartitionedTable:
    """A stored table partitioned by ranges of an integer key.

    Ids increase over time and updates mostly affect recent rows, so a batch touches few ranges.
    Ranges map round-robin to `MAX_PARTITIONS` partitions, which bounds the partition count for any
    key distribution. Every writer of a table must use the same key and width.
    """

    store: TableStore
    name: str
    key: str = "id"
    width: int = IDS_PER_RANGE

    def _part(self) -> Column:
        return coalesce(
            pmod(bucket_index(self.key, self.width), lit(MAX_PARTITIONS)), lit(0)
        )

    def touched_by(self, batch_df: DataFrame) -> list[str]:
        """Return the existing partitions that may contain the batch's keys."""
        existing_partitions = set(self.store.parts(self.name))
        if len(existing_partitions) <= 1:
            return list(existing_partitions)
        batch_partitions = batch_df.select(self._part()).distinct().collect()
        return sorted(
            existing_partitions.intersection(
                str(partition) for (partition,) in batch_partitions
            )
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.store.read(self.name, partitions)

    def stage(
        self, rows: DataFrame, replace: bool | Collection[str] = False
    ) -> StagedWrite:
        """Stage sorted, evenly sized files. Salting spreads even one partition across many tasks."""
        salt = pmod(F.hash(*rows.columns), lit(_WRITERS_PER_PARTITION))
        salted_df = rows.withColumns({PARTITION_COLUMN: self._part(), "_writer": salt})
        rebalanced_df = salted_df.hint("rebalance", PARTITION_COLUMN, "_writer").drop(
            "_writer"
        )
        return self.store.stage(
            self.name,
            rebalanced_df.sortWithinPartitions(PARTITION_COLUMN, self.key),
            replace,
        )

    def stage_merge(
        self, batch_df: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> StagedWrite:
        """Stage an overwrite of the affected partitions with `merge(existing_df, batch_df)`."""
        partitions = self.touched_by(batch_df)
        existing_df = (
            self.read(partitions) if self.name in self.store else batch_df.limit(0)
        )
        return self.stage(merge(existing_df, batch_df), replace=partitions)

    def stage_unseen(
        self, batch_df: DataFrame, dedup_keys: Sequence[str]
    ) -> StagedWrite:
        """Deduplicate a batch on non-null `dedup_keys` and stage an append of rows not yet stored.

        Duplicates must share the same `key`, since only pages in the batch's key ranges are read.
        """
        new_df = batch_df.dropDuplicates(list(dedup_keys))
        if partitions := self.touched_by(batch_df):
            pruned_df = self.read(partitions).filter(
                compute_key_ranges(batch_df, self.key).cover(self.key)
            )
            new_df = new_df.join(
                pruned_df.select(*dedup_keys), list(dedup_keys), "left_anti"
            )
        return self.stage(new_df)
