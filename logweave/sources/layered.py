"""Append-only state tables whose write cost is proportional to the batch size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from logweave.operators.changes import compute_key_ranges, semi_join_on_key
from logweave.sources.store import StagedWrite, TableStore

LAYERS_PER_TIER = 4


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table that stores one layer per batch and merges layers with `resolve`.

    `resolve` must handle each key independently and give the same result on partially merged input.
    Size-tiered compaction merges layers once four of similar size accumulate, so both the number
    of rewrites per row and the number of layers per read grow logarithmically.

    Set `one_per_key` only if `resolve` returns one row per key, which rules out hot keys.
    """

    store: TableStore
    name: str
    resolve: Callable[[DataFrame], DataFrame]
    key: str = "id"
    one_per_key: bool = False

    def read(self) -> DataFrame:
        return self.resolve(self.store.read(self.name))

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return resolved rows for the given keys, including null, skipping unrelated pages."""
        pruned_df = self.store.read(self.name).filter(
            compute_key_ranges(keys_df, self.key).cover(self.key)
        )
        if not self.one_per_key:
            return self.resolve(semi_join_on_key(pruned_df, keys_df, self.key))
        # Unlike a null-safe join, a plain equi-join leaves the rows partitioned as `resolve` needs.
        matched_df = pruned_df.join(
            keys_df.select(self.key).distinct(), self.key, "left_semi"
        )
        resolved_df = self.resolve(matched_df.select(*pruned_df.columns))
        is_null = isnull(self.key)
        if keys_df.filter(is_null).isEmpty():
            return resolved_df
        null_key_df = semi_join_on_key(
            pruned_df.filter(is_null), keys_df.filter(is_null), self.key
        )
        return resolved_df.unionByName(self.resolve(null_key_df))

    def stage(self, batch_df: DataFrame, resolved: bool = False) -> list[StagedWrite]:
        """Stage the batch as a new layer and compact any tiers filled by earlier batches.

        Set `resolved` to skip a shuffle when `resolve` would leave the batch unchanged.
        """
        full_tiers = [
            tier
            for tier in self.store.parts(self.name)
            if len(self.store.paths(self.name, [tier])) >= LAYERS_PER_TIER
        ]
        compactions = (
            [
                self._layer(
                    self.resolve(self.store.read(self.name, full_tiers)), full_tiers
                )
            ]
            if full_tiers
            else []
        )
        return [
            *compactions,
            self._layer(batch_df if resolved else self.resolve(batch_df)),
        ]

    def _layer(self, df: DataFrame, replaced_tiers: Sequence[str] = ()) -> StagedWrite:
        staged = self.store.stage(self.name, df.sortWithinPartitions(self.key))
        tier = str(staged.count.bit_length() // 2)
        folders = {tier: folder for folder in staged.folders.values()}
        return replace(staged, folders=folders, replace=replaced_tiers)
