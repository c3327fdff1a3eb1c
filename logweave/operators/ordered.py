"""Skew-tolerant window functions for ordered groups that may be too large for a single task.

A hot key's rows are split into slices in sort order. Each slice is scanned independently, and one
summary row per slice carries the result across slice boundaries. Without hot keys, a single
regular window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from logweave.functions.values import time_bucket_index
from logweave.operators.ranking import top_per_group
from logweave.operators.shaping import drop_null_rows, union_all
from logweave.operators.skew import HotKeys, lookup


@dataclass(frozen=True)
class Scan:
    """A window function, plus functions to aggregate a slice and merge results across slices."""

    value: Column | str
    over: Callable[[Column | str, WindowSpec], Column]
    summarize: Callable[[Column | str, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(value: Column | str) -> Scan:
    """Build a scan for the previous row's value. Nullable values must be wrapped in a struct."""
    return Scan(
        value, lambda column, window: lag(column).over(window), max_by, coalesce
    )


def lead_value(value: Column | str) -> Scan:
    """Build a scan for the next row's value. Nullable values must be wrapped in a struct."""
    return Scan(
        value, lambda column, window: lead(column).over(window), min_by, coalesce
    )


def max_before(value: Column | str) -> Scan:
    """Build a scan for the maximum over all preceding rows, or null if there are none."""
    return Scan(
        value,
        lambda column, window: F.max(column).over(_preceding_frame(window)),
        lambda column, order: F.max(column),
        greatest,
    )


def sum_before(value: Column | str) -> Scan:
    """Build a scan for the sum over all preceding rows, or 0 if there are none."""
    return Scan(
        value,
        lambda column, window: coalesce(
            F.sum(column).over(_preceding_frame(window)), lit(0)
        ),
        lambda column, order: F.sum(column),
        lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by a non-null `key` and sorted ascending by `order`.

    `slice` sub-partitions the `hot` keys and must be non-decreasing in the sort order.
    """

    key: str
    order: Sequence[str]
    slice: Column
    hot: HotKeys

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column for each scan."""
        if not self.hot:
            return _apply_scans(rows, [self.key], self.order, scans)
        keys = [self.key, "_slice"]
        sliced = rows.withColumn(
            "_slice", when(self.hot.pieces(self.key) > 1, self.slice).otherwise(0)
        )
        carry_over = self._carried(sliced.filter(self.hot.pieces(self.key) > 1), scans)
        joined = _apply_scans(sliced, keys, self.order, scans).join(
            carry_over, keys, "left"
        )
        combined = {
            name: scan.combine(col(name), col(f"_carried_{name}"))
            for name, scan in scans.items()
        }
        return joined.withColumns(combined).select(*rows.columns, *scans)

    def _carried(self, sliced: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute each slice's carry-over by scanning the summaries of its key's other slices."""
        order = struct(*self.order)
        summaries = sliced.groupBy(self.key, "_slice").agg(
            *(
                scan.summarize(scan.value, order).alias(name)
                for name, scan in scans.items()
            )
        )
        window = Window.partitionBy(self.key).orderBy("_slice")
        carry_cols = [
            scan.over(name, window).alias(f"_carried_{name}")
            for name, scan in scans.items()
        ]
        return summaries.select(self.key, "_slice", *carry_cols)


def _apply_scans(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    scans: dict[str, Scan],
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return rows.withColumns(
        {name: scan.over(scan.value, window) for name, scan in scans.items()}
    )


def as_of_join(
    rows: DataFrame,
    key: str,
    time_col: str,
    changelog: DataFrame,
    columns: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Add `in_force`: the version of the entity `key` as of each row's `time_col`.

    This is the `changelog` version with the latest `updated_at` at or before that time, with ties
    broken by the highest `sync_id`. It is a struct of those two fields and `columns`, or null.
    Rows and versions are unioned into one sorted timeline instead of range-joined, so the cost
    scales with the sum of their row counts rather than the product.
    """
    valid_changes = drop_null_rows(changelog, ["id", "updated_at"])
    versions = top_per_group(
        valid_changes, ["id", "updated_at"], [desc("sync_id")]
    ).select(
        col("id").alias(key),
        col("updated_at").alias(time_col),
        struct("updated_at", "sync_id", *columns).alias("_version"),
    )
    minute_bucket = time_bucket_index(time_col, timedelta(minutes=1))
    window = SlicedWindow(key, [time_col, "_asks"], minute_bucket, hot_keys)

    def attach_versions(probes: DataFrame) -> DataFrame:
        timeline = union_all([probes, versions]).withColumn("_asks", isnull("_version"))
        scanned = window.scan(timeline, in_force=max_before("_version"))
        return scanned.filter("_asks").drop("_asks", "_version")

    if not hot_keys:
        return attach_versions(rows)
    # Slicing cannot split rows with equal timestamps, so deduplicate by key and time first.
    probes = drop_null_rows(rows, [key, time_col]).select(key, time_col).distinct()
    return lookup(rows, attach_versions(probes), [key, time_col], "left")
