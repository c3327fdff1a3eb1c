"""Assign consecutive row numbers in sort order without shuffling all rows to one partition."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType

from logweave.sources.scratch import MaterializedFrame, save

_RANGE_BITS = 18
# One task sums all range sizes and one task numbers each range's rows, so both are capped.
_MAX_RANGES = 1 << 24
_MAX_RANGE_ROWS = 2 << _RANGE_BITS


def number_by_ranges(
    rows: DataFrame,
    key: str,
    tiebreakers: Iterable[Column | str],
    name: str,
    first: int = 1,
) -> MaterializedFrame:
    """Number rows by an integer key, nulls last, like `number_rows` but without materializing them.

    One scan of the keys counts the rows per key range, and only those counts are saved. The input
    must return the same rows when it is read again. Falls back to `number_rows` for keys that are
    heavily duplicated or too sparse for ranges to help.
    """
    order = [asc_nulls_last(key), *tiebreakers]
    if not isinstance(rows.schema[key].dataType, IntegralType):
        return number_rows(rows, order, name, first)
    ranged = rows.withColumn(
        "_range", coalesce(shiftright(key, _RANGE_BITS), lit(2**63 - 1))
    )
    sizes = save(
        ranged.groupBy("_range").count(), total=F.sum("count"), most=F.max("count")
    )
    if sizes.count > _MAX_RANGES or (sizes.metrics["most"] or 0) > _MAX_RANGE_ROWS:
        sizes.discard()
        return number_rows(rows, order, name, first)
    row_number = (
        F.row_number().over(Window.partitionBy("_range").orderBy(*order)).cast("long")
    )
    if sizes.count > 1:
        offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
        ranged = ranged.join(
            sizes.rows.select("_range", offset.alias("_before")), "_range"
        )
        row_number += col("_before")
    numbered = ranged.withColumn(name, row_number + (first - 1)).drop(
        "_range", "_before"
    )
    return MaterializedFrame(
        numbered, {"rows": sizes.metrics["total"] or 0}, sizes.discard
    )


def number_rows(
    rows: DataFrame, order: Iterable[Column | str], name: str, first: int = 1
) -> MaterializedFrame:
    """Number rows from `first` in the given order, in a new bigint column.

    The sort range-partitions the rows, and each partition is numbered locally. Partitions are
    materialized before their sizes are summed, so the numbers are stable even if an executor is
    lost or the source changes. Rows that tie on all sort columns share a partition.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    saved = save(
        rows.orderBy(*order).withColumns(position_cols),
        low=F.min("_position"),
        high=F.max("_position"),
    )
    low = saved.metrics["low"] or 0
    high = saved.metrics["high"] or 0
    if high - low < max(saved.count, 1):
        with_offsets = saved.rows.withColumn("_shift", lit(-low))
    else:
        with_offsets = saved.rows.join(
            broadcast(_partition_offsets(saved.rows)), "_slice"
        )
    numbered = with_offsets.withColumn(name, col("_position") + col("_shift") + first)
    return replace(saved, rows=numbered.drop(*position_cols, "_shift"))


def _partition_offsets(df: DataFrame) -> DataFrame:
    """Return one offset per partition that makes positions consecutive across partitions."""
    partitions = df.groupBy("_slice").agg(
        expr("min(_position) start"), expr("count(*) n")
    )
    preceding_rows = F.sum("n").over(Window.orderBy("_slice")) - col("n")
    return partitions.select("_slice", (preceding_rows - col("start")).alias("_shift"))
