"""Incremental extraction, change detection and upserts."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    equal_null,
    expr,
    left,
    length,
    lit,
    struct,
)

from logweave.functions.values import moment
from logweave.operators.numbering import number_rows

_MAX_SPANS = 64
_MAX_KEY_PREFIXES = 10_000


def is_pending(
    source: DataFrame, last_id: int | None, last_fetch: datetime | None
) -> Column:
    """Build a predicate for rows inserted or updated strictly after the checkpoint.

    Without an `updated_at` column only new ids are detected, so updates are missed. If the source
    has `updated_at` but was never fetched, all of its rows are pending.
    """
    is_new = lit(False) if last_id is None else col("id") > last_id
    if "updated_at" not in source.columns:
        return is_new
    if last_fetch is None:
        return lit(True)
    return is_new | (col("updated_at") > moment(last_fetch))


def incremental_filter(
    source: DataFrame, last_id: int | None, last_fetch: datetime | None
) -> DataFrame:
    """Return the pending source rows. The predicate is pushed down to Parquet and JDBC scans."""
    return source.filter(is_pending(source, last_id, last_fetch))


def project_columns(source: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns, ignoring duplicate names. They must include `id`."""
    if "id" not in columns:
        raise ValueError(f"the columns to fetch must include 'id': {list(columns)}")
    return source.select(*dict.fromkeys(columns))


def ordered_extract(batch: DataFrame, key: str = "id") -> DataFrame:
    """Add a one-based `position` column in ascending key order, nulls last."""
    return number_rows(batch, [asc_nulls_last(key)], "position").rows


@dataclass(frozen=True)
class KeyRanges:
    """A small set of closed intervals covering all keys of a batch. None means unbounded."""

    spans: Sequence[tuple] | None = None

    def cover(self, column: str) -> Column:
        """Build a predicate for null or in-range keys, so Parquet can skip non-matching pages."""
        if self.spans is None:
            return lit(True)
        key = col(column)
        return reduce(
            operator.or_, (key.between(*bounds) for bounds in self.spans), key.isNull()
        )


def compute_key_ranges(batch: DataFrame, key: str) -> KeyRanges:
    """Compute ranges covering a batch's ids, which may be integers or strings.

    Ids that differ only in their last three digits share a range. A batch with too many distinct
    prefixes would allow little data skipping, so its result is unbounded.
    """
    key_str = col(key).cast("string")
    by_prefix = batch.filter(key_str.isNotNull()).groupBy(
        left(key_str, length(key_str) - 3)
    )
    bounds = (
        by_prefix.agg(F.min(key), F.max(key)).limit(_MAX_KEY_PREFIXES + 1).collect()
    )
    if len(bounds) > _MAX_KEY_PREFIXES:
        return KeyRanges()
    ranges = sorted(row[1:] for row in bounds)
    step = math.ceil(len(bounds) / _MAX_SPANS) or 1
    chunks = (ranges[start : start + step] for start in range(0, len(ranges), step))
    return KeyRanges(
        [(chunk[0][0], max(high for _, high in chunk)) for chunk in chunks]
    )


def semi_join_on_key(df: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Return rows whose key is in the batch, using null-safe equality."""
    return _join_batch_keys(df, batch, key, "left_semi")


def anti_join_on_key(df: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Return rows whose key is not in the batch, using null-safe equality."""
    return _join_batch_keys(df, batch, key, "left_anti")


def _join_batch_keys(df: DataFrame, batch: DataFrame, key: str, how: str) -> DataFrame:
    keys = batch.select(key).distinct().toDF("_batch_key")
    return df.join(keys, equal_null(key, "_batch_key"), how)


def upsert_by_key(stored: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Upsert the batch, replacing entire rows for existing keys. Keys must be unique."""
    return anti_join_on_key(stored, batch, key).unionByName(batch)


def diff_by_key(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Return one row per differing key, with `change` and the structs `old` and `new`.

    `change` is 'added', 'removed' or 'changed'. Keys must be unique and not null.
    """
    values = struct(*(name for name in new.columns if name != key))
    joined = old.select(key, values.alias("old")).join(
        new.select(key, values.alias("new")), key, "full"
    )
    change = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return joined.filter("old IS DISTINCT FROM new").select(
        key, expr(change).alias("change"), "old", "new"
    )
