"""Compare the versions of each entity in arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, max_by, min_by, struct

from logweave.functions.sql_text import string_literal, quoted, to_text
from logweave.functions.values import bucket_index
from logweave.operators import skew
from logweave.operators.ordered import (
    SlicedWindow,
    lead_value,
    max_before,
    previous,
    sum_before,
)
from logweave.operators.shaping import fan_out


def _version_window(log: DataFrame) -> SlicedWindow:
    """Build a window over each id's versions. `sync_id` is unique, so slice width caps row count."""
    slice_index = bucket_index("sync_id", skew.ROWS_PER_PIECE)
    return SlicedWindow("id", ["sync_id"], slice_index, skew.find_hot_keys(log, "id"))


def late_versions(log: DataFrame) -> DataFrame:
    """Return the versions that arrived after one with a later `updated_at`.

    Adds `newest_before`, the maximum `updated_at` among earlier arrivals, and `is_current`, which
    is true if the late version is the one in the latest snapshot.
    """
    with_id = log.filter("id IS NOT NULL")
    scanned = _version_window(with_id).scan(
        with_id, newest_before=max_before("updated_at"), _next=lead_value("sync_id")
    )
    late = scanned.filter("updated_at < newest_before")
    return late.withColumn("is_current", isnull("_next")).drop("_next")


def collapse_unchanged_versions(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the first of each run of consecutive versions of an id with identical `columns`.

    Adds `period`, numbered from 1 per id; `versions`, the run length; and `successor`, the first
    version of the next period as a struct. Versions with a null id are dropped.
    """
    with_id = log.filter("id IS NOT NULL")
    window = _version_window(with_id)
    tracked = struct(*columns)
    boundaries = (
        window.scan(
            with_id,
            _before=previous(tracked),
            _next=lead_value("sync_id"),
            _at=sum_before(lit(1)),
        )
        .withColumn("_starts", ~tracked.eqNullSafe(col("_before")))
        .filter("_starts OR _next IS NULL")
    )
    # The boundary after a period's start is either the next start or the id's last version.
    boundary = struct("_starts", "_at", struct(*log.columns).alias("version"))
    scanned = window.scan(
        boundaries, _mark=lead_value(boundary), _earlier=sum_before(lit(1))
    )
    return scanned.filter("_starts").select(
        *log.columns,
        expr("CAST(_earlier + 1 AS INT) AS period"),
        expr("coalesce(_mark._at - _at + IF(_mark._starts, 0, 1), 1) AS versions"),
        expr("IF(_mark._starts, _mark.version, NULL) AS successor"),
    )


def drop_consecutive_duplicates(log: DataFrame) -> DataFrame:
    """Drop versions that differ from their predecessor only in `sync_id` and `source_sync_id`.

    Adds `repeats`, the number of duplicates dropped directly after each version. Versions with a
    null id have no predecessor and are all kept.
    """
    periods = collapse_unchanged_versions(
        log, log.drop("sync_id", "source_sync_id").columns
    )
    deduplicated = periods.select(*log.columns, expr("versions - 1 AS repeats"))
    return deduplicated.unionByName(
        log.filter("id IS NULL").selectExpr("*", "0L AS repeats")
    )


def diff_first_and_latest(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per id and column whose first and latest values differ, both as strings."""
    values = struct(*columns)
    first_and_last = (
        log.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            min_by(values, "sync_id").alias("first"),
            max_by(values, "sync_id").alias("last"),
        )
    )
    comparisons = [
        {
            "id": "id",
            "column_name": string_literal(name),
            "first_value": to_text(f"first.{quoted(name)}", log.schema[name].dataType),
            "last_value": to_text(f"last.{quoted(name)}", log.schema[name].dataType),
        }
        for name in columns
    ]
    return fan_out(first_and_last, *comparisons).filter(
        "first_value IS DISTINCT FROM last_value"
    )
