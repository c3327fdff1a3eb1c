"""Sessionize activity intervals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from logweave.functions.values import time_bucket_index


def merge_sessions(stretches: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's activity intervals into sessions when they are at most `gap` apart.

    Input and output both have `first_at`, `last_at` and `events`, and a single event is a
    zero-length interval, so existing sessions can be merged again with late-arriving events.
    Intervals that start in the same `gap`-sized time bucket are aggregated before the shuffle,
    which bounds a key's row count by its time range rather than its event volume.
    """
    aggs = [
        expr("min(first_at) AS first_at"),
        expr("max(last_at) AS last_at"),
        expr("sum(events) AS events"),
    ]
    buckets = stretches.groupBy(
        key, time_bucket_index("first_at", gap).alias("slot")
    ).agg(*aggs)
    window = Window.partitionBy(key).orderBy("slot")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_boundaries = buckets.withColumn(
        "breaks", col("first_at") - previous_end > lit(gap)
    )
    sessionized = with_boundaries.withColumn("session", count_if("breaks").over(window))
    return sessionized.groupBy(key, "session").agg(*aggs).drop("session")
