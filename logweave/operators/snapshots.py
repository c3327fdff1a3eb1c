"""Build current and point-in-time entity snapshots from a version log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, get, isnull, lead

from logweave.functions.values import moment
from logweave.operators.ranking import top_per_group


def latest_version_ids(
    log: DataFrame, key: str = "id", version: str = "sync_id"
) -> DataFrame:
    """Return the highest version number and the version count (`versions`) for each key."""
    return log.groupBy(key).agg(
        F.max(version).alias(version), expr("count(*) AS versions")
    )


def latest_snapshot(
    log: DataFrame, key: str = "id", version: str = "sync_id"
) -> DataFrame:
    """Return the latest full row for each key. Null keys form a single group."""
    return top_per_group(log, [key], [desc(version)])


def versions_until(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the versions with `updated_at` at or before `cutoff`."""
    return log.filter(col("updated_at") <= moment(cutoff))


def snapshots_as_of(log: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return each id's latest version as of each timestamp, with the timestamp in `as_of`.

    Scans the log once without replicating it per timestamp: each version is ranked only in the
    earliest snapshot it qualifies for, and the top-ranked versions are then carried forward.
    """
    cutoffs = array(*map(moment, sorted(set(timestamps))))
    valid_from = get(F.filter(cutoffs, lambda ts: ts >= col("updated_at")), 0)
    eligible_versions = versions_until(log.filter("id IS NOT NULL"), max(timestamps))
    latest_per_period = top_per_group(
        eligible_versions.withColumn("_from", valid_from),
        ["id", "_from"],
        [desc("sync_id")],
    )
    window = Window.partitionBy("id").orderBy("_from")
    effective_versions = (
        latest_per_period.withColumn("_newest", F.max("sync_id").over(window))
        .filter("sync_id = _newest")
        .withColumn("_until", lead("_from").over(window))
    )
    covered_cutoffs = F.filter(
        cutoffs,
        lambda ts: (ts >= col("_from")) & (isnull("_until") | (ts < col("_until"))),
    )
    return effective_versions.select(
        explode(covered_cutoffs).alias("as_of"), *log.columns
    )
