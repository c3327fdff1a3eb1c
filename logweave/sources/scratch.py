"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from logweave.sources.files import Folder

# Cache one `Folder` per path, since it tracks the subdirectories this process has created.
_SCRATCH_FOLDERS: dict[str, Folder] = {}


def scratch_folder(spark: SparkSession) -> Folder:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session on a single machine may leave that setting out.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logweave-"))
        checkpoint_dir = sc.getCheckpointDir()
    path = f"{checkpoint_dir.rstrip('/')}/logweave-{sc.applicationId}"
    return _SCRATCH_FOLDERS.get(path) or _SCRATCH_FOLDERS.setdefault(
        path, Folder(spark, path)
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    folder = scratch_folder(spark)
    return f"{folder.path}/{folder.fresh_name(f'{prefix}-')}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this session's scratch files, invalidating any DataFrames that read from them."""
    scratch_folder(spark).remove_all_own()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects `metrics` and a count named `rows` on the next action."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, expr("count(*) AS rows"), *metric_exprs),
        observation,
    )


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame backed by scratch files, with the metrics collected while writing them."""

    rows: DataFrame
    metrics: Mapping[str, Any]
    discard: Callable[[], None]

    @property
    def count(self) -> int:
        return self.metrics["rows"]


def save(rows: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Write `rows` to Parquet to truncate its lineage, and compute `metrics` in the same pass.

    A written table gives the optimizer accurate size statistics, whereas `checkpoint()` carries
    forward estimates that multiply with every join in a loop.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark)
    name = folder.fresh_name("saved-")
    observed_df, observation = observe_metrics(rows, **metrics)
    observed_df.write.parquet(f"{folder.path}/{name}")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/{name}")
    return MaterializedFrame(
        materialized_df, observation.get, partial(folder.remove_own, name)
    )
