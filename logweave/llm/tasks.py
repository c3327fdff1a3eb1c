"""Helpers for running NumPy and Arrow functions in Spark tasks on batches of bounded size."""

from __future__ import annotations

import gc
import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

import logweave
from logweave.llm.arrays import run_offsets
from logweave.sources.scratch import MaterializedFrame, save, scratch_folder

Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]

# Small enough for the arrays derived from a slice of text to fit in the CPU cache.
SLICE_BYTES = 1 << 18
_ARCHIVE_NAME = "logweave-tasks.zip"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_READER_BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"
_MAX_READER_BATCH_SIZE = 1024
_SHIP_LOCK = threading.Lock()
_SHIPPED_APP_IDS: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so they need not install it."""
    sc = spark.sparkContext
    package_dir = Path(logweave.__file__).parent
    with _SHIP_LOCK:
        if sc.applicationId in _SHIPPED_APP_IDS:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        folder = scratch_folder(spark)
        folder.publish(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder.uri()}/{_ARCHIVE_NAME}")
        _SHIPPED_APP_IDS.add(sc.applicationId)


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap the Parquet reader batch size and limit Arrow batches to about `size` bytes.

    With text data, Spark's default batches are so large that buffer allocation becomes expensive.
    """
    reader_batch_size = min(
        int(spark.conf.get(_READER_BATCH_SIZE_CONF)), _MAX_READER_BATCH_SIZE
    )
    with _temporary_conf(spark, _ARROW_BATCH_BYTES_CONF, str(size)), _temporary_conf(
        spark, _READER_BATCH_SIZE_CONF, str(reader_batch_size)
    ):
        yield


def materialize(df: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Write `df` to the shared scratch folder and immediately clean up its shuffle files."""
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return save(df, **metrics)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def balanced_group_count(df: DataFrame, min_groups: float) -> int:
    """Round `min_groups` up to a positive multiple of the shuffle partition count."""
    num_partitions = get_shuffle_partitions(df)
    return num_partitions * max(1, math.ceil(min_groups / num_partitions))


@cache
def _freeze_worker_gc() -> None:
    """Exclude imported modules from the garbage collection a worker runs after each task.

    Scanning them often takes longer than the task itself. Later objects are collected as usual.
    """
    gc.collect()
    gc.freeze()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Stream each partition's non-empty batches through `func`, which yields columns by name."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        _freeze_worker_gc()
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(dict(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_text_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of rows holding about `size` bytes of `text` each."""
    return map_partitions(
        df, lambda batches: map(func, split_batches_by_size(batches, size)), schema
    )


def map_groups(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Like `map_partitions`, but with exactly one batch per value of the integer `group` column.

    The caller must keep groups small enough to fit in a task's memory.
    """
    num_partitions = get_shuffle_partitions(df)
    partitioned = df.repartitionById(
        num_partitions, pmod("group", lit(num_partitions)).cast("int")
    )
    return map_partitions(
        partitioned.sortWithinPartitions("group"),
        lambda batches: func(_rebatch_by_group(batches)),
        schema,
    )


def _rebatch_by_group(batches: Batches) -> Iterator[pa.RecordBatch]:
    def iter_group_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            groups = batch["group"].to_numpy()
            for start, stop in pairwise(run_offsets(groups)):
                yield groups[start], batch[start:stop]

    for _, group_slices in groupby(iter_group_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in group_slices])


def split_batches_by_size(
    batches: Batches, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds at most one text plus `size` bytes."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(run_offsets(cumulative_bytes // size)):
            yield batch[start:stop]
