"""Read file streams and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from logweave.sources.csv_files import READ_OPTIONS
from logweave.sources.store import StagedWrite, TableStore


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    format: str = "parquet",
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the Parquet or CSV files that arrive in `input_dir` or its subdirectories."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    if format == "csv":
        options.update(READ_OPTIONS)
    return (
        spark.readStream.format(format)
        .schema(schema)
        .options(**options)
        .load(input_dir)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that write to a store.

    Each batch id is committed together with the batch's changes, so a batch that Spark replays
    after a restart is skipped. The streaming checkpoint is kept in the store under the job's name.
    After the store is cleared, the job starts from a new checkpoint and reprocesses all files.
    """

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.name = name

    @property
    def _identity(self) -> str:
        generation = self.store.generation
        return f"{self.name}.{generation}" if generation else self.name

    @abstractmethod
    def stage(self, batch_df: DataFrame) -> Sequence[StagedWrite]:
        """Stage the writes for one micro-batch."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage and commit a micro-batch, skipping it if it is already committed."""
        progress_key = f"stream/{self._identity}"
        if batch_id > self.store.note(progress_key, -1):
            changes = self.stage(batch_df)
            # Clean up after staging so files replaced by the last batch stay readable until now.
            self.store.sweep()
            self.store.commit(*changes, notes={progress_key: batch_id})

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query with a trigger such as `processingTime="5 minutes"`."""
        writer = stream_df.writeStream.foreachBatch(self.apply).trigger(**trigger)
        return writer.start(
            checkpointLocation=f"{self.store.root}/_streams/{self._identity}"
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
