"""Read the platform's tables by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logweave.operators.snapshots import latest_snapshot
from logweave.schemas import INPUT_SCHEMAS
from logweave.sources.logs import LogStore


class Tables:
    """Access history tables and their latest snapshots via a function that reads tables by name."""

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]):
        self.spark = spark
        self.read = read

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Tables:
        """Open a warehouse directory or a directory of `<name>.parquet` tables.

        A warehouse contains the logs and the control table, and optionally the question bank.
        """
        logs = LogStore(spark, f"{folder}/logs")

        def read_table(name: str) -> DataFrame:
            if name in logs:
                return logs.read(name)
            if name == "sync_config" and logs.control():
                return logs.control_table()
            return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            )

        return cls(spark, read_table)

    def current(self, name: str) -> DataFrame:
        """Return the latest version of each entity, including soft-deleted ones."""
        return latest_snapshot(self.read(name))

    def ids(self, name: str) -> DataFrame:
        """Return a history table's distinct ids. Ids are never removed, so all are current."""
        return self.read(name).select("id").distinct()
