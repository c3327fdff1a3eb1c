"""Sinks for Cypher requests: a live graph database or an outbox directory.

Each request is a row with a `statement`, a JSON array `rows` bound to the `$rows` parameter, the
array length `size`, and the `name` of the node label or edge type.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, rtrim, struct, to_json

from logweave.sources.bolt import Connection, RequestSender
from logweave.sources.files import Folder
from logweave.sources.scratch import save

_RECEIPT_SCHEMA = "name string, size long"


class DeliveryTarget(Protocol):
    """The sink for one delivery. Deliveries to the same database have the same `name`."""

    name: str

    def send(self, phase: str, requests_df: DataFrame) -> DataFrame:
        """Send all requests for a phase and return the `name` and `size` of each."""


class Outbox:
    """A file-based sink for a database that the cluster cannot reach.

    Each line of `delivery=<number>/phase=<name>/part-*` is a JSON object with a `statement` and its
    `parameters`. Directories sort in the required replay order. Spark's native writer produces the
    files, with parallelism that scales with the graph and an optional `compression` such as 'gzip'.
    """

    def __init__(self, spark: SparkSession, path: str, compression: str = "none"):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._compression = compression
        self.name = self._folder.uri().rstrip("/")
        delivery_dirs = [
            name for name in self._folder.names() if name.startswith("delivery=")
        ]
        self.delivery = 1 + max(
            (int(name.partition("=")[2]) for name in delivery_dirs), default=0
        )

    def send(self, phase: str, requests_df: DataFrame) -> DataFrame:
        path = f"{self._folder.path}/delivery={self.delivery:06d}/phase={phase}"
        json_prefix = rtrim(to_json(struct("name", "size", "statement")), lit("}"))
        json_line = concat(
            json_prefix, lit(',"parameters":{"rows":'), "rows", lit("}}")
        )
        requests_df.select(json_line).write.text(path, compression=self._compression)
        return self._spark.read.schema(_RECEIPT_SCHEMA).json(path)


@dataclass(frozen=True)
class LiveDatabase:
    """A sink that writes directly to a database over at most `connections` concurrent connections."""

    name: str
    connect: Callable[[], Connection]
    connections: int = 8

    def send(self, phase: str, requests_df: DataFrame) -> DataFrame:
        repartitioned_df = requests_df.repartition(
            self.connections, "statement", "rows"
        )
        return save(
            repartitioned_df.mapInArrow(RequestSender(self.connect), _RECEIPT_SCHEMA)
        ).rows
