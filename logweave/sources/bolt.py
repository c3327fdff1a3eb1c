"""Executor-side code for writing to a live graph database."""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Connection(Protocol):
    """Database connection interface for deliveries. Each task opens its own connection."""

    def run(self, statement: str, rows: Sequence[Mapping[str, Any]]) -> None:
        """Run a statement with `rows` bound to the `$rows` parameter."""

    def close(self) -> None: ...


class Bolt:
    """A Bolt connection. Requires this package's `bolt` extra on every executor."""

    def __init__(self, uri: str, user: str, password: str, database: str | None = None):
        try:
            from neo4j import GraphDatabase
        except ImportError as error:
            raise ImportError(
                "install logweave[bolt] to write to a live database"
            ) from error
        self._client = GraphDatabase.driver(uri, auth=(user, password))
        self._database = database

    def run(self, statement: str, rows: Sequence[Mapping[str, Any]]) -> None:
        if rows:
            self._client.execute_query(
                statement, {"rows": rows}, database_=self._database
            )
            return
        # A statement that commits its own batches cannot run inside a managed transaction.
        with self._client.session(database=self._database) as session:
            session.run(statement).consume()

    def close(self) -> None:
        self._client.close()


@dataclass(frozen=True)
class RequestSender:
    """Sends a partition's requests over one connection and yields their `name` and `size`."""

    connect: Callable[[], Connection]
    retry_waits: Sequence[float] = (1, 5, 25)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(self.connect()) as connection:
            for batch in batches:
                for statement, rows in zip(batch["statement"], batch["rows"]):
                    self._send(connection, statement.as_py(), json.loads(rows.as_py()))
                yield batch.select(["name", "size"])

    def _send(self, connection: Connection, statement: str, rows: list[dict]) -> None:
        for backoff_seconds in self.retry_waits:
            try:
                return connection.run(statement, rows)
            except (ConnectionError, TimeoutError):
                time.sleep(backoff_seconds)
        return connection.run(statement, rows)
