"""Node and edge schemas, and the mapping from source rows to graph elements.

Each property is a separate string column, null where a node or edge lacks it, so scans read only
the properties they use. `key` is derived from the label and all properties; `id` is an ordinary
property and need not be unique.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from logweave.functions.sql_text import (
    NULL_STRING,
    fill_default,
    fingerprint,
    string_literal,
    quoted,
)
from logweave.operators.shaping import drop_null_rows, create_empty_df, union_all


def _layout(*names: str) -> StructType:
    return StructType(
        [
            StructField(name, BinaryType() if name.endswith("key") else StringType())
            for name in names
        ]
    )


NODE_BASE_COLUMNS = ("label", "key")
EDGE_BASE_COLUMNS = (
    "type",
    "key",
    "src_label",
    "src_key",
    "src_id",
    "dst_label",
    "dst_key",
    "dst_id",
)
NODE_SCHEMA = _layout(*NODE_BASE_COLUMNS, "id")
EDGE_SCHEMA = _layout(*EDGE_BASE_COLUMNS)


class Endpoint(NamedTuple):
    """The column names or SQL expressions that identify an edge's source or target node."""

    label: str
    key: str
    id: str


SOURCE = Endpoint("src_label", "src_key", "src_id")
TARGET = Endpoint("dst_label", "dst_key", "dst_id")


@dataclass(frozen=True)
class ElementSchema:
    """A node label or edge type, with a mapping from each property to its source string column.

    A property without an entry in `defaults` is required, because a merge cannot match on null.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if reserved := self.columns.keys() & {*NODE_BASE_COLUMNS, *EDGE_BASE_COLUMNS}:
            raise ValueError(
                f"{self.name} cannot have properties named {sorted(reserved)}"
            )

    @property
    def required(self) -> list[str]:
        return [
            column for name, column in self.columns.items() if name not in self.defaults
        ]

    def complete(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null in any required column."""
        return drop_null_rows(df, self.required)

    def properties(self) -> dict[str, str]:
        """Return the SQL expression for each property."""
        return {
            name: fill_default(quoted(column), self.defaults.get(name))
            for name, column in self.columns.items()
        }

    def node(self, *key_parts: str) -> dict[str, str]:
        """Return a node projection for `fan_out`. String expressions in `key_parts` distinguish duplicates."""
        return {
            "label": string_literal(self.name),
            "key": self._key(key_parts),
            **self.properties(),
        }

    def end(self) -> Endpoint:
        """Return the node derived from a row as an edge endpoint, which needs no lookup."""
        return Endpoint(
            string_literal(self.name),
            self._key(()),
            self.properties().get("id", NULL_STRING),
        )

    def edge(
        self, *key_parts: str, source: Endpoint = SOURCE, target: Endpoint = TARGET
    ) -> dict[str, str]:
        """Return an edge projection for `fan_out`.

        An edge's key is a direction-independent fingerprint followed by one byte for the direction.
        """
        endpoint_keys = f"{source.key}, {target.key}"
        undirected_key = self._key(
            (f"least({endpoint_keys})", f"greatest({endpoint_keys})", *key_parts)
        )
        key = (
            f"concat({undirected_key}, IF({source.key} <= {target.key}, X'00', X'01'))"
        )
        base_exprs = (string_literal(self.name), key, *source, *target)
        return {**dict(zip(EDGE_BASE_COLUMNS, base_exprs)), **self.properties()}

    def _key(self, key_parts: Sequence[str]) -> str:
        properties = dict(sorted(self.properties().items()))
        signature = string_literal(f"{self.name}({','.join(properties)})")
        return fingerprint(signature, *properties.values(), *key_parts)


class Graph(ABC):
    """A graph that can be read by label and by edge type."""

    spark: SparkSession

    @abstractmethod
    def labels(self) -> list[str]:
        """Return the labels that may have nodes."""

    @abstractmethod
    def edge_types(self) -> list[str]:
        """Return the types that may have edges."""

    @abstractmethod
    def nodes(self, *labels: str) -> DataFrame:
        """Return the nodes with any of these labels, or all nodes if none are given."""

    @abstractmethod
    def edges(self, *types: str) -> DataFrame:
        """Return the edges of these types, or all edges if none are given."""

    @property
    def run_number(self) -> int:
        """The number of the current load run, starting at 1."""
        return 1


LabeledFrame = tuple[Sequence[str], DataFrame]


@dataclass(frozen=True)
class GraphView(Graph):
    """An unmaterialized graph of DataFrames, each paired with the labels or edge types it contains."""

    spark: SparkSession
    node_pieces: Sequence[LabeledFrame] = ()
    edge_pieces: Sequence[LabeledFrame] = ()

    def labels(self) -> list[str]:
        return _distinct_names(self.node_pieces)

    def edge_types(self) -> list[str]:
        return _distinct_names(self.edge_pieces)

    def nodes(self, *labels: str) -> DataFrame:
        return self._select(self.node_pieces, "label", labels, NODE_SCHEMA)

    def edges(self, *types: str) -> DataFrame:
        return self._select(self.edge_pieces, "type", types, EDGE_SCHEMA)

    def _select(
        self,
        labeled_frames: Sequence[LabeledFrame],
        column: str,
        requested: Sequence[str],
        schema: StructType,
    ) -> DataFrame:
        selected = set(requested or _distinct_names(labeled_frames))
        dfs = [
            (
                df
                if selected.issuperset(names)
                else df.filter(col(column).isin(*requested))
            )
            for names, df in labeled_frames
            if selected.intersection(names)
        ]
        return union_all(dfs) if dfs else create_empty_df(self.spark, schema)


def _distinct_names(labeled_frames: Sequence[LabeledFrame]) -> list[str]:
    return list(dict.fromkeys(name for names, _ in labeled_frames for name in names))
