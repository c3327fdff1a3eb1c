"""Export a graph to an external graph database."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    expr,
    floor,
    format_string,
    lit,
    octet_length,
    replace,
    row_number,
    struct,
    to_json,
)

from logweave.graph.model import EDGE_BASE_COLUMNS, NODE_BASE_COLUMNS
from logweave.graph.stored import StoredGraph
from logweave.operators.shaping import create_local_df
from logweave.sources.csv_files import string_schema
from logweave.sources.graph_database import DeliveryTarget

BATCH_ROWS = 5_000
BATCH_BYTES = 4_000_000
_BATCHES_PER_PARTITION = 20

_DELETE_ALL = "MATCH (n) CALL { WITH n DETACH DELETE n } IN TRANSACTIONS OF 10000 ROWS"
_MERGE_NODES = (
    "UNWIND $rows AS row MERGE (n:`%s` {key: row.key}) SET n += row.properties"
)
_MERGE_EDGES = (
    "UNWIND $rows AS row MATCH (a:`%s` {key: row.src_key}) MATCH (b:`%s` {key: row.dst_key}) "
    "MERGE (a)-[e:`%s` {key: row.key}]->(b) SET e += row.properties"
)


def export_graph(
    graph: StoredGraph,
    target: DeliveryTarget,
    indexes: Mapping[str, Sequence[Sequence[str]]],
    **batch_options,
) -> DataFrame:
    """Create the indexes, then write all nodes, then all edges.

    The first export to a target after a rebuild starts by deleting all of its nodes and edges; no
    other export deletes anything. Every statement is a parameterized upsert on the element's key,
    so a batch, a task or the whole export can be retried safely. `batch_options` is passed to
    `batch_requests`. Returns the counts of `batches` and `delivered` rows by `kind` and `name`.
    """

    def send_batches(phase: str, kind: str, elements: DataFrame) -> DataFrame:
        results = target.send(phase, batch_requests(elements, **batch_options))
        return results.groupBy(lit(kind).alias("kind"), "name").agg(
            expr("count(*) AS batches"), expr("sum(size) AS delivered")
        )

    store = graph.store
    checkpoint_key = f"delivered/{target.name}"
    was_rebuilt = store.note(checkpoint_key, 0) != store.generation
    if was_rebuilt:
        target.send("0-empty", _statement_requests(graph.spark, [_DELETE_ALL]))
    target.send(
        "1-indexes",
        _statement_requests(graph.spark, _index_statements(graph.labels(), indexes)),
    )
    node_stats = send_batches("2-nodes", "node", _node_requests(graph.nodes()))
    edge_stats = send_batches("3-edges", "edge", _edge_requests(graph.edges()))
    if was_rebuilt:
        store.commit(notes={checkpoint_key: store.generation})
    return node_stats.unionByName(edge_stats)


def batch_requests(
    elements: DataFrame, batch_rows: int = BATCH_ROWS, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Group elements (`name`, `statement` and a JSON `row`) into batched requests.

    A request has at most `batch_rows` rows and exceeds `batch_bytes` by at most one row. Each
    statement's rows are hash-partitioned into buckets (`lane`) of a few batches, which spreads out
    a high-degree node's edges. Each bucket is sorted so batches lock nodes in a consistent order.
    """
    num_buckets = ceil(count("*") / (batch_rows * _BATCHES_PER_PARTITION)).alias(
        "lanes"
    )
    # Small enough to broadcast: one row per label, or per edge type and pair of labels.
    bucket_counts = broadcast(elements.groupBy("statement").agg(num_buckets))
    bucketed_df = elements.join(bucket_counts, "statement").selectExpr(
        "*", "pmod(hash(row), lanes) AS lane"
    )
    window = Window.partitionBy("statement", "lane").orderBy("row")
    row_bytes = octet_length("row")
    batch_keys = {
        "by_rows": floor((row_number().over(window) - 1) / batch_rows),
        "by_bytes": floor((F.sum(row_bytes).over(window) - row_bytes) / batch_bytes),
    }
    batches = bucketed_df.withColumns(batch_keys).groupBy(
        "statement", "lane", "name", *batch_keys
    )
    return batches.agg(
        expr("count(*) AS size"),
        expr("'[' || array_join(sort_array(collect_list(row)), ',') || ']' AS rows"),
    ).drop("lane", *batch_keys)


def _statement_requests(spark: SparkSession, statements: Iterable[str]) -> DataFrame:
    records = ({"statement": statement} for statement in statements)
    df = create_local_df(spark, records, string_schema(["statement"]))
    return df.coalesce(1).selectExpr(
        "statement", "'' AS name", "0L AS size", "'[]' AS rows"
    )


def _index_statements(
    labels: Sequence[str], indexes: Mapping[str, Sequence[Sequence[str]]]
) -> Iterator[str]:
    def quote_identifier(name: str) -> str:
        return f"`{name.replace('`', '``')}`"

    for label in labels:
        yield f"CREATE CONSTRAINT IF NOT EXISTS FOR (n:{quote_identifier(label)}) REQUIRE n.key IS UNIQUE"
        for properties in indexes.get(label, ()):
            property_list = ", ".join(
                f"n.{quote_identifier(name)}" for name in properties
            )
            yield f"CREATE INDEX IF NOT EXISTS FOR (n:{quote_identifier(label)}) ON ({property_list})"


def _node_requests(nodes: DataFrame) -> DataFrame:
    columns = [
        "label",
        _format_statement(_MERGE_NODES, "label"),
        _element_to_json(nodes, NODE_BASE_COLUMNS, "key"),
    ]
    return nodes.select(*columns).toDF("name", "statement", "row")


def _edge_requests(edges: DataFrame) -> DataFrame:
    statement = _format_statement(_MERGE_EDGES, "src_label", "dst_label", "type")
    columns = [
        "type",
        statement,
        _element_to_json(edges, EDGE_BASE_COLUMNS, "src_key", "dst_key", "key"),
    ]
    return edges.select(*columns).toDF("name", "statement", "row")


def _format_statement(template: str, *columns: str) -> Column:
    """Escape labels and types and insert them into `template`, as they cannot be query parameters."""
    return format_string(
        template, *(replace(column, lit("`"), lit("``")) for column in columns)
    )


def _element_to_json(
    elements: DataFrame, base_columns: Sequence[str], *key_columns: str
) -> Column:
    """Serialize each element as JSON, omitting null properties."""
    properties = struct(
        *(name for name in elements.columns if name not in base_columns)
    )
    row = struct(
        *(F.hex(key).alias(key) for key in key_columns), properties.alias("properties")
    )
    return to_json(row, {"ignoreNullFields": "true"})
