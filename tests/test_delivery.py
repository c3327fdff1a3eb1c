import gzip
import json
import re
import sys
from unittest.mock import MagicMock, Mock
from uuid import uuid4

import pyarrow as pa
import pytest

from logweave.graph import queries
from logweave.graph.build import load_graph
from logweave.graph.delivery import export_graph, batch_requests
from logweave.graph.loads import SourceTables, resolve_loads
from logweave.graph.model import EDGE_BASE_COLUMNS, NODE_BASE_COLUMNS
from logweave.graph.shapes import LOOKUP_INDEXES
from logweave.graph.stored import StoredGraph
from logweave.plans.graph_task import build_scratch_graph
from logweave.plans.sql import GRAPH_REBUILD
from logweave.sources.bolt import Bolt, RequestSender
from logweave.sources.graph_database import LiveDatabase, Outbox
from logweave.sources.tables import Tables
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted,
    settings,
    fetch_sql_rows,
)


def _replay_outbox(outbox_dir):
    """Apply each request twice, in path order, to a simulated database. Edges need both endpoints."""
    indexes, nodes, edges = set(), {}, {}
    lines = [
        line
        for file in sorted(outbox_dir.glob("*/*/part-*"))
        for line in file.open(newline="\n")
    ]
    for request in (json.loads(line) for line in lines for _ in range(2)):
        identifiers = re.findall("`(.*?)`", request["statement"])
        if "DETACH DELETE" in request["statement"]:
            nodes, edges = {}, {}
        if request["statement"].startswith("CREATE"):
            assert not nodes or tuple(identifiers) in indexes
            indexes.add(tuple(identifiers))
        for row in request["parameters"]["rows"]:
            if len(identifiers) == 1:
                nodes[identifiers[0], row["key"]] = row["properties"]
            elif (identifiers[0], row["src_key"]) in nodes and (
                identifiers[1],
                row["dst_key"],
            ) in nodes:
                edges[identifiers[2], row["key"]] = row["properties"]
    return indexes, nodes, edges


def _properties_by_key(elements_df, base_columns):
    return {
        (row[base_columns[0]], row.key.hex().upper()): {
            name: value
            for name, value in row.asDict().items()
            if name not in base_columns and value is not None
        }
        for row in elements_df.collect()
    }


def test_exported_requests_rebuild_graph_idempotently(spark, odd_dir, tmp_path):
    graph = build_scratch_graph(
        Tables.in_folder(spark, odd_dir), "users_questions", "question_bank"
    )
    for _ in range(2):
        export_graph(graph, Outbox(spark, str(tmp_path)), LOOKUP_INDEXES, batch_rows=7)
    indexes, nodes, edges = _replay_outbox(tmp_path)
    assert {
        ("User", "id"),
        ("Concept", "name"),
        ("Question", "id", "question_type"),
    } <= indexes
    assert nodes == _properties_by_key(graph.nodes(), NODE_BASE_COLUMNS)
    assert edges == _properties_by_key(graph.edges(), EDGE_BASE_COLUMNS)


def test_only_first_export_after_rebuild_clears_target(spark, tmp_path):
    def export_and_get_names(name, rebuild):
        graph = StoredGraph(spark, str(tmp_path / "graph"))
        if rebuild:
            graph.reset()
        tags_df = make_df(spark, "id long, name string", (1, name))
        load_graph(graph, SourceTables(lambda _: tags_df), resolve_loads("tags"))
        export_graph(graph, Outbox(spark, str(tmp_path / "outbox")), LOOKUP_INDEXES)
        return sorted(
            node["name"] for node in _replay_outbox(tmp_path / "outbox")[1].values()
        )

    assert export_and_get_names("a", rebuild=False) == ["a"]
    assert export_and_get_names("b", rebuild=True) == ["b"]
    assert export_and_get_names("c", rebuild=False) == ["b", "c"]
    assert [path.parent.name for path in tmp_path.glob("outbox/*/*empty")] == [
        "delivery=000002"
    ]


def test_delivered_counts_match_graph_totals(spark, odd_dir):
    delivered_counts = collect_sorted(
        queries.graph_database_write(spark, odd_dir), "kind", "name", "delivered"
    )
    assert delivered_counts == fetch_sql_rows(
        f"FROM ({GRAPH_REBUILD}) WHERE total > 0", odd_dir
    )


def test_outbox_compression_preserves_requests_and_reduces_size(spark, tmp_path):
    elements_df = spark.range(900).selectExpr(
        "'Tag' name", "'S' statement", "to_json(struct(id)) row"
    )
    file_contents = []
    for compression in ("none", "gzip"):
        outbox = Outbox(spark, str(tmp_path / compression), compression)
        assert collect_sorted(
            outbox.send("nodes", batch_requests(elements_df).coalesce(1))
        ) == [("Tag", 900)]
        file_contents += [
            file.read_bytes() for file in tmp_path.glob(f"{compression}/*/*/part-*")
        ]
    uncompressed, compressed = file_contents
    assert gzip.decompress(compressed) == uncompressed and 3 * len(compressed) < len(
        uncompressed
    )


def test_batches_respect_row_and_size_limits(spark):
    rows = [
        ("Tag", "S", json.dumps(text)) for text in ("a", "b", "c", "long" * 50, "z")
    ]
    batches_df = batch_requests(
        make_df(spark, "name string, statement string, row string", *rows), 3, 100
    )
    assert [
        json.loads(payload) for (payload,) in collect_sorted(batches_df, "rows")
    ] == [["a", "b", "c"], ["long" * 50], ["z"]]


def test_single_statement_is_batched_across_all_partitions_without_python_udfs(spark):
    elements_df = spark.range(20_000).selectExpr(
        "'Tag' name", "'S' statement", "string(id) AS row"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        partition_ids_df = batch_requests(elements_df, batch_rows=10).selectExpr(
            "spark_partition_id()"
        )
        assert len(set(partition_ids_df.collect())) == 8
    assert not re.search("Python|Arrow", get_physical_plan(partition_ids_df))


def test_tasks_send_whole_batches_to_live_database(spark, tmp_path):
    class RecordingConnection:
        def run(self, statement, rows):
            (tmp_path / uuid4().hex).write_text(json.dumps(rows))

        def close(self):
            pass

    elements_df = spark.range(10).selectExpr(
        "'Tag' name", "'S' statement", "string(id) AS row"
    )
    sent_counts_df = LiveDatabase("recorder", RecordingConnection, 2).send(
        "nodes", batch_requests(elements_df, 4)
    )
    assert collect_sorted(sent_counts_df) == [("Tag", 2), ("Tag", 4), ("Tag", 4)]
    sent_batches = sorted(json.loads(file.read_text()) for file in tmp_path.iterdir())
    assert sent_batches == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]


def test_sender_retries_batch_and_raises_on_persistent_failure():
    def send(connection):
        request = {"name": "Tag", "size": 1, "statement": "S", "rows": '["a"]'}
        sender = RequestSender(lambda: connection, retry_waits=[0, 0])
        return [
            batch["size"][0].as_py()
            for batch in sender([pa.RecordBatch.from_pylist([request])])
        ]

    assert send(Mock(**{"run.side_effect": [TimeoutError, ConnectionError, None]})) == [
        1
    ]
    failing_connection = Mock(**{"run.side_effect": ConnectionError})
    with pytest.raises(ConnectionError):
        send(failing_connection)
    failing_connection.close.assert_called_once()


def test_bolt_connection_passes_rows_as_parameters(monkeypatch):
    mock_neo4j = MagicMock()
    monkeypatch.setitem(sys.modules, "neo4j", mock_neo4j)
    # The address and credentials are dummy values.
    connection = Bolt("bolt://graph.example.org", "loader", "not-a-password")
    connection.run("S", [{"key": "1"}])
    name, args, _ = mock_neo4j.mock_calls[-1]
    assert name.endswith("execute_query") and args == ("S", {"rows": [{"key": "1"}]})
    connection.run("T", [])
    assert any(
        "session" in name and call_args == ("T",)
        for name, call_args, _ in mock_neo4j.mock_calls
    )
