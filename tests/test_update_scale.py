"""Tests for shuffle volume, skew handling and export compression in incremental graph updates."""

import gzip

import pytest

from logweave.graph.loads import EdgeLoad, SourceTables, resolve_loads
from logweave.graph.model import GraphView, ElementSchema
from logweave.operators.shaping import fan_out
from logweave.plans.graph_task import GraphTask, Warehouse
from logweave.sources.scratch import save
from logweave.sources.tables import Tables
from tests.support import make_df, collect_sorted, rows_shuffled, settings

KNOWS_EDGE_LOAD = EdgeLoad(
    "knows", ElementSchema("knows", {"id": "id"}), ("N", "a"), ("N", "b"), needs=()
)


def get_new_edges_for_half_loaded_graph(spark, num_rows, target_expr):
    """Return the edges added by loading `num_rows` rows when those with even IDs are already stored."""
    ids_df = spark.range(10).selectExpr("string(id) AS id")
    nodes = [
        (["N"], save(fan_out(ids_df, ElementSchema("N", {"id": "id"}).node())).rows)
    ]
    source_df = spark.range(num_rows).selectExpr(
        "id", "id % 7 AS a", f"{target_expr} AS b"
    )
    even_id_tables = SourceTables(
        lambda _: source_df.filter("id % 2 = 0"), snapshots=True
    )
    edges = [
        (
            ["knows"],
            save(
                KNOWS_EDGE_LOAD.additions(GraphView(spark, nodes), even_id_tables).edges
            ).rows,
        )
    ]
    return KNOWS_EDGE_LOAD.additions(
        GraphView(spark, nodes, edges), SourceTables(lambda _: source_df, True)
    ).edges


def test_merge_with_stored_edges_does_not_reshuffle_candidates(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        new_edges_df = get_new_edges_for_half_loaded_graph(spark, 2000, "id % 10")
        assert rows_shuffled(new_edges_df) <= 2 * 2000 + 1000 + 2 * 10
    assert sorted(int(row.id) for row in new_edges_df.collect()) == list(
        range(1, 2000, 2)
    )


@pytest.mark.usefixtures("every_key_is_hot")
def test_hot_key_edges_are_merged_across_multiple_partitions(spark):
    new_edges_df = get_new_edges_for_half_loaded_graph(spark, 200, "3").selectExpr(
        "int(id)", "spark_partition_id()"
    )
    ids, partition_ids = zip(*collect_sorted(new_edges_df))
    assert list(ids) == list(range(1, 200, 2)) and len(set(partition_ids)) > 2


def test_graph_task_compresses_exports(spark, tmp_path):
    tables = Tables(
        spark,
        lambda _: make_df(spark, "sync_id long, id long, name string", (1, 1, "pi")),
    )
    GraphTask("update", entity_loads=resolve_loads("tags")).run(
        Warehouse(spark, str(tmp_path)), tables
    )
    (part_file,) = tmp_path.glob("exports/tags/*/part-*")
    assert b",pi" in gzip.decompress(part_file.read_bytes())
