"""Tests for shuffle volume in each node embedding pass."""

from logweave.models import embeddings
from logweave.operators import grid
from tests.support import collect_sorted, rows_shuffled, settings, spy_on_saves


def test_shuffle_volume_per_pass_scales_with_nodes_not_edges(spark, monkeypatch):
    nodes_df = spark.range(200).toDF("node")
    edges_df = spark.range(10_000).selectExpr(
        "id div 100 AS src", "100 + id % 100 AS dst"
    )
    single_cell_embeddings = collect_sorted(
        embeddings.embed_nodes(nodes_df, edges_df, size=4, passes=2)
    )
    monkeypatch.setattr(grid, "MOST_VALUES_PER_BAND", 1400)
    shuffled_row_counts = spy_on_saves(monkeypatch, embeddings, rows_shuffled)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            collect_sorted(embeddings.embed_nodes(nodes_df, edges_df, size=4, passes=2))
            == single_cell_embeddings
        )
    assert max(shuffled_row_counts[1:]) <= 6 * 200
