"""Node embeddings from random projection and neighbor averaging (FastRP; Chen et al., 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sqrt

from logweave.algorithms.links import both_ways
from logweave.graph.model import Graph
from logweave.operators.grid import GridPartitioner
from logweave.operators.shaping import drop_null_rows, union_all
from logweave.operators.skew import lookup
from logweave.sources.scratch import save

# Vectors are shuffled in fixed point (multiples of 1 / _UNIT), which compresses well and makes
# sums independent of order.
_UNIT = 1 << 22


def build_embedding_edges(graph: Graph) -> DataFrame:
    """Build the edge list, as pairs of node keys, used to embed the platform's graph.

    Random concept edges would only add noise, so they are excluded. Instead, each bank question is
    linked to the exam question with the same id, and its concept is linked directly to that exam
    question and to the users who answered it. Without these shortcut edges the curriculum forms a
    separate cluster.
    """
    edges = graph.edges().filter("type != 'has_concept'").select("src_key", "dst_key")
    exam_questions = graph.edges("compose").selectExpr(
        "src_id AS id", "src_key AS question"
    )
    bank_questions = graph.edges("questions").select("src_key", "dst_key", "dst_id")
    matched_questions = lookup(
        bank_questions.toDF("concept", "twin", "id"), exam_questions.distinct(), "id"
    )
    question_concepts = matched_questions.select("question", "concept").distinct()
    answers = graph.edges("answers").selectExpr(
        "src_key AS learner", "dst_key AS question"
    )
    learner_concepts = lookup(answers, question_concepts, "question").select(
        "learner", "concept"
    )
    shortcut_edges = (
        matched_questions.select("question", "twin"),
        question_concepts,
        learner_concepts,
    )
    return union_all(df.toDF("src", "dst") for df in (edges, *shortcut_edges))


def embed_nodes(
    nodes: DataFrame, edges: DataFrame, size: int = 32, passes: int = 6, seed: int = 0
) -> DataFrame:
    """Compute a unit-length `embedding` per `node`, such that nodes a few hops apart are similar.

    Each node starts with a random vector, which every pass replaces with the sum of its own and its
    neighbors' vectors. Vectors are scaled by 1 / sqrt(degree) so that high-degree nodes do not
    collapse all embeddings to one point. Isolated nodes keep their random vector.
    """
    dims = [f"x{i}" for i in range(size)]
    norm = expr(
        f"sqrt(greatest(1D, {' + '.join(f'1D * {dim} * {dim}' for dim in dims)}))"
    )
    pack_expr = f"array({', '.join(f'int({dim} * scale)' for dim in dims)}) AS vector"
    unpack_exprs = [f"bigint(vector[{i}]) AS {dim}" for i, dim in enumerate(dims)]

    def normalize_and_pack(sums: DataFrame) -> DataFrame:
        scaled = sums.withColumn("scale", _UNIT / (norm * sqrt("degree")))
        return scaled.selectExpr("src", "reach", pack_expr)

    self_loops = nodes.selectExpr("node AS src", "node AS dst")
    canonical_endpoints = ("least(src, dst) AS src", "greatest(src, dst) AS dst")
    valid_edges = drop_null_rows(union_all([edges, self_loops]), ["src", "dst"])
    unique_edges = save(
        valid_edges.selectExpr(*canonical_endpoints).distinct(),
        nodes=expr("count_if(src = dst)"),
    )
    symmetric_edges = both_ways(unique_edges.rows.filter("src != dst")).union(
        unique_edges.rows.filter("src = dst")
    )
    grid = GridPartitioner.sized(
        nodes.sparkSession,
        ("src", "dst"),
        unique_edges.count,
        unique_edges.metrics["nodes"],
        size,
    )
    # Edges are symmetric, so a node receives from the same grid bands that it sends to.
    node_aggs = (expr("count(*) AS degree"), grid.reach("dst"))
    receiver = col("dst").alias("src")
    random_exprs = [f"xxhash64({seed:d}, '{dim}', src) AS {dim}" for dim in dims]
    sum_aggs = [expr(f"sum({dim}) AS {dim}") for dim in dims]
    with grid.holding(symmetric_edges) as partitioned_edges:
        vectors = save(
            normalize_and_pack(
                partitioned_edges.groupBy(receiver)
                .agg(*node_aggs)
                .selectExpr("*", *random_exprs)
            )
        )
        for _ in range(passes):
            messages = grid.attach(partitioned_edges, vectors.rows, "src").selectExpr(
                "src", "dst", *unpack_exprs
            )
            previous_vectors, vectors = vectors, save(
                normalize_and_pack(
                    messages.groupBy(receiver).agg(*node_aggs, *sum_aggs)
                )
            )
            previous_vectors.discard()
    unique_edges.discard()
    unit_vector_sql = ", ".join(f"float({dim} / length)" for dim in dims)
    with_norm = vectors.rows.selectExpr("src", *unpack_exprs).withColumn("length", norm)
    return with_norm.selectExpr("src AS node", f"array({unit_vector_sql}) AS embedding")
