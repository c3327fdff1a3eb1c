"""Roll up concept, question and attempt counts through the curriculum hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from logweave.algorithms.closure import ancestors_by_level
from logweave.graph.curriculum import PATH_COLUMNS_BY_LABEL, build_hierarchy_edges
from logweave.graph.shapes import CONCEPT
from logweave.operators.skew import find_hot_keys, lookup, salted_join
from logweave.sources.scratch import save


def curriculum_coverage(bank_rows: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count the distinct concepts, question ids and their attempts under each curriculum path.

    A question may be reachable through many paths but must be counted once. Questions with the
    same concepts share the same ancestors, so they are pre-aggregated into bundles. This avoids
    replicating a large concept's questions for each of its parents.
    """
    edges = save(build_hierarchy_edges(bank_rows)).rows
    bundles = save(
        _build_question_bundles(edges.filter(col("label") == CONCEPT.name), attempts)
    ).rows
    ancestors = ancestors_by_level(edges, [*PATH_COLUMNS_BY_LABEL, CONCEPT.name])[
        CONCEPT.name
    ].selectExpr("ancestor_label AS label", "ancestor AS name", "descendant AS concept")
    hot_keys = find_hot_keys(bundles, "concept", fans_out=True)
    ancestor_bundles = salted_join(
        bundles, ancestors, "concept", hot_keys, spread="bundle"
    )
    node_keys = ["label", "name"]
    concept_counts = ancestors.groupBy(*node_keys).agg(expr("count(*) AS concepts"))
    question_counts = (
        ancestor_bundles.drop("concept")
        .distinct()
        .groupBy(*node_keys)
        .agg(
            expr("sum(question_ids) AS question_ids"), expr("sum(attempts) AS attempts")
        )
    )
    return concept_counts.join(question_counts, node_keys)


def _build_question_bundles(concept_edges: DataFrame, attempts: DataFrame) -> DataFrame:
    """Aggregate question and attempt counts by concept and bundle.

    A question with more than two concepts gets its own bundle.
    """
    attempt_counts = attempts.groupBy(
        expr("CAST(question_id AS STRING) AS child")
    ).count()
    bundle_key = expr(
        "struct(min(parent), max(parent), IF(count(*) > 2, child, NULL)) AS bundle"
    )
    questions = (
        concept_edges.groupBy("child")
        .agg(bundle_key)
        .join(attempt_counts, "child", "left")
    )
    return (
        lookup(concept_edges, questions, "child")
        .groupBy(col("parent").alias("concept"), "bundle")
        .agg(
            expr("count(*) AS question_ids"),
            expr("coalesce(sum(count), 0) AS attempts"),
        )
    )
