"""Consistency checks for id collisions, ambiguous paths and mismatched totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from logweave.functions.sql_text import string_literal
from logweave.graph.curriculum import (
    NAME_COLUMN_BY_LABEL,
    PATH_COLUMNS,
    PATH_COLUMNS_BY_LABEL,
)
from logweave.graph.shapes import BANK_QUESTION
from logweave.operators.shaping import fan_out, union_all


def question_id_collisions(
    exam_questions: DataFrame, bank_rows: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return ids shared by multiple Question nodes and count the attempts that match them all."""
    bank_questions = (
        fan_out(bank_rows, BANK_QUESTION.node()).select("id", "key").distinct()
    )
    id_occurrences = [
        exam_questions.selectExpr("CAST(id AS STRING) AS id", "true AS exam"),
        bank_questions.selectExpr("id", "true AS bank"),
        attempts.selectExpr("CAST(question_id AS STRING) AS id", "true AS attempt"),
    ]
    counts = (
        union_all(id_occurrences)
        .groupBy("id")
        .agg(
            expr("count(exam) AS exam_nodes"),
            expr("count(bank) AS bank_nodes"),
            expr("count(attempt) AS attempts"),
        )
    )
    return counts.filter("exam_nodes + bank_nodes > 1")


def ambiguous_paths(bank_rows: DataFrame) -> DataFrame:
    """Return curriculum nodes where paths collide because a segment contains the separator."""
    path_counts = bank_rows.groupBy(
        *PATH_COLUMNS, *(NAME_COLUMN_BY_LABEL[label] for label in PATH_COLUMNS_BY_LABEL)
    ).count()
    projections = [
        {
            "label": string_literal(label),
            "name": NAME_COLUMN_BY_LABEL[label],
            "path": f"array({', '.join(path_columns)})",
            "lines": "count",
        }
        for label, path_columns in PATH_COLUMNS_BY_LABEL.items()
    ]
    nodes = fan_out(path_counts, *projections).groupBy("label", "name")
    counts = nodes.agg(
        expr("count(DISTINCT path) AS paths"), expr("sum(lines) AS bank_rows")
    )
    return counts.filter("paths > 1")


def attempt_total_mismatches(
    paper_attempts: DataFrame, question_attempts: DataFrame
) -> DataFrame:
    """Return paper attempts whose stored totals differ from their question-level aggregates."""
    question_totals = question_attempts.groupBy(col("users_paper_id").alias("id")).agg(
        expr("sum(score) AS question_points"),
        expr("count(answer_id) AS questions_answered"),
    )
    joined = paper_attempts.filter("id IS NOT NULL").join(question_totals, "id", "left")
    return (
        joined.fillna(0, ["question_points", "questions_answered"])
        .filter("score != question_points OR answered_count != questions_answered")
        .select(
            "id", "score", "question_points", "answered_count", "questions_answered"
        )
    )
