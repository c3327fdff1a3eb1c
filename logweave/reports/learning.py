"""Reports on user performance by question and concept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from logweave.operators.ranking import top_per_group
from logweave.operators.shaping import drop_null_rows, fan_out
from logweave.operators.skew import lookup, shuffled_lookup
from logweave.operators.unseen import top_unseen_items
from logweave.sources.scratch import save


def graded_attempts(attempts: DataFrame, questions: DataFrame) -> DataFrame:
    """Return scored attempts at questions worth points, adding `full_mark` and `is_right`."""
    full_marks = questions.filter("score > 0").selectExpr(
        "id AS question_id", "score AS full_mark"
    )
    scored = drop_null_rows(attempts, ["user_id", "score"])
    graded = shuffled_lookup(scored, full_marks, "question_id")
    return graded.withColumn("is_right", expr("score >= full_mark"))


def question_statistics(graded: DataFrame, answers: DataFrame) -> DataFrame:
    """Return each question's attempt and user counts, accuracy and most common wrong answer.

    Attempts are scanned once and aggregated by user and by wrong answer in the same shuffle.
    """
    joined = lookup(
        graded, answers.selectExpr("id AS answer_id", "writing"), "answer_id", "left"
    )
    common = {"question_id": "question_id", "is_right": "is_right"}
    exploded = fan_out(
        joined,
        {**common, "user_id": "user_id"},
        {**common, "user_id": "bigint(NULL)", "wrong": "IF(is_right, NULL, writing)"},
    )
    counts = (
        exploded.filter("user_id IS NOT NULL OR wrong IS NOT NULL")
        .groupBy("question_id", "user_id", "wrong")
        .agg(expr("count(*) AS attempts"), expr("count_if(is_right) AS right_attempts"))
    )
    totals = counts.groupBy("question_id").agg(
        expr("sum(attempts) FILTER (WHERE wrong IS NULL) AS attempts"),
        expr("count(user_id) AS takers"),
        expr("sum(right_attempts) AS right_attempts"),
        expr(
            "min(struct(-attempts AS rank, wrong)) FILTER (WHERE wrong IS NOT NULL) AS top"
        ),
    )
    return totals.selectExpr(
        "question_id",
        "attempts",
        "takers",
        "right_attempts / attempts AS right_share",
        "top.wrong AS common_wrong",
        "coalesce(-top.rank, 0) AS common_wrong_count",
    )


def concept_questions(bank_rows: DataFrame) -> DataFrame:
    """Return the distinct (`concept`, `bank_id`) pairs in the question bank."""
    return bank_rows.selectExpr(
        "knowledge_point AS concept", "id AS bank_id"
    ).distinct()


def concept_mastery(graded: DataFrame, bank_rows: DataFrame) -> DataFrame:
    """Return earned points, possible points and their ratio for each user and concept."""
    per_question = graded.groupBy(
        "user_id", expr("CAST(question_id AS STRING) AS bank_id")
    ).agg(
        expr("count(*) AS attempts"),
        expr("sum(score) AS earned"),
        expr("sum(full_mark) AS possible"),
    )
    return (
        lookup(per_question, concept_questions(bank_rows), "bank_id")
        .groupBy("user_id", "concept")
        .agg(*(F.sum(name).alias(name) for name in ("attempts", "earned", "possible")))
        .withColumn("mastery", expr("earned / possible"))
    )


def practice_questions(
    mastery: DataFrame, bank_rows: DataFrame, attempts: DataFrame, count: int
) -> DataFrame:
    """Return the first `count` unattempted bank questions from each user's weakest concept."""
    weakest_concepts = top_per_group(mastery, ["user_id"], ["mastery", "concept"])
    attempted = drop_null_rows(attempts, ["user_id", "question_id"]).selectExpr(
        "user_id AS reader", "CAST(question_id AS STRING) AS item"
    )
    recommendations = top_unseen_items(
        items=concept_questions(bank_rows).toDF("list", "item"),
        order=["item"],
        readers=save(
            weakest_concepts.selectExpr("user_id AS reader", "concept AS list")
        ).rows,
        seen=attempted,
        count=count,
    )
    return recommendations.selectExpr(
        "reader AS user_id", "place", "list AS concept", "item AS question_id"
    )
