"""Entry points for running reports on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from logweave.graph.curriculum import prepare_bank_rows
from logweave.operators.overlap import find_overlapping_pairs
from logweave.operators.shaping import drop_null_rows
from logweave.operators.skew import find_hot_keys, filter_with_parent
from logweave.reports import coverage, learning, papers
from logweave.sources.scratch import save
from logweave.sources.tables import Tables


def marking_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teacher's monthly submission count, backlog and turnaround in days."""
    return papers.marking_turnaround(
        Tables.in_folder(spark, data_dir).current("users_papers")
    )


def _load_graded_attempts(tables: Tables) -> DataFrame:
    return learning.graded_attempts(
        tables.current("users_questions"), tables.current("questions")
    )


def question_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's difficulty statistics and most common wrong answer."""
    tables = Tables.in_folder(spark, data_dir)
    return learning.question_statistics(
        _load_graded_attempts(tables), tables.current("answers")
    )


def concept_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of possible points each user earned on each concept."""
    tables = Tables.in_folder(spark, data_dir)
    bank_rows = prepare_bank_rows(tables.read("question_bank"))
    return learning.concept_mastery(_load_graded_attempts(tables), bank_rows)


def practice_questions(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Recommend unattempted bank questions from each user's weakest concept."""
    tables = Tables.in_folder(spark, data_dir)
    bank_rows = prepare_bank_rows(tables.read("question_bank"))
    attempts = save(
        tables.current("users_questions").select("user_id", "question_id", "score")
    )
    graded = learning.graded_attempts(attempts.rows, tables.current("questions"))
    mastery = learning.concept_mastery(graded, bank_rows)
    return learning.practice_questions(mastery, bank_rows, attempts.rows, count)


def curriculum_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concepts, bank questions and attempts under each textbook, chapter and subchapter."""
    tables = Tables.in_folder(spark, data_dir)
    bank_rows = prepare_bank_rows(tables.read("question_bank"))
    return coverage.curriculum_coverage(bank_rows, tables.current("users_questions"))
