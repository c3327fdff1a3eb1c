"""Reports on paper attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, datediff, desc, expr, trunc, when

from logweave.functions.values import truncate_to_day
from logweave.operators.ordered import SlicedWindow, sum_before
from logweave.operators.overlap import find_nearest_owners
from logweave.operators.ranking import top_per_group
from logweave.operators.skew import HotKeys, lookup


def paper_results(
    papers: DataFrame, attempts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return each paper's attempt and user counts and score statistics, with an exact median.

    `hot_keys` holds the skewed `paper_id` values. The median is computed from a cumulative count
    over the distinct scores, so no single task holds all the attempts for a popular paper.
    """
    totals = attempts.groupBy("paper_id").agg(
        expr("count(*) AS attempts"),
        expr("count(DISTINCT user_id) AS takers"),
        expr("count(score) AS scored"),
        expr("CAST(sum(score) AS DOUBLE) / nullif(count(score), 0) AS mean_score"),
        expr("max(score) AS best_score"),
    )
    histogram = (
        attempts.filter("score IS NOT NULL").groupBy("paper_id", "score").count()
    )
    scaled_score = expr("rint(CAST(score AS DOUBLE) * 100)")
    score_window = SlicedWindow("paper_id", ["score"], scaled_score, hot_keys)
    cumulative_counts = score_window.scan(histogram, below=sum_before("count"))
    medians = (
        lookup(cumulative_counts, totals.select("paper_id", "scored"), "paper_id")
        .filter("scored BETWEEN 2 * below AND 2 * (below + count)")
        .groupBy("paper_id")
        .agg(expr("avg(CAST(score AS DOUBLE)) AS median_score"))
    )
    paper_names = papers.selectExpr("id AS paper_id", "description AS name")
    count_columns = ["attempts", "takers", "scored"]
    return (
        paper_names.join(totals, "paper_id", "left")
        .join(medians, "paper_id", "left")
        .fillna(0, count_columns)
        .select(
            "paper_id",
            "name",
            *count_columns,
            "mean_score",
            "median_score",
            "best_score",
        )
    )


def school_top_users(
    memberships: DataFrame, attempts: DataFrame, count: int
) -> DataFrame:
    """Return each school's top `count` users, ranked by the sum of their best score per paper."""
    by_user_paper = attempts.filter("score IS NOT NULL").groupBy("user_id", "paper_id")
    totals = (
        by_user_paper.agg(expr("max(score) AS best"))
        .groupBy("user_id")
        .agg(expr("count(*) AS papers"), expr("sum(best) AS total"))
    )
    members = lookup(
        memberships.select("school_id", "user_id").distinct(), totals, "user_id"
    )
    top_users = top_per_group(
        members, ["school_id"], [desc("total"), "user_id"], count, "place"
    )
    return top_users.select("school_id", "place", "user_id", "papers", "total")


def co_taken_papers(paper_users: DataFrame, min_users: int, count: int) -> DataFrame:
    """For each paper, return the top `count` papers by shared users (at least `min_users`)."""
    neighbors = find_nearest_owners(
        paper_users.select("paper_id", "user_id"), min_users, count
    )
    return neighbors.selectExpr(
        "owner AS paper_id",
        "place",
        "other AS other_paper_id",
        "shared",
        "shared / size AS share",
    )


def answers_without_takes(
    answers: DataFrame, questions: DataFrame, takes: DataFrame
) -> DataFrame:
    """Return user-paper pairs linked by `answers` and `compose` edges but no `takes` edge."""
    counts = answers.groupBy("user_id", "question_id").count()
    joined = lookup(
        counts, questions.selectExpr("id AS question_id", "paper_id"), "question_id"
    )
    join_keys = ["user_id", "paper_id"]
    per_paper = joined.groupBy(*join_keys).agg(
        expr("sum(count) AS answers"), expr("count(*) AS questions")
    )
    return per_paper.join(takes.select(*join_keys).distinct(), join_keys, "left_anti")


def marking_turnaround(attempts: DataFrame) -> DataFrame:
    """Return each teacher's monthly submission count, backlog and turnaround in days.

    Negative delays are treated as clock errors and excluded from the turnaround statistics.
    """
    delay_days = datediff(
        truncate_to_day("corrected_at"), truncate_to_day("submited_at")
    )
    valid_delay = when(delay_days >= 0, delay_days)
    month = trunc(truncate_to_day("submited_at"), "month").alias("month")
    return (
        attempts.filter("submited_at IS NOT NULL")
        .groupBy("teacher_id", month)
        .agg(
            expr("count(*) AS submitted"),
            expr("count_if(corrected_at IS NULL) AS waiting"),
            avg(valid_delay).alias("mean_days"),
            F.max(valid_delay).alias("max_days"),
        )
    )
