"""Approximate queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from logweave.functions.values import truncate_to_day
from logweave.operators.overlap import find_overlapping_pairs
from logweave.operators.shaping import drop_null_rows, union_all
from logweave.sources.scratch import save
from logweave.sources.tables import Tables

GRADE_BOUNDARIES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# Foreign key columns whose values become high-degree edge endpoints.
_EDGE_ENDS = {
    "users_questions": ("user_id", "question_id"),
    "users_papers": ("paper_id",),
    "school_users": ("school_id",),
    "taggings": ("tag_id",),
}
