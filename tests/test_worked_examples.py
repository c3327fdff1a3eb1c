"""Tests for ties, boundary values and nulls in data quality checks, history queries and reports.

Expected results are computed by hand. All test data is synthetic.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from logweave.catalog import QUERIES
from logweave.graph.profile import graph_drift
from logweave.plans.graph_task import open_or_build_graph
from logweave.schemas import QUESTION_BANK_SCHEMA
from tests.support import collect_sorted, write_tables

MARCH_DATES = {day: datetime(2024, 3, day) for day in range(1, 10)}


def table(columns: str, *rows) -> list[dict]:
    """Build records in ingestion order, assigning sequential IDs if there is no id column."""
    return [
        {"id": n, **dict(zip(columns.split(), row))} for n, row in enumerate(rows, 1)
    ]


def bank(columns: str, *rows) -> list[dict]:
    defaults = dict.fromkeys(QUESTION_BANK_SCHEMA.names, "x")
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


USERS = table("email", *[("someone@example.org",)] * 3)
PAPERS = table("description", ("Algebra",), ("Untaken",))


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: collect_sorted(
        QUERIES[name](spark, write_tables(tmp_path, **tables))
    )


def test_reverted_value_starts_new_validity_period(run):
    users = table(
        "id name phone", (7, "a", "1"), (7, "a", "2"), (7, None, "2"), (7, "a", "2")
    )
    periods = [row[1:3] + row[4:7] for row in run("version_history", users=users)]
    assert periods == [(1, "a", 2, 1, 3), (2, None, 1, 3, 4), (3, "a", 1, 4, None)]


def test_late_versions_excludes_equal_and_null_timestamps(run):
    timestamps = [MARCH_DATES[5], MARCH_DATES[5], MARCH_DATES[2], None, MARCH_DATES[3]]
    late_versions = run(
        "late_versions", papers=table("id updated_at", *[(1, ts) for ts in timestamps])
    )
    assert [row[1:] for row in late_versions] == [
        (3, 1, MARCH_DATES[2], MARCH_DATES[5], False),
        (5, 1, MARCH_DATES[3], MARCH_DATES[5], True),
    ]


def test_late_arriving_version_overrides_newer_version_in_later_snapshots(run):
    versions = table(
        "id updated_at", (1, datetime(2024, 8, 1)), (1, datetime(2024, 7, 1))
    )
    snapshots = run("snapshot_as_of", users_papers=versions)
    assert [(row[0].month, row[2]) for row in snapshots] == [(7, 2), (10, 2), (1, 2)]


def test_score_uses_latest_version_as_of_attempt(run):
    questions = table(
        "id updated_at score",
        (1, MARCH_DATES[4], 5),
        (1, MARCH_DATES[4], 6),
        (1, MARCH_DATES[2], 3),
        (1, None, 9),
    )
    attempts = table(
        "question_id created_at",
        *[(1, MARCH_DATES[day]) for day in (1, 3, 4)],
        (2, None)
    )
    scores = run("scores_as_of_answer", questions=questions, users_questions=attempts)
    assert [row[4:] for row in scores] == [
        (None, None, 9),
        (3, 3, 9),
        (2, 6, 9),
        (None, None, None),
    ]


def test_foreign_key_check_ignores_null_parent_ids_and_corrected_rows(run):
    questions = table("id paper_id", (1, 9), (2, None), (3, 8), (3, 1))
    violations = run(
        "check_foreign_keys", papers=table("id", (1,), (None,)), questions=questions
    )
    assert violations == [("questions", "paper_id", 1, 1, "papers", 9)]


def test_dropped_rows_reports_first_matching_reason(run):
    questions = table(
        "id paper_id score", (1, 9, None), (2, 1, None), (None, 1, 0), (4, 1, 0)
    )
    reasons = [
        row[3] for row in run("dropped_rows", papers=PAPERS, questions=questions)
    ]
    assert reasons == ["no_paper", "no_score", "no_id"]


def test_hyphen_in_path_segment_causes_node_id_collision(run):
    bank_rows = bank(
        "textbook_version textbook chapter", *[("a-b", "c", "1")] * 2, ("a", "b-c", "2")
    )
    assert run("ambiguous_paths", question_bank=bank_rows) == [
        ("TextBook", "a-b-c", 2, 3)
    ]


def test_most_common_wrong_answer_breaks_ties_by_code_point(run):
    answers = table("writing", ("a",), ("B",), (None,))
    responses = [(1, 0, 1), (1, 1, 2), (2, 0, 3), (2, 0, 3), (2, 2, 1), (3, None, 1)]
    attempts = table(
        "question_id user_id score answer_id", *[(1, *row) for row in responses]
    )
    tables = {
        "questions": table("score", (2,)),
        "answers": answers,
        "users_questions": attempts,
    }
    assert run("question_statistics", **tables) == [(1, 5, 2, 0.2, "B", 1)]


def test_practice_questions_excludes_ungraded_attempts_and_compares_ids_as_strings(run):
    weak_concept_rows = [
        (question_id, "weak") for question_id in ("1", "01", "3", "10", "4", "5")
    ]
    suggestions = run(
        "practice_questions",
        question_bank=bank("id knowledge_point", ("2", "strong"), *weak_concept_rows),
        questions=table("score", (2,), (2,)),
        users_questions=table(
            "user_id question_id score", (1, 1, 0), (1, 2, 2), (1, 3, None)
        ),
    )
    assert suggestions == [
        (1, 1, "weak", "01"),
        (1, 2, "weak", "10"),
        (1, 3, "weak", "4"),
    ]


def test_coverage_counts_multi_concept_question_once_per_ancestor(run):
    concept_mappings = [("s", concept, "1") for concept in "abc"] + [
        ("s", "a", "2"),
        ("t", "c", "3"),
    ]
    coverage = run(
        "curriculum_coverage",
        question_bank=bank("subchapter knowledge_point id", *concept_mappings),
        users_questions=table("question_id", (1,), (1,), (2,)),
    )
    assert [row[1:] for row in coverage] == [
        ("x-x-x", 3, 3, 3),
        ("x-x-x-s", 3, 3, 3),
        ("x-x-x-t", 1, 2, 2),
        ("x-x", 3, 3, 3),
    ]


def test_marking_turnaround_uses_calendar_days_and_skips_negative_durations(run):
    late_evening = datetime(2024, 3, 2, 23, 59)
    intervals = [
        (late_evening, MARCH_DATES[3]),
        (MARCH_DATES[1], MARCH_DATES[5]),
        (MARCH_DATES[5], MARCH_DATES[1]),
        (MARCH_DATES[1], None),
    ]
    report = run(
        "marking_turnaround", users_papers=table("submited_at corrected_at", *intervals)
    )
    assert report == [(None, date(2024, 3, 1), 4, 1, 2.5, 4)]


def test_concept_in_two_subchapters_yields_two_paths_across_rows(run):
    bank_rows = bank("subchapter id", ("s", "1"), ("s", "1"), ("t", "2"))
    descendants = run("curriculum_descendants", question_bank=bank_rows)
    assert [
        (row[1], *row[4:]) for row in descendants if row[2:4] == ("Question", "1")
    ] == [
        ("x-x-x", 3, 2),
        ("x", 1, 1),
        ("x-x-x-s", 2, 1),
        ("x-x-x-t", 2, 1),
        ("x-x", 4, 2),
    ]


def test_mastery_counts_attempt_once_per_concept_and_can_exceed_one(run):
    mastery = run(
        "concept_mastery",
        question_bank=bank(
            "id knowledge_point", *[("1", "sums")] * 2, ("01", "no"), ("2", "sums")
        ),
        questions=table("score", (2,), (0,)),
        users_questions=table(
            "user_id question_id score", (1, 1, 4), (1, 1, 1), (1, 2, 1)
        ),
    )
    assert mastery == [(1, "sums", 2, 5, 4, 1.25)]


def test_soft_delete_cascades_to_descendants(run):
    attempts = [(1, None), (1, 1), (1, 2), (1, 9), (2, None)]
    active_rows = run(
        "live_snapshot",
        papers=table("id deleted_at", (1, None), (2, None), (2, MARCH_DATES[1])),
        questions=table("paper_id", (1,), (2,)),
        users_papers=table("paper_id", (1,), (2,)),
        users_questions=table("question_id users_paper_id", *attempts),
    )
    assert [row[0] for row in active_rows] == [1, 2]


SMALL_GRAPH_TABLES = {
    "users": USERS,
    "papers": PAPERS,
    "questions": table("paper_id score", (1, 2), (1, 2)),
    "answers": table("writing", ("a",)),
    "users_papers": table("user_id paper_id", (1, 1), (1, 1)),
    "users_questions": table(
        "user_id question_id answer_id",
        (1, 1, 1),
        (2, 1, 1),
        (2, 1, 1),
        (2, 2, 1),
        (3, 1, None),
    ),
}


def test_graph_schema_counts_parallel_edges_and_distinct_endpoints(run):
    assert run("graph_schema", **SMALL_GRAPH_TABLES) == [
        ("Question", "compose", "Paper", 2, 2, 1, 1, 2),
        ("User", "answers", "Question", 4, 2, 2, 3, 3),
        ("User", "takes", "Paper", 2, 1, 1, 2, 2),
    ]


def test_isolated_nodes_have_zero_degree(run):
    assert run("node_degrees", **SMALL_GRAPH_TABLES) == [
        ("Paper", "1", 0, 4),
        ("Paper", "2", 0, 0),
        ("Question", "1", 1, 3),
        ("Question", "2", 1, 1),
        ("User", "1", 3, 0),
        ("User", "2", 3, 0),
        ("User", "3", 0, 0),
    ]


def test_graph_drift_flags_renamed_user_node_and_incident_edges(spark, tmp_path):
    updated_tables = SMALL_GRAPH_TABLES | {
        "users": [*USERS, USERS[0] | {"name": "Ann"}]
    }
    old_graph, new_graph = (
        open_or_build_graph(
            spark, write_tables(tmp_path / name, **tables), "users_papers"
        )
        for name, tables in (("old", SMALL_GRAPH_TABLES), ("new", updated_tables))
    )
    assert collect_sorted(graph_drift(old_graph, new_graph)) == [
        ("edge", "takes", 0, 2, 2),
        ("node", "Paper", 2, 0, 0),
        ("node", "User", 2, 1, 1),
    ]


def test_attempt_totals_check_ignores_null_totals(run):
    stored_totals = table(
        "score answered_count", (3, 1), (None, None), (Decimal("0.5"), 0), (0, 2)
    )
    responses = [(1, 3, 1), (1, None, None), (2, 9, 1), (4, 0, 1)]
    question_attempts = table("users_paper_id score answer_id", *responses)
    assert run(
        "attempt_totals_check",
        users_papers=stored_totals,
        users_questions=question_attempts,
    ) == [(3, Decimal("0.5"), 0, 0, 0), (4, 0, 0, 2, 1)]


TAGS = table(
    "id name", (1, "a"), (2, "c"), (1, "b"), (1, "a"), (2, None), *[(None, "d")] * 2
)


def test_sync_drift_ignores_reverted_updates(run):
    assert run("sync_drift", tags=TAGS) == [("tags", 2, "name", "c", None)]


def test_uniqueness_check_ignores_null_ids_and_taggings(run):
    duplicates = run("check_unique", tags=TAGS, taggings=table("id", (1,), (1,)))
    assert duplicates == [("tags", "id", 1, 3, 1, 4), ("tags", "id", 2, 2, 2, 5)]


def test_log_profile_counts_all_null_ids_as_one_row(run):
    assert ("tags", 7, 3, 3, 4, 7) in run("log_profile", tags=TAGS)


def test_merge_key_check_only_flags_rows_that_reach_merge(run):
    violations = run(
        "check_merge_keys",
        users=table("email", ("",), (None,)),
        schools=table("name region", ("North", "N")),
        school_users=table("user_id school_id stage", (1, 1, 0), (2, 1, 0)),
        question_bank=bank("chapter problem", ("c", None), (None, None)),
    )
    assert violations == [
        ("question_bank", "x", "problem"),
        ("school_users", "1", "role,status"),
        ("users", "2", "email"),
    ]
