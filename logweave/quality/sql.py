"""DuckDB reference queries for the expected output of the data quality checks."""

from logweave.schemas import HISTORY_SCHEMAS
from logweave.sql import (
    BANK_CTES,
    CURRENT_CTES,
    ENTITY_CTES,
    TIMESTAMPED_TABLES,
    TABLES,
    union,
)

CHECK_UNIQUE = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value,
               count(*) AS row_count, min(sync_id) AS first_sync_id, max(sync_id) AS last_sync_id
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"""
    for table in TABLES
    for column in ("sync_id", "id")
    if (table, column) != ("taggings", "id")
)

CHECK_FOREIGN_KEYS = f"WITH {CURRENT_CTES}\n" + union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, sync_id, id,
               '{parent}' AS parent_table, {column} AS missing_id
        FROM cur_{table} c
        WHERE {column} IS NOT NULL AND NOT EXISTS (FROM cur_{parent} p WHERE p.id = c.{column})"""
    for table, column, parent in (
        ("questions", "paper_id", "papers"),
        ("users_questions", "user_id", "users"),
        ("users_questions", "question_id", "questions"),
        ("users_questions", "users_paper_id", "users_papers"),
        ("users_questions", "answer_id", "answers"),
        ("users_questions", "correction_id", "answers"),
        ("users_papers", "user_id", "users"),
        ("users_papers", "paper_id", "papers"),
        ("school_users", "school_id", "schools"),
        ("school_users", "user_id", "users"),
    )
)

# Merge input relation and required non-null columns for each table.
_MERGE_KEYS = {
    "users": ("cur_users", ("id", "email")),
    "schools": ("cur_schools", ("id", "name", "region")),
    "tags": ("cur_tags", ("id", "name")),
    "papers": ("cur_papers WHERE description IS NOT NULL", ("id",)),
    "questions": (
        "cur_questions WHERE score IS NOT NULL AND paper_id IN (SELECT id FROM paper_rows)",
        ("id",),
    ),
    "school_users": (
        "cur_school_users WHERE user_id IN (SELECT id FROM user_rows)"
        " AND school_id IN (SELECT id FROM school_rows)",
        ("role", "stage", "status"),
    ),
    "question_bank": (
        "question_bank WHERE textbook_version || textbook || chapter || subchapter IS NOT NULL",
        ("id", "knowledge_point", "problem", "question_type", "difficulty"),
    ),
}

_MERGED_ROWS = union(
    f"""SELECT '{table}' AS table_name, id::VARCHAR AS id,
               concat_ws(',', {", ".join(f"IF({c} IS NULL, '{c}', NULL)" for c in required_columns)})
                   AS null_columns
        FROM {relation}"""
    for table, (relation, required_columns) in _MERGE_KEYS.items()
)

CHECK_MERGE_KEYS = (
    f"WITH {ENTITY_CTES} SELECT * FROM ({_MERGED_ROWS}) WHERE null_columns != ''"
)

DROPPED_ROWS = f"""
WITH {ENTITY_CTES},
tested AS (
    SELECT 'questions' AS table_name, sync_id, id,
           CASE WHEN NOT EXISTS (FROM paper_rows p WHERE p.id = r.paper_id) THEN 'no_paper'
                WHEN score IS NULL THEN 'no_score'
                WHEN id IS NULL THEN 'no_id' END AS reason
    FROM cur_questions r
    UNION ALL
    SELECT 'users_papers', sync_id, id,
           CASE WHEN NOT EXISTS (FROM user_rows p WHERE p.id = r.user_id) THEN 'no_user'
                WHEN NOT EXISTS (FROM paper_rows p WHERE p.id = r.paper_id) THEN 'no_paper'
                WHEN id IS NULL THEN 'no_id' END
    FROM cur_users_papers r
    UNION ALL
    SELECT 'users_questions', sync_id, id,
           CASE WHEN NOT EXISTS (FROM answers p WHERE p.id = r.answer_id) THEN 'no_answer'
                WHEN NOT EXISTS (FROM user_rows p WHERE p.id = r.user_id) THEN 'no_user'
                WHEN NOT EXISTS (FROM question_rows p WHERE p.id = r.question_id) THEN 'no_question'
                WHEN id IS NULL THEN 'no_id' END
    FROM cur_users_questions r)
SELECT * FROM tested WHERE reason IS NOT NULL"""

QUESTION_ID_COLLISIONS = f"""
WITH {ENTITY_CTES}, {BANK_CTES},
holders AS (
    SELECT id::VARCHAR AS id, true AS exam FROM question_rows
    UNION ALL SELECT id, false FROM bank_questions)
SELECT id, count(*) FILTER (exam) AS exam_nodes, count(*) FILTER (NOT exam) AS bank_nodes,
       (SELECT count(*) FROM cur_users_questions WHERE question_id::VARCHAR = h.id) AS attempts
FROM holders h GROUP BY id HAVING count(*) > 1"""

AMBIGUOUS_PATHS = f"""
WITH {BANK_CTES},
named AS (
    SELECT 'TextBook' AS label, book AS name, [textbook_version, textbook] AS path FROM bank
    UNION ALL SELECT 'Chapter', unit, [textbook_version, textbook, chapter] FROM bank
    UNION ALL SELECT 'SubChapter', lesson, [textbook_version, textbook, chapter, subchapter]
    FROM bank)
SELECT label, name, count(DISTINCT path) AS paths, count(*) AS bank_rows
FROM named GROUP BY ALL HAVING paths > 1"""

ATTEMPT_TOTALS_CHECK = f"""
WITH {CURRENT_CTES}
SELECT p.id, p.score, coalesce(sum(q.score), 0)::BIGINT AS question_points,
       p.answered_count, count(q.answer_id) AS questions_answered
FROM cur_users_papers p LEFT JOIN cur_users_questions q ON q.users_paper_id = p.id
WHERE p.id IS NOT NULL
GROUP BY p.id, p.score, p.answered_count
HAVING p.score != question_points OR p.answered_count != questions_answered"""

_SOURCE_ROWS = union(
    f"""SELECT '{table}' AS target_table, sync_id, id, {table in TIMESTAMPED_TABLES} AS stamped,
               {"updated_at" if table in TIMESTAMPED_TABLES else "NULL"} AS updated_at
        FROM cur_{table}"""
    for table in TABLES
)

SYNC_BACKLOG = f"""
WITH {CURRENT_CTES},
tested AS (
    SELECT target_table, s.sync_id, s.id, s.id > last_id AS is_new,
           is_new OR (stamped AND (updated_at > last_fetch OR last_fetch IS NULL)) AS is_pending
    FROM sync_config LEFT JOIN ({_SOURCE_ROWS}) s USING (target_table))
SELECT target_table, count(*) FILTER (is_pending) AS pending, count(*) FILTER (is_new) AS new_ids,
       coalesce(max(id) FILTER (is_pending), 0) AS high_water
FROM tested GROUP BY target_table"""

_COLUMN_COUNTS = union(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name,
               {field.name.endswith("_at")} AS stamp, count({field.name}) AS filled,
               count(*) FILTER (NOT ends_with({field.name}::VARCHAR, ' 00:00:00')) AS timed
        FROM cur_{table}"""
    for table, schema in HISTORY_SCHEMAS.items()
    for field in schema[1:]
)

SYNC_COLUMN_LOSSES = f"""
WITH {CURRENT_CTES}
SELECT table_name, column_name, list_position(source_columns, column_name) AS position,
       CASE WHEN position IS NULL THEN 'unlisted'
            WHEN column_name = 'sign_in_count' THEN 'undeclared'
            WHEN stamp THEN 'cut' ELSE 'kept' END AS fate,
       filled, CASE fate WHEN 'cut' THEN timed WHEN 'kept' THEN 0 ELSE filled END AS lost
FROM ({_COLUMN_COUNTS}) JOIN sync_config ON source_table_name = table_name"""
