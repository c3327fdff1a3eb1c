"""DuckDB batch queries that define the expected final output of the streaming jobs."""

from logweave.sql import CURRENT_CTES, ENTITY_CTES, decimal_to_string, union

# The sync_id assigned by the log depends on batch boundaries, so it is omitted.
LOGGED_PAPER_ATTEMPTS = """
SELECT sync_id AS source_sync_id, id, status, score, meta, updated_at::DATE AS updated_at
FROM users_papers"""

LATEST_ATTEMPTS = """
SELECT sync_id, id, user_id, question_id, answer_id, score, updated_at, deleted_at, versions
FROM users_questions
JOIN (SELECT max(sync_id) AS sync_id, count(*) AS versions FROM users_questions GROUP BY id)
USING (sync_id)"""

DISTINCT_ANSWERS = (
    "SELECT DISTINCT id, writing, created_at, updated_at, deleted_at FROM answers"
)

TAKES_OF_ALL_VERSIONS = f"""
WITH {ENTITY_CTES}
SELECT DISTINCT id::VARCHAR AS id, user_id::VARCHAR AS user_id, paper_id::VARCHAR AS paper_id,
       coalesce({decimal_to_string("score")}, 'unknown') AS score,
       coalesce({decimal_to_string("accumulate_score")}, 'unknown') AS accumulate_score,
       coalesce(teacher_id::VARCHAR, 'unknown') AS teacher_id
FROM users_papers v
WHERE v.id IS NOT NULL
  AND v.user_id IN (SELECT id FROM user_rows) AND v.paper_id IN (SELECT id FROM paper_rows)"""

ANSWERED_ATTEMPTS = f"""
WITH {CURRENT_CTES}
SELECT q.sync_id, q.id, q.user_id, q.question_id, q.score, a.sync_id AS answer_sync_id, a.writing
FROM cur_users_questions q JOIN cur_answers a ON a.id = q.answer_id"""

HOURLY_CHANGES = union(
    f"""SELECT '{table}' AS table_name, date_trunc('hour', updated_at) AS hour_start,
               count(*) AS versions, count(DISTINCT id) AS entities, count(deleted_at) AS deletions
        FROM {table} WHERE updated_at IS NOT NULL GROUP BY ALL"""
    for table in ("users_papers", "users_questions", "answers")
)

STUDY_SESSIONS = """
WITH study_events AS (
    FROM (SELECT DISTINCT id, user_id, created_at FROM users_questions)
    WHERE COLUMNS(*) IS NOT NULL),
marked AS (
    SELECT *, created_at > lag(created_at) OVER timeline + INTERVAL 30 MINUTE AS breaks
    FROM study_events WINDOW timeline AS (PARTITION BY user_id ORDER BY created_at, id)),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY user_id ORDER BY created_at, id) AS n
    FROM marked)
SELECT user_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS attempts
FROM numbered GROUP BY user_id, n"""
