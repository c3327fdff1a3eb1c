"""DuckDB reference SQL that defines the expected results of the history queries."""

from logweave.sql import CURRENT_CTES, TIMESTAMPED_TABLES, TABLES, newest, union

LATEST_SNAPSHOT = f"SELECT * FROM {newest('users_questions')}"

LOG_PROFILE = union(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS versions,
               count(*) AS current_rows,
               (SELECT count(*) FROM {table} GROUP BY id ORDER BY 1 DESC LIMIT 1)
                   AS longest_history,
               min(sync_id) AS oldest_current_sync_id, max(sync_id) AS last_sync_id
        FROM {newest(table)}""" for table in TABLES
)

SYNC_DRIFT = union(
    f"""SELECT '{table}' AS table_name, f.id, '{column}' AS column_name,
               f.{column}::VARCHAR AS synced_value, c.{column}::VARCHAR AS source_value
        FROM {table} f JOIN {newest(table)} c ON c.id = f.id
        WHERE f.sync_id IN (SELECT min(sync_id) FROM {table} GROUP BY id)
          AND f.{column} IS DISTINCT FROM c.{column}"""
    for table, column in (
        ("tags", "name"),
        ("tags", "tagging_count"),
        ("taggings", "tag_id"),
        ("taggings", "taggable_type"),
        ("taggings", "taggable_id"),
    )
)

LATE_VERSIONS = union(
    f"""SELECT '{table}' AS table_name, v.sync_id, v.id, v.updated_at,
               max(o.updated_at) FILTER (o.sync_id < v.sync_id) AS newest_before,
               max(o.sync_id) = v.sync_id AS is_current
        FROM {table} v JOIN {table} o ON o.id = v.id
        GROUP BY v.sync_id, v.id, v.updated_at HAVING newest_before > v.updated_at"""
    for table in TIMESTAMPED_TABLES
)

SNAPSHOT_AS_OF = union(
    f"""SELECT TIMESTAMP '{day}' AS as_of, id, sync_id, user_id, paper_id, status, score,
               deleted_at IS NOT NULL AS deleted
        FROM {newest("users_papers", f"id IS NOT NULL AND updated_at <= TIMESTAMP '{day}'")}"""
    for day in ("2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01")
)

VERSION_HISTORY = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY sync_id)
            - row_number() OVER (PARTITION BY id, name, email ORDER BY sync_id) AS island
    FROM users WHERE id IS NOT NULL),
runs AS (SELECT min(sync_id) AS sync_id, count(*) AS versions
         FROM islands GROUP BY id, name, email, island)
SELECT id, (row_number() OVER periods)::INT AS period, name, email, versions,
       sync_id AS from_sync_id, lead(sync_id) OVER periods AS to_sync_id,
       updated_at AS valid_from, lead(updated_at) OVER periods AS valid_to
FROM runs JOIN users USING (sync_id) WINDOW periods AS (PARTITION BY id ORDER BY sync_id)"""

LIVE_SNAPSHOT = f"""
WITH {CURRENT_CTES},
live_papers AS (SELECT id FROM cur_papers WHERE deleted_at IS NULL),
live_sittings AS (
    SELECT id FROM cur_users_papers WHERE deleted_at IS NULL AND paper_id IN (FROM live_papers))
SELECT a.id, a.sync_id, a.user_id, a.question_id, a.users_paper_id, a.score, q.paper_id
FROM cur_users_questions a JOIN cur_questions q ON q.id = a.question_id
WHERE a.id IS NOT NULL AND a.deleted_at IS NULL
  AND q.deleted_at IS NULL AND q.paper_id IN (FROM live_papers)
  AND (a.users_paper_id IS NULL OR a.users_paper_id IN (FROM live_sittings))"""

SCORES_AS_OF_ANSWER = f"""
WITH {CURRENT_CTES}
SELECT a.sync_id, a.id, a.question_id, a.score, v.sync_id AS question_sync_id,
       v.score AS full_mark_then, c.score AS full_mark_now
FROM cur_users_questions a
LEFT JOIN questions v ON v.id = a.question_id AND v.updated_at <= a.created_at
LEFT JOIN cur_questions c ON c.id = a.question_id
QUALIFY row_number() OVER (PARTITION BY a.sync_id ORDER BY v.updated_at DESC, v.sync_id DESC) = 1"""
