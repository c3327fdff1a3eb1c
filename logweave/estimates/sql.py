"""DuckDB reference queries that compute the exact values used to validate the estimates."""

from logweave.sql import CURRENT_CTES, TAKEN_CTES, union

APPROX_SIMILAR_USERS = f"""
WITH {TAKEN_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS papers FROM taken)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared,
       count(*) / (a.papers + b.papers - count(*)) AS jaccard
FROM sized a JOIN sized b ON b.paper_id = a.paper_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.papers, b.papers
HAVING shared >= 3 AND 5 * shared >= 2 * (a.papers + b.papers - shared)"""

ACTIVE_USERS = """
WITH visits AS (
    SELECT DISTINCT created_at::DATE AS day, user_id FROM users_questions
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL)
SELECT d.day, count(*) FILTER (v.day = d.day) AS daily_users, count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day FROM visits) d JOIN visits v ON v.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day"""

SORTED_SCORES = f"""
WITH {CURRENT_CTES}
SELECT paper_id, list(score::DOUBLE ORDER BY score) AS scores FROM cur_users_papers
WHERE paper_id IS NOT NULL AND score IS NOT NULL GROUP BY paper_id"""

KEY_COUNTS = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value,
               count(*) AS held, (sum(count(*)) OVER ())::BIGINT AS total
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column in (
        ("users_questions", "user_id"),
        ("users_questions", "question_id"),
        ("users_papers", "paper_id"),
        ("school_users", "school_id"),
        ("taggings", "tag_id"),
    )
)

PEER_COUNTS = f"""
WITH {TAKEN_CTES}
SELECT a.user_id, count(DISTINCT paper_id) AS papers, count(DISTINCT b.user_id) AS peers
FROM taken a JOIN taken b USING (paper_id) GROUP BY a.user_id"""
