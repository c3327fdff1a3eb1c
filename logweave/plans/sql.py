"""DuckDB reference queries for the expected output of the export and graph jobs."""

from logweave.sql import BANK_CTES, CURRENT_CTES, ENTITY_CTES, union

_USER_DETAILS = "name,phone,promote_activated,school,school_region,grade,career,industry,banbie,remark"

CONFORM_SCHEMA = f"""
SELECT u.sync_id, u.id, NULL::VARCHAR AS email,
       {", ".join(f"IF('{c}' IN listed, {c}, NULL) AS {c}" for c in _USER_DETAILS.split(","))},
       IF('created_at' IN listed, created_at::DATE, NULL) AS created_at,
       IF('updated_at' IN listed, updated_at::DATE, NULL) AS updated_at
FROM users u, (SELECT source_columns AS listed FROM sync_config WHERE target_table = 'users')"""

USERS_SNAPSHOT = f"""
WITH {CURRENT_CTES}
SELECT sync_id, id, email, {_USER_DETAILS},
       created_at::DATE AS created_at, updated_at::DATE AS updated_at
FROM cur_users"""

TAGGINGS_SNAPSHOT = f"""
WITH {CURRENT_CTES}
SELECT g.* REPLACE (g.created_at::DATE AS created_at), t.name
FROM cur_taggings g JOIN cur_tags t ON t.id = g.tag_id"""

USERS_QUESTIONS_SNAPSHOT = f"""
WITH {CURRENT_CTES}
SELECT q.* REPLACE (q.created_at::DATE AS created_at, q.updated_at::DATE AS updated_at,
                    q.deleted_at::DATE AS deleted_at), a.writing
FROM cur_users_questions q JOIN cur_answers a ON a.id = q.answer_id"""

USERS_PAPERS_SNAPSHOT = f"""
WITH {CURRENT_CTES}
SELECT id, score, accumulate_score, status, teacher_id, answered_count, user_id, paper_id,
       deleted_at::DATE AS deleted_at, updated_at::DATE AS updated_at,
       CASE WHEN json_valid(meta) THEN json_extract(meta, '$.progress')::VARCHAR END AS progress
FROM cur_users_papers"""

# Source relation and header for each export.
_EXPORTS = {
    "users": ("cur_users", f"sync_id,id,email,{_USER_DETAILS},created_at,updated_at"),
    "schools": ("cur_schools", "sync_id,id,name,region,created_at,updated_at"),
    "school_users": (
        "cur_school_users",
        "sync_id,id,school_id,user_id,role,status,stage,created_at,updated_at",
    ),
    "papers": ("cur_papers", "sync_id,id,description,created_at,updated_at,deleted_at"),
    "questions": (
        "cur_questions",
        "sync_id,id,score,kind,paper_pageable_type,paper_id,created_at,updated_at,deleted_at",
    ),
    "tags": ("cur_tags", "sync_id,id,name,tagging_count"),
    "taggings": (
        f"({TAGGINGS_SNAPSHOT})",
        "sync_id,id,tag_id,taggable_type,taggable_id,created_at,name",
    ),
    "users_questions": (
        f"({USERS_QUESTIONS_SNAPSHOT})",
        "sync_id,id,score,kind,paper_pageable_type,user_id,question_id,users_paper_id,"
        "answer_id,correction_id,created_at,updated_at,deleted_at,writing",
    ),
    "users_papers": (
        f"({USERS_PAPERS_SNAPSHOT})",
        "id,score,accumulate_score,status,teacher_id,answered_count,user_id,paper_id,"
        "deleted_at,updated_at,progress",
    ),
}

EXPORT_SNAPSHOTS = f"WITH {CURRENT_CTES}\n" + union(
    f"""SELECT '{name}' AS table_name, '{header}' AS header,
               (SELECT count(*) FROM {relation}) AS row_count,
               count(*) FILTER (field IS NULL) AS null_values,
               count(*) FILTER (field = '') AS empty_values
        FROM (SELECT unnest([{header.replace(",", "::VARCHAR, ")}::VARCHAR]) AS field
              FROM {relation})""" for name, (relation, header) in _EXPORTS.items()
)

ANSWERS_CSV_ROUND_TRIP = """
SELECT sync_id::VARCHAR AS sync_id, id::VARCHAR AS id, writing,
       created_at::DATE::VARCHAR AS created_at, updated_at::DATE::VARCHAR AS updated_at,
       deleted_at::DATE::VARCHAR AS deleted_at
FROM answers"""

KEYED_LAYOUT = f"""
WITH {CURRENT_CTES}
SELECT u.id AS user_id, u.name, count(q.sync_id) AS attempts,
       coalesce(sum(q.score), 0)::BIGINT AS points
FROM cur_users u LEFT JOIN cur_users_questions q ON q.user_id = u.id
WHERE u.id IS NOT NULL GROUP BY ALL"""

LOG_COMPACTION = """
WITH contents AS (
    SELECT *, struct_pack(score, kind, paper_pageable_type, user_id, question_id, users_paper_id,
                          answer_id, correction_id, created_at, updated_at, deleted_at) AS content
    FROM users_questions),
marked AS (
    SELECT *, id IS NULL OR content IS DISTINCT FROM lag(content) OVER arrivals AS stays
    FROM contents WINDOW arrivals AS (PARTITION BY id ORDER BY sync_id)),
owned AS (
    SELECT max(IF(stays, sync_id, NULL)) OVER (PARTITION BY id ORDER BY sync_id) AS owner
    FROM marked)
SELECT sync_id, id, score, updated_at, count(*) - 1 AS repeats
FROM users_questions JOIN owned ON owner = sync_id GROUP BY ALL"""

GRAPH_ELEMENTS = """
declared AS (
    SELECT 'node' AS kind, unnest(['User', 'School', 'Paper', 'Tag', 'Question',
                                   'TextBook', 'Chapter', 'SubChapter', 'Concept']) AS name
    UNION ALL
    SELECT 'edge', unnest(['study_at', 'takes', 'answers', 'compose', 'has_tag', 'has_concept',
                           'chapters', 'subchapters', 'concepts', 'questions']))"""

GRAPH_REBUILD = f"""
WITH {ENTITY_CTES}, {BANK_CTES}, {GRAPH_ELEMENTS},
loaded AS (
    SELECT label AS name FROM entity_nodes
    UNION ALL SELECT label FROM bank_names
    UNION ALL SELECT 'Question' FROM bank_questions
    UNION ALL SELECT edge_type FROM entity_edges
    UNION ALL SELECT edge_type FROM bank_edges),
stored AS (
    FROM loaded
    UNION ALL SELECT 'has_concept' FROM loaded WHERE name = 'Question' AND EXISTS (FROM bank))
SELECT kind, d.name, count(s.name) AS total
FROM declared d LEFT JOIN stored s ON s.name = d.name GROUP BY ALL"""

SYNC_TO_GRAPH = f"""
WITH {ENTITY_CTES}
SELECT edge_type, src_label, src_id::VARCHAR AS src_id, dst_label, dst_id::VARCHAR AS dst_id,
       count(*) AS edges
FROM entity_edges GROUP BY ALL"""
