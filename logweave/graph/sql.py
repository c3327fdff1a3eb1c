"""DuckDB reference SQL that defines the expected results of the graph queries."""

from logweave.plans.sql import GRAPH_REBUILD
from logweave.sql import BANK_CTES, ENTITY_CTES, decimal_to_string

USER_NODES = f"""
WITH {ENTITY_CTES}
SELECT id::VARCHAR AS id, coalesce(name, '') AS name, email FROM user_rows"""

SCHOOL_NODES = (
    f"WITH {ENTITY_CTES} SELECT id::VARCHAR AS id, name, region FROM school_rows"
)

PAPER_NODES = (
    f"WITH {ENTITY_CTES} SELECT id::VARCHAR AS id, description AS name FROM paper_rows"
)

TAG_NODES = f"WITH {ENTITY_CTES} SELECT id::VARCHAR AS id, name FROM tag_rows"

QUESTION_COMPOSE = f"""
WITH {ENTITY_CTES}
SELECT q.id::VARCHAR AS id, q.paper_id::VARCHAR AS paper_id, '' AS content,
       q.score::VARCHAR AS score, p.description AS paper_name
FROM question_rows q JOIN paper_rows p ON p.id = q.paper_id"""

STUDY_AT_EDGES = f"""
WITH {ENTITY_CTES}
SELECT user_id::VARCHAR AS user_id, school_id::VARCHAR AS school_id,
       role::VARCHAR AS role, stage::VARCHAR AS stage, status::VARCHAR AS status
FROM study_rows"""

TAKES_EDGES = f"""
WITH {ENTITY_CTES}
SELECT id::VARCHAR AS id, user_id::VARCHAR AS user_id, paper_id::VARCHAR AS paper_id,
       coalesce({decimal_to_string("score")}, 'unknown') AS score,
       coalesce({decimal_to_string("accumulate_score")}, 'unknown') AS accumulate_score,
       'unknown' AS submited_at, 'unknown' AS corrected_at,
       coalesce(teacher_id::VARCHAR, 'unknown') AS teacher_id
FROM takes_rows"""

ANSWERS_EDGES = f"""
WITH {ENTITY_CTES}
SELECT id::VARCHAR AS id, user_id::VARCHAR AS user_id, question_id::VARCHAR AS question_id,
       coalesce(writing, '') AS writing, coalesce(score, 0)::VARCHAR AS score
FROM answer_rows"""

HAS_TAG_EDGES = f"""
WITH {ENTITY_CTES}
SELECT g.label AS src_label, g.id::VARCHAR AS src_id, t.id::VARCHAR AS tag_id, t.name AS tag_name
FROM tagging_rows g JOIN tag_rows t ON t.id = g.tag_id"""

CURRICULUM_NODES = f"""
WITH {BANK_CTES}
SELECT 'Question' AS label, NULL AS name, id, problem AS content, question_type, difficulty
FROM bank_questions
UNION ALL SELECT label, name, NULL, NULL, NULL, NULL FROM bank_names"""

CURRICULUM_EDGES = f"""
WITH {BANK_CTES}
SELECT edge_type, src AS src_name, dst, content, question_type, difficulty FROM bank_edges"""

# The questions that each get one random concept link.
LINKED_QUESTIONS = f"""
WITH {ENTITY_CTES}, {BANK_CTES}
SELECT 'bank' AS origin, id AS question_id, problem AS content, question_type, difficulty
FROM bank_questions
UNION ALL SELECT 'exam', id::VARCHAR, '', '', '' FROM question_rows WHERE EXISTS (FROM bank)"""

MATCH_NODES = f"""
WITH {BANK_CTES}
SELECT id, problem AS content FROM bank_questions
WHERE question_type = 'choice' AND difficulty = '3'"""

NEIGHBORS = f"""
WITH {ENTITY_CTES}
SELECT t.id::VARCHAR AS edge_id, u.id::VARCHAR AS user_id, p.id::VARCHAR AS paper_id,
       p.description AS paper_name
FROM takes_rows t JOIN user_rows u ON u.id = t.user_id JOIN paper_rows p ON p.id = t.paper_id
WHERE u.name = 'Trial Account'"""

GRAPH_SCHEMA = f"""
WITH {ENTITY_CTES}, {BANK_CTES},
links AS (
    SELECT src_label, edge_type, dst_label, src_id::VARCHAR AS src, [dst_id::VARCHAR] AS dst
    FROM entity_edges
    UNION ALL
    SELECT src_label, edge_type, dst_label, src, [dst, content, question_type, difficulty]
    FROM bank_edges),
fans AS (
    SELECT *, count(*) OVER (PARTITION BY src_label, edge_type, dst_label, src) AS fan_out,
              count(*) OVER (PARTITION BY src_label, edge_type, dst_label, dst) AS fan_in
    FROM links)
SELECT src_label, edge_type, dst_label, count(*) AS edges, count(DISTINCT src) AS sources,
       count(DISTINCT dst) AS targets, max(fan_out) AS max_out, max(fan_in) AS max_in
FROM fans GROUP BY ALL"""

NODE_DEGREES = f"""
WITH {ENTITY_CTES}
SELECT label, id::VARCHAR AS id,
       (SELECT count(*) FROM entity_edges WHERE src_label = n.label AND src_id = n.id)
           AS out_degree,
       (SELECT count(*) FROM entity_edges WHERE dst_label = n.label AND dst_id = n.id)
           AS in_degree
FROM entity_nodes n"""

GRAPH_INTEGRITY = f"""
SELECT *, 0::BIGINT AS repeated, 0::BIGINT AS dangling FROM ({GRAPH_REBUILD}) WHERE total > 0"""

GRAPH_LOOKUP = f"""
WITH {ENTITY_CTES}, {BANK_CTES},
nodes(label, id, name, question_type, node) AS (
    SELECT label, id::VARCHAR, NULL, NULL, [id::VARCHAR] FROM entity_nodes
    UNION ALL SELECT label, NULL, name, NULL, [name] FROM bank_names
    UNION ALL SELECT 'Question', id, NULL, question_type, [id, problem, question_type, difficulty]
              FROM bank_questions),
links(src_label, src, dst_label, dst) AS (
    SELECT src_label, [src_id::VARCHAR], dst_label, [dst_id::VARCHAR] FROM entity_edges
    UNION ALL SELECT src_label, [src], dst_label,
                     IF(content IS NULL, [dst], [dst, content, question_type, difficulty])
              FROM bank_edges),
counted AS (
    SELECT *, (SELECT count(*) FROM links WHERE src_label = label AND src = node) AS leaving,
              (SELECT count(*) FROM links WHERE dst_label = label AND dst = node) AS reaching
    FROM nodes),
requests(lookup, label, value, question_type) AS (
    SELECT 'id', taggable_type, taggable_id::VARCHAR, '' FROM taggings
    UNION SELECT 'name', 'Concept', knowledge_point, '' FROM question_bank
    UNION SELECT 'id_type', 'Question', id, question_type FROM question_bank)
SELECT r.*, count(n.label) AS nodes, coalesce(sum(leaving), 0)::BIGINT AS out_edges,
       coalesce(sum(reaching), 0)::BIGINT AS in_edges
FROM (FROM requests WHERE COLUMNS(*) IS NOT NULL) r LEFT JOIN counted n
  ON n.label = r.label AND r.value = coalesce(n.id, n.name) AND (lookup = 'name') = (n.id IS NULL)
 AND (lookup != 'id_type' OR n.question_type = r.question_type)
GROUP BY ALL"""
