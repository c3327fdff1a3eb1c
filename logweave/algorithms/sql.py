"""DuckDB reference queries for the graph algorithms, following their textbook definitions."""

from logweave.sql import BANK_WALK_CTES, TAKEN_CTES

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {TAKEN_CTES},
peers AS (SELECT DISTINCT a.user_id, b.user_id AS peer FROM taken a JOIN taken b USING (paper_id)),
reach(user_id, origin) AS (
    SELECT user_id, user_id FROM peers GROUP BY user_id HAVING min(peer) = user_id
    UNION SELECT peer, origin FROM reach JOIN peers USING (user_id)),
members AS (
    SELECT 'User' AS label, user_id AS id, min(origin) AS component FROM reach GROUP BY ALL
    UNION ALL
    SELECT 'Paper', paper_id, min(origin) FROM reach JOIN taken USING (user_id) GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM members"""

_RANK_STEPS = ",\n".join(f"""ranks{step + 1} AS MATERIALIZED (
        SELECT node, fan, 0.15 / n + 0.85 * (coalesce(received, 0) + stranded / n) AS rank
        FROM nodes
        LEFT JOIN (SELECT dst AS node, sum(rank / fan) AS received
                   FROM links JOIN ranks{step} ON src = node GROUP BY dst) USING (node),
        (SELECT count(*) AS n, coalesce(sum(rank) FILTER (fan = 0), 0) AS stranded
         FROM ranks{step}))""" for step in range(20))

PAGE_RANK = f"""
WITH {TAKEN_CTES},
links AS MATERIALIZED (
    FROM (SELECT 'User ' || user_id AS src, 'Paper ' || paper_id AS dst FROM taken
          UNION SELECT 'User ' || user_id, 'Question ' || question_id FROM cur_users_questions
          UNION SELECT 'Question ' || id, 'Paper ' || paper_id FROM cur_questions)
    WHERE src IS NOT NULL AND dst IS NOT NULL),
nodes AS MATERIALIZED (
    SELECT node, count(src) AS fan
    FROM (SELECT src AS node FROM links UNION SELECT dst FROM links) LEFT JOIN links ON src = node
    GROUP BY node),
ranks0 AS MATERIALIZED (SELECT *, 1 / count(*) OVER () AS rank FROM nodes),
{_RANK_STEPS}
SELECT split_part(node, ' ', 1) AS label, split_part(node, ' ', 2)::BIGINT AS id, rank
FROM ranks20"""

HOPS_FROM_SCHOOL = f"""
WITH RECURSIVE {TAKEN_CTES},
members AS (FROM cur_school_users WHERE user_id IS NOT NULL AND school_id IS NOT NULL),
links AS (
    SELECT 'User ' || user_id AS src, 'Paper ' || paper_id AS dst FROM taken
    UNION SELECT 'User ' || user_id, 'School ' || school_id FROM members),
steps AS MATERIALIZED (FROM links UNION SELECT dst, src FROM links),
searched(node, hops) USING KEY (node) AS (
    SELECT 'School ' || min(school_id), 0 FROM members
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM searched JOIN steps ON src = node
    WHERE dst NOT IN (SELECT node FROM recurring.searched))
SELECT split_part(node, ' ', 1) AS label, split_part(node, ' ', 2)::BIGINT AS id, hops
FROM (SELECT DISTINCT src AS node FROM steps) LEFT JOIN searched USING (node)"""

K_CORE = f"""
WITH RECURSIVE {TAKEN_CTES},
peeled(user_id, paper_id, settled) AS (
    SELECT user_id, paper_id, false FROM taken
    UNION ALL
    SELECT user_id, paper_id, bool_and(strong) OVER ()
    FROM (SELECT *, least(count(*) OVER (PARTITION BY user_id),
                          count(*) OVER (PARTITION BY paper_id)) >= 4 AS strong
          FROM peeled WHERE NOT settled)
    QUALIFY strong),
marked AS (FROM taken LEFT JOIN (FROM peeled WHERE settled) USING (user_id, paper_id))
SELECT label, id, count(*) AS degree, count(settled) AS core_degree
FROM (SELECT 'User' AS label, user_id AS id, settled FROM marked
      UNION ALL SELECT 'Paper', paper_id, settled FROM marked)
GROUP BY ALL HAVING core_degree > 0"""

_LABEL_PROPAGATION_STEPS = ",\n".join(
    f"""{target}{target_step} AS MATERIALIZED (
        SELECT {target_col}, community FROM taken JOIN {source}{source_step} USING ({source_col})
        GROUP BY {target_col}, community
        QUALIFY row_number() OVER (
            PARTITION BY {target_col} ORDER BY count(*) DESC, community DESC) = 1)"""
    for step in range(10)
    for target, target_step, target_col, source, source_step, source_col in (
        ("users", step + 1, "user_id", "papers", step, "paper_id"),
        ("papers", step + 1, "paper_id", "users", step + 1, "user_id"),
    )
)

COMMUNITIES = f"""
WITH {TAKEN_CTES},
papers0 AS (SELECT DISTINCT paper_id, paper_id AS community FROM taken),
{_LABEL_PROPAGATION_STEPS}
SELECT 'User' AS label, user_id AS id, community FROM users10
UNION ALL SELECT 'Paper', paper_id, community FROM papers10"""

CURRICULUM_DESCENDANTS = f"""
WITH RECURSIVE {BANK_WALK_CTES}
SELECT src_label AS ancestor_label, src AS ancestor, dst_label AS descendant_label,
       dst AS descendant, depth, count(*) AS paths
FROM walks GROUP BY ALL"""
