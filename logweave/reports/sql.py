"""Reference queries in DuckDB SQL that define the expected output of each report."""

from logweave.sql import (
    BANK_CTES,
    BANK_WALK_CTES,
    CURRENT_CTES,
    ENTITY_CTES,
    GRADED_CTES,
    TAKEN_CTES,
)

PAPER_RESULTS = f"""
WITH {ENTITY_CTES}
SELECT p.id AS paper_id, p.description AS name, count(t.id) AS attempts,
       count(DISTINCT t.user_id) AS takers, count(t.score) AS scored,
       avg(t.score::DOUBLE) AS mean_score, median(t.score::DOUBLE) AS median_score,
       max(t.score) AS best_score
FROM paper_rows p LEFT JOIN takes_rows t ON t.paper_id = p.id GROUP BY p.id, p.description"""

SCHOOL_TOP_USERS = f"""
WITH {ENTITY_CTES},
best AS (SELECT user_id, paper_id, max(score) AS score FROM takes_rows GROUP BY ALL),
totals AS (
    SELECT user_id, count(*) AS papers, sum(score) AS total
    FROM best WHERE score IS NOT NULL GROUP BY ALL)
SELECT school_id,
       (row_number() OVER (PARTITION BY school_id ORDER BY total DESC, user_id))::INT AS place,
       user_id, papers, total
FROM (SELECT DISTINCT school_id, user_id FROM study_rows) JOIN totals USING (user_id)
QUALIFY place <= 5"""

CO_TAKEN_PAPERS = f"""
WITH {TAKEN_CTES},
related AS (
    SELECT a.paper_id, b.paper_id AS other_paper_id, count(*) AS shared
    FROM taken a JOIN taken b ON b.user_id = a.user_id AND b.paper_id != a.paper_id
    GROUP BY ALL HAVING shared >= 3)
SELECT paper_id,
       (row_number() OVER (PARTITION BY paper_id ORDER BY shared DESC, other_paper_id))::INT
           AS place,
       other_paper_id, shared, shared / takers AS share
FROM related JOIN (SELECT paper_id, count(*) AS takers FROM taken GROUP BY ALL) USING (paper_id)
QUALIFY place <= 10"""

ANSWERS_WITHOUT_TAKES = f"""
WITH {ENTITY_CTES}
SELECT a.user_id, q.paper_id, count(*) AS answers, count(DISTINCT q.id) AS questions
FROM answer_rows a JOIN question_rows q ON q.id = a.question_id
WHERE NOT EXISTS (FROM takes_rows t WHERE t.user_id = a.user_id AND t.paper_id = q.paper_id)
GROUP BY ALL"""

MARKING_TURNAROUND = f"""
WITH {CURRENT_CTES},
spans AS (
    SELECT *, corrected_at::DATE - submited_at::DATE AS span
    FROM cur_users_papers WHERE submited_at IS NOT NULL)
SELECT teacher_id, date_trunc('month', submited_at)::DATE AS month, count(*) AS submitted,
       count(*) FILTER (corrected_at IS NULL) AS waiting,
       avg(span) FILTER (span >= 0) AS mean_days, (max(span) FILTER (span >= 0))::INT AS max_days
FROM spans GROUP BY ALL"""

QUESTION_STATISTICS = f"""
WITH {GRADED_CTES},
wrong AS (
    SELECT question_id, a.writing, count(*) AS uses
    FROM graded g JOIN cur_answers a ON a.id = g.answer_id
    WHERE NOT is_right AND a.writing IS NOT NULL GROUP BY question_id, a.writing
    QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY uses DESC, a.writing) = 1)
SELECT question_id, count(*) AS attempts, count(DISTINCT user_id) AS takers,
       count(*) FILTER (is_right) / count(*) AS right_share,
       writing AS common_wrong, coalesce(uses, 0) AS common_wrong_count
FROM graded LEFT JOIN wrong USING (question_id) GROUP BY ALL"""

_MASTERY_CTES = f"""{GRADED_CTES}, {BANK_CTES},
taught AS (SELECT DISTINCT knowledge_point AS concept, id AS bank_id FROM bank),
mastery AS (
    SELECT user_id, concept, count(*) AS attempts, sum(score)::BIGINT AS earned,
           sum(full_mark)::BIGINT AS possible, sum(score) / sum(full_mark) AS mastery
    FROM graded JOIN taught ON bank_id = question_id::VARCHAR GROUP BY ALL)"""

CONCEPT_MASTERY = f"WITH {_MASTERY_CTES} SELECT * FROM mastery"

PRACTICE_QUESTIONS = f"""
WITH {_MASTERY_CTES},
weakest AS (
    SELECT user_id, concept FROM mastery m
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY m.mastery, concept) = 1)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY bank_id))::INT AS place,
       concept, bank_id AS question_id
FROM weakest w JOIN taught USING (concept)
WHERE NOT EXISTS (
    FROM cur_users_questions a WHERE a.user_id = w.user_id AND a.question_id::VARCHAR = bank_id)
QUALIFY place <= 3"""

CURRICULUM_COVERAGE = f"""
WITH RECURSIVE {CURRENT_CTES}, {BANK_WALK_CTES},
below AS (SELECT DISTINCT src_label, src, dst_label, dst FROM walks WHERE src_label != 'Concept'),
uses AS (SELECT question_id::VARCHAR AS id, count(*) AS n FROM cur_users_questions GROUP BY 1)
SELECT src_label AS label, src AS name, count(*) FILTER (dst_label = 'Concept') AS concepts,
       count(*) FILTER (dst_label = 'Question') AS question_ids,
       coalesce(sum(n) FILTER (dst_label = 'Question'), 0)::BIGINT AS attempts
FROM below LEFT JOIN uses ON uses.id = dst GROUP BY ALL"""

TAG_PAIRS = f"""
WITH {ENTITY_CTES},
attached AS (
    SELECT *, count(*) OVER (PARTITION BY tag_id) AS targets
    FROM (SELECT DISTINCT taggable_type, taggable_id, tag_id FROM cur_taggings
          WHERE taggable_type IS NOT NULL AND taggable_id IS NOT NULL
            AND tag_id IN (SELECT id FROM tag_rows)))
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS shared,
       count(*) / (a.targets + b.targets - count(*)) AS jaccard
FROM attached a JOIN attached b USING (taggable_type, taggable_id)
WHERE a.tag_id < b.tag_id GROUP BY a.tag_id, b.tag_id, a.targets, b.targets"""
