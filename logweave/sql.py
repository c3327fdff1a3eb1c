"""Shared CTEs for the DuckDB reference queries that define each Spark query's expected result.

Each package keeps its reference queries in its own `sql` module, and the tests compare them with
the Spark queries. They favour readability over scalability and share no code with the Spark side.
"""

TABLES = (
    "users",
    "schools",
    "school_users",
    "papers",
    "questions",
    "users_papers",
    "users_questions",
    "answers",
    "tags",
    "taggings",
)
TIMESTAMPED_TABLES = TABLES[:8]


def newest(table: str, condition: str = "true") -> str:
    """Build a subquery for the latest version of each id among the rows matching `condition`."""
    return (
        f"(SELECT * FROM {table} WHERE sync_id IN"
        f" (SELECT max(sync_id) FROM {table} WHERE {condition} GROUP BY id))"
    )


def union(statements) -> str:
    return "\nUNION ALL\n".join(statements)


def decimal_to_string(column: str) -> str:
    return f"regexp_replace(CAST({column} AS VARCHAR), '[.]?0+$', '')"


CURRENT_CTES = ",\n".join(f"cur_{table} AS {newest(table)}" for table in TABLES)

ENTITY_CTES = f"""{CURRENT_CTES},
user_rows AS (SELECT * FROM cur_users WHERE id IS NOT NULL AND email IS NOT NULL),
school_rows AS (
    SELECT * FROM cur_schools WHERE id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL),
paper_rows AS (SELECT * FROM cur_papers WHERE id IS NOT NULL AND description IS NOT NULL),
tag_rows AS (SELECT * FROM cur_tags WHERE id IS NOT NULL AND name IS NOT NULL),
question_rows AS (
    SELECT * FROM cur_questions
    WHERE id IS NOT NULL AND score IS NOT NULL AND paper_id IN (SELECT id FROM paper_rows)),
entity_nodes AS (
    SELECT 'User' AS label, id FROM user_rows
    UNION ALL SELECT 'School', id FROM school_rows
    UNION ALL SELECT 'Paper', id FROM paper_rows
    UNION ALL SELECT 'Tag', id FROM tag_rows
    UNION ALL SELECT 'Question', id FROM question_rows),
study_rows AS (
    SELECT DISTINCT user_id, school_id, role, stage, status FROM cur_school_users
    WHERE role IS NOT NULL AND stage IS NOT NULL AND status IS NOT NULL
      AND user_id IN (SELECT id FROM user_rows) AND school_id IN (SELECT id FROM school_rows)),
takes_rows AS (
    SELECT * FROM cur_users_papers
    WHERE id IS NOT NULL
      AND user_id IN (SELECT id FROM user_rows) AND paper_id IN (SELECT id FROM paper_rows)),
answer_rows AS (
    SELECT q.*, a.writing FROM cur_users_questions q JOIN cur_answers a ON a.id = q.answer_id
    WHERE q.id IS NOT NULL AND q.user_id IN (SELECT id FROM user_rows)
      AND q.question_id IN (SELECT id FROM question_rows)),
tagging_rows AS (
    SELECT DISTINCT n.label, n.id, g.tag_id
    FROM cur_taggings g JOIN entity_nodes n ON n.label = g.taggable_type AND n.id = g.taggable_id
    WHERE g.tag_id IN (SELECT id FROM tag_rows)),
entity_edges(edge_type, src_label, src_id, dst_label, dst_id) AS (
    SELECT 'compose', 'Question', id, 'Paper', paper_id FROM question_rows
    UNION ALL SELECT 'study_at', 'User', user_id, 'School', school_id FROM study_rows
    UNION ALL SELECT 'takes', 'User', user_id, 'Paper', paper_id FROM takes_rows
    UNION ALL SELECT 'answers', 'User', user_id, 'Question', question_id FROM answer_rows
    UNION ALL SELECT 'has_tag', label, id, 'Tag', tag_id FROM tagging_rows)"""

BANK_CTES = """
bank AS (
    SELECT *, textbook_version || '-' || textbook AS book,
           textbook_version || '-' || textbook || '-' || chapter AS unit,
           textbook_version || '-' || textbook || '-' || chapter || '-' || subchapter AS lesson
    FROM question_bank WHERE COLUMNS(*) IS NOT NULL),
bank_questions AS (SELECT DISTINCT id, problem, question_type, difficulty FROM bank),
bank_names AS (
    SELECT 'TextBook' AS label, book AS name FROM bank
    UNION SELECT 'Chapter', unit FROM bank
    UNION SELECT 'SubChapter', lesson FROM bank
    UNION SELECT 'Concept', knowledge_point FROM bank),
bank_edges(edge_type, src_label, src, dst_label, dst, content, question_type, difficulty) AS (
    SELECT 'questions', 'Concept', knowledge_point, 'Question', id,
           problem, question_type, difficulty FROM bank
    UNION SELECT 'chapters', 'TextBook', book, 'Chapter', unit, NULL, NULL, NULL FROM bank
    UNION SELECT 'subchapters', 'Chapter', unit, 'SubChapter', lesson, NULL, NULL, NULL FROM bank
    UNION SELECT 'concepts', 'SubChapter', lesson, 'Concept', knowledge_point,
                 NULL, NULL, NULL FROM bank)"""

# All paths through the curriculum graph. The enclosing query must start with WITH RECURSIVE.
BANK_WALK_CTES = f"""{BANK_CTES},
bank_links AS (SELECT DISTINCT src_label, src, dst_label, dst FROM bank_edges),
walks AS (
    SELECT *, 1 AS depth FROM bank_links
    UNION ALL
    SELECT w.src_label, w.src, l.dst_label, l.dst, w.depth + 1
    FROM walks w JOIN bank_links l ON l.src_label = w.dst_label AND l.src = w.dst)"""

TAKEN_CTES = f"""{CURRENT_CTES},
taken AS (
    SELECT DISTINCT user_id, paper_id FROM cur_users_papers
    WHERE user_id IS NOT NULL AND paper_id IS NOT NULL)"""

GRADED_CTES = f"""{CURRENT_CTES},
graded AS (
    SELECT a.*, q.score AS full_mark, a.score >= q.score AS is_right
    FROM cur_users_questions a JOIN cur_questions q ON q.id = a.question_id
    WHERE a.user_id IS NOT NULL AND a.score IS NOT NULL AND q.score > 0)"""
