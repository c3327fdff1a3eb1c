"""Node and edge schemas for the exam platform's graph.

User -study_at-> School    User -takes-> Paper    User -answers-> Question
Question -compose-> Paper    any node -has_tag-> Tag    Question -has_concept-> Concept
TextBook -chapters-> Chapter -subchapters-> SubChapter -concepts-> Concept -questions-> Question
"""

from __future__ import annotations

from logweave.graph.model import ElementSchema


def _identity_mapping(*names: str) -> dict[str, str]:
    """Map each property to the source column of the same name."""
    return {name: name for name in names}


USER = ElementSchema("User", _identity_mapping("id", "name", "email"), {"name": ""})
SCHOOL = ElementSchema("School", _identity_mapping("id", "name", "region"))
PAPER = ElementSchema("Paper", {"id": "id", "name": "description"})
TAG = ElementSchema("Tag", _identity_mapping("id", "name"))
EXAM_QUESTION = ElementSchema(
    "Question", _identity_mapping("id", "paper_id", "content", "score"), {"content": ""}
)

# Columns that are null until an attempt is submitted and graded.
_RESULT_COLUMNS = (
    "score",
    "accumulate_score",
    "submited_at",
    "corrected_at",
    "teacher_id",
)

STUDY_AT = ElementSchema("study_at", _identity_mapping("role", "stage", "status"))
TAKES = ElementSchema(
    "takes",
    _identity_mapping("id", "user_id", "paper_id", *_RESULT_COLUMNS),
    dict.fromkeys(_RESULT_COLUMNS, "unknown"),
)
ANSWERS = ElementSchema(
    "answers",
    _identity_mapping("id", "writing", "score"),
    {"writing": "", "score": "0"},
)
COMPOSE = ElementSchema("compose")
HAS_TAG = ElementSchema("has_tag")
HAS_CONCEPT = ElementSchema("has_concept")

TEXTBOOK = ElementSchema("TextBook", {"name": "textbook_path"})
CHAPTER = ElementSchema("Chapter", {"name": "chapter_path"})
SUBCHAPTER = ElementSchema("SubChapter", {"name": "subchapter_path"})
CONCEPT = ElementSchema("Concept", {"name": "knowledge_point"})
BANK_QUESTION = ElementSchema(
    "Question",
    {
        "id": "id",
        "content": "problem",
        **_identity_mapping("question_type", "difficulty"),
    },
)

# The curriculum hierarchy from root to leaf, and the edge type from each level to the next.
LEVELS = (TEXTBOOK, CHAPTER, SUBCHAPTER, CONCEPT, BANK_QUESTION)
LEVEL_EDGES = (
    ElementSchema("chapters"),
    ElementSchema("subchapters"),
    ElementSchema("concepts"),
    ElementSchema("questions"),
)

# The properties to index for each label, for node lookups in a graph database.
LOOKUP_INDEXES = {
    **{schema.name: [("id",)] for schema in (USER, SCHOOL, PAPER, TAG)},
    **{schema.name: [("name",)] for schema in (TEXTBOOK, CHAPTER, SUBCHAPTER, CONCEPT)},
    BANK_QUESTION.name: [("id",), ("id", "question_type")],
}
