"""Table schemas and key constraints of the exam platform."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = LongType()
INT = IntegerType()
TEXT = StringType()
DAY = DateType()
TIMESTAMP = TimestampNTZType()
POINTS = DecimalType(38, 10)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _history_schema(**columns: DataType) -> StructType:
    return _table(sync_id=KEY, id=KEY, **columns)


_AUDIT_COLUMNS = {"created_at": TIMESTAMP, "updated_at": TIMESTAMP}
_SOFT_DELETE_COLUMNS = {**_AUDIT_COLUMNS, "deleted_at": TIMESTAMP}

# History tables hold one row per version: `id` is the entity key and `sync_id` the ingestion order.
# The misspelling of `submited_at` matches the source platform.
HISTORY_SCHEMAS = {
    "users": _history_schema(
        email=TEXT,
        name=TEXT,
        phone=TEXT,
        promote_activated=DAY,
        school=TEXT,
        school_region=TEXT,
        grade=TEXT,
        career=TEXT,
        industry=TEXT,
        banbie=TEXT,
        remark=TEXT,
        sign_in_count=INT,
        **_AUDIT_COLUMNS,
    ),
    "schools": _history_schema(name=TEXT, region=TEXT, **_AUDIT_COLUMNS),
    "school_users": _history_schema(
        school_id=KEY, user_id=KEY, role=INT, status=INT, stage=INT, **_AUDIT_COLUMNS
    ),
    "papers": _history_schema(description=TEXT, **_SOFT_DELETE_COLUMNS),
    "questions": _history_schema(
        score=INT,
        kind=INT,
        paper_pageable_type=INT,
        paper_id=KEY,
        **_SOFT_DELETE_COLUMNS,
    ),
    "users_papers": _history_schema(
        score=POINTS,
        accumulate_score=POINTS,
        level=TEXT,
        status=INT,
        meta=TEXT,
        submited_at=TIMESTAMP,
        corrected_at=TIMESTAMP,
        answered_count=INT,
        teacher_id=KEY,
        audit_teacher_id=KEY,
        user_id=KEY,
        paper_id=KEY,
        browser=TEXT,
        **_SOFT_DELETE_COLUMNS,
    ),
    "users_questions": _history_schema(
        score=INT,
        kind=INT,
        paper_pageable_type=INT,
        user_id=KEY,
        question_id=KEY,
        users_paper_id=KEY,
        answer_id=KEY,
        correction_id=KEY,
        **_SOFT_DELETE_COLUMNS,
    ),
    "answers": _history_schema(writing=TEXT, **_SOFT_DELETE_COLUMNS),
    "tags": _history_schema(name=TEXT, tagging_count=INT),
    "taggings": _history_schema(
        tag_id=KEY, taggable_type=TEXT, taggable_id=KEY, created_at=TIMESTAMP
    ),
}

# Operational counters that are not stored in the warehouse.
_UNLOGGED_COLUMNS = {"sign_in_count"}

# Version logs truncate timestamps to dates.
LOG_SCHEMAS = {
    table: _table(
        **{
            field.name: DAY if field.dataType == TIMESTAMP else field.dataType
            for field in history_schema
            if field.name not in _UNLOGGED_COLUMNS
        }
    )
    for table, history_schema in HISTORY_SCHEMAS.items()
}

QUESTION_BANK_SCHEMA = _table(
    id=TEXT,
    textbook_version=TEXT,
    textbook=TEXT,
    chapter=TEXT,
    subchapter=TEXT,
    knowledge_point=TEXT,
    problem=TEXT,
    question_type=TEXT,
    difficulty=TEXT,
)

CONTROL_SCHEMA = _table(
    id=KEY,
    source_db=TEXT,
    source_table_name=TEXT,
    source_columns=ArrayType(TEXT),
    target_table=TEXT,
    last_id=KEY,
    last_fetch=TIMESTAMP,
)

# The hard-delete log has one id column per history table, named `<singular table name>_id`.
DELETED_ID_COLUMNS = {
    table: f"{table.removesuffix('s')}_id" for table in HISTORY_SCHEMAS
}
HARD_DELETES_SCHEMA = _table(
    delete_id=KEY,
    **dict.fromkeys(DELETED_ID_COLUMNS.values(), KEY),
    removed_at=TIMESTAMP,
)

INPUT_SCHEMAS = {
    **HISTORY_SCHEMAS,
    "question_bank": QUESTION_BANK_SCHEMA,
    "sync_config": CONTROL_SCHEMA,
    "hard_deletes": HARD_DELETES_SCHEMA,
}

# Each column has its own unique constraint; these are not composite keys.
UNIQUE_KEYS = {
    table: ("sync_id",) if table == "taggings" else ("sync_id", "id")
    for table in HISTORY_SCHEMAS
}


class ForeignKey(NamedTuple):
    """A nullable foreign key from `table.column` to `parent.id`."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("questions", "paper_id", "papers"),
    ForeignKey("users_questions", "user_id", "users"),
    ForeignKey("users_questions", "question_id", "questions"),
    ForeignKey("users_questions", "users_paper_id", "users_papers"),
    ForeignKey("users_questions", "answer_id", "answers"),
    ForeignKey("users_questions", "correction_id", "answers"),
    ForeignKey("users_papers", "user_id", "users"),
    ForeignKey("users_papers", "paper_id", "papers"),
    ForeignKey("school_users", "school_id", "schools"),
    ForeignKey("school_users", "user_id", "users"),
)
