"""Small synthetic tables containing all the dirty data that their schemas allow."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from logweave import schemas
from tests.support import write_tables

TEXTS = [
    "",
    " ",
    "a",
    "A",
    " a ",
    "a-b",
    "b",
    'say "hi", twice',
    "x\r\ny",
    "\\N",
    "NULL",
    "é🙂汉",
]
POINTS = [
    Decimal(text)
    for text in ("0", "1", "2", "12.5", "-0.5", "30", "0.0000000001", "100")
]
META = [
    '{"progress":1}',
    '{"progress":"a"}',
    '{"progress":null}',
    '{"progress":1} x',
    "[]",
    "{",
]
TIMESTAMPS = [
    datetime(2024, month, 1) + timedelta(minutes=minutes)
    for month in (1, 4, 7, 11, 12)
    for minutes in (-1, 0, 30, 61)
] + [datetime(2025, 1, 1), datetime(2025, 1, 1, 12)]

# Per table: (exclusive upper bound on ids, number of history rows).
TABLE_SIZES = {
    "users": (9, 30),
    "schools": (4, 12),
    "school_users": (30, 45),
    "papers": (7, 20),
    "questions": (14, 40),
    "users_papers": (110, 220),
    "users_questions": (150, 260),
    "answers": (25, 60),
    "tags": (6, 14),
    "taggings": (90, 130),
}
_PARENT_TABLES = {key.column: key.parent for key in schemas.FOREIGN_KEYS} | {
    "tag_id": "tags"
}
_CHOICES = {
    "meta": META,
    "deleted_at": [TIMESTAMPS[-1], *[None] * 5],
    "name": [*TEXTS[:5], *["Trial Account"] * 3],
    "taggable_type": [
        "User",
        "School",
        "Paper",
        "Question",
        "Tag",
        "Course",
        "question",
    ],
    schemas.TEXT: TEXTS,
    schemas.INT: [-1, 0, 1, 2, 2, 3],
    schemas.POINTS: POINTS,
    schemas.TIMESTAMP: TIMESTAMPS,
    schemas.DAY: [date(2024, 2, 29), date(1999, 12, 31)],
}
_BANK_CHOICES = {
    "id": ["1", "2", "3", "4", "5", "7", "10", "007", "7 ", "-1", "", "15", "20", "é"],
    "textbook_version": ["a", "a-b", ""],
    "textbook": ["c", "b-c"],
    "chapter": ["1", "1-2"],
    "subchapter": ["2", "2-2", ""],
    "knowledge_point": ["sums", "Sums", "", "a-c", "angles"],
    "problem": TEXTS[:3] + TEXTS[7:9],
    "question_type": ["choice", "proof"],
    "difficulty": ["3", "3.0"],
}


def make_control_rows(**checkpoints: tuple) -> list[dict]:
    """Build a control row per history table, fetching all columns. Checkpoints default to unsynced."""
    return [
        {
            "id": control_id,
            "source_db": "MAIN_DB",
            "source_table_name": table,
            "source_columns": schema.names[1:],
            "target_table": table,
            **dict(zip(("last_id", "last_fetch"), checkpoints.get(table, (0, None)))),
        }
        for control_id, (table, schema) in enumerate(schemas.HISTORY_SCHEMAS.items(), 1)
    ]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write tables with nulls, non-positive ids, orphaned keys, replayed rows, ties and key skew."""
    rng = random.Random(seed)

    def choice_or_null(choices):
        return None if rng.random() < 0.07 else rng.choice(choices)

    def generate_value(table: str, field):
        if field.dataType != schemas.KEY:
            return choice_or_null(_CHOICES.get(field.name) or _CHOICES[field.dataType])
        id_bound = TABLE_SIZES[
            table if field.name == "id" else _PARENT_TABLES.get(field.name, "schools")
        ][0]
        return choice_or_null([*range(-1, id_bound), *[1] * (id_bound // 4)])

    def generate_history(table: str) -> list[dict]:
        rows, sync_id = [], -3
        for _ in range(TABLE_SIZES[table][1]):
            row = {
                field.name: generate_value(table, field)
                for field in schemas.HISTORY_SCHEMAS[table]
            }
            sync_id += rng.choice([1, 1, 5])
            rows.append(
                {
                    **(rows[-1] if rows and rng.random() < 0.15 else row),
                    "sync_id": sync_id,
                }
            )
        return rng.sample(rows, len(rows))

    bank_rows = [
        {name: choice_or_null(choices) for name, choices in _BANK_CHOICES.items()}
        for _ in range(90)
    ]
    december = datetime(2024, 12, 1)
    control_rows = make_control_rows(
        users=(5, december),
        schools=(None, december),
        papers=(99, datetime(2025, 1, 1)),
        users_papers=(80, december),
        users_questions=(100, datetime(2024, 11, 1)),
        tags=(None, december),
        taggings=(40, None),
    )
    control_rows[0]["source_columns"].remove("phone")
    control_rows[4]["source_columns"].remove("updated_at")
    histories = {table: generate_history(table) for table in TABLE_SIZES}
    deletes = [
        {column: choice_or_null([-1, 2, 3, 999])}
        for column in schemas.DELETED_ID_COLUMNS.values()
    ]
    delete_log = [
        {**entry, "delete_id": delete_id} for delete_id, entry in enumerate(deletes * 2)
    ]
    other_tables = {
        "question_bank": bank_rows + bank_rows[:9],
        "sync_config": control_rows[::-1],
    }
    return write_tables(
        output_dir, hard_deletes=delete_log, **other_tables, **histories
    )
