from dataclasses import replace
from datetime import datetime

import pytest

from logweave.operators.changes import incremental_filter, project_columns
from logweave.operators.snapshots import latest_snapshot
from logweave.quality.keys import enforce_keys
from logweave.sources.logs import ControlRow
from tests.support import make_df, collect_sorted

JAN_DATES = {day: datetime(2024, 1, day) for day in range(1, 10)}
PAPER_SCHEMA = "id long, description string, updated_at timestamp_ntz"
PAPERS_CONTROL_ROW = ControlRow(
    1, "DB", "papers", ["id", "description", "updated_at"], "papers"
)
QUESTIONS_CONTROL_ROW = ControlRow(
    2, "DB", "questions", ["id", "paper_id"], "questions"
)
TAGS_CONTROL_ROW = ControlRow(3, "DB", "tags", ["id", "name"], "tags")


@pytest.mark.parametrize(
    ("last_id", "last_fetch", "pending"),
    [
        (4, JAN_DATES[2], [2, 5]),
        (None, JAN_DATES[2], [2]),
        (4, None, [1, 2, 3, 4, 5, None]),
    ],
)
def test_incremental_filter_uses_exclusive_id_and_timestamp_bounds(
    spark, last_id, last_fetch, pending
):
    rows = [
        (1, JAN_DATES[1]),
        (2, JAN_DATES[3]),
        (3, JAN_DATES[2]),
        (4, None),
        (5, None),
        (None, None),
    ]
    source_df = make_df(spark, "id long, updated_at timestamp_ntz", *rows)
    assert collect_sorted(incremental_filter(source_df, last_id, last_fetch), "id") == [
        (n,) for n in pending
    ]


@pytest.mark.parametrize(
    ("last_id", "high_water", "expected"),
    [
        (9, None, 9),
        (9, 2, 9),
        (9, 12, 12),
        (None, None, None),
        (None, -3, None),
        (None, 2, 2),
    ],
)
def test_checkpoint_advances_monotonically(last_id, high_water, expected):
    checkpoint = replace(PAPERS_CONTROL_ROW, last_id=last_id).advanced(
        high_water, JAN_DATES[5]
    )
    assert (checkpoint.last_id, checkpoint.last_fetch) == (expected, JAN_DATES[5])


def test_project_columns_requires_id_column(spark):
    with pytest.raises(ValueError, match="must include 'id'"):
        project_columns(make_df(spark, PAPER_SCHEMA), ["description"])
