"""Tests for shuffle volume and broadcasts in each iteration of the ability fit."""

import pytest

from logweave.models import ability
from logweave.operators import grid
from tests.support import get_physical_plan, collect_sorted, rows_shuffled, spy_on_saves


def test_iteration_does_not_broadcast_or_shuffle_attempts(spark, monkeypatch):
    attempts_df = spark.range(10_000).selectExpr(
        "id div 100 AS user_id", "id % 100 AS question_id", "hash(id) > 0 AS is_right"
    )
    single_cell_estimates = collect_sorted(
        ability.fit_abilities(attempts_df, 1).abilities, "id", "estimate"
    )
    monkeypatch.setattr(grid, "MOST_VALUES_PER_BAND", 1400)
    measurements = spy_on_saves(
        monkeypatch, ability, lambda df: (rows_shuffled(df), get_physical_plan(df))
    )
    nine_cell_estimates = collect_sorted(
        ability.fit_abilities(attempts_df, 1).abilities, "id", "estimate"
    )
    assert all(
        shuffled_rows < 2000 and "Broadcast" not in plan
        for shuffled_rows, plan in measurements[1:]
    )
    assert dict(nine_cell_estimates) == pytest.approx(dict(single_cell_estimates))
