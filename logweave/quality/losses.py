"""Dry-run checks for the rows that a graph load would quarantine or skip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from logweave.graph import entities
from logweave.graph.build import build_graph_view
from logweave.graph.loads import SourceTables, Load, resolve_loads
from logweave.graph.stored import quarantine_table_name
from logweave.operators.shaping import union_all
from logweave.operators.skew import flag_parent
from logweave.parallel import run_concurrently
from logweave.sources.store import StagedWrite, TableStore
from logweave.sources.tables import Tables


def quarantine_invalid_rows(
    store: TableStore, sources: SourceTables, load_names: Sequence[str]
) -> DataFrame:
    """Quarantine the full rows that would fail the given loads in strict mode, and list them."""
    loads = [load for load in resolve_loads(*load_names) if load.name in load_names]
    dependencies = resolve_loads(
        *(dependency for load in loads for dependency in load.needs)
    )
    graph = build_graph_view(store.spark, sources, dependencies)

    def stage_rejected_rows(load: Load) -> StagedWrite:
        rejected = load.additions(graph, sources).rejected
        return store.stage(quarantine_table_name(load.name), rejected, replace=True)

    store.commit(*run_concurrently(store.spark, stage_rejected_rows, loads))
    rejected = union_all(
        store.read(quarantine_table_name(name)).withColumn("table_name", lit(name))
        for name in load_names
    )
    return rejected.select("table_name", "id", "null_columns")


def dropped_rows(tables: Tables) -> DataFrame:
    """Return current questions and attempts that produce no edge, with their first failed check."""
    user_fk = ("user_id", entities.users(tables))
    paper_fk = ("paper_id", entities.papers(tables))
    checks = {
        "questions": {"no_paper": paper_fk, "no_score": "score", "no_id": "id"},
        "users_papers": {"no_user": user_fk, "no_paper": paper_fk, "no_id": "id"},
        "users_questions": {
            "no_answer": ("answer_id", tables.ids("answers")),
            "no_user": user_fk,
            "no_question": ("question_id", entities.questions(tables)),
            "no_id": "id",
        },
    }
    return union_all(
        _find_first_failed_checks(tables, table, checks[table]) for table in checks
    )


def _find_first_failed_checks(
    tables: Tables, table: str, checks: dict[str, str | tuple[str, DataFrame]]
) -> DataFrame:
    """Return current rows that fail a check, with the first failure as `reason`.

    Each check is a column name (not-null check) or a (column, parents) pair (foreign key check).
    """
    df, failures = tables.current(table), []
    for reason, check in checks.items():
        if isinstance(check, str):
            failures.append(when(isnull(check), reason))
        else:
            df = flag_parent(df, *check, flag=f"passes_{reason}")
            failures.append(when(~col(f"passes_{reason}"), reason))
    results = df.select(lit(table), "sync_id", "id", coalesce(*failures))
    return results.toDF("table_name", "sync_id", "id", "reason").filter(
        "reason IS NOT NULL"
    )
