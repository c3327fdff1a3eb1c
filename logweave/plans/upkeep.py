"""Table maintenance: upserts, log compaction and incremental refreshes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from logweave.operators.changes import diff_by_key, upsert_by_key
from logweave.operators.ranking import top_per_group
from logweave.operators.shaping import union_all
from logweave.operators.skew import find_hot_keys, flag_parent, salted_join
from logweave.operators.snapshots import latest_snapshot
from logweave.operators.versions import drop_consecutive_duplicates
from logweave.parallel import run_concurrently
from logweave.sources.layered import LayeredTable
from logweave.sources.ranged import RangePartitionedTable
from logweave.sources.scratch import MaterializedFrame, save
from logweave.sources.store import StagedWrite, TableStore


def upsert_table(table: RangePartitionedTable, versions: DataFrame) -> DataFrame:
    """Upsert a batch into a table keyed by id and return all rows with an `action` column.

    The latest version of each id in the batch is either new ('inserted') or overwrites the entire
    stored row ('replaced'). All other rows are 'kept'. Versions with a null id are ignored. A
    failed merge leaves the table unchanged.
    """
    keyed_versions = versions.filter("id IS NOT NULL")
    batch = latest_snapshot(keyed_versions)
    table.store.ensure({table.name: batch.schema.toNullable()})
    existing = table.read()
    table.store.commit(table.stage_merge(batch, upsert_by_key))
    actions = flag_parent(
        keyed_versions.select("id").distinct(), "id", existing, "known"
    ).selectExpr("id", "IF(known, 'replaced', 'inserted') AS action")
    merged = table.read().join(actions, "id", "left")
    return merged.select(*existing.columns, expr("coalesce(action, 'kept') AS action"))


def compact_log(
    store: TableStore, table: str, log: DataFrame | None = None
) -> DataFrame:
    """Drop consecutive duplicate versions from the stored log (or `log`) and overwrite the table.

    Readers see the old log until the new one is committed. Returns the compacted log with a
    `repeats` column counting the duplicates removed after each version. That column is not part of
    the stored table.
    """
    log = store.read(table) if log is None else log
    compacted = store.stage(table, drop_consecutive_duplicates(log), replace=True)
    store.commit(replace(compacted, schema=log.schema.toNullable()))
    return store.read_staged(compacted)


@dataclass(frozen=True)
class StagedRefresh:
    """A staged refresh of the joined table, with the affected rows before and after it."""

    staged: Sequence[StagedWrite]
    old: DataFrame
    new: DataFrame
    affected: MaterializedFrame

    def changes(self, *columns: str) -> DataFrame:
        """Return the ids of rows added, removed or changed in `columns`; see `diff_by_key`."""
        old, new = (
            _filter_answered(df).filter("id IS NOT NULL") for df in (self.old, self.new)
        )
        return diff_by_key(old.select("id", *columns), new.select("id", *columns))


def _latest_joined_rows(joined: DataFrame) -> DataFrame:
    return top_per_group(joined, ["id"], [desc("sync_id"), desc("answer_sync_id")])


def _filter_answered(joined: DataFrame) -> DataFrame:
    return joined.filter("answer_sync_id IS NOT NULL")


class AnsweredAttempts:
    """A materialized join of current question attempts and their latest answer text.

    Both join inputs are also stored, along with an index of every attempt that has referenced each
    answer. Either input can therefore arrive first or be updated at any time, and a refresh reads
    and appends only the affected attempts. Attempts without an answer are stored as tombstones to
    mask their older rows.
    """

    ATTEMPT_COLUMNS = ("sync_id", "id", "user_id", "question_id", "score", "answer_id")
    ANSWER_COLUMNS = ("sync_id", "id", "writing")

    def __init__(self, store: TableStore):
        self.store = store
        self._attempts = LayeredTable(
            store, "current_attempts", latest_snapshot, one_per_key=True
        )
        self._answers = LayeredTable(
            store, "current_answers", latest_snapshot, one_per_key=True
        )
        self._uses = LayeredTable(store, "answer_uses", DataFrame.distinct, "answer_id")
        self._joined = LayeredTable(store, "answered_attempts", _latest_joined_rows)

    def read(self) -> DataFrame:
        return _filter_answered(self._joined.read())

    def refresh(self, attempts: DataFrame, answers: DataFrame) -> StagedRefresh:
        """Apply new versions from both logs. On failure, retry with the same inputs."""
        refresh = self.stage_refresh(attempts, answers)
        self.store.commit(*refresh.staged)
        return refresh

    def stage_refresh(self, attempts: DataFrame, answers: DataFrame) -> StagedRefresh:
        """Write both join inputs idempotently and stage the joined table's new rows."""
        attempts = attempts.select(*self.ATTEMPT_COLUMNS)
        answers = answers.select(*self.ANSWER_COLUMNS).filter("id IS NOT NULL")
        ids = attempts.select("id")
        if self._uses.name in self.store:
            ids = ids.union(
                self._uses.rows_for(answers.selectExpr("id AS answer_id")).select("id")
            )
        answer_refs = attempts.select("answer_id", "id").filter("answer_id IS NOT NULL")
        batches = {
            self._attempts: attempts,
            self._answers: answers,
            self._uses: answer_refs,
        }
        layers = run_concurrently(
            self.store.spark, lambda table: table.stage(batches[table]), batches
        )
        self.store.commit(*chain.from_iterable(layers))

        ids = save(ids)
        affected = save(self._attempts.rows_for(ids.rows))
        ids.discard()
        answered = affected.rows.filter("answer_id IS NOT NULL")
        answer_texts = self._answers.rows_for(
            answered.selectExpr("answer_id AS id")
        ).selectExpr("id AS answer_id", "sync_id AS answer_sync_id", "writing")
        # Answer texts are the bulk of the data, so this join reuses their existing partitioning.
        hot_keys = find_hot_keys(answered, "answer_id")
        joined = salted_join(
            answered, answer_texts, "answer_id", hot_keys, "sync_id", "left"
        )
        new = union_all([joined, affected.rows.filter("answer_id IS NULL")]).drop(
            "answer_id"
        )
        table_exists = self._joined.name in self.store
        old = self._joined.rows_for(affected.rows) if table_exists else new.limit(0)
        staged = self._joined.stage(new, resolved=True)
        return StagedRefresh(staged, old, self.store.read_staged(staged[-1]), affected)
