from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from logweave.operators.changes import compute_key_ranges, upsert_by_key
from logweave.operators.skew import find_hot_keys
from logweave.plans.upkeep import AnsweredAttempts, compact_log, upsert_table
from logweave.sources.files import Folder
from logweave.sources.keyed import BucketedTable
from logweave.sources.layered import LayeredTable
from logweave.sources.ranged import RangePartitionedTable
from logweave.sources.scratch import save, scratch_path
from logweave.sources.store import MissingTableError, TableStore
from tests.support import (
    make_df,
    with_first_attempt_failures,
    get_physical_plan,
    collect_sorted,
    settings,
)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def reopen_store(store: TableStore) -> TableStore:
    return TableStore(store.spark, store.root)


def test_staged_rows_and_metadata_are_visible_only_after_commit(spark, store):
    store.commit(store.stage("numbers", spark.range(2)))
    staged = store.stage("numbers", spark.range(2, 3))
    assert reopen_store(store).read("numbers").count() == 2
    store.commit(staged, notes={"progress": 2})
    assert (
        reopen_store(store).read("numbers").count(),
        reopen_store(store).note("progress"),
    ) == (3, 2)


def test_retried_write_is_stored_and_counted_once(spark, store):
    staged = store.stage(
        "numbers", with_first_attempt_failures(spark.range(0, 50_000, 1, 2))
    )
    assert staged.count == store.read_staged(staged).count() == 50_000


def test_ensure_does_not_overwrite_existing_table(spark, store):
    schema = spark.range(1).schema
    store.commit(store.stage("old", spark.range(2)))
    store.ensure({"old": schema, "new": schema})
    assert [store.read(table).count() for table in ("old", "new")] == [2, 0]


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    stale_writer = reopen_store(store)
    store.commit(store.stage("numbers", spark.range(1)))
    with pytest.raises(FileExistsError):
        stale_writer.commit(stale_writer.stage("numbers", spark.range(5)))
    assert reopen_store(store).read("numbers").count() == 1


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, store):
    store.commit(store.stage("t", make_df(spark, "a int", (1,))))
    store.commit(store.stage("t", make_df(spark, "b string, a int", ("x", 2))))
    assert collect_sorted(store.read("t")) == [(1, None), (2, "x")]
    with pytest.raises(TypeError, match="t.a is stored as"):
        store.commit(store.stage("t", make_df(spark, "a string", ("3",))))


def test_sweep_removes_only_replaced_directories_from_current_run(spark, store):
    store.commit(store.stage("t", spark.range(1)))
    (previous_run_path,) = store.paths("t")
    reopened_store = reopen_store(store)
    reopened_store.commit(reopened_store.stage("t", spark.range(2), replace=True))
    (current_run_path,) = reopened_store.paths("t")
    reopened_store.commit(reopened_store.stage("t", spark.range(3), replace=True))
    reopened_store.sweep()
    assert Path(previous_run_path).exists() and not Path(current_run_path).exists()
    assert reopened_store.unused_paths() == [previous_run_path]
    assert reopened_store.read("t").count() == 3


def test_folder_rejects_removing_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_own("precious")


def test_dropping_missing_table_raises(store):
    with pytest.raises(MissingTableError):
        store.commit(drop=["absent"])


def test_consolidate_compacts_directories_and_preserves_rows(spark, store):
    for i, partition in enumerate("aab"):
        store.commit(store.stage("t", spark.range(i, i + 1), part=partition))
    store.consolidate("t")
    assert len(store.paths("t")) == 2
    assert [collect_sorted(store.read("t", [partition])) for partition in "ab"] == [
        [(0,), (1,)],
        [(2,)],
    ]


def test_intermediate_results_persist_in_checkpoint_dir_until_discarded(spark):
    saved = save(spark.range(4), top=F.max("id"))
    file_path = saved.rows.inputFiles()[0].removeprefix("file://")
    assert (saved.count, saved.metrics["top"]) == (4, 3)
    assert file_path.startswith(spark.conf.get("spark.checkpoint.dir"))
    saved.discard()
    assert not Path(file_path).exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session, "anything")


def test_merge_rewrites_only_affected_partitions(spark, store):
    table = RangePartitionedTable(store, "t", width=10)
    existing_df = make_df(
        spark, "id long, v string", (None, "old"), (-5, "old"), (15, "old"), (25, "old")
    )
    store.commit(table.stage(existing_df))
    unaffected_paths = store.paths("t", ["2", "4095"])
    batch_df = make_df(
        spark, "id long, v string", (None, "new"), (15, None), (35, "new")
    )
    store.commit(table.stage_merge(batch_df, upsert_by_key))
    assert (
        store.paths("t", ["2", "4095"]) == unaffected_paths
        and len(unaffected_paths) == 2
    )
    assert dict(table.read().collect()) == {
        -5: "old",
        15: None,
        25: "old",
        35: "new",
        None: "new",
    }


def test_size_tiered_compaction_does_not_rewrite_large_layer(spark, store):
    table = LayeredTable(
        store, "t", lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    store.commit(*table.stage(spark.range(1000).selectExpr("id", "1L AS n")))
    (large_layer_path,) = store.paths("t")
    for i in range(9):
        store.commit(
            *table.stage(make_df(spark, "id long, n long", (i % 2 or None, 1)))
        )
    assert large_layer_path in store.paths("t") and len(store.paths("t")) == 4
    assert collect_sorted(table.rows_for(make_df(spark, "id long", (1,), (None,)))) == [
        (1, 5),
        (None, 5),
    ]
    assert collect_sorted(table.read().agg(count("*"), F.sum("n"))) == [(1001, 1009)]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_bounded_number_of_key_ranges_covers_sparse_batch(spark, kind):
    batch_df = spark.range(-150, 150).selectExpr(
        f"CAST(nullif(id * id * id, 8) AS {kind}) AS id"
    )
    key_ranges = compute_key_ranges(batch_df, "id")
    assert (
        len(key_ranges.spans) <= 64
        and batch_df.filter(key_ranges.cover("id")).count() == 300
    )


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, store):
    schema = "sync_id long, id long, v string"
    table = RangePartitionedTable(store, "t")
    upsert_table(table, make_df(spark, schema, (8, 1, "a"), (9, 2, "b")))
    batch_df = make_df(
        spark, schema, (1, 2, "x"), (2, 2, None), (3, 3, "c"), (4, None, "d")
    )
    expected = [(2, 2, None, "replaced"), (3, 3, "c", "inserted"), (8, 1, "a", "kept")]
    assert collect_sorted(upsert_table(table, batch_df)) == expected
    upsert_table(table, batch_df)
    assert collect_sorted(table.read()) == [row[:3] for row in expected]


def test_failed_upsert_preserves_existing_table(spark, store):
    table = RangePartitionedTable(store, "t")
    upsert_table(table, spark.range(3).selectExpr("id AS sync_id", "id", "1L AS v"))
    failing_df = spark.range(3).selectExpr(
        "id AS sync_id", "id", "IF(id = 2, raise_error('boom'), 2L) v"
    )
    with pytest.raises(Exception, match="boom"):
        upsert_table(table, failing_df)
    assert collect_sorted(reopen_store(store).read("t"), "v") == [(1,)] * 3


def test_compaction_preserves_reverted_values_and_null_ids_and_is_idempotent(
    spark, store
):
    versions = [(1, 7, "a"), (2, 7, "a"), (3, 7, None), (4, 7, None), (5, 7, "a")]
    log_df = make_df(
        spark,
        "sync_id long, id long, v string",
        *versions,
        (6, None, "a"),
        (7, None, "a"),
    )
    store.commit(store.stage("log", log_df))
    reader = reopen_store(store)
    duplicate_counts = collect_sorted(compact_log(store, "log"), "sync_id", "repeats")
    assert duplicate_counts == [(1, 1), (3, 1), (5, 0), (6, 0), (7, 0)]
    assert store.read("log").columns == log_df.columns
    assert reader.read("log").count() == 7
    assert collect_sorted(compact_log(store, "log"), "repeats") == [(0,)] * 5


def test_refresh_applies_updates_from_both_join_sides(spark, store):
    def make_attempts(*rows):
        df = make_df(spark, "sync_id long, id long, answer_id long", *rows)
        return df.selectExpr("*", "1L AS user_id", "1L AS question_id", "1 AS score")

    def make_answers(*rows):
        return make_df(spark, "sync_id long, id long, writing string", *rows)

    table = AnsweredAttempts(store)
    table.refresh(
        make_attempts((1, 1, 10), (2, 2, 20), (3, 3, 30), (4, 4, 40), (5, 9, 40)),
        make_answers((1, 10, "old"), (2, 20, "withdrawn"), (3, 40, "same")),
    )
    refresh = table.refresh(
        make_attempts((6, 2, None), (7, 4, 40)),
        make_answers((4, 10, None), (5, 30, "late")),
    )
    changes = collect_sorted(refresh.changes("writing"), "id", "change")
    assert changes == [(1, "changed"), (2, "removed"), (3, "added")]
    assert collect_sorted(table.read(), "id", "writing") == [
        (1, None),
        (3, "late"),
        (4, "same"),
        (9, "same"),
    ]


def test_bucketed_tables_join_without_shuffle_and_prune_buckets(spark, tmp_path):
    people = BucketedTable(spark, str(tmp_path / "people"), ["user_id"])
    visits = BucketedTable(spark, str(tmp_path / "visits"), ["user_id"])
    people.ensure(spark.range(3).toDF("user_id"), buckets=4)
    visits.ensure(
        make_df(spark, "user_id long", (1,), (1,), (2,), (None,), (9,)), buckets=4
    )
    # Simulate a new session, which starts with an empty catalog.
    for table in spark.catalog.listTables(pattern="keyed_*"):
        spark.sql(f"DROP TABLE {table.name}")
    visits.ensure(spark.range(100).toDF("user_id"))
    bucketed_scan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.sources.bucketing.autoBucketedScan.enabled": False,
    }
    with settings(spark, bucketed_scan_conf):
        totals_df = visits.totals_for(people.read(), visits=count("*"))
        assert collect_sorted(totals_df) == [(0, None), (1, 2), (2, 1)]
        assert "Exchange" not in get_physical_plan(totals_df)
        assert "SelectedBucketsCount: 1 out of 4" in get_physical_plan(
            visits.read().filter("user_id = 1")
        )
    with pytest.raises(ValueError, match="not clustered"):
        BucketedTable(spark, visits.path, ["other"]).ensure(spark.range(1))


@pytest.mark.usefixtures("every_key_is_hot")
def test_hot_key_is_stored_in_separate_partition(spark, tmp_path):
    df = spark.range(40).selectExpr("IF(id < 30, 1, id) AS user_id")
    table = BucketedTable(spark, str(tmp_path / "skewed"), ["user_id"])
    table.ensure(df, find_hot_keys(df, "user_id"))
    assert spark.read.parquet(f"{table.path}/*/hot_key=1").count() == 30
    assert collect_sorted(table.read()) == collect_sorted(df)
