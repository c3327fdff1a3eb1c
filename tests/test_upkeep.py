"""Tests for maintenance jobs on an existing warehouse. All test data is synthetic."""

from pathlib import Path

import pytest
from logweave.graph.loads import resolve_loads
from logweave.graph.lookups import GraphLookups
from logweave.graph.stored import StoredGraph
from logweave.plans.export import export_snapshots, publish_exports
from logweave.plans.graph_task import GraphTask, Warehouse, build_scratch_graph
from logweave.plans.purge import purge_hard_deletes
from logweave.schemas import LOG_SCHEMAS
from logweave.sources.csv_files import read_csv
from logweave.sources.logs import LogStore
from logweave.sources.store import TableStore
from logweave.sources.tables import Tables
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted,
    settings,
    write_tables,
)


def tags(spark, *names):
    rows = [(index, index, name) for index, name in enumerate(names)]
    return Tables(
        spark, lambda _: make_df(spark, "sync_id long, id long, name string", *rows)
    )


def test_repeated_exports_in_same_run_keep_single_directory(spark, tmp_path):
    export_store = TableStore(spark, str(tmp_path))
    for name in "abc":
        export_snapshots(tags(spark, name), export_store, ["tags"])
    assert list(map(str, (tmp_path / "tags").iterdir())) == export_store.paths("tags")


def test_node_and_quarantine_writes_reuse_cached_export(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path))
    plans = []
    original_stage = warehouse.graph.store.stage

    def stage_spy(table, df, **options):
        plans.append(get_physical_plan(df))
        return original_stage(table, df, **options)

    monkeypatch.setattr(warehouse.graph.store, "stage", stage_spy)
    GraphTask("update", entity_loads=resolve_loads("tags")).run(
        warehouse, tags(spark, "a", None)
    )
    assert ["InMemoryTableScan" in plan for plan in plans] == [True, True]


def test_publish_uses_stable_path_and_archives_previous_exports(spark, tmp_path):
    for names in (["a", "b"], [], ["c"]):
        publish_exports(tags(spark, *names), str(tmp_path), ["tags"])
        assert collect_sorted(
            read_csv(spark, f"{tmp_path}/import/tags.csv", ["name"])
        ) == [*zip(names)]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["import", "previous"]
    assert collect_sorted(
        read_csv(spark, f"{tmp_path}/previous/*/tags.csv", ["name"])
    ) == [("a",), ("b",)]


def test_purge_cascades_on_current_foreign_keys_and_is_idempotent(
    spark, tmp_path, caplog
):
    def make_records(columns, *rows):
        return [dict(zip(columns.split(), row)) for row in rows]

    tables_dir = write_tables(
        tmp_path / "tables",
        questions=make_records(
            "id paper_id", (1, 2), (1, 1), (2, 1), (2, 2), (None, 1)
        ),
        users_questions=make_records("id question_id", (1, 1), (2, 2), (3, 1)),
        hard_deletes=[{"paper_id": 1}, {"paper_id": 1}, {"users_question_id": 3}, {}],
    )
    tables = Tables.in_folder(spark, tables_dir)
    logs = LogStore(spark, str(tmp_path / "logs"))
    logs.ensure(LOG_SCHEMAS)
    for name in ("questions", "users_questions"):
        logs.commit(logs.stage_import(name, tables.read(name), LOG_SCHEMAS[name]))
        if name == "questions":
            logs = LogStore(spark, logs.root)
    (previous_run_path,), (current_run_path,) = logs.paths("questions"), logs.paths(
        "users_questions"
    )

    assert collect_sorted(purge_hard_deletes(logs, tables.read("hard_deletes"))) == [
        ("questions", 1, 1, 2),
        ("users_questions", 1, 2, 1),
        ("users_questions", 3, 0, 1),
    ]
    assert collect_sorted(logs.read("questions"), "sync_id", "id") == [
        (3, 2),
        (4, 2),
        (5, None),
    ]
    assert (
        not Path(current_run_path).exists()
        and previous_run_path in caplog.text
        and logs.unused_paths() == [previous_run_path]
    )
    assert purge_hard_deletes(logs, tables.read("hard_deletes")).isEmpty()


@pytest.fixture(scope="module")
def graph(spark, odd_dir):
    return build_scratch_graph(Tables.in_folder(spark, odd_dir), "users_papers")


def test_reopened_lookups_use_bucket_pruning_and_bucketed_join(spark, graph):
    GraphLookups(graph).ensure()
    lookup_files = set(Path(graph.store.root).glob("_lookups/**/*.parquet"))
    for table in spark.catalog.listTables(pattern="keyed_*"):
        spark.sql(f"DROP TABLE {table.name}")
    lookups = GraphLookups(StoredGraph(spark, graph.store.root))
    lookups.ensure()
    assert set(Path(graph.store.root).glob("_lookups/**/*.parquet")) == lookup_files

    lookup_keys = [("User", "id", "1"), ("User", "name", "1"), ("User", "id", "01")]
    requests_df = make_df(
        spark, "label string, property string, value string", *lookup_keys
    )
    bucketed_scan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.sources.bucketing.autoBucketedScan.enabled": False,
    }
    with settings(spark, bucketed_scan_conf):
        point_lookup_df = lookups.nodes.read().filter("value = '1'")
        assert "SelectedBucketsCount: 1 out of 8" in get_physical_plan(point_lookup_df)
        assert get_physical_plan(lookups.find(requests_df)).count("Exchange") == 1
    expected_out_degree = graph.edges("takes").filter("src_id = '1'").count()
    degrees_df = lookups.with_degrees(lookups.find(requests_df))
    assert collect_sorted(
        degrees_df, "property", "value", "node.id", "out_edges", "in_edges"
    ) == [
        ("id", "01", None, 0, 0),
        ("id", "1", "1", expected_out_degree, 0),
        ("name", "1", None, 0, 0),
    ]
