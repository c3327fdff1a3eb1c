"""Check that streaming jobs match batch results despite out-of-order data, a crash and restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from logweave.graph.build import build_graph_view, load_graph
from logweave.graph.loads import TAKES_LOAD, BankLoad, SourceTables, resolve_loads
from logweave.graph.profile import graph_drift, graph_integrity
from logweave.graph.stored import StoredGraph
from logweave.operators.sessions import merge_sessions
from logweave.plans.graph_task import build_scratch_graph
from logweave.plans.upkeep import AnsweredAttempts
from logweave.schemas import INPUT_SCHEMAS, LOG_SCHEMAS
from logweave.sources.csv_files import write_csv
from logweave.sources.logs import LogStore
from logweave.sources.ranged import RangePartitionedTable
from logweave.sources.store import TableStore
from logweave.sources.tables import Tables
from logweave.streaming import sql
from logweave.streaming.activity import HourlyChanges, StudySessions
from logweave.streaming.runner import read_file_stream
from logweave.streaming.versions import (
    AppendToLog,
    DeduplicateVersions,
    JoinAttemptsToAnswers,
    KeepLatest,
    MergeIntoGraph,
)
from tests.support import (
    assert_matches_sql,
    make_df,
    get_physical_plan,
    count_operator_output_rows,
    collect_sorted,
    settings,
)


def crash_before_commit(job, monkeypatch):
    """Patch a job to fail after staging its next batch but before committing it."""
    original_commit = job.store.commit

    def commit_or_crash(*changes, notes=None):
        if notes:
            raise InterruptedError
        original_commit(*changes)

    monkeypatch.setattr(job.store, "commit", commit_or_crash)
    return job


@pytest.fixture
def replay(spark, odd_dir, tmp_path, monkeypatch):
    """Replay each table as three shuffled files: two before the first run, one before a crash."""

    def run(open_job, *table_names, combine=lambda stream: stream):
        def write_input_files(*file_indices):
            for name in table_names:
                table = pq.read_table(f"{odd_dir}/{name}.parquet")
                row_order = random.Random(name).sample(range(len(table)), len(table))
                (tmp_path / name).mkdir(exist_ok=True)
                for i in file_indices:
                    pq.write_table(
                        table.take(row_order[i::3]), tmp_path / name / f"{i}.parquet"
                    )

        def build_stream():
            sources = [
                (str(tmp_path / name), INPUT_SCHEMAS[name]) for name in table_names
            ]
            return combine(
                *(
                    read_file_stream(spark, *source, files_per_batch=1)
                    for source in sources
                )
            )

        write_input_files(0, 1)
        open_job().catch_up(build_stream())
        write_input_files(2)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            crash_before_commit(open_job(), monkeypatch).catch_up(build_stream())
        for _ in range(2):
            open_job().catch_up(build_stream())
        job = open_job()
        assert job.store.note(f"stream/{job.name}") == 2
        return job

    return run


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


def test_rows_are_appended_exactly_once_in_order(spark, odd_dir, root, replay):
    table = "users_papers"
    log_store = replay(
        lambda: AppendToLog(LogStore(spark, root), table, LOG_SCHEMAS[table]), table
    ).store
    result_df = log_store.read(table).select(
        "source_sync_id", "id", "status", "score", "meta", "updated_at"
    )
    assert_matches_sql(result_df, sql.LOGGED_PAPER_ATTEMPTS, odd_dir)
    source_rows = {
        row.sync_id: row
        for row in Tables.in_folder(spark, odd_dir).read(table).collect()
    }
    sync_ids = []
    for path in log_store.paths(table):
        batch = collect_sorted(spark.read.parquet(path), "sync_id", "source_sync_id")
        sort_keys = [
            [
                (source_rows[n][c] is None, source_rows[n][c])
                for c in ("id", "updated_at")
            ]
            for _, n in batch
        ]
        assert sort_keys == sorted(sort_keys)
        sync_ids += [sync_id for sync_id, _ in batch]
    assert sync_ids == list(range(1, len(source_rows) + 1))


def test_snapshot_contains_latest_versions(spark, odd_dir, root, replay):
    table = "users_questions"
    job = replay(lambda: KeepLatest(TableStore(spark, root), table), table)
    columns = "sync_id id user_id question_id answer_id score updated_at deleted_at versions".split()
    assert_matches_sql(job.read().select(*columns), sql.LATEST_ATTEMPTS, odd_dir)


def test_committed_batch_is_skipped_on_redelivery(spark, root):
    batch_df = make_df(spark, "sync_id long, id long", (1, 7))
    for _ in range(2):
        KeepLatest(TableStore(spark, root), "t").apply(batch_df, 0)
    assert collect_sorted(TableStore(spark, root).read("t")) == [(1, 7, 1)]


def test_replayed_versions_are_deduplicated(spark, odd_dir, root, replay):
    job = replay(
        lambda: DeduplicateVersions(
            RangePartitionedTable(TableStore(spark, root), "answers", width=8)
        ),
        "answers",
    )
    assert_matches_sql(
        job.store.read("answers").drop("fingerprint"), sql.DISTINCT_ANSWERS, odd_dir
    )


def test_attempts_join_to_answers_regardless_of_arrival_order(
    spark, odd_dir, root, replay
):
    job = replay(
        lambda: JoinAttemptsToAnswers(AnsweredAttempts(TableStore(spark, root))),
        "users_questions",
        "answers",
        combine=JoinAttemptsToAnswers.interleave,
    )
    assert_matches_sql(
        AnsweredAttempts(job.store).read(), sql.ANSWERED_ATTEMPTS, odd_dir
    )


def test_creates_one_edge_per_distinct_attempt_state(spark, odd_dir, replay):
    root = build_scratch_graph(
        Tables.in_folder(spark, odd_dir), *TAKES_LOAD.needs
    ).store.root
    columns = ["id", "user_id", "paper_id", "score", "accumulate_score", "teacher_id"]
    replay(
        lambda: MergeIntoGraph(StoredGraph(spark, root), TAKES_LOAD),
        "users_papers",
        combine=lambda stream: stream.select(*columns),
    )
    edges_df = StoredGraph(spark, root).edges("takes").select(*columns)
    assert_matches_sql(edges_df, sql.TAKES_OF_ALL_VERSIONS, odd_dir)


def test_late_rows_are_counted_in_event_time_hour(spark, odd_dir, root, replay):
    table_names = ("users_papers", "users_questions", "answers")
    job = replay(
        lambda: HourlyChanges(TableStore(spark, root)),
        *table_names,
        combine=lambda *streams: HourlyChanges.interleave(
            dict(zip(table_names, streams))
        ),
    )
    assert_matches_sql(job.read(), sql.HOURLY_CHANGES, odd_dir)


def test_sessions_include_late_arriving_attempts(spark, odd_dir, root, replay):
    job = replay(
        lambda: StudySessions(TableStore(spark, root), ids_per_range=50),
        "users_questions",
    )
    assert_matches_sql(job.read(), sql.STUDY_SESSIONS, odd_dir)


def test_event_at_exact_gap_boundary_merges_adjacent_sessions(spark):
    def make_ts(minutes, micros=0):
        return datetime(1969, 12, 31, 22) + timedelta(
            minutes=minutes, microseconds=micros
        )

    intervals_df = make_df(
        spark,
        "user long, first_at timestamp_ntz, last_at timestamp_ntz, events long",
        *[
            (1, make_ts(0), make_ts(100), 5),
            (1, make_ts(40), make_ts(40), 1),
            (1, make_ts(130), make_ts(130), 1),
        ],
        *[
            (1, make_ts(160), make_ts(170), 2),
            (1, make_ts(200, 1), make_ts(200, 1), 1),
            (2, make_ts(185), make_ts(185), 1),
        ],
    )
    assert collect_sorted(
        merge_sessions(intervals_df, "user", timedelta(minutes=30))
    ) == [
        (1, make_ts(0), make_ts(170), 9),
        (1, make_ts(200, 1), make_ts(200, 1), 1),
        (2, make_ts(185), make_ts(185), 1),
    ]


def test_incremental_bank_ingestion_matches_full_graph_load(
    spark, odd_dir, tmp_path, root
):
    bank_df = Tables.in_folder(spark, odd_dir).read("question_bank")
    input_dir = str(tmp_path / "inbox")
    for name, split_df in zip("ab", bank_df.randomSplit([1.0, 1.0], seed=1)):
        write_csv(split_df, f"{input_dir}/{name}")
        stream = read_file_stream(spark, input_dir, bank_df.schema, "csv")
        MergeIntoGraph(StoredGraph(spark, root), BankLoad()).catch_up(stream)
    graph = StoredGraph(spark, root)
    full_source = SourceTables(lambda _: bank_df)
    drift_df = graph_drift(graph, build_graph_view(spark, full_source, [BankLoad()]))
    assert collect_sorted(drift_df, "outdated", "missing") == [(0, 0)] * 9
    assert (
        collect_sorted(graph_integrity(graph), "repeated", "dangling") == [(0, 0)] * 9
    )
    expected_df = BankLoad().additions(graph, full_source).rejected
    assert (
        collect_sorted(graph.rejected("question_bank"))
        == collect_sorted(expected_df)
        != []
    )


def test_micro_batches_use_adaptive_execution_for_skew_handling(spark, tmp_path, root):
    spark.range(1).selectExpr("id AS sync_id", "id").write.parquet(
        str(tmp_path / "inbox")
    )
    job = KeepLatest(TableStore(spark, root), "t")
    aqe_flags = []
    job.stage = (
        lambda batch_df: aqe_flags.append(
            "Adaptive" in get_physical_plan(batch_df.distinct())
        )
        or []
    )
    job.catch_up(read_file_stream(spark, str(tmp_path / "inbox"), LOG_SCHEMAS["tags"]))
    assert aqe_flags == [True]


def test_bank_files_are_reingested_after_graph_reset(spark, odd_dir, tmp_path, root):
    bank_df = Tables.in_folder(spark, odd_dir).read("question_bank")
    input_dir = str(tmp_path / "inbox")
    write_csv(bank_df, input_dir)

    def ingest_and_collect_nodes():
        graph = StoredGraph(spark, root)
        MergeIntoGraph(graph, BankLoad()).catch_up(
            read_file_stream(spark, input_dir, bank_df.schema, "csv")
        )
        return collect_sorted(graph.nodes(), "label", "key")

    nodes_before_reset = ingest_and_collect_nodes()
    StoredGraph(spark, root).reset()
    assert ingest_and_collect_nodes() == nodes_before_reset != []


STATE_ROWS = 200_000


def build_attempt_answer_events(spark):
    attempts_df = spark.range(STATE_ROWS).selectExpr(
        *(
            f"id AS {name}"
            for name in ("sync_id", "id", "user_id", "question_id", "answer_id")
        ),
        "1 AS score",
        "timestamp_ntz '2024-01-01 00:00' AS created_at",
    )
    return JoinAttemptsToAnswers.interleave(
        attempts_df, attempts_df.selectExpr("*", "'a' AS writing")
    )


@pytest.mark.parametrize(
    "open_job",
    [
        lambda store: KeepLatest(store, "t"),
        lambda store: JoinAttemptsToAnswers(AnsweredAttempts(store)),
        StudySessions,
    ],
)
def test_small_batch_does_not_rewrite_large_state(spark, root, open_job):
    job = open_job(TableStore(spark, root))
    events_df = build_attempt_answer_events(spark)
    job.apply(events_df, 0)
    existing_files = set(Path(root).rglob("*.parquet"))
    job.apply(
        events_df.filter("id = 7").replace(7, STATE_ROWS, ["sync_id", "user_id"]), 1
    )
    new_files = set(Path(root).rglob("*.parquet")) - existing_files
    assert 1 <= sum(pq.read_metadata(file).num_rows for file in new_files) <= 4


@pytest.mark.parametrize("load", [TAKES_LOAD, BankLoad()])
def test_small_batch_avoids_full_scan_of_stored_edges(spark, root, load):
    bank_exprs = [f"'1' AS {name}" for name in INPUT_SCHEMAS["question_bank"].names[1:]]
    source_df = spark.range(STATE_ROWS).selectExpr(
        "id", "1 AS user_id", "1 AS paper_id", *bank_exprs
    )
    endpoints_df = make_df(
        spark, "id long, email string, description string", (1, "", "")
    )
    graph = StoredGraph(spark, root)
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        sources = SourceTables(
            lambda name: source_df if name == load.name else endpoints_df
        )
        load_graph(graph, sources, resolve_loads(load.name))
    new_edges_df = load.additions(
        graph, SourceTables(lambda _: source_df.filter("id = 7"))
    ).edges
    assert (
        0 < count_operator_output_rows(new_edges_df, "Scan parquet") < STATE_ROWS / 4
        and new_edges_df.isEmpty()
    )
