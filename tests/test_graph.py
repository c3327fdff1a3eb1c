from collections import Counter
from hashlib import sha256
from math import sqrt

import pytest

from logweave.graph import queries, shapes, sql
from logweave.graph.build import build_graph_view, load_graph
from logweave.graph.loads import LOADED_TABLES, SourceTables, resolve_loads
from logweave.graph.match import match_nodes, neighbors
from logweave.graph.merge import create_edges, merge_edges, merge_edges_undirected
from logweave.graph.model import GraphView, ElementSchema
from logweave.graph.profile import graph_drift, graph_integrity, graph_totals
from logweave.graph.stored import StoredGraph
from logweave.operators.assign import random_assign
from logweave.operators.constraints import ConstraintError
from logweave.operators.shaping import fan_out, create_local_df
from logweave.plans.export import export_question_bank
from logweave.plans.graph_task import REBUILD, GraphTask, Warehouse, build_direct_feed
from logweave.schemas import QUESTION_BANK_SCHEMA
from logweave.sources.csv_files import string_schema
from logweave.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_sorted,
    sample_dir,
    settings,
    write_tables,
)

# All people and addresses are synthetic test data.
ANN = {"id": "1", "name": "Ann", "email": "ann@example.org"}
ALGEBRA = {"id": "1", "description": "Algebra"}
PAPER_ATTEMPT = {"id": "1", "user_id": "1", "paper_id": "1"}
QUESTION = {"id": "7", "paper_id": "1", "score": "0"}
BANK_LINE = dict(
    zip(
        QUESTION_BANK_SCHEMA.names,
        ["7", "v", "b", "c", "s", "sums", "1+1", "choice", "3"],
    )
)


@pytest.fixture
def graph(spark, tmp_path):
    return StoredGraph(spark, str(tmp_path / "graph"))


def make_feed(spark, **tables) -> SourceTables:
    def read_table(name):
        rows = tables.get(name, [])
        return create_local_df(spark, rows, string_schema(sorted({"id"}.union(*rows))))

    return SourceTables(read_table)


def load(graph, *load_names, strict=False, **tables) -> dict[str, int]:
    """Load the given tables and return the node and edge counts visible to a new reader."""
    load_graph(
        graph,
        make_feed(graph.spark, **tables),
        resolve_loads(*load_names, *tables),
        strict=strict,
    )
    return graph_counts(graph)


def graph_counts(graph) -> dict[str, int]:
    totals = graph_totals(StoredGraph(graph.spark, graph.store.root)).collect()
    return {row.name: row.total for row in totals if row.total}


def test_changed_property_creates_second_node_and_edges_match_both(graph):
    tables = {
        "users": [ANN, ANN],
        "papers": [ALGEBRA],
        "users_papers": [PAPER_ATTEMPT, PAPER_ATTEMPT],
    }
    assert load(graph, **tables) == {"User": 1, "Paper": 1, "takes": 1}
    assert load(graph, **tables) == {"User": 1, "Paper": 1, "takes": 1}
    counts_after_rename = load(
        graph,
        users=[{**ANN, "name": "ann"}],
        users_papers=[{**PAPER_ATTEMPT, "id": "2"}],
    )
    assert counts_after_rename == {"User": 2, "Paper": 1, "takes": 3}


def test_ids_compare_as_strings(graph):
    counts = load(
        graph,
        users=[ANN],
        papers=[ALGEBRA],
        users_papers=[{**PAPER_ATTEMPT, "user_id": "01"}],
    )
    assert "takes" not in counts


def test_loads_use_optional_columns_when_present(graph):
    attempt = {**PAPER_ATTEMPT, "submited_at": "2024-01-02"}
    load(graph, users=[ANN], papers=[ALGEBRA], users_papers=[attempt])
    assert collect_sorted(graph.edges("takes"), "submited_at", "corrected_at") == [
        ("2024-01-02", "unknown")
    ]


def test_only_rows_that_reach_merge_are_quarantined(graph):
    null_id_row = {**PAPER_ATTEMPT, "id": None, "level": "kept in full"}
    unmatched_row = {**null_id_row, "user_id": "2"}
    papers = [
        ALGEBRA,
        {**ALGEBRA, "description": ""},
        {"id": None, "description": None},
    ]
    load(graph, users=[ANN], papers=papers, users_papers=[null_id_row, unmatched_row])
    assert collect_sorted(graph.rejected("users_papers"), "level", "null_columns") == [
        ("kept in full", "id")
    ]
    assert graph.rejected("papers").isEmpty()


def test_strict_load_writes_only_quarantined_rows_for_table_with_violations(graph):
    schools = [
        {"id": "1", "name": "Hill", "region": ""},
        {"id": "2", "name": None, "region": None},
    ]
    with pytest.raises(
        ConstraintError, match="schools: 1 rows have a null merge property"
    ):
        load(graph, strict=True, users=[ANN], schools=schools, papers=[ALGEBRA])
    assert graph_counts(graph) == {"User": 1}
    assert collect_sorted(graph.rejected("schools"), "id", "null_columns") == [
        ("2", "name,region")
    ]
    counts_after_fix = load(
        graph, strict=True, users=[ANN], schools=schools[:1], papers=[ALGEBRA]
    )
    assert counts_after_fix == {"User": 1, "School": 1, "Paper": 1}


def test_answers_match_bank_questions_only_on_rerun_and_random_edges_accumulate(graph):
    tables = {
        "users": [ANN],
        "papers": [ALGEBRA],
        "questions": [QUESTION],
        "users_questions": [{"id": "1", "user_id": "1", "question_id": "7"}],
    }
    assert "has_concept" not in load(graph, "concept_links", **tables)
    first_counts = load(graph, "concept_links", question_bank=[BANK_LINE], **tables)
    second_counts = load(graph, "concept_links", question_bank=[BANK_LINE], **tables)
    assert (
        first_counts["Question"],
        first_counts["answers"],
        first_counts["has_concept"],
    ) == (2, 1, 2)
    assert second_counts == {**first_counts, "answers": 2, "has_concept": 4}


def _build_knows_graph(spark, *pairs):
    """Return `Person` nodes and a `knows` edge for each pair of names."""
    source_schema, target_schema = (
        ElementSchema("Person", {"name": column}) for column in "ab"
    )
    pairs_df = make_df(spark, "a string, b string", *pairs)
    people_df = fan_out(pairs_df, source_schema.node(), target_schema.node()).distinct()
    return people_df, fan_out(
        pairs_df,
        ElementSchema("knows").edge(
            source=source_schema.end(), target=target_schema.end()
        ),
    )


def test_only_undirected_merge_deduplicates_reverse_edges(spark):
    _, existing_df = _build_knows_graph(spark, ("Bob", "Ann"))
    _, incoming_df = _build_knows_graph(
        spark, ("Ann", "Bob"), ("Cy", "Di"), ("Di", "Cy"), ("Cy", "Cy"), ("Cy", "Cy")
    )
    view = GraphView(spark, edge_pieces=[(["knows"], existing_df)])
    assert merge_edges(view, incoming_df, ["knows"]).count() == 4
    assert merge_edges_undirected(view, incoming_df, ["knows"]).count() == 2


def test_neighbors_follow_each_outgoing_edge(spark):
    people_df, edges_df = _build_knows_graph(spark, ("Ann", "Bob"), ("Cy", "Ann"))
    parallel_edges = [
        (["knows"], create_edges(edges_df, ElementSchema("knows"), run_id))
        for run_id in (1, 2)
    ]
    view = GraphView(spark, [(["Person"], people_df)], parallel_edges)
    ann_df = match_nodes(view, "Person", name="Ann")
    outgoing_edges = neighbors(view, ann_df, "knows", "name").collect()
    assert [edge.neighbor for edge in outgoing_edges] == ["Bob", "Bob"]
    assert outgoing_edges[0].key != outgoing_edges[1].key
    assert collect_sorted(neighbors(view, ann_df, "knows", "age"), "neighbor") == [
        (None,),
        (None,),
    ]
    assert match_nodes(view, "Person", age="30").isEmpty()


def test_create_nodes_does_not_deduplicate(spark, graph):
    df = make_df(spark, "n long, name string", (1, "Ann"), (2, "Ann"), (3, None))
    person_schema = ElementSchema("Person", {"name": "name"})
    keys = [
        row.key
        for run_id in (1, 2)
        for row in graph.create_nodes(df, person_schema, run_id, "n").collect()
    ]
    assert len(set(keys)) == 6
    assert collect_sorted(graph.nodes("Person"), "key") == sorted(
        (key,) for key in keys
    )


def test_integrity_check_detects_duplicates_and_dangling_edges(spark):
    people_df, edges_df = _build_knows_graph(
        spark, ("Ann", "Bob"), ("Ann", "Bob"), ("Ann", "Cy")
    )
    view = GraphView(
        spark, [(["Person"], people_df.filter("name != 'Cy'"))], [(["knows"], edges_df)]
    )
    assert collect_sorted(graph_integrity(view)) == [
        ("edge", "knows", 3, 1, 1),
        ("node", "Person", 2, 0, 0),
    ]


def test_properties_cannot_use_reserved_column_names():
    with pytest.raises(ValueError, match="type"):
        ElementSchema("Lesson", {"type": "kind"})


def test_node_keys_are_stable_across_releases(spark):
    """Stored graphs are merged by key, so a change to the keys would duplicate every node."""
    tag_df = make_df(spark, "id string, name string", ("1", "é"))
    (node,) = fan_out(tag_df, shapes.TAG.node()).collect()
    assert node.key == sha256("12:Tag(id,name)1:12:é".encode()).digest()[:16]


def test_interrupted_task_resumes_and_matches_directly_built_graph(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = Tables.in_folder(spark, odd_dir)
    failing_warehouse = Warehouse(spark, str(tmp_path))
    task = GraphTask(REBUILD, export_question_bank(tables))
    original_commit = failing_warehouse.graph.store.commit

    def fail_on_takes_commit(*changes, **kwargs):
        if any("takes" in change.folders for change in changes):
            raise InterruptedError
        original_commit(*changes, **kwargs)

    monkeypatch.setattr(failing_warehouse.graph.store, "commit", fail_on_takes_commit)
    with pytest.raises(InterruptedError):
        task.run(failing_warehouse, tables)
    restarted_warehouse = Warehouse(spark, str(tmp_path))
    user_paths = restarted_warehouse.graph.store.paths("nodes", ["User"])
    assert restarted_warehouse.graph.edge_types() == ["study_at", "compose"]

    task.run(restarted_warehouse)
    assert restarted_warehouse.graph.store.paths("nodes", ["User"]) == user_paths
    expected_graph = build_graph_view(
        spark, build_direct_feed(tables), resolve_loads(*LOADED_TABLES)
    )
    assert (
        collect_sorted(
            graph_drift(restarted_warehouse.graph, expected_graph),
            "outdated",
            "missing",
        )
        == [(0, 0)] * 18
    )
    assert (
        collect_sorted(
            graph_integrity(restarted_warehouse.graph), "repeated", "dangling"
        )
        == [(0, 0)] * 18
    )


def test_update_extends_graph_and_rebuild_clears_it_first(spark, tmp_path):
    def run_and_get_names(task, *names):
        users = [{**ANN, "id": 1, "name": name} for name in names]
        tables = Tables.in_folder(
            spark, write_tables(tmp_path / "-".join(names), users=users)
        )
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        GraphTask(task, entity_loads=resolve_loads("users")).run(warehouse, tables)
        assert collect_sorted(warehouse.exports.read("users"), "name") == [(names[-1],)]
        return sorted(node.name for node in warehouse.graph.nodes().collect())

    assert run_and_get_names("update", "a") == ["a"]
    assert run_and_get_names("update", "a", "b") == ["a", "b"]
    assert run_and_get_names(REBUILD, "a", "b", "c") == ["c"]


def assert_uniformly_distributed(samples, pool_size):
    counts = Counter(samples)
    mean = len(samples) / pool_size
    zero_counts = [0] * (pool_size - len(counts))
    assert all(
        abs(count - mean) <= 5 * sqrt(mean)
        for count in [*counts.values(), *zero_counts]
    )


def _get_knowledge_points(spark, data_dir):
    bank_df = Tables.in_folder(spark, data_dir).read("question_bank")
    return {row.knowledge_point for row in bank_df.collect() if None not in tuple(row)}


def test_every_question_gets_one_uniformly_sampled_concept(spark, data_dir):
    edges_df = queries.has_concept_edges(spark, data_dir)
    assert_matches_sql(edges_df.drop("concept"), sql.LINKED_QUESTIONS, data_dir)
    sampled_concepts = [edge.concept for edge in edges_df.collect()]
    pool = _get_knowledge_points(spark, data_dir)
    assert set(sampled_concepts) <= pool
    assert_uniformly_distributed(sampled_concepts, len(pool))


def test_random_assignments_are_distinct_uniform_and_independent_of_partitioning(spark):
    data_dir = sample_dir("sf0.01")
    assignments = collect_sorted(queries.random_assign(spark, data_dir))
    sample_sizes = Counter(question for question, _, _ in assignments)
    assert (
        len(sample_sizes)
        == Tables.in_folder(spark, data_dir).ids("questions").dropna().count()
    )
    assert [row[:2] for row in assignments] == [
        (q, n + 1) for q in sample_sizes for n in range(sample_sizes[q])
    ]
    assert len({(question, concept) for question, _, concept in assignments}) == len(
        assignments
    )
    assert_uniformly_distributed(list(sample_sizes.values()), 3)
    assert_uniformly_distributed(
        [concept for _, _, concept in assignments],
        len(_get_knowledge_points(spark, data_dir)),
    )
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 5}
    ):
        assert collect_sorted(queries.random_assign(spark, data_dir)) == assignments
    assert collect_sorted(queries.random_assign(spark, data_dir, seed=1)) != assignments


def test_small_pool_is_fully_assigned_in_uniformly_random_order(spark):
    pool_df = make_df(spark, "letter string", ("a",), ("b",), ("c",))
    assignments = collect_sorted(
        random_assign(spark.range(1200), ["id"], pool_df, 0, at_least=5, at_most=9)
    )
    permutations = [
        "".join(row[2] for row in assignments[start : start + 3])
        for start in range(0, 3600, 3)
    ]
    assert len(assignments) == 3600 and {
        "".join(sorted(permutation)) for permutation in permutations
    } == {"abc"}
    assert_uniformly_distributed(permutations, 6)
    assert random_assign(spark.range(5), ["id"], pool_df.limit(0), 0).isEmpty()
