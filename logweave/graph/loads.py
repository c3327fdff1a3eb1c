"""One load per exported table, defining the nodes and edges it adds and the rows it rejects."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from logweave.functions.values import explode_value
from logweave.graph import shapes
from logweave.graph.curriculum import CONTENT_COLUMNS, PATH_COLUMNS, prepare_bank_rows
from logweave.graph.match import (
    as_endpoint,
    filter_by_parent,
    resolve_endpoint,
    resolve_polymorphic,
)
from logweave.graph.merge import (
    create_edges,
    merge_edges,
    merge_edges_undirected,
    merge_nodes,
)
from logweave.graph.model import SOURCE, TARGET, Endpoint, Graph, ElementSchema
from logweave.operators.assign import random_assign
from logweave.operators.changes import KeyRanges, compute_key_ranges
from logweave.operators.constraints import find_rows_with_nulls
from logweave.operators.shaping import drop_null_rows, fan_out, select_as_strings
from logweave.operators.skew import TASK, SaltedPartitioner, find_hot_keys
from logweave.schemas import QUESTION_BANK_SCHEMA, TEXT


@dataclass(frozen=True)
class SourceTables:
    """The source tables that loads read from.

    Setting `snapshots` declares that ids are unique within each entity table, which lets the
    largest loads skip a shuffle.
    """

    read: Callable[[str], DataFrame]
    snapshots: bool = False

    def text(self, table: str, *expected_columns: str) -> DataFrame:
        """Read all columns of a table as strings, filling missing expected columns with nulls."""
        df = self.read(table)
        return select_as_strings(
            df, list(dict.fromkeys([*df.columns, *expected_columns]))
        )

    def ids(self, df: DataFrame) -> KeyRanges:
        """Return the id ranges of a batch, so that a merge scans only those parts of the graph."""
        return KeyRanges() if self.snapshots else compute_key_ranges(df, "id")


@dataclass(frozen=True)
class LoadResult:
    """New nodes and edges, plus the rows rejected at merge time for a null in a required column."""

    nodes: DataFrame | None = None
    edges: DataFrame | None = None
    rejected: DataFrame | None = None


class Load(ABC):
    """A step that is committed atomically. `needs` lists the loads whose nodes it looks up."""

    name: str
    needs: Sequence[str] = ()
    labels: Sequence[str] = ()
    edge_types: Sequence[str] = ()

    @abstractmethod
    def additions(self, graph: Graph, sources: SourceTables) -> LoadResult:
        """Return the nodes and edges this load adds to the current graph, and any rejected rows."""


class NodeLoad(Load):
    """Load one node per row. Rows with a null in `skip_without` are dropped, not quarantined."""

    def __init__(
        self, name: str, schema: ElementSchema, skip_without: Sequence[str] = ()
    ):
        self.name = name
        self.shape = schema
        self.skip_without = skip_without
        self.labels = (schema.name,)

    def additions(self, graph: Graph, sources: SourceTables) -> LoadResult:
        df = drop_null_rows(
            sources.text(self.name, *self.shape.columns.values()), self.skip_without
        )
        candidates = fan_out(self.shape.complete(df), self.shape.node())
        return LoadResult(
            nodes=merge_nodes(
                graph, candidates, self.labels, **_merge_hints(self.shape, sources, df)
            ),
            rejected=find_rows_with_nulls(df, self.shape.required),
        )


class EdgeLoad(Load):
    """Load one edge per row and matching node pair. Each endpoint is a (label, id column) tuple."""

    def __init__(
        self,
        name: str,
        schema: ElementSchema,
        source: tuple[str, str],
        target: tuple[str, str],
        needs: Sequence[str],
        undirected: bool = False,
    ):
        self.name = name
        self.shape = schema
        self.source = source
        self.target = target
        self.needs = needs
        self.edge_types = (schema.name,)
        self.undirected = undirected

    def additions(self, graph: Graph, sources: SourceTables) -> LoadResult:
        df = sources.text(
            self.name, *self.shape.columns.values(), self.source[1], self.target[1]
        )
        valid_df = self.shape.complete(df)
        rejected_df = find_rows_with_nulls(df, self.shape.required)
        partitioner = self._dealer(graph, sources, valid_df)
        valid_df = resolve_endpoint(valid_df, graph, SOURCE, *self.source)
        valid_df = resolve_endpoint(valid_df, graph, TARGET, *self.target, partitioner)
        for endpoint in (self.source, self.target):
            rejected_df = filter_by_parent(rejected_df, graph, *endpoint)
        candidates = fan_out(
            valid_df, self.shape.edge() | ({TASK: TASK} if partitioner else {})
        )
        merge = (
            merge_edges_undirected
            if self.undirected
            else partial(merge_edges, dealer=partitioner)
        )
        edges = merge(
            graph, candidates, self.edge_types, **_merge_hints(self.shape, sources, df)
        )
        return LoadResult(edges=edges, rejected=rejected_df)

    def _dealer(
        self, graph: Graph, sources: SourceTables, df: DataFrame
    ) -> SaltedPartitioner | None:
        """Return a partitioner shared by a full snapshot's target join and merge, if applicable."""
        if (
            self.undirected
            or not sources.snapshots
            or self.shape.name not in graph.edge_types()
        ):
            return None
        return SaltedPartitioner(
            TARGET.id, SOURCE.id, find_hot_keys(df, self.target[1])
        )


def _merge_hints(
    schema: ElementSchema, sources: SourceTables, df: DataFrame
) -> dict[str, Any]:
    """Return the uniqueness and pruning hints that apply when elements carry their source row ids."""
    if "id" not in schema.required:
        return {}
    return {"distinct": sources.snapshots, "near": sources.ids(df).cover("id")}


def _with_endpoint_keys(
    df: DataFrame, node_schemas: Sequence[ElementSchema]
) -> tuple[DataFrame, list[Endpoint]]:
    """Add a key column for each node derived from the row, so each key is computed only once."""
    endpoints = {
        f"_key_{index}": schema.end() for index, schema in enumerate(node_schemas)
    }
    keyed_df = df.selectExpr(
        "*", *(f"{endpoint.key} AS {name}" for name, endpoint in endpoints.items())
    )
    return keyed_df, [
        endpoint._replace(key=name) for name, endpoint in endpoints.items()
    ]


class QuestionLoad(Load):
    """Load exam questions that have a score and an existing paper, each with an edge to that paper."""

    name = "questions"
    needs = ("papers",)
    labels = (shapes.EXAM_QUESTION.name,)
    edge_types = (shapes.COMPOSE.name,)

    def additions(self, graph: Graph, sources: SourceTables) -> LoadResult:
        schema = shapes.EXAM_QUESTION
        paper_ref = (shapes.PAPER.name, "paper_id")
        scored_df = drop_null_rows(
            sources.text(self.name, *schema.columns.values()), ["score"]
        )
        scored_df = scored_df.withColumn("paper_id", explode_value("paper_id", TEXT))
        matched_df = filter_by_parent(scored_df, graph, *paper_ref)
        nodes = fan_out(schema.complete(matched_df), schema.node())
        resolved_df, (question_endpoint,) = _with_endpoint_keys(
            resolve_endpoint(schema.complete(scored_df), graph, TARGET, *paper_ref),
            [schema],
        )
        edges = fan_out(resolved_df, shapes.COMPOSE.edge(source=question_endpoint))
        return LoadResult(
            merge_nodes(graph, nodes, self.labels, sources.snapshots),
            merge_edges(graph, edges, self.edge_types, sources.snapshots),
            find_rows_with_nulls(matched_df, schema.required),
        )


class TaggingLoad(Load):
    """Link each tagged node to its tag. The edges have no properties, so repeats are deduplicated."""

    name = "taggings"
    needs = ("users", "schools", "papers", "questions", "tags")
    edge_types = (shapes.HAS_TAG.name,)

    def additions(self, graph: Graph, sources: SourceTables) -> LoadResult:
        columns = ("taggable_type", "taggable_id", "tag_id")
        taggings = sources.text(self.name, *columns).select(*columns).distinct()
        tagged_df = resolve_polymorphic(
            taggings, graph, SOURCE, "taggable_type", "taggable_id"
        )
        resolved_df = resolve_endpoint(
            tagged_df, graph, TARGET, shapes.TAG.name, "tag_id"
        )
        edges = fan_out(resolved_df, shapes.HAS_TAG.edge())
        return LoadResult(
            edges=merge_edges(graph, edges, self.edge_types, distinct=True)
        )


class BankLoad(Load):
    """Load five curriculum nodes per question bank row, with edges between adjacent levels.

    A row holds every property of its nodes, so edge endpoints are computed without a join.
    """

    name = "question_bank"
    labels = tuple(level.name for level in shapes.LEVELS)
    edge_types = tuple(edge_schema.name for edge_schema in shapes.LEVEL_EDGES)

    def __init__(self, separator: str = "-"):
        self.separator = separator

    def additions(self, graph: Graph, sources: SourceTables) -> LoadResult:
        df = sources.text(self.name, *QUESTION_BANK_SCHEMA.names)
        prepared_df = prepare_bank_rows(df, self.separator)
        node_projections = [level.node() for level in shapes.LEVELS]
        keyed_df, endpoints = _with_endpoint_keys(prepared_df, shapes.LEVELS)
        edge_projections = [
            edge_schema.edge(source=parent, target=child)
            for edge_schema, (parent, child) in zip(
                shapes.LEVEL_EDGES, pairwise(endpoints)
            )
        ]
        id_ranges = sources.ids(df)
        return LoadResult(
            merge_nodes(
                graph,
                fan_out(prepared_df, *node_projections),
                self.labels,
                near=id_ranges.cover("id"),
            ),
            merge_edges(
                graph,
                fan_out(keyed_df, *edge_projections),
                self.edge_types,
                near=id_ranges.cover(TARGET.id),
            ),
            find_rows_with_nulls(drop_null_rows(df, PATH_COLUMNS), CONTENT_COLUMNS),
        )


class RandomConceptLoad(Load):
    """Link every question to one randomly chosen concept, as a placeholder for real labels.

    Existing links are not checked, so each run adds one more per question.
    """

    name = "concept_links"
    needs = ("questions", "question_bank")
    edge_types = (shapes.HAS_CONCEPT.name,)

    def __init__(self, seed: int = 0):
        self.seed = seed

    def additions(self, graph: Graph, sources: SourceTables) -> LoadResult:
        run_number = graph.run_number
        questions = as_endpoint(graph.nodes(shapes.EXAM_QUESTION.name), SOURCE)
        concepts = as_endpoint(graph.nodes(shapes.CONCEPT.name), TARGET)
        assignments = random_assign(
            questions, ["src_key", lit(run_number)], concepts, self.seed
        )
        return LoadResult(
            edges=create_edges(assignments, shapes.HAS_CONCEPT, run_number, "pick")
        )


_USER_ENDPOINT = (shapes.USER.name, "user_id")

TAKES_LOAD = EdgeLoad(
    "users_papers",
    shapes.TAKES,
    _USER_ENDPOINT,
    (shapes.PAPER.name, "paper_id"),
    needs=("users", "papers"),
    undirected=True,
)

ENTITY_LOADS = (
    NodeLoad("users", shapes.USER),
    NodeLoad("schools", shapes.SCHOOL),
    EdgeLoad(
        "school_users",
        shapes.STUDY_AT,
        _USER_ENDPOINT,
        (shapes.SCHOOL.name, "school_id"),
        needs=("users", "schools"),
    ),
    NodeLoad("papers", shapes.PAPER, skip_without=("description",)),
    QuestionLoad(),
    TAKES_LOAD,
    EdgeLoad(
        "users_questions",
        shapes.ANSWERS,
        _USER_ENDPOINT,
        (shapes.EXAM_QUESTION.name, "question_id"),
        needs=("users", "questions"),
    ),
    NodeLoad("tags", shapes.TAG),
    TaggingLoad(),
)

# Order matters: answers and tags must resolve their questions before the bank's questions are
# loaded, because bank ids may collide with exam question ids.
ALL_LOADS = (*ENTITY_LOADS, BankLoad(), RandomConceptLoad())

ENTITY_TABLES = tuple(load.name for load in ENTITY_LOADS)
LOADED_TABLES = (*ENTITY_TABLES, BankLoad.name)


def resolve_loads(*names: str) -> list[Load]:
    """Return the named loads and their transitive dependencies, in load order."""
    if unknown := set(names) - {load.name for load in ALL_LOADS}:
        raise ValueError(f"no such load: {sorted(unknown)}")
    required = set(names)
    for load in reversed(ALL_LOADS):
        if load.name in required:
            required.update(load.needs)
    return [load for load in ALL_LOADS if load.name in required]
