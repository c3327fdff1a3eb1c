"""Individual graph load and lookup queries over a directory of Parquet tables.

Each load runs after its dependencies and writes to a new graph in the shared scratch directory,
from which the result is read. Lookups and profiles use the warehouse's stored graph if one exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from logweave.graph import match, profile, shapes
from logweave.graph.build import build_graph_view, load_graph
from logweave.graph.curriculum import prepare_bank_rows
from logweave.graph.delivery import export_graph
from logweave.graph.loads import (
    ENTITY_TABLES,
    LOADED_TABLES,
    BankLoad,
    SourceTables,
    resolve_loads,
)
from logweave.graph.lookups import GraphLookups
from logweave.graph.model import Graph
from logweave.graph.stored import StoredGraph
from logweave.operators import assign
from logweave.operators.shaping import union_all
from logweave.operators.skew import lookup
from logweave.plans.export import export_question_bank
from logweave.plans.graph_task import (
    build_direct_feed,
    open_or_build_graph,
    build_scratch_graph,
    open_stored_graph,
)
from logweave.schemas import QUESTION_BANK_SCHEMA
from logweave.sources.csv_files import read_csv
from logweave.sources.graph_database import Outbox
from logweave.sources.scratch import scratch_path
from logweave.sources.tables import Tables

_BANK_PROPERTIES = ("content", "question_type", "difficulty")


def _build_stored_graph(spark: SparkSession, data_dir: str, *loads: str) -> StoredGraph:
    return build_scratch_graph(Tables.in_folder(spark, data_dir), *loads)


def _stored_graph_or_view(spark: SparkSession, data_dir: str, *loads: str) -> Graph:
    source_tables = build_direct_feed(Tables.in_folder(spark, data_dir))
    return open_stored_graph(spark, data_dir) or build_graph_view(
        spark, source_tables, resolve_loads(*loads)
    )


def user_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return User nodes for current users that have an email address."""
    return (
        _build_stored_graph(spark, data_dir, "users")
        .nodes()
        .select(*shapes.USER.columns)
    )


def school_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return School nodes for current schools that have a name and a region."""
    return (
        _build_stored_graph(spark, data_dir, "schools")
        .nodes()
        .select(*shapes.SCHOOL.columns)
    )


def paper_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Paper nodes for current papers that have a description."""
    return (
        _build_stored_graph(spark, data_dir, "papers")
        .nodes()
        .select(*shapes.PAPER.columns)
    )


def tag_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Tag nodes for current tags that have a name."""
    return (
        _build_stored_graph(spark, data_dir, "tags").nodes().select(*shapes.TAG.columns)
    )


def question_compose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exam Question node with the name of the Paper its compose edge points to."""
    graph = _build_stored_graph(spark, data_dir, "questions")
    papers = graph.nodes("Paper").selectExpr("key AS dst_key", "name AS paper_name")
    edges = graph.edges("compose").selectExpr("src_key AS key", "dst_key")
    questions_with_paper = graph.nodes("Question").join(
        lookup(edges, papers, "dst_key"), "key"
    )
    return questions_with_paper.select(*shapes.EXAM_QUESTION.columns, "paper_name")


def study_at_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-to-school edges, with identical memberships deduplicated."""
    edges = _build_stored_graph(spark, data_dir, "school_users").edges("study_at")
    return edges.selectExpr(
        "src_id AS user_id", "dst_id AS school_id", *shapes.STUDY_AT.columns
    )


def takes_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges from users to the papers they took, with each attempt's current scores."""
    edges = _build_stored_graph(spark, data_dir, "users_papers").edges("takes")
    return edges.select(*shapes.TAKES.columns)


def answers_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges from users to the questions they answered, with the answer text and score."""
    edges = _build_stored_graph(spark, data_dir, "users_questions").edges("answers")
    return edges.selectExpr(
        "id", "src_id AS user_id", "dst_id AS question_id", "writing", "score"
    )


def has_tag_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges from nodes of any label to their tags."""
    graph = _build_stored_graph(spark, data_dir, "taggings")
    tag_names = graph.nodes("Tag").selectExpr("key AS dst_key", "name AS tag_name")
    tag_edges = lookup(graph.edges("has_tag"), tag_names, "dst_key")
    return tag_edges.selectExpr("src_label", "src_id", "dst_id AS tag_id", "tag_name")


def curriculum_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of all five curriculum levels, loaded from a question bank CSV export."""
    bank_path = export_question_bank(Tables.in_folder(spark, data_dir))
    graph = StoredGraph(spark, scratch_path(spark, "graph"))
    load_graph(
        graph,
        SourceTables(lambda _: read_csv(spark, bank_path, QUESTION_BANK_SCHEMA.names)),
        [BankLoad()],
    )
    return graph.nodes().select("label", "name", "id", *_BANK_PROPERTIES)


def curriculum_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges between adjacent curriculum levels, joined to their source and target nodes."""
    graph = _build_stored_graph(spark, data_dir, BankLoad.name)
    parents = graph.nodes().selectExpr("key AS src_key", "name AS src_name")
    children = graph.nodes().selectExpr(
        "key AS dst_key", "coalesce(name, id) AS dst", *_BANK_PROPERTIES
    )
    joined = lookup(lookup(graph.edges(), parents, "src_key"), children, "dst_key")
    return joined.selectExpr("type AS edge_type", "src_name", "dst", *_BANK_PROPERTIES)


def has_concept_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exam and bank Question with its randomly assigned concept."""
    graph = _build_stored_graph(spark, data_dir, "concept_links")
    concepts = graph.nodes("Concept").selectExpr("key AS dst_key", "name AS concept")
    edges = graph.edges("has_concept").selectExpr("src_key AS key", "dst_key")
    joined = graph.nodes("Question").join(lookup(edges, concepts, "dst_key"), "key")
    return joined.fillna("", _BANK_PROPERTIES).selectExpr(
        "IF(paper_id IS NULL, 'bank', 'exam') AS origin",
        "id AS question_id",
        *_BANK_PROPERTIES,
        "concept",
    )


def random_assign(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly assign one to three distinct concepts to each exam question."""
    tables = Tables.in_folder(spark, data_dir)
    questions = tables.ids("questions").filter("id IS NOT NULL").toDF("question_id")
    concepts = prepare_bank_rows(tables.read("question_bank")).selectExpr(
        "knowledge_point AS concept"
    )
    assignments = assign.random_assign(
        questions, ["question_id"], concepts.distinct(), seed, at_most=3
    )
    return assignments.select("question_id", "pick", "concept")


def match_nodes(
    spark: SparkSession,
    data_dir: str,
    question_type: str = "choice",
    difficulty: str = "3",
) -> DataFrame:
    """Return the bank questions with the given type and difficulty."""
    graph = _stored_graph_or_view(spark, data_dir, BankLoad.name)
    matches = match.match_nodes(
        graph, "Question", question_type=question_type, difficulty=difficulty
    )
    return matches.select("id", "content")


def neighbors(
    spark: SparkSession, data_dir: str, user_name: str = "Trial Account"
) -> DataFrame:
    """Return the papers taken by users with the given name, one row per attempt."""
    graph = _stored_graph_or_view(spark, data_dir, "users_papers")
    users = match.match_nodes(graph, "User", name=user_name)
    attempts = match.neighbors(graph, users, "takes", shown="name")
    return attempts.select(
        col("id").alias("edge_id"),
        "user_id",
        "paper_id",
        col("neighbor").alias("paper_name"),
    )


def graph_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each edge type's endpoint labels and cardinality, excluding random concept links."""
    return profile.graph_schema(open_or_build_graph(spark, data_dir, *LOADED_TABLES))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's out-degree and in-degree, for finding hubs and isolated nodes."""
    return profile.node_degrees(
        open_or_build_graph(spark, data_dir, *ENTITY_TABLES)
    ).drop("key")


def graph_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes and edges per tagged id, concept name and bank question via the lookup indexes.

    Returns one row per distinct request, with zero counts where nothing matches.
    """
    graph = open_or_build_graph(spark, data_dir, *LOADED_TABLES)
    tables = Tables.in_folder(spark, data_dir)
    GraphLookups(graph).ensure()
    taggings = tables.read("taggings")
    bank = tables.read("question_bank")
    request_dfs = [
        taggings.selectExpr(
            "'id'", "taggable_type", "string(taggable_id)", "''", "'id'"
        ),
        bank.selectExpr("'name'", "'Concept'", "knowledge_point", "''", "'name'"),
        bank.selectExpr("'id_type'", "'Question'", "id", "question_type", "'id'"),
    ]
    request_columns = ["lookup", "label", "value", "question_type"]
    requests = (
        union_all(df.toDF(*request_columns, "property") for df in request_dfs)
        .dropna()
        .distinct()
    )

    lookups = GraphLookups(StoredGraph(spark, graph.store.root))
    node_question_type = (
        "node.question_type" if "question_type" in graph.nodes().columns else "NULL"
    )
    is_match = f"node.key IS NOT NULL AND (lookup != 'id_type' OR question_type <=> {node_question_type})"
    metrics = {"nodes": "1L", "out_edges": "out_edges", "in_edges": "in_edges"}
    aggregations = [
        expr(f"sum(IF({is_match}, {value}, 0)) AS {name}")
        for name, value in metrics.items()
    ]
    return (
        lookups.with_degrees(lookups.find(requests))
        .groupBy(*request_columns)
        .agg(*aggregations)
    )


def graph_database_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph and export it to an outbox of graph database requests.

    Returns the batch and row counts for each label and edge type. To write to a live database,
    pass a `LiveDatabase` to `export_graph` instead.
    """
    graph = _build_stored_graph(spark, data_dir, *LOADED_TABLES, "concept_links")
    return export_graph(
        graph, Outbox(spark, scratch_path(spark, "outbox")), shapes.LOOKUP_INDEXES
    )


def graph_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the graph for duplicate nodes, duplicate edges and dangling edges."""
    return profile.graph_integrity(
        open_or_build_graph(spark, data_dir, *LOADED_TABLES, "concept_links")
    )
