"""Train the models on a folder of Parquet tables and run inference on held-out data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, right

from logweave.functions.values import moment
from logweave.graph.curriculum import prepare_bank_rows
from logweave.graph.loads import LOADED_TABLES
from logweave.models import recommend
from logweave.models.ability import fit_abilities
from logweave.models.embeddings import embed_nodes, build_embedding_edges
from logweave.models.wording import fit_text_classifier
from logweave.operators.shaping import drop_null_rows
from logweave.plans.graph_task import open_or_build_graph
from logweave.reports.learning import graded_attempts
from logweave.sources.scratch import save
from logweave.sources.tables import Tables

TRAINING_ENDS = datetime(2024, 11, 1)


def _load_graded_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables.in_folder(spark, data_dir)
    return graded_attempts(
        tables.current("users_questions"), tables.current("questions")
    )


def ability_and_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user ability and question difficulty from all graded attempts."""
    model = fit_abilities(_load_graded_attempts(spark, data_dir))
    users = model.abilities.selectExpr("'User' AS label", "*")
    return users.unionByName(model.difficulties.selectExpr("'Question' AS label", "*"))


def predict_right_answers(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_ENDS
) -> DataFrame:
    """Train on attempts before `training_ends` and predict full-marks probability for the rest."""
    output_cols = ("sync_id", "user_id", "question_id", "is_right")
    graded = save(
        _load_graded_attempts(spark, data_dir).select(*output_cols, "created_at")
    ).rows
    is_training = col("created_at") < moment(training_ends)
    model = fit_abilities(graded.filter(is_training))
    return model.predict(graded.filter(~is_training).select(*output_cols))


def recommend_papers(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_ENDS
) -> DataFrame:
    """Recommend ten unattempted papers per user, based on attempts before `training_ends`."""
    attempts = Tables.in_folder(spark, data_dir).current("users_papers")
    train_df = attempts.filter(col("created_at") < moment(training_ends))
    id_cols = ["user_id", "paper_id"]
    return recommend.recommend_papers(
        drop_null_rows(train_df, id_cols).select(*id_cols).distinct()
    )


def predict_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the concept of each bank question whose id ends in 0 or 5, training on the rest."""
    bank_df = prepare_bank_rows(Tables.in_folder(spark, data_dir).read("question_bank"))
    is_held_out = right("id", lit(1)).isin("0", "5")
    model = fit_text_classifier(
        bank_df.filter(~is_held_out), "problem", "knowledge_point"
    )
    held_out = bank_df.filter(is_held_out).select("id", "problem").distinct()
    return model.predict(held_out, "problem", "concept")


def node_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for every graph node, so that related nodes have similar vectors."""
    graph = open_or_build_graph(spark, data_dir, *LOADED_TABLES)
    nodes = graph.nodes().selectExpr("key AS node", "label", "id", "name")
    embedded = nodes.join(embed_nodes(nodes, build_embedding_edges(graph)), "node")
    return embedded.selectExpr(
        "label", "hex(node) AS node_key", "id", "name", "embedding"
    )
