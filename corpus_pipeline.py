"""Pipeline from raw documents to packed training sequences, in five `logweave.llm` stages.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from logweave.llm import queries
from logweave.llm.lines import remove_similar_lines
from logweave.llm.mixing import apply_mix, plan_mix
from logweave.llm.near_duplicates import cluster_near_duplicates
from logweave.llm.rows import join_to_texts, deduplicate_by_id, packed
from logweave.llm.tasks import materialize
from logweave.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in `sf_dir`."""
    scored = score_toxicity(
        packed(docs, "text"), queries.train_toxicity_model(spark, sf_dir)
    )
    return scored.filter(col("toxicity") < queries.TOXICITY_THRESHOLD).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines and drop any document left with no words as a result."""
    cleaned = remove_similar_lines(docs, report="_removed_lines")
    is_modified = size("_removed_lines") > 0
    cleaned = cleaned.filter(~is_modified | col("text").rlike(r"[\p{L}\p{M}\p{N}]"))
    if "n_chars" in docs.columns:
        length = when(is_modified, F.length("text")).otherwise(col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length)
    return cleaned.drop("_removed_lines")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    keep_ids = cluster_near_duplicates(docs).filter("kept").select("doc_id")
    return join_to_texts(
        packed(deduplicate_by_id(docs), "doc_id"), keep_ids, "doc_id"
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) documents to match the target source weights."""
    return apply_mix(docs, plan_mix(docs, queries.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including upsampled copies, and pack the tokens into sequences."""
    return queries.build_training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = materialize(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = materialized.rows, materialized
    return docs
