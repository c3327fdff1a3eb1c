"""Predefined corpus queries. Each takes a session and a directory of `<table>.parquet` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, trim

from logweave.llm.exact_duplicates import find_exact_duplicates
from logweave.llm.factorization import FactorizationMachine
from logweave.llm.lines import remove_similar_lines
from logweave.llm.mixing import plan_mix, cyclic_weights
from logweave.llm.near_duplicates import cluster_near_duplicates
from logweave.llm.packing import pack_documents
from logweave.llm.substrings import remove_repeated_passages
from logweave.llm.toxicity import fit_toxicity, score_toxicity
from logweave.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    classify_urls,
    label_urls_by_rules,
)

TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> FactorizationMachine:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(documents, path, by_word=True)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to trees trained on rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = UrlModel.fit(label_urls_by_rules(pages, URL_RULES))
    return classify_urls(pages, model, URL_RULES).drop("url")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    chunks = build_training_sequences(read_table(spark, data_dir, "documents"))
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document repeats from earlier ones, and hash the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = regexp_replace(
        "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, train_toxicity_model(spark, data_dir), "score")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return remove_similar_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many times to sample each document, with source weights cycling 5, 2, 1."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
