"""Tests for toxicity scoring. The insults and groups in these texts are fictional."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from logweave.llm import queries
from logweave.llm.factorization import FactorizationMachine, FactorizationMachineTrainer
from logweave.llm.toxicity import fit_toxicity, hash_terms, score_toxicity
from tests.llm.corpora import LONG_TEXT, documents, edge_case_documents, random_words
from tests.support import make_df, collect_sorted, sample_dir

LABELS_SCHEMA = "doc_id long, toxic int"


def test_score_sums_linear_weights_and_pairwise_interactions():
    parameters = np.random.default_rng(0).normal(size=(3, 4)).astype(np.float32)
    model = FactorizationMachine(0.5, np.array([3, 5, 8, 9]), parameters)
    weights = parameters[0, :3]
    factors = parameters[1:, :3]
    margin = 0.5 + weights.sum() + np.triu(factors.T @ factors, 1).sum()
    probabilities = model.chances(np.array([3, 4, 5, 8]), np.array([0, 4, 4]))
    assert probabilities == pytest.approx(1 / (1 + np.exp([-margin, -0.5])), rel=1e-5)


def test_learns_feature_interactions_that_linear_model_misses():
    """Labels follow an XOR pattern: each adjective is toxic for only one of the two subjects."""
    rng, texts, labels = random.Random(0), [], []
    for _ in range(2400):
        subject = rng.choice(["zorbians", "kettles"])
        adjective = rng.choice(["rusty", "hairy"])
        texts.append(
            " ".join([subject, *random_words(rng, 15, vocabulary=300), adjective])
        )
        labels.append((subject == "zorbians") == (adjective == "rusty"))
    train_features = hash_terms(pa.array(texts[400:]))
    test_features = hash_terms(pa.array(texts[:400]))

    def evaluate_accuracy(trainer):
        probabilities = trainer.fit(*train_features, np.array(labels[400:])).chances(
            *test_features
        )
        return np.mean((probabilities >= 0.5) == labels[:400])

    assert (
        evaluate_accuracy(FactorizationMachineTrainer()) > 0.98
        and evaluate_accuracy(FactorizationMachineTrainer(rank=0)) < 0.65
    )


def test_classifies_held_out_sample_documents(spark):
    data_dir = sample_dir("sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert len(scores) == queries.read_table(spark, data_dir, "documents").count()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    held_out_scores = scores[scores.held_out].merge(
        queries.read_table(spark, data_dir, "labels").toPandas()
    )
    positive_rate_by_label = held_out_scores.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01


def test_detects_insult_at_end_of_long_text_and_caps_training_sample(spark):
    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, 20, 200) + ["Nitwit!"] * (n % 4 == 0))
        for n in range(600)
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        *[(n, int(n % 4 == 0)) for n in range(600)],
        (1, None),
        (None, 1),
    )
    term_counts = []

    class SpyTrainer(FactorizationMachineTrainer):
        def fit(self, terms, offsets, labels):
            term_counts.append(len(terms))
            return super().fit(terms, offsets, labels)

    model = fit_toxicity(
        documents(spark, texts), labels_df, SpyTrainer(), 500, max_example_terms=12_000
    )
    scored_df = score_toxicity(
        documents(spark, [f"{LONG_TEXT} nitwit", LONG_TEXT]), model
    )
    assert [
        score >= 0.5 for _, score in collect_sorted(scored_df, "doc_id", "toxicity")
    ] == [True, False]
    assert term_counts == [pytest.approx(12_000, rel=0.15)]


def test_all_edge_case_rows_are_scored(spark):
    edge_case_df = edge_case_documents(spark)
    model = fit_toxicity(
        edge_case_df,
        make_df(spark, LABELS_SCHEMA, (1, 0), (5, 0), (5, 1), (6, 0), (99, 1)),
    )
    scored_df = score_toxicity(edge_case_df, model, name="size")
    scores = collect_sorted(scored_df, "size")
    assert scored_df.columns == edge_case_df.columns
    assert len(scores) == 10 and all(0 < score < 1 for (score,) in scores)


def test_empty_input_and_labels(spark):
    model = fit_toxicity(documents(spark, []), make_df(spark, LABELS_SCHEMA))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert score_toxicity(documents(spark, ["text"]), model).first().toxicity < 0.5
