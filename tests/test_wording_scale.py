"""Tests for text classifier scoring when words map to a large number of labels."""

from collections import Counter, defaultdict

from logweave.models import wording
from tests.support import rows_shuffled, spy_on_saves


def test_predict_does_not_shuffle_text_label_pairs(spark, monkeypatch):
    train_df = spark.range(1000).selectExpr("'the same' AS text", "string(id) AS label")
    texts_df = spark.range(500).selectExpr("concat('the same ', id) AS text")
    model = wording.fit_text_classifier(train_df, "text", "label")
    shuffled_row_counts = spy_on_saves(monkeypatch, wording, rows_shuffled)
    predictions_df = model.predict(texts_df, "text", "label")
    assert sum(shuffled_row_counts) + rows_shuffled(predictions_df) < 1000 * 500 / 5
    assert [row.label for row in predictions_df.collect()] == ["0"] * 500


def test_blockwise_scoring_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(wording, "_WORDS_PER_BLOCK", 150)
    monkeypatch.setattr(wording, "_LEADING_LABELS", 1)
    text = (
        "concat_ws(' ', transform(sequence(1, 5), n -> pmod(hash(id, n), 25))) AS text"
    )
    texts_df = spark.range(120).selectExpr(text, "id % 40 AS label")
    model = wording.fit_text_classifier(texts_df, "text", "label")
    weights = defaultdict(Counter)
    for word, label, weight in model.evidence.collect():
        weights[word][label] = weight
    for text, _, prediction in model.predict(texts_df, "text", "guess").collect():
        scores = sum((weights[word] for word in text.split()), Counter())
        assert prediction == min(scores, key=lambda label: (-scores[label], label))
