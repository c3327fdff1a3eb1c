"""Tests for the array, alignment and clustering helpers shared by several operators."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logweave.llm import alignment, arrays, classes, collisions
from logweave.llm.rows import bounded_sample, deduplicate_by_id
from logweave.llm.words import TokenizedTexts
from tests.llm.corpora import edit_distance, edge_case_documents, words_of
from tests.support import make_df, collect_sorted

SEQUENCES = st.lists(st.integers(0, 3), max_size=30)


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0é🙂 \t\n\x0b\x1f\xa0", max_size=40), min_size=1, max_size=6)
)
def test_tokenizer_splits_on_ascii_whitespace_and_hashes_whole_words(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    indices = np.arange(len(tokenized.starts))
    words = [word.decode() for word in tokenized.spans(indices, indices + 1)]
    assert words == [word for text in texts for word in words_of(text)]
    assert np.diff(tokenized.bounds).tolist() == [len(words_of(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_normalisation_ignores_case_and_punctuation():
    plain, punctuated = (
        TokenizedTexts.normalised(pa.array([text]))
        for text in ("été a 1", "«ÉTÉ», A—1!")
    )
    # Deliberately invalid UTF-8.
    malformed = TokenizedTexts.normalised(
        pa.array(["ÉTÉ".encode() + b"\xffa\xc3 1"]).view(pa.string())
    )
    assert (
        plain.hashes().tolist()
        == punctuated.hashes().tolist()
        == malformed.hashes().tolist()
    )


def test_empty_sequences_sum_to_zero():
    bounds = np.array([0, 0, 2, 2, 3, 3])
    assert arrays.sums(np.array([1, 2, 4]), bounds).tolist() == [0, 3, 0, 4, 0]


def test_packed_rows_round_trip_after_slicing():
    matrix = np.arange(-6, 6, dtype=np.int32).reshape(4, 3)
    values, bounds = arrays.from_bytes(arrays.rows_to_bytes(matrix)[1:3], np.int32)
    assert values.tolist() == matrix[1:3].ravel().tolist() and bounds.tolist() == [
        0,
        3,
        6,
    ]
    assert len(arrays.rows_to_bytes(matrix[:0])) == 0


@settings(deadline=None, max_examples=400)
@given(SEQUENCES, SEQUENCES, st.sampled_from([1, 3, 1024]))
def test_banded_alignment_matches_full_edit_distance(first, second, strip_rows):
    distance = edit_distance(first, second)
    pair = (np.array(first), np.array(second))
    with patch.object(alignment, "STRIP_ROWS", strip_rows):
        assert alignment.within_edits(*pair, distance)
        assert not alignment.within_edits(*pair, distance - 1)


def test_similarity_threshold_is_inclusive():
    assert alignment.is_similar(np.arange(5), np.array([0, 1, 9, 3, 4]), 0.8)
    assert not alignment.is_similar(np.arange(4), np.array([0, 1, 9, 3]), 0.8)


def test_clusters_are_merged_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(classes, "LINKS_PER_TASK", 120)
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    assignments = classes.assign_clusters(
        make_df(spark, "src long, dst long", *edges)
    ).collect()
    sizes = np.unique([row["class"] for row in assignments], return_counts=True)[1]
    assert (
        sorted(sizes) == [1, 201, 300] and len({row.id for row in assignments}) == 502
    )


def test_hot_key_collisions_are_detected_without_partition_skew():
    records = np.column_stack(
        [np.where(np.arange(3000) % 3, np.arange(3000), -1), np.arange(3000)]
    )
    (blocks,) = collisions._partition_records(lambda _: [records], 10, [])
    sizes = np.bincount(blocks["group"], [len(block) for block in blocks["records"]])
    assert sizes.max() < 1.3 * sizes.mean()
    batch = pa.record_batch(blocks)
    groups = [batch.filter(blocks["group"] == group) for group in range(10)]
    colliding_ids = np.concatenate(
        [chunk["id"] for chunk in collisions._emit_collisions(["key", "id"], groups)]
    )
    assert sorted(colliding_ids) == list(range(0, 3000, 3))


def test_bounded_sample_limits_size_and_deduplicates_rows(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS id")
    assert 150 < bounded_sample(df, 300).count() <= 300
    assert bounded_sample(df, 30_000).count() == 20_001


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    edge_case_df = edge_case_documents(spark)
    deduplicated_df = deduplicate_by_id(edge_case_df)
    assert (
        deduplicated_df.columns == edge_case_df.columns and deduplicated_df.count() == 7
    )
    assert collect_sorted(deduplicated_df.filter("doc_id = 6"), "text") == [("later",)]
