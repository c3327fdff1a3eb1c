import random

import numpy as np
import pyarrow as pa
import pytest

from logweave.llm import linking
from logweave.llm.near_duplicates import OrderMinHash, cluster_near_duplicates
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    apply_random_edits,
    brute_force_components,
    is_near_duplicate,
    edge_case_documents,
    random_words,
)
from tests.support import make_df, collect_sorted


def shingles_of(words):
    return [tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))]


def make_near_duplicate_texts(seed):
    """Generate copies on both sides of the similarity threshold, a chain of edits, and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for length in (3, 30, 60, 90):
        original = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(3)) for _ in range(18)
        ]
    edit_chain = [random_words(rng, 60)]
    shared_passage = random_words(rng, 30)
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts += edit_chain + [
        shared_passage + random_words(rng, rng.randrange(3, 25)) for _ in range(25)
    ]
    return rng.sample(texts, len(texts))


def signature_agreement(*texts):
    minhash = OrderMinHash(functions=500)
    first, second = minhash.signatures(
        *minhash.shingles(pa.array(map(" ".join, texts)))
    )
    return np.mean(first == second)


def test_clusters_match_brute_force(spark):
    texts = make_near_duplicate_texts(seed=1)
    shingles = list(map(shingles_of, texts))
    cluster_ids = brute_force_components(
        range(len(texts)), lambda a, b: is_near_duplicate(shingles[a], shingles[b])
    )
    cluster_sizes = np.bincount(list(cluster_ids.values()))
    assert 10 < len(set(cluster_ids.values())) < 80
    assert collect_sorted(
        cluster_near_duplicates(documents(spark, map(" ".join, texts)))
    ) == [
        (doc_id, cluster_id, cluster_sizes[cluster_id], doc_id == cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    ]


@pytest.mark.parametrize("crowded_blocks", [1, 1000])
def test_clustering_oversized_bucket_matches_brute_force(
    spark, monkeypatch, crowded_blocks
):
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", 6 * linking.LEAST_WEIGHT)
    monkeypatch.setattr(linking, "CROWDED_BLOCKS", crowded_blocks)
    hashes, offsets = OrderMinHash().shingles(
        pa.array(map(" ".join, make_near_duplicate_texts(seed=2)))
    )
    sequences = [
        part.tolist() for part in np.split(hashes.view(np.int64), offsets[1:-1])
    ]
    sequences_df = make_df(
        spark, "id long, sequence array<long>", *enumerate(sequences)
    )
    clusters_df = linking.cluster_by_edit_similarity(
        sequences_df.selectExpr("id", "array(7) AS signature"),
        1,
        lambda ids_df: sequences_df.join(ids_df, "id"),
        0.8,
    )
    ids = range(len(sequences))
    cluster_ids = dict(clusters_df.collect())
    assert brute_force_components(
        ids, lambda a, b: cluster_ids.get(a, a) == cluster_ids.get(b, b)
    ) == (
        brute_force_components(
            ids, lambda a, b: is_near_duplicate(sequences[a], sequences[b])
        )
    )


def test_signatures_depend_on_passage_order_and_frequency():
    passages = [random_words(random.Random(seed), 200) for seed in range(6)]
    text = sum(passages, [])
    assert signature_agreement(text, text[:-10]) > 0.9
    assert signature_agreement(text, sum(reversed(passages), [])) < 0.1
    assert signature_agreement(passages[0], passages[0] * 4) < 0.1


def test_long_texts_are_compared_without_truncation(spark):
    words = LONG_TEXT.split()[:30_000]
    texts = [
        words,
        apply_random_edits(random.Random(3), words, 40),
        words[:20_000] + ["other"] * 10_000,
    ]
    clusters_df = cluster_near_duplicates(documents(spark, map(" ".join, texts)))
    assert collect_sorted(clusters_df, "doc_id", "class_id") == [(0, 0), (1, 0), (2, 2)]


def test_edge_case_rows(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    cluster_ids = dict(
        collect_sorted(
            cluster_near_duplicates(edge_case_documents(spark)), "doc_id", "class_id"
        )
    )
    assert cluster_ids == {
        min_id: min_id,
        1: min_id,
        2: min_id,
        3: 3,
        5: 5,
        6: 6,
        max_id: 3,
    }


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
