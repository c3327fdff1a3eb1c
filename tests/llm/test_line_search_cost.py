"""Tests for the cost of the similar-line search. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from logweave.llm import alignment, lines, linking
from tests.llm.corpora import (
    documents,
    edit_distance,
    apply_random_edits,
    brute_force_components,
    random_words,
    replace_words,
)
from tests.support import collect_sorted


def numbered(words) -> np.ndarray:
    return np.array([hash(word) for word in words], np.int64)


def test_input_scan_count_is_independent_of_search_iterations(spark):
    def count_scans(length: int) -> int:
        rng = random.Random(length)
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        line = random_words(rng, length)
        docs_df = documents(
            spark, map(" ".join, [line, replace_words(rng, line, length // 5)])
        )
        instrumented_df = docs_df.select("doc_id", "text").mapInArrow(
            count_rows, "doc_id long, text string"
        )
        assert collect_sorted(lines._repeated_lines(instrumented_df, 0.8)) == [(1, [0])]
        return rows_read.value // 2

    assert [count_scans(10), count_scans(300)] == [3, 3]


def test_few_insertions_and_deletions_skip_full_alignment(monkeypatch):
    monkeypatch.delattr(alignment, "_banded_distance")
    line = np.arange(400)
    assert alignment.is_similar(
        line, np.insert(np.delete(line, [5, 200]), 390, -1), 0.8
    )


def test_within_edits_matches_full_edit_distance_at_every_limit():
    rng = random.Random(0)
    for _ in range(400):
        first = random_words(rng, rng.randint(20, 50), rng.choice([2, 5, 500]))
        second = rng.choice(
            [
                apply_random_edits(rng, first, rng.randrange(15)),
                first[::-2],
                first[::-1],
            ]
        )
        distance = edit_distance(first, second)
        pair = (numbered(first), numbered(second))
        for limit in range(distance + 3):
            assert alignment.within_edits(*pair, limit) == (distance <= limit)


@pytest.mark.parametrize("length", [12, 30, 60])
def test_tile_search_with_one_large_cluster_matches_brute_force(length):
    rng = random.Random(length)
    original = random_words(rng, length)
    members = [
        apply_random_edits(rng, original, rng.randint(1, length // 3))
        for _ in range(60)
    ]
    cluster_ids = [0 if i % 2 else i // 4 for i in range(len(members))]

    def is_match(a, b):
        max_length = max(len(members[a]), len(members[b]))
        return (
            cluster_ids[a] == cluster_ids[b]
            or 5 * edit_distance(members[a], members[b]) <= max_length
        )

    tile = pa.record_batch(
        {"class": cluster_ids, "sequence": list(map(numbered, members))}
    )
    (result,) = linking._search_tiles(0.8, [tile])
    edges = {
        frozenset(edge)
        for edge in [*zip(result["src"], result["dst"]), *zip(cluster_ids)]
    }
    indices = range(len(members))
    components = brute_force_components(
        indices, lambda a, b: {cluster_ids[a], cluster_ids[b]} in edges
    )
    assert components == brute_force_components(indices, is_match)
