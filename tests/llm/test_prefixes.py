"""Tests that prefix filtering prunes dissimilar lines sharing a bucket. All texts are synthetic."""

import random

from logweave.llm.lines import _hash_nonempty_lines
from logweave.llm.prefixes import build_prefix_buckets
from tests.llm.corpora import documents, random_words, replace_words


def count_bucketed_lines(spark, lines) -> int:
    buckets = build_prefix_buckets(
        documents(spark, map(" ".join, lines)), _hash_nonempty_lines, 0.8
    )
    return buckets.rows.select("digest").distinct().count()


def test_long_lines_sharing_only_a_rare_phrase_are_not_candidates(spark):
    rng = random.Random(0)
    phrases = [
        [f"rare{phrase_id}x{position}" for position in range(4)]
        for phrase_id in range(200)
    ]
    assert (
        count_bucketed_lines(
            spark, [phrase + random_words(rng, 150) for phrase in phrases * 2]
        )
        == 0
    )


def test_lines_sharing_only_a_frequent_phrase_do_not_form_hot_bucket(spark):
    rng = random.Random(1)
    with_phrase = [["much", "quoted", *random_words(rng, 100, 150)] for _ in range(600)]
    without_phrase = [random_words(rng, 100, 150) for _ in range(900)]
    assert count_bucketed_lines(spark, with_phrase + without_phrase) < 20


def test_similar_lines_are_candidates_despite_different_bitmap_widths(spark):
    rng, lines = random.Random(2), []
    for length in (35, 100, 230, 500, 1400, 2000):
        first, second = random_words(rng, length), random_words(rng, length)
        lines += [first, [word for i, word in enumerate(first) if i % 5 != 4]]
        lines += [second, replace_words(rng, second, length // 5)]
    assert count_bucketed_lines(spark, lines) == len(lines)
