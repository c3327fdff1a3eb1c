import random

import numpy as np
import pyarrow as pa
import pytest

from logweave.llm.arrays import mix
from logweave.llm.lines import BLOCKS, remove_similar_lines, simhash
from logweave.llm.prefixes import CROWD_IN_POOL
from logweave.llm.words import TokenizedTexts
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    edit_distance,
    apply_random_edits,
    brute_force_components,
    is_near_duplicate,
    edge_case_documents,
    random_words,
    replace_words,
)
from tests.support import collect_sorted


def simhash_lines(lines):
    words = TokenizedTexts.normalised(pa.array(map(" ".join, lines)))
    return simhash(words.hashes(), words.bounds)


def test_simhash_bits_are_majority_vote_of_word_hashes():
    lines = [
        random_words(random.Random(length), length)
        for length in (1, 6, 15, 16, 255, 3000, 40)
    ]
    for line, blocks in zip(lines, simhash_lines(lines)):
        word_hashes = np.unique(
            TokenizedTexts(pa.array([" ".join(line)])).hashes() >> 32
        )
        for block in range(BLOCKS):
            block_hashes = mix(word_hashes, block)
            sampled_hashes = (
                block_hashes[block_hashes >> 63 == 1]
                if np.sum(block_hashes >> 63) >= 4
                else block_hashes
            )
            majority_bits = [
                2 * np.sum(sampled_hashes >> bit & 1) > len(sampled_hashes)
                for bit in range(32)
            ]
            assert np.bitwise_count(blocks.view(np.uint32)[block]) == sum(majority_bits)


def test_simhash_is_independent_of_other_lines_in_batch():
    rng = random.Random(2)
    lines = [random_words(rng, rng.choice([1, 14, 29, 300])) for _ in range(1500)]
    assert (
        simhash_lines(lines)[::50] == [simhash_lines([line])[0] for line in lines[::50]]
    ).all()


def test_most_lines_with_one_edit_share_a_block_and_unrelated_ones_do_not():
    rng = random.Random(0)
    lines = [random_words(rng, rng.randint(10, 60)) for _ in range(1000)]
    hashes = simhash_lines(lines)
    edited_hashes = simhash_lines(apply_random_edits(rng, line, 1) for line in lines)
    assert np.mean((hashes == edited_hashes).any(axis=1)) > 0.9
    assert not (hashes[1:] == hashes[:-1]).any()


def test_keeps_one_line_per_brute_force_cluster(spark):
    rng, lines = random.Random(1), []
    for length in (3, 5, 10, 10, 25, 50):
        variants = [random_words(rng, length)]
        for _ in range(25):
            variants.append(
                apply_random_edits(rng, rng.choice(variants[-4:]), rng.randrange(3))
                or variants[0]
            )
        lines += variants
    lines = rng.sample(lines, len(lines))
    representatives = brute_force_components(
        range(len(lines)), lambda a, b: is_near_duplicate(lines[a], lines[b])
    )
    assert len(set(representatives.values())) < 0.7 * len(set(map(tuple, lines)))

    def join_lines(indices):
        return "\n".join(" ".join(lines[i]) for i in indices)

    doc_line_ranges = [range(start, start + 4) for start in range(0, len(lines), 4)]
    assert collect_sorted(
        remove_similar_lines(documents(spark, map(join_lines, doc_line_ranges)))
    ) == [
        (
            doc_id,
            join_lines(i for i in indices if representatives[i] == i),
            [i % 4 for i in indices if representatives[i] != i],
        )
        for doc_id, indices in enumerate(doc_line_ranges)
    ]


def test_removes_lines_at_similarity_threshold_and_keeps_lines_just_below(spark):
    rng = random.Random(3)
    lines = [
        random_words(rng, length)
        for length in (4, 5, 8, 10, 19, 28, 32, 40, 100, 400) * 5
    ]
    docs = [
        lines,
        [replace_words(rng, line, len(line) // 5) for line in lines],
        [[word for i, word in enumerate(line) if i % 5 != 4] for line in lines],
        [
            [word + " new" * (i % 4 == 3) for i, word in enumerate(line)]
            for line in lines
        ],
        [replace_words(rng, line, len(line) // 5 + 1) for line in lines],
    ]
    texts = ["\n".join(map(" ".join, doc)) for doc in docs]
    cleaned = collect_sorted(
        remove_similar_lines(documents(spark, texts)), "doc_id", "text"
    )
    assert [text for _, text in cleaned] == [texts[0], "", "", "", texts[4]]


@pytest.mark.parametrize("tenths", [5, 8])
def test_clustering_hot_buckets_of_short_lines_matches_brute_force(spark, tenths):
    rng = random.Random(4)
    original = random_words(rng, 10)
    lines = [replace_words(rng, original, 2) for _ in range(2 * CROWD_IN_POOL)] + [
        original
    ]
    lines += [
        random_words(rng, rng.randint(1, 12), rng.choice([2, 9])) for _ in range(150)
    ]

    def is_similar(a, b):
        max_length = max(len(lines[a]), len(lines[b]))
        return 10 * edit_distance(lines[a], lines[b]) <= (10 - tenths) * max_length

    representatives = brute_force_components(range(len(lines)), is_similar)
    docs_df = documents(spark, ["\n".join(map(" ".join, lines))])
    removed = remove_similar_lines(docs_df, tenths / 10).first().removed_lines
    assert removed == [
        i for i, representative in representatives.items() if representative != i
    ]


def test_case_and_punctuation_are_ignored_but_order_is_not(spark):
    texts = [
        "Read more…\n\n--\nread MORE\r\nb c d e f",
        "--\n\nf e d c b\n(Read more)\n",
    ]
    assert collect_sorted(remove_similar_lines(documents(spark, texts))) == [
        (0, "Read more…\n\n--\nb c d e f", [3]),
        (1, "--\n\nf e d c b\n", [3]),
    ]


def test_keeps_first_occurrence_within_and_across_documents(spark):
    texts = ["a\nb\nc\nb\nc\nb", "c\nb\nd\nd"]
    assert collect_sorted(remove_similar_lines(documents(spark, texts))) == [
        (0, "a\nb\nc", [3, 4, 5]),
        (1, "d", [0, 1, 3]),
    ]


def test_edge_case_rows(spark):
    edge_case_df = edge_case_documents(spark)
    cleaned_df = remove_similar_lines(edge_case_df)
    assert cleaned_df.columns == [*edge_case_df.columns, "removed_lines"]
    texts = [
        text for _, text, _ in collect_sorted(cleaned_df, "doc_id", "text", "numbers")
    ]
    assert texts == [None, "", " \t\n", LONG_TEXT, "twice é🙂", "later", ""]


def test_empty_input_and_text_without_words(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []
    assert collect_sorted(remove_similar_lines(documents(spark, ["?"]))) == [
        (0, "?", [])
    ]
