import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweave.llm import queries, sql, substrings
from logweave.llm.arrays import lengths_to_offsets
from logweave.llm.fm_index import FmIndex, WaveletTree
from logweave.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    edge_case_documents,
    random_words,
    words_of,
)
from tests.support import assert_matches_sql, collect_sorted, sample_dir

PASSAGES = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=80), min_size=1, max_size=8
)


def expected_removed_positions(texts, window):
    seen = set()
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen]
        yield {
            position for start in starts for position in range(start, start + window)
        }
        seen.update(ngrams)


@settings(deadline=None)
@given(
    PASSAGES, st.lists(st.integers(1, 5), min_size=1, max_size=20), st.integers(0, 9)
)
def test_matching_statistics_equal_brute_force_search_of_earlier_passages(
    passages, suffix, doc_id
):
    index = FmIndex(
        np.concatenate(passages),
        lengths_to_offsets(list(map(len, passages))),
        np.arange(len(passages)),
    )
    query = passages[0] + suffix
    earlier_text = b"\0".join(map(bytes, passages[:doc_id]))
    ends = np.arange(len(query) + 1)
    match_lengths = index.matching_statistics(
        np.array(query), ends * 0, ends, ends * 0 + doc_id
    )
    assert match_lengths.tolist() == [
        max(
            end - start
            for start in range(end + 1)
            if bytes(query[start:end]) in earlier_text
        )
        for end in ends
    ]


def shuffled_symbols(counts):
    return np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(counts)), sorted(counts))
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 300), min_size=2, max_size=30))
def test_wavelet_tree_sorts_symbols_stably(counts):
    symbols = shuffled_symbols(counts)
    positions = WaveletTree(symbols).sorted_places(
        symbols, np.arange(len(symbols), dtype=np.uint32)
    )
    assert positions[np.argsort(symbols, stable=True)].tolist() == list(
        range(len(symbols))
    )


@pytest.mark.parametrize("counts", [20_000 // np.arange(1, 20_000), 2 ** np.arange(19)])
def test_wavelet_tree_size_is_close_to_entropy_bound(counts):
    entropy = -np.sum(counts * np.log2(counts / counts.sum()))
    assert entropy <= WaveletTree(shuffled_symbols(counts)).bits <= 1.01 * entropy


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir), sql.REPEATED_PASSAGES, data_dir
    )


@pytest.mark.parametrize(
    ("window", "hot_passages"), [(13, 4096), (13, 3), (4, 20), (1, 50)]
)
def test_removed_words_match_brute_force_ngram_search(
    spark, monkeypatch, window, hot_passages
):
    monkeypatch.setattr(substrings, "HOT_PASSAGES", hot_passages)
    rng = random.Random(window)
    passage = random_words(rng, 40)
    corpus = [random_words(rng, rng.randrange(90), vocabulary=2) for _ in range(40)]
    corpus += [
        random_words(rng, 9)
        + apply_random_edits(rng, passage, 1)
        + random_words(rng, 9)
        for _ in range(30)
    ]
    corpus += [["again"] * length for length in (12, 13, 60)] + [
        random_words(rng, 20) * 2
    ]
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        for words in rng.sample(corpus, len(corpus))
    ]
    result_rows = sorted(
        remove_repeated_passages(documents(spark, texts), window).collect()
    )
    for row, text, positions in zip(
        result_rows, texts, expected_removed_positions(texts, window), strict=True
    ):
        words = words_of(text)
        assert (row.n_words, row.n_removed) == (len(words), len(positions))
        assert [
            position for span in row.removed for position in range(*span)
        ] == sorted(positions)
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in positions
        ]


def test_preserves_whitespace_in_remaining_text(spark):
    cleaned_df = remove_repeated_passages(
        documents(spark, ["a b c", " x\n\na  b\tc y\nA b c "]), 3
    )
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        (0, "a b c"),
        (1, " x\n\ny\nA b c "),
    ]


def test_edge_case_rows(spark):
    cleaned_df = remove_repeated_passages(edge_case_documents(spark))
    assert [row[2:4] for row in collect_sorted(cleaned_df)] == [
        (0, 0),
        (0, 0),
        (0, 0),
        (120_000, 0),
        (2, 0),
        (1, 0),
        (120_000, 120_000),
    ]


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
