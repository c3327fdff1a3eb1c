"""Tests for the word frequencies used to order bigrams. All texts are synthetic."""

import numpy as np
import pyarrow as pa

from logweave.llm import lines, prefixes
from logweave.llm.words import TokenizedTexts

NUM_DOCUMENTS = 30_000


def single_word_documents(spark):
    return spark.range(0, NUM_DOCUMENTS, 1, 3).selectExpr(
        "id AS doc_id", "concat('w', id) AS text"
    )


def count_zero_frequency_words(frequencies) -> int:
    hashes = TokenizedTexts(
        pa.array([f"w{doc_id}" for doc_id in range(NUM_DOCUMENTS)])
    ).hashes()
    return np.sum(frequencies.take(prefixes._counter_indices(hashes)) == 0)


def test_word_frequencies_cover_every_document(spark):
    frequencies, _ = prefixes._commonness(
        single_word_documents(spark), lines._hash_nonempty_lines
    )
    assert count_zero_frequency_words(frequencies) == 0
