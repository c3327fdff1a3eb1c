import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logweave.llm import packing, queries
from logweave.llm.packing import pack_documents, pack_sum_of_squares
from logweave.llm.tokens import encoder_for
from tests.llm.corpora import documents, edge_case_documents
from tests.support import collect_sorted, sample_dir

FRAGMENTS = [*"aB1. \n\xa0\u0301🙂\0", "'s", "ΑΣ", "<|endoftext|>"]


def tokenizer_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def expected_pieces(rows, tokenizer_file, capacity, eos_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def check_contiguous_sequences(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoder = encoder_for(Path(tokenizer_path()).read_text(encoding="utf-8"))
    texts = pa.array(texts, pa.string())
    assert encoder.by_word(texts) == encoder.whole(texts)


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_bin_assignment_minimises_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if gap)

    gaps = []
    for length in sorted(lengths, reverse=True):
        gaps.sort()
        candidates = [
            [*gaps[:i], gap - length, *gaps[i + 1 :]]
            for i, gap in enumerate(gaps)
            if gap >= length
        ]
        if not candidates or 12 * len(gaps) < sum(lengths):
            candidates.append([*gaps, 12 - length])
        gaps = min(candidates, key=sum_of_squares)
    bins = pack_sum_of_squares(lengths, 12)
    assert sorted(
        12 - sum(lengths[item] for item in items) for items in bins
    ) == sorted(gaps)
    assert sorted(sum(bins, [])) == list(range(len(lengths)))


def test_stream_packing_keeps_all_chunks_with_little_padding(monkeypatch):
    monkeypatch.setattr(packing, "POOL_PIECES", 400)
    rng = random.Random(0)
    chunks = [
        packing._Chunk(doc_id, 0, 0, rng.randint(1, 60), b"") for doc_id in range(3000)
    ]
    sequences = list(packing._pack_stream(chunks, 100))
    assert sorted(sum(sequences, [])) == chunks
    assert len(sequences) <= 1.005 * sum(chunk.length for chunk in chunks) / 100


def test_sample_is_packed_losslessly_into_nearly_full_sequences(spark):
    data_dir = sample_dir("sf0.01")
    rows = collect_sorted(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    chunks = queries.packed_sequences(spark, data_dir).collect()
    expected = expected_pieces(rows, queries.TOKENIZER_FILE, 2048, 0)
    assert sorted(chunk[:5] for chunk in chunks) == [
        (*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in expected
    ]
    sequence_lengths = check_contiguous_sequences(chunks, 2048)
    assert len(sequence_lengths) <= 1.015 * math.ceil(sum(sequence_lengths) / 2048)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_all_edge_case_rows_are_packed_across_multiple_tasks(spark, monkeypatch, name):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_TASK", 4)
    edge_case_df = edge_case_documents(spark).repartition(3)
    by_word = name == queries.TOKENIZER_FILE
    chunks = pack_documents(
        edge_case_df, tokenizer_path(name), 500, 7, by_word
    ).collect()
    expected = expected_pieces(
        collect_sorted(edge_case_df, "doc_id", "text"), name, 500, 7
    )
    assert Counter(chunk[:5] for chunk in chunks) == Counter(expected)
    check_contiguous_sequences(chunks, 500)


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), tokenizer_path()).collect() == []
