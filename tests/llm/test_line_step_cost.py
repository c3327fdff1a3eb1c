"""Tests that line deduplication avoids redundant work. All texts are synthetic."""

import gc
import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from logweave.llm import alignment, arrays, lines, linking, tasks
from logweave.llm.words import TokenizedTexts
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    is_near_duplicate,
    random_words,
)


def numbered(words) -> np.ndarray:
    return np.array([hash(word) for word in words], np.int64)


def normalised(texts: pa.Array) -> list[list[str]]:
    words = TokenizedTexts.normalised(texts)
    positions = np.arange(len(words.starts))
    tokens = pa.array(words.spans(positions, positions + 1), pa.string())
    return arrays.to_lists(tokens, words.bounds).to_pylist()


def test_simhash_hashes_each_distinct_word_once_per_block(monkeypatch):
    hashes = np.tile(arrays.mix(np.arange(20)), 500)
    mix_spy = Mock(wraps=arrays.mix)
    monkeypatch.setattr(arrays, "mix", mix_spy)
    lines.simhash(hashes, np.arange(0, len(hashes) + 1, 10))
    assert (
        sum(np.broadcast(*call.args).size for call in mix_spy.call_args_list)
        == 20 * lines.BLOCKS
    )


def test_two_byte_characters_are_normalised_without_regex(monkeypatch):
    assert normalised(pa.array(["É"])) == [["é"]]
    monkeypatch.delattr(pc, "replace_substring_regex")
    assert normalised(pa.array(["«ÉTÉ», Ёж!", "", "A-1"])) == [
        ["été", "ёж"],
        [],
        ["a", "1"],
    ]


def test_normalisation_follows_unicode_rules():
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts = pa.array(
        ["skipped", *(f"{chr(code)}Aé{chr(code)}É{chr(code)}" for code in code_points)]
    )[1:]
    expected = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N}]", " "
    )
    assert normalised(texts) == [text.split() for text in expected.to_pylist()]
    assert normalised(texts[:0]) == []
    assert normalised(pa.array([""])) == [[]]


def test_batch_alignment_matches_full_edit_distance():
    rng = random.Random(0)
    for _ in range(100):
        line = random_words(rng, rng.randint(1, 70), rng.choice([2, 5, 500]))
        candidates = [
            apply_random_edits(rng, line, rng.randint(0, len(line) // 2))
            for _ in range(12)
        ] + [[]]
        result = alignment.is_similar_batch(
            numbered(line), list(map(numbered, candidates)), 0.8
        )
        assert result == [
            is_near_duplicate(line, candidate) for candidate in candidates
        ]


@pytest.mark.parametrize("unrelated", [0, 50])
@pytest.mark.parametrize("matched", [False, True])
def test_false_positive_candidates_are_not_aligned_individually(
    monkeypatch, unrelated, matched
):
    line = np.arange(100)
    candidates = [np.roll(line, shift)[1:] for shift in range(30, 70)] + [
        line[15:]
    ] * matched
    sequences = [line, *candidates, *[np.arange(3)] * unrelated]
    cluster_ids = [0] + [1] * len(candidates) + [2] * unrelated
    within_edits_spy = Mock(wraps=alignment.within_edits)
    monkeypatch.setattr(alignment, "within_edits", within_edits_spy)
    edge_batches = linking._search_tiles(
        0.8, [pa.record_batch({"class": cluster_ids, "sequence": sequences})]
    )
    assert [{*edges["src"], *edges["dst"]} for edges in edge_batches] == [
        {0, 1}
    ] * matched
    assert within_edits_spy.call_count == 1


def test_search_limits_arrow_batch_size_and_restores_spark_conf(spark, monkeypatch):
    original_search = lines._repeated_lines
    batch_sizes = []
    conf_keys = (tasks._ARROW_BATCH_BYTES_CONF, tasks._READER_BATCH_SIZE_CONF)
    large_df = spark.range(0, 2000, 1, 1).selectExpr(
        "concat(id, repeat('x', 5000)) AS text"
    )

    def search_spy(texts, threshold):
        sizes_df = tasks.map_partitions(
            large_df, lambda batches: ({"n": [b.nbytes]} for b in batches), "n long"
        )
        batch_sizes.extend(row.n for row in sizes_df.collect())
        return original_search(texts, threshold)

    original_conf = list(map(spark.conf.get, conf_keys))
    monkeypatch.setattr(lines, "_repeated_lines", search_spy)
    assert lines.remove_similar_lines(documents(spark, ["a\na"])).first().text == "a"
    assert max(batch_sizes) < 1.1 * lines._SLICE_BYTES
    assert list(map(spark.conf.get, conf_keys)) == original_conf


def test_workers_freeze_loaded_modules_to_skip_gc_scans(spark):
    freeze_count_df = tasks.map_partitions(
        spark.range(1), lambda _: [{"n": [gc.get_freeze_count()]}], "n long"
    )
    assert freeze_count_df.first().n > 10_000
