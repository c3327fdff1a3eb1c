"""Tests for the corpus pipeline. All documents, including the toxic ones, are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from logweave.llm import prefixes
from logweave.llm.queries import read_table
from logweave.sources.scratch import save
from tests.llm.corpora import random_words, replace_words, with_conflicting_columns
from tests.llm.test_prefix_counts import NUM_DOCUMENTS as WORDS
from tests.llm.test_prefix_counts import (
    single_word_documents,
    count_zero_frequency_words,
)
from tests.support import make_df, collect_sorted

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, texts):
    rows = [
        (n, text, None, "ab"[n % 2], text and len(text)) for n, text in enumerate(texts)
    ]
    labels = [(n, int("nitwit" in text)) for n, text in enumerate(texts[:150])]
    corpus_df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, *rows))
    corpus_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", *labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        " ".join(random_words(rng, 60, 500) + ["nitwit"] * (n % 5 == 0))
        for n in range(200)
    ]
    rewrapped = texts[2][:140] + texts[2][140:].replace(" ", "\n", 1)
    data_dir = write_corpus(
        spark, tmp_path, [*texts, texts[1], f"news\n{texts[1]}", rewrapped, None]
    )
    results = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(save(stage(spark, results[-1], data_dir)).rows)
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    raw, non_toxic, line_deduped, doc_deduped, mixed, packed = (
        Counter(row.doc_id for row in result.collect()) for result in results
    )
    assert set(raw - non_toxic) == set(range(0, 200, 5))
    assert set(non_toxic - line_deduped) == {200}
    assert collect_sorted(results[2].filter("doc_id = 201"), "text", "n_chars") == [
        ("news", 4)
    ]
    assert set(line_deduped - doc_deduped) == {202}
    assert set(mixed) < set(doc_deduped) and max(mixed.values()) == 2
    assert packed == mixed


def test_line_dedup_drops_copies_with_small_edits_in_every_line(spark, tmp_path):
    rng, originals, copies = random.Random(1), [], []
    for percent in (5, 10, 15) * 4:
        lines = [random_words(rng, length) for length in (20, 40, 40, 60, 100)]
        originals.append(lines)
        copies.append(
            [replace_words(rng, line, len(line) * percent // 100) for line in lines]
        )
    texts = ["\n".join(map(" ".join, lines)) for lines in originals + copies]
    data_dir = write_corpus(spark, tmp_path, texts)
    stage = dict(corpus_pipeline.STAGES)["line_dedup"]
    cleaned_df = stage(spark, read_table(spark, data_dir, "documents"), data_dir)
    assert collect_sorted(cleaned_df, "doc_id", "text") == list(
        enumerate(texts[: len(originals)])
    )


def test_line_dedup_counts_words_in_every_document(spark, monkeypatch):
    captured = []
    count_frequencies = prefixes._commonness
    monkeypatch.setattr(
        prefixes,
        "_commonness",
        lambda *args: captured.append(count_frequencies(*args)) or captured[-1],
    )
    assert (
        corpus_pipeline.drop_repeated_lines(
            spark, single_word_documents(spark), ""
        ).count()
        == WORDS
    )
    assert [count_zero_frequency_words(frequencies) for frequencies, _ in captured] == [
        0
    ]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
