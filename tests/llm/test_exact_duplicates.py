import hashlib

import numpy as np
from xxhash import xxh3_64_intdigest

from logweave.llm import queries, sql
from logweave.llm.exact_duplicates import (
    BucketDirectory,
    TextIndex,
    find_exact_duplicates,
)
from tests.llm.corpora import documents, edge_case_documents
from tests.support import (
    assert_matches_sql,
    make_df,
    with_first_attempt_failures,
    collect_sorted,
    sample_dir,
)


def test_query_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.exact_copies(spark, data_dir), sql.EXACT_COPIES, data_dir
    )


def test_lowercases_only_ascii_and_keeps_max_id(spark):
    docs_df = documents(spark, ["Été A", "Été a", "été a", "Été a ", "ÉTé a"])
    result_df = find_exact_duplicates(with_first_attempt_failures(docs_df.coalesce(1)))
    assert collect_sorted(result_df, "doc_id", "keep_id", "group_size") == [
        (0, 4, 3),
        (1, 4, 3),
        (2, 2, 1),
        (3, 3, 1),
        (4, 4, 3),
    ]
    assert collect_sorted(result_df)[0][3:] == (
        False,
        hashlib.sha256("Été a".encode()).hexdigest(),
    )


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    directory = BucketDirectory.of([2, 3]).split(np.array([2]))
    assert directory.slots.tolist() == [4, 5, 3, 3]
    assert directory.split(np.array([3])).slots.tolist() == [4, 5, 6, 7]
    assert directory.split(np.array([5])).slots.tolist() == [4, 4, 10, 11, 3, 3, 3, 3]
    assert BucketDirectory.of([3, 11, 4, 10]).slots.tolist() == [
        4,
        4,
        10,
        11,
        3,
        3,
        3,
        3,
    ]


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    def hash_by_length(text):
        return xxh3_64_intdigest(bytes(len(text)))

    index = TextIndex(spark, str(tmp_path), bucket_bytes=200, hash_of=hash_by_length)
    result_df = index.insert(
        documents(spark, [f"text {doc_id % 20}" for doc_id in range(60)])
    )
    assert collect_sorted(result_df, "doc_id", "keep_id", "group_size") == [
        (doc_id, 40 + doc_id % 20, 3) for doc_id in range(60)
    ]


def test_reopened_index_grows_and_rewrites_only_affected_buckets(spark, tmp_path):
    def reopen_and_insert(*rows):
        index = TextIndex(spark, str(tmp_path), bucket_bytes=2000)
        result_df = index.insert(make_df(spark, "doc_id long, text string", *rows))
        return index, collect_sorted(result_df, "doc_id", "keep_id", "group_size")

    initial_index, _ = reopen_and_insert((900, "text 1"), (901, "TEXT 1"))
    grown_index, rows = reopen_and_insert(
        *((doc_id, f"text {doc_id}") for doc_id in range(200))
    )
    assert len(grown_index.buckets) > len(initial_index.buckets) and rows[:2] == [
        (0, 0, 1),
        (1, 901, 3),
    ]
    final_index, rows = reopen_and_insert((1000, "Text 7"))
    assert rows == [(1000, 1000, 2)]
    assert len(final_index.buckets.items() - grown_index.buckets.items()) == 1
    assert collect_sorted(
        final_index.entries().selectExpr("count(*)", "sum(group_size)")
    ) == [(200, 203)]


def test_hot_key_is_shuffled_once_per_batch(spark, tmp_path):
    ids_df = spark.range(0, 30_000, 1, 4)
    docs_df = ids_df.selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, '', string(id)) AS text"
    )
    result_df = TextIndex(spark, str(tmp_path)).insert(docs_df)
    assert collect_sorted(result_df.groupBy("group_size").count()) == [
        (1, 20_000),
        (10_000, 10_000),
    ]
    (entries_path,) = tmp_path.glob("entries-*")
    entries_df = spark.read.parquet(str(entries_path)).filter("bucket > 0")
    assert collect_sorted(entries_df.selectExpr("max(size(ids))")) == [(4,)]


def test_edge_case_rows(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    keep_ids = dict(
        collect_sorted(
            find_exact_duplicates(edge_case_documents(spark)), "doc_id", "keep_id"
        )
    )
    assert keep_ids == {min_id: 1, 1: 1, 2: 2, 3: max_id, 5: 5, 6: 6, max_id: max_id}


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
