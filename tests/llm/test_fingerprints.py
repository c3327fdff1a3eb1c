import pytest
from pyspark.sql.functions import col, length, lit

from logweave.llm import fingerprints
from logweave.llm.fingerprints import fingerprint_documents, merge_sketches, sketch
from tests.llm.corpora import documents, edge_case_documents
from tests.support import make_df, get_physical_plan, collect_sorted


def make_shingle_text(start, stop):
    """Build a text with one shingle starting at each integer in `range(start, stop)`."""
    return " ".join(map(str, range(start, stop + 4)))


def compare_sketches(spark, *pairs):
    pairs_df = make_df(spark, "a string, b string", *pairs)
    a, b = col("a"), col("b")
    estimates = fingerprints.estimate_jaccard(a, b), fingerprints.estimate_containment(
        a, b
    )
    sketches_df = pairs_df.select(sketch(a).alias("a"), sketch(b).alias("b"))
    return sketches_df.select(
        *estimates, fingerprints.estimate_distinct_shingles(a)
    ).collect()


def test_estimates_are_exact_for_small_texts(spark):
    pairs = [
        (make_shingle_text(0, 40), make_shingle_text(30, 80)),
        ("A  b\n", "a b"),
        ("a b", "b a"),
        ("a " * 99, ""),
    ]
    assert compare_sketches(spark, *pairs, (None, " ")) == [
        (10 / 80, 10 / 40, 40),
        (1, 1, 1),
        (0, 0, 1),
        (0, 0, 1),
        (1, 1, 0),
    ]


def test_estimates_are_within_three_standard_errors_for_large_texts(spark):
    pairs = [
        (make_shingle_text(0, 9000), make_shingle_text(3000, 12_000)),
        (make_shingle_text(20_000, 22_000), make_shingle_text(0, 22_000)),
    ]
    overlapping, contained = compare_sketches(spark, *pairs)
    assert overlapping[:2] == pytest.approx((1 / 2, 2 / 3), abs=0.135)
    assert contained[:2] == (pytest.approx(1 / 11, abs=0.08), 1)
    assert (overlapping[2], contained[2]) == pytest.approx((9000, 2000), rel=0.27)


def test_merged_partial_sketches_equal_full_text_sketch(spark):
    parts = [
        (None, make_shingle_text(start, start + 300)) for start in (0, 200, 200, 500)
    ]
    parts_df = make_df(
        spark, "hash string, text string", *parts, (None, None), ("blank", "")
    )
    first, second = (
        sketch(lit(make_shingle_text(*span))) for span in ((0, 500), (500, 800))
    )
    full_sketch, merged_sketch = (
        spark.range(1).select(
            sketch(lit(make_shingle_text(0, 800))), fingerprints.merge(first, second)
        )
    ).first()
    assert (
        full_sketch == merged_sketch == sorted(full_sketch)
        and len(full_sketch) == fingerprints.SKETCH_SIZE
    )
    grouped_df = merge_sketches(fingerprint_documents(parts_df), ["hash"])
    assert collect_sorted(grouped_df) == [("blank", []), (None, full_sketch)]


def test_edge_case_rows_are_sketched_without_python_udfs(spark):
    edge_case_df = edge_case_documents(spark).repartition(2)
    sketches_df = fingerprint_documents(edge_case_df)
    sizes_df = sketches_df.select(
        length(fingerprints.sketch_to_hex(col("sketch"))) / 16
    )
    assert collect_sorted(sizes_df) == [(0,)] * 3 + [(1,)] * 5 + [(128,)] * 2
    assert sketches_df.columns == [
        *edge_case_df.columns,
        "sketch",
    ] and "Python" not in get_physical_plan(sizes_df)


def test_empty_input(spark):
    assert (
        merge_sketches(
            fingerprint_documents(documents(spark, [])), ["doc_id"]
        ).collect()
        == []
    )
