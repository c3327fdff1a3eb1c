"""Bottom-k sketches of word shingles (Broder, 1997; Cohen and Kaplan, 2007), in built-in functions.

A sketch is the sorted array of a text's `size` smallest distinct shingle hashes. Sketches that are
compared or merged must have been made with the same size and shingle width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from logweave.llm.rows import WORD_PATTERN, evaluate_once, null_to_empty
from logweave.operators.ranking import top_per_group

# Estimates have a standard error of at most 0.045 for resemblance, and 9% for counts.
SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def _bottom_k(hashes: Column, size: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, size)


def sketch(
    text: Column | str, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a whole text, however long, regardless of case and white space.

    A text with fewer words than a shingle is one shingle. A null or blank text has none.
    """

    def shingle_hashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts, lambda start: xxhash64(F.slice(words, start, shingle_words))
        )
        return when(F.size(words) > 0, hashes).otherwise(array())

    words = regexp_extract_all(lower(null_to_empty(text)), lit(WORD_PATTERN), 0)
    return _bottom_k(evaluate_once(words, shingle_hashes), size)


def merge(first: Column, second: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of the shingles of both."""
    return _bottom_k(concat(first, second), size)


def merge_sketches(
    parts: DataFrame,
    keys: Sequence[str],
    column: str = "sketch",
    size: int = SKETCH_SIZE,
) -> DataFrame:
    """One row per group, with the sketch of all its parts' shingles in `column`.

    Null keys form a group, and a null sketch counts as empty. Hashes are deduplicated and cut down
    in every task, so a group may hold most of the table.
    """
    hashes = parts.select(
        struct(*keys).alias("key"), explode_outer(column).alias("hash")
    )
    least = top_per_group(hashes.distinct(), ["key"], [asc_nulls_last("hash")], size)
    merged = least.groupBy("key").agg(sort_array(array_agg("hash")).alias("hashes"))
    return merged.select("key.*", col("hashes").alias(column))


def estimate_jaccard(first: Column, second: Column, size: int = SKETCH_SIZE) -> Column:
    """The estimated share of all their shingles that both have; 1 if neither has any."""

    def share_in_both(either: Column) -> Column:
        both = array_intersect(either, array_intersect(first, second))
        return coalesce(try_divide(F.size(both), F.size(either)), lit(1.0))

    return evaluate_once(merge(first, second, size), share_in_both)


def estimate_containment(
    part: Column, whole: Column, size: int = SKETCH_SIZE
) -> Column:
    """The estimated share of the shingles of `part` that `whole` has; 1 if the part has none.

    Only hashes within the range that both sketches cover can be judged. The result is null if the
    part is so much smaller that none of its hashes lies there.
    """
    horizon = get(whole, size - 1)
    judged = F.filter(part, lambda value: horizon.isNull() | (value <= horizon))
    share = try_divide(F.size(array_intersect(part, whole)), F.size(judged))
    return when(F.size(part) == 0, 1.0).otherwise(share)


def estimate_distinct_shingles(hashes: Column, size: int = SKETCH_SIZE) -> Column:
    """The number of distinct shingles: exact below `size`, and estimated from there on."""
    covered = get(hashes, size - 1) / 2.0**64 + 0.5
    return coalesce(try_divide(lit(size - 1), covered), F.size(hashes).cast("double"))


def sketch_to_hex(hashes: Column) -> Column:
    """A sketch as 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def fingerprint_documents(
    documents: DataFrame,
    text: str = "text",
    name: str = "sketch",
    size: int = SKETCH_SIZE,
) -> DataFrame:
    """Every row, repeated or not, with the `sketch` of its text in a new or replaced column."""
    return documents.withColumn(name, sketch(text, size))
