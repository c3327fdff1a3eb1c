"""Input conventions and row helpers shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    lit,
    struct,
    transform,
    xxhash64,
)

from logweave.operators.ranking import top_per_group

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(column: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(column, lit(""))


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one document per non-null `doc_id`.

    Rows with a null id are dropped, since no result could reference them. Among rows that share an
    id, the one whose text sorts last is kept. The duplicate check reads only ids, so the text is
    not shuffled when ids are already unique.
    """
    with_id = documents.filter("doc_id IS NOT NULL")
    if not with_id.groupBy("doc_id").count().filter("count > 1").count():
        return with_id
    order = [desc("row.text"), col("row").cast("string")]
    return top_per_group(packed(with_id), ["row.doc_id"], order).select("row.*")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Return non-null `id` and `text` columns, with one row per id."""
    projected = documents.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return deduplicate_by_id(projected).toDF("id", "text")


def join_to_texts(
    texts: DataFrame, results: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join texts to a narrow `results` table with at most one row per text.

    That table grows with the corpus, so it is never broadcast. A shuffle hash join avoids
    sorting the texts.
    """
    return texts.join(results.hint("shuffle_hash"), on, how)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by hash, or all of them if `df` is within that limit.

    Rows are filtered before the shuffle, so little more than the sample is shuffled.
    """
    row_hash = xxhash64(*df.columns)
    fraction = max_rows / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def packed(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Nest all columns in a `row` struct so their names cannot collide with `extra_columns`."""
    return df.select(struct("*").alias("row"), *extra_columns)


def unpack_with_results(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct and add `results`, replacing any columns with the same name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name.lower(): value.alias(name) for name, value in results.items()}
    return df.select(*columns.values())


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating `value` for each element of a nested lambda."""
    return transform(array(value), func)[0]
