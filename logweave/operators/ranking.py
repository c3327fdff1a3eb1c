"""Select the top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.sql_text import quoted


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows per group, with a one-based rank in column `place` if given.

    Spark also applies the limit in each task before the shuffle, so even a heavily skewed group
    shuffles only `limit` rows per task.
    """
    rank_col = place or "_place"
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn(rank_col, row_number).filter(
        f"{quoted(rank_col)} <= {limit:d}"
    )
    return top_rows if place else top_rows.drop(rank_col)
