"""Edge list helpers for nodes identified by a label and an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from logweave.operators.shaping import drop_null_rows


def build_edge_list(
    df: DataFrame, source: tuple[str, str], target: tuple[str, str]
) -> DataFrame:
    """Build distinct edges from `df`. `source` and `target` are (label, id column) pairs."""

    def node_struct(label: str, id_col: str) -> Column:
        return struct(lit(label).alias("label"), col(id_col).alias("id"))

    id_cols = [source[1], target[1]]
    pairs = drop_null_rows(df, id_cols).select(*id_cols).distinct()
    return pairs.select(
        node_struct(*source).alias("src"), node_struct(*target).alias("dst")
    )


def both_ways(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
