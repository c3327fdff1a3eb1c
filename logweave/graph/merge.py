"""Compute the nodes and edges to insert. Existing elements are never updated or deleted.

A merge inserts an element unless an identical one exists, so a changed property produces a second
element. A create inserts it unconditionally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring

from logweave.functions.sql_text import (
    FINGERPRINT_BYTES,
    NULL_STRING,
    string_literal,
    quoted,
)
from logweave.graph.model import Graph, ElementSchema
from logweave.operators.ranking import top_per_group
from logweave.operators.shaping import fan_out
from logweave.operators.skew import TASK, SaltedPartitioner


def merge_nodes(
    graph: Graph,
    candidates: DataFrame,
    labels: Sequence[str],
    distinct: bool = False,
    near: Column | str = "true",
) -> DataFrame:
    """Return the deduplicated candidates that are not already in the graph.

    Set `distinct` if the candidates are already unique. `near` is a predicate that every candidate
    must satisfy; it is used to prune the scan of existing elements.
    """
    return _find_new_elements(
        candidates, _filter_existing(graph.nodes(*labels), near), distinct
    )


def merge_edges(
    graph: Graph,
    candidates: DataFrame,
    types: Sequence[str],
    distinct: bool = False,
    near: Column | str = "true",
    dealer: SaltedPartitioner | None = None,
) -> DataFrame:
    """Like `merge_nodes`, for edges.

    If `dealer` has partitioned the candidates by endpoint ids, the existing keys are co-partitioned.
    """
    existing_df = _filter_existing(graph.edges(*types), near)
    if dealer:
        return _find_new_elements(
            candidates, dealer.deal(existing_df), distinct, TASK
        ).drop(TASK)
    return _find_new_elements(candidates, existing_df, distinct)


def merge_edges_undirected(
    graph: Graph,
    candidates: DataFrame,
    types: Sequence[str],
    distinct: bool = False,
    near: Column | str = "true",
) -> DataFrame:
    """Like `merge_edges`, but treat an identical edge in the opposite direction as a duplicate."""
    undirected_key = substring("key", 1, FINGERPRINT_BYTES)
    keyed_df = candidates.withColumn("_pair", undirected_key)
    if not distinct:
        keyed_df = top_per_group(keyed_df, ["_pair"], ["key"])
    existing_keys = _filter_existing(graph.edges(*types), near).select(
        undirected_key.alias("_pair")
    )
    return keyed_df.join(existing_keys, "_pair", "left_anti").drop("_pair")


def _filter_existing(existing_df: DataFrame, near: Column | str) -> DataFrame:
    """Filter by `near`, adding a null `id` if needed: edges lack it until one with an id is stored."""
    padded_df = (
        existing_df
        if "id" in existing_df.columns
        else existing_df.selectExpr("*", f"{NULL_STRING} AS id")
    )
    return padded_df.filter(near)


def _find_new_elements(
    candidates: DataFrame, existing_df: DataFrame, distinct: bool, *extra_keys: str
) -> DataFrame:
    """Deduplicate candidates before the shuffle, then anti-join, reading only the existing keys."""
    join_keys = [*extra_keys, "key"]
    deduplicated_df = candidates if distinct else candidates.dropDuplicates(join_keys)
    return deduplicated_df.join(
        existing_df.select(*join_keys), join_keys, "left_anti"
    ).select(*candidates.columns)


def created_key_parts(run_number: int, key_columns: Sequence[str]) -> list[str]:
    """Return the SQL expressions that make a created element unique: the run number and row key.

    A retried task therefore produces the same keys, while a different run produces new ones.
    """
    return [
        string_literal(f"run {run_number}"),
        *(f"CAST({quoted(name)} AS STRING)" for name in key_columns),
    ]


def create_nodes(
    df: DataFrame, schema: ElementSchema, run_number: int, *key_columns: str
) -> DataFrame:
    """Create one node per row, without checking for existing nodes."""
    return fan_out(df, schema.node(*created_key_parts(run_number, key_columns)))


def create_edges(
    df: DataFrame, schema: ElementSchema, run_number: int, *key_columns: str
) -> DataFrame:
    """Create one edge per row with resolved endpoints, without checking for existing edges."""
    return fan_out(df, schema.edge(*created_key_parts(run_number, key_columns)))
