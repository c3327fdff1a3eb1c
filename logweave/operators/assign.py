"""Seeded random sampling from a candidate pool of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    least,
    lit,
    posexplode,
    size,
    sort_array,
)

from logweave.functions.values import random_in_range
from logweave.operators.numbering import number_rows
from logweave.operators.skew import lookup
from logweave.sources.scratch import MaterializedFrame


def build_candidate_pool(candidates: DataFrame) -> MaterializedFrame:
    """Add a zero-based `slot` index in sort order, so candidates can be sampled by index."""
    return number_rows(candidates, candidates.columns, "slot", first=0)


def random_assign(
    df: DataFrame,
    key: Sequence[Column | str],
    candidates: DataFrame,
    seed: int,
    at_least: int = 1,
    at_most: int = 1,
) -> DataFrame:
    """Join each row to a uniform random sample of candidates, drawn without replacement.

    The sample size is uniform from `at_least` to `at_most`, capped at the pool size. Adds a
    one-based `pick` and the candidate's columns. Slot indices are derived from the seed and each
    row's `key` and then looked up, which avoids a cross join with the pool.
    """
    if not 0 <= at_least <= at_most:
        raise ValueError(f"cannot pick from {at_least} to {at_most} candidates")
    pool = build_candidate_pool(candidates)
    sample_size = least(
        random_in_range(at_least, at_most, seed, *key), lit(pool.count)
    ).cast("int")

    def draw_next(drawn: Column, _: Column) -> Column:
        """Draw an index among the free slots, then shift it past drawn slots at or below it."""
        free_index = random_in_range(
            0, pool.count - 1 - size(drawn), seed, *key, size(drawn)
        )
        slot = aggregate(
            sort_array(drawn), free_index, lambda acc, x: acc + (x <= acc).cast("long")
        )
        return array_append(drawn, slot)

    slots = aggregate(
        array_repeat(lit(0), sample_size), array().cast("array<long>"), draw_next
    )
    samples = df.select("*", posexplode(slots).alias("pick", "slot"))
    return (
        lookup(samples, pool.rows, "slot")
        .withColumn("pick", col("pick") + 1)
        .drop("slot")
    )
