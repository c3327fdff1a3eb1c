"""Select the top-ranked items in a list that a reader has not seen yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from logweave.operators.numbering import number_rows
from logweave.operators.ranking import top_per_group
from logweave.operators.skew import lookup
from logweave.sources.scratch import save

_POSITIONS_PER_BLOCK = 4096


def top_unseen_items(
    items: DataFrame,
    order: Sequence[Column | str],
    readers: DataFrame,
    seen: DataFrame,
    count: int,
) -> DataFrame:
    """Return the top `count` unseen items per reader and list, with a 1-based rank in `place`.

    `items` has distinct (`list`, `item`) rows, ranked by `order`. `readers` has distinct
    (`reader`, `list`) rows and should be materialized. `seen` has `reader` and `item`. If a reader
    has seen `n` items of a list, the result lies within its first `n + count` positions, so only
    those are checked rather than the whole list.
    """
    ranked = number_rows(items, ["list", *order], "position").rows
    ranked = ranked.select("list", "item", "position")
    seen_in_lists = lookup(lookup(seen, readers, "reader"), ranked, ["item", "list"])
    seen_positions = save(
        seen_in_lists.select("reader", "list", "position").distinct()
    ).rows
    group_keys = ["reader", "list"]

    list_bounds = ranked.groupBy("list").agg(F.min("position"), F.max("position"))
    search_ranges = (
        lookup(readers, list_bounds.toDF("list", "low", "high"), "list")
        .join(seen_positions.groupBy(*group_keys).count(), group_keys, "left")
        .withColumn(
            "high", expr(f"least(high, low + coalesce(count, 0) + {count - 1:d})")
        )
    )
    unseen = _explode_positions(search_ranges).join(
        seen_positions, ["position", "reader"], "left_anti"
    )
    top_unseen = top_per_group(unseen, group_keys, ["position"], count, "place")
    return lookup(top_unseen, ranked.drop("list"), "position").select(
        *group_keys, "place", "item"
    )


def _explode_positions(ranges: DataFrame) -> DataFrame:
    """Emit one row per `position` from `low` to `high`, repartitioning long ranges in blocks."""
    block_size = _POSITIONS_PER_BLOCK
    blocks = ranges.withColumn(
        "low", expr(f"explode(sequence(low, high, {block_size}))")
    )
    positions = expr(f"explode(sequence(low, least(high, low + {block_size - 1})))")
    return blocks.repartition("reader", "low").withColumn("position", positions)
