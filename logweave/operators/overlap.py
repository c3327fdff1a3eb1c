"""Exact set-similarity joins that avoid self-joining on the most frequent members.

This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). If two sets must share `n` members,
one of those is outside the `n - 1` most frequent members of either set. Those frequent members form
a set's tail, and the rest its prefix. Candidate pairs are generated from the prefixes alone, and
each pair's overlap count is completed by looking up one tail. A member of nearly every set is in
every tail and generates no candidates. The remaining pairs are distributed across tasks. With
`n` = 1 there are no tails, and every candidate pair belongs to the result.

Links are the distinct rows of two non-null columns: an owner (the set id), then one of its members.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    collect_list,
    desc,
    explode_outer,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    when,
)

from logweave.operators import skew
from logweave.operators.ranking import top_per_group
from logweave.operators.skew import find_hot_keys, lookup, salted_join
from logweave.operators.tiles import TILE_OVERLAP_SCHEMA, make_top_overlap_kernel
from logweave.sources.scratch import save

# Caps the tail length to keep rows small. Members beyond the cap stay in the prefix.
_LONGEST_TAIL = 256
# A member with at most this many owners is cheaper to self-join than to look up.
_FEW_OWNERS = 8
# Tiled tail comparison is worthwhile for members held by at least this fraction of owners.
_GIANT_SHARE = 1 / 64
_TAILS_PER_BLOCK = 16_384

_PAIR = ["a", "b", "size_a", "size_b"]


def find_overlapping_pairs(
    links: DataFrame, at_least: int = 1, min_jaccard: float = 0.0
) -> DataFrame:
    """Return the pairs of owners that share `at_least` members and meet `min_jaccard`.

    The result has `a` and `b` with `a < b`, `size_a`, `size_b`, `shared` and `jaccard`.
    """
    links = save(links.toDF("owner", "member")).rows
    return _find_similar_pairs(
        links, _compute_tails(links, at_least, min_jaccard), at_least, min_jaccard
    )


def find_nearest_owners(links: DataFrame, at_least: int, count: int) -> DataFrame:
    """Return the top `count` neighbors of each `owner` by overlap, breaking ties by lowest id.

    Owners and members are integers. The result also has the owner's `size`, and `other`, `shared`
    and `place`. Very frequent members (heavy hitters) can give nearly every pair an overlap of
    `at_least`. They therefore always go into the tails, and owners that share nothing else are
    ranked without generating all their pairs.
    """
    stored = save(links.toDF("owner", "member"), owners=approx_count_distinct("owner"))
    links = stored.rows
    threshold = max(
        skew.FANOUT_ROWS_PER_PIECE // 8, stored.metrics["owners"] * _GIANT_SHARE
    )
    frequent_members = links.groupBy("member").count().filter(col("count") > threshold)
    heavy_hitters = frequent_members.orderBy(desc("count"), desc("member")).take(
        _LONGEST_TAIL
    )
    tails = _compute_tails(
        links, at_least, 0.0, giants=[row.member for row in heavy_hitters]
    )
    neighbors = _find_similar_pairs(links, tails, at_least, 0.0).selectExpr(
        "stack(2, a, size_a, b, b, size_b, a) AS (owner, size, other)", "shared"
    )
    if len(heavy_hitters) >= at_least:
        combined = neighbors.unionByName(
            _find_nearest_by_tail(save(tails).rows, at_least, count)
        )
        neighbors = combined.groupBy("owner", "size", "other").agg(
            F.max("shared").alias("shared")
        )
    return top_per_group(
        neighbors, ["owner"], [desc("shared"), "other"], count, "place"
    )


def _compute_tails(
    links: DataFrame, at_least: int, min_jaccard: float, giants: Sequence = ()
) -> DataFrame:
    """Compute each owner's `size`, tail and `cut`, the minimum popularity in the tail.

    The required overlap is higher with a larger set than with a smaller one. Each owner therefore
    has a longer `tail_a` for pairs in which it is the smaller set, and a `tail_b` for the rest.
    """
    sizes = (
        links.groupBy("owner")
        .agg(expr("count(*) AS size"))
        .filter(col("size") >= at_least)
    )
    popularity = links.groupBy("member").agg(
        expr("struct(count(*) n, member) AS popularity")
    )
    max_length = (
        _LONGEST_TAIL if min_jaccard else min(max(at_least, len(giants)), _LONGEST_TAIL)
    )
    joined = lookup(links, popularity, "member")
    most_popular = top_per_group(
        joined, ["owner"], [desc("popularity")], max_length, "place"
    )

    def build_tail_aggs(side: str, overlap_ratio: float) -> list[Column]:
        min_overlap = greatest(lit(at_least), ceil(col("size") * overlap_ratio - 1e-9))
        is_prunable = (col("place") < min_overlap) & (col("popularity.n") > _FEW_OWNERS)
        in_tail = is_prunable | col("member").isin(list(giants))
        return [
            sort_array(collect_list(when(in_tail, col("member")))).alias(
                f"tail_{side}"
            ),
            F.min(when(in_tail, col("popularity"))).alias(f"cut_{side}"),
        ]

    smaller_side_aggs = build_tail_aggs("a", 2 * min_jaccard / (1 + min_jaccard))
    owners = most_popular.join(sizes, "owner").groupBy("owner", "size")
    return owners.agg(*smaller_side_aggs, *build_tail_aggs("b", min_jaccard))


def _find_similar_pairs(
    links: DataFrame, tails: DataFrame, at_least: int, min_jaccard: float
) -> DataFrame:
    """Return the pairs that meet both thresholds and whose prefixes share a member."""
    prefix_links = lookup(links, tails, "owner").filter(
        "NOT array_contains(tail_b, member)"
    )
    prefixes = save(prefix_links, cuts=F.count("cut_a"))
    a, b = (
        prefixes.rows.selectExpr(
            "member", f"owner {x}", f"size size_{x}", f"tail_{x}", f"cut_{x}"
        )
        for x in "ab"
    )
    hot_keys = find_hot_keys(b, "member", fans_out=True)
    matches = salted_join(
        b, a.filter("NOT array_contains(tail_a, member)"), "member", hot_keys, "b"
    )
    size_filter = _jaccard(col("size_a")) >= min_jaccard
    matches = matches.filter("size_a < size_b OR size_a = size_b AND a < b").filter(
        size_filter
    )
    if prefixes.metrics["cuts"]:
        overlaps = _add_tail_overlap(matches, links, min_jaccard)
    else:
        overlaps = matches.groupBy(*_PAIR).agg(expr("count(*) AS shared"))
    scored = overlaps.withColumn("jaccard", _jaccard(col("shared")))
    pairs = scored.filter((col("shared") >= at_least) & (col("jaccard") >= min_jaccard))
    swaps = zip(_PAIR, ["b", "a", "size_b", "size_a"])
    return pairs.withColumns(
        {name: expr(f"IF(a < b, {name}, {other})") for name, other in swaps}
    )


def _add_tail_overlap(
    prefix_matches: DataFrame, links: DataFrame, min_jaccard: float
) -> DataFrame:
    """Compute each pair's total overlap by adding tail matches to its prefix matches.

    Prefix matches cover all members below the pair's lower cut; that owner's tail covers the rest.
    """
    a_is_lower = "cut_b IS NULL OR cut_a <= cut_b"
    candidates = prefix_matches.groupBy(
        *_PAIR,
        expr(f"IF({a_is_lower}, tail_a, tail_b) AS tail"),
        expr(f"IF({a_is_lower}, b, a) AS owner"),
    ).agg(expr("count(*) AS met"))
    max_overlap = expr("least(met + size(tail), size_a, size_b)")
    probes = candidates.filter(_jaccard(max_overlap) >= min_jaccard).select(
        *_PAIR, "met", "owner", explode_outer("tail").alias("member")
    )
    probed = lookup(
        probes, links.withColumn("found", lit(True)), ["owner", "member"], "left"
    )
    return probed.groupBy(*_PAIR).agg(expr("max(met) + count(found) AS shared"))


def _find_nearest_by_tail(tails: DataFrame, at_least: int, count: int) -> DataFrame:
    """Return each owner's nearest neighbors by tail overlap only.

    Owners with identical tails differ only in tie-break order. Each distinct tail is therefore
    ranked once, against the first `count + 1` owners of every tail, as one may be the owner itself.
    Blocks of tails are compared as matrices, and only the top matches per tail are emitted as rows.
    """
    owners = tails.selectExpr("owner", "size", "tail_a AS tail").filter(
        size("tail") >= at_least
    )
    top_owners = save(top_per_group(owners, ["tail"], ["owner"], count + 1, "place"))
    num_blocks = math.ceil(top_owners.count / _TAILS_PER_BLOCK) or 1
    block_id = f"pmod(hash(owner), {num_blocks})"
    all_blocks = f"explode(sequence(0, {num_blocks - 1}))"
    representatives = top_owners.rows.filter("place = 1")
    queries = representatives.selectExpr(
        "owner", "tail", f"{block_id} row", f"{all_blocks} column"
    )
    candidates = top_owners.rows.selectExpr(
        "owner other", "tail held", f"{all_blocks} row", f"{block_id} column"
    )
    tiles = queries.groupBy("row", "column").cogroup(
        candidates.groupBy("row", "column")
    )
    scores = tiles.applyInArrow(make_top_overlap_kernel(count + 1), TILE_OVERLAP_SCHEMA)
    scores = scores.filter(col("shared") >= at_least)
    top_matches = top_per_group(scores, ["asker"], [desc("shared"), "other"], count + 1)
    by_tail = top_matches.join(
        representatives.selectExpr("owner AS asker", "tail"), "asker"
    )
    neighbors = lookup(owners, by_tail, "tail").filter("owner != other")
    return neighbors.select("owner", "size", "other", "shared")


def _jaccard(shared: Column) -> Column:
    return shared / (expr("size_a + size_b") - shared)
