"""Clustering of sequences that share a hash bucket and are within a small edit distance.

The resulting equivalence classes match those of an all-pairs comparison within every bucket, but
the pairs are never enumerated:

1. Each member is aligned with its bucket's representative (`first`): the member with the most
   shared buckets, typically the original of a group of near duplicates. This resolves such a group
   in one pass, regardless of its size.
2. A bucket that is still oversized with dissimilar members, as happens with common boilerplate, is
   split by its members' rarest elements. This never separates a similar pair.
3. Buckets that still contain several classes are searched in tiles of bounded size. A task skips
   pairs that are already connected and emits only edges that merge two classes. Members of a tile's
   largest class are not iterated over: every other member is checked against all of them at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from logweave.llm.alignment import (
    ROUNDING,
    alignment_batch_size,
    max_allowed_edits,
    is_similar,
    is_similar_batch,
)
from logweave.llm.arrays import from_bytes, from_lists, mix, positions_in_sequence
from logweave.llm.classes import assign_clusters
from logweave.llm.collisions import find_key_collisions
from logweave.llm.tasks import Batches, Columns, map_groups, map_partitions, materialize
from logweave.operators.ranking import top_per_group
from logweave.operators.skew import lookup
from logweave.sources.scratch import MaterializedFrame

# A member's weight is its sequence length, but at least `LEAST_WEIGHT`. A tile holds two blocks.
BLOCK_WEIGHT = 1 << 20
LEAST_WEIGHT = 512
CROWDED_BLOCKS = 8
_BITS_PER_ELEMENT = 8
# A class with at most this many members in a tile is not worth handling separately.
_FEW = 2
_MEMBER = ("bucket", "id", "class", "weight")


def cluster_by_edit_similarity(
    items: DataFrame,
    num_memberships: int,
    load_sequences: Callable[[DataFrame], DataFrame],
    threshold: float,
    extra_buckets: DataFrame | None = None,
) -> DataFrame:
    """Return the `id` and `class` of every item that is similar to another in one of its buckets.

    Items have a unique `id` and a `signature`: an array of integers, or 32-bit integers packed into
    a binary value. Items share a bucket if their signatures match at any position.
    `num_memberships` is the total length of all signatures. `load_sequences` receives the few `id`s
    that need comparing and adds their `sequence` of hashes. `extra_buckets` lists the members of
    additional buckets, as distinct rows of `key` and `id`.
    """
    collisions = find_key_collisions(
        items.select("id", "signature"), _bucket_memberships, num_memberships
    )
    if extra_buckets is not None:
        collisions = collisions.unionByName(extra_buckets)
    collisions = materialize(
        collisions.selectExpr("*", "count(*) OVER (PARTITION BY id) AS shared")
    )
    members = collisions.rows.withColumnRenamed("key", "bucket")
    sequences = materialize(load_sequences(members.select("id").distinct()))
    representative = F.max(struct("shared", "id"))["id"].alias("first")
    buckets = members.groupBy("bucket").agg(representative, count("*").alias("size"))
    candidates = lookup(members.drop("shared"), buckets, "bucket").filter("id != first")
    candidates = materialize(candidates, most=F.max("size"))
    collisions.discard()

    classes = assign_clusters(
        _edges_to_first_members(candidates.rows, sequences.rows, threshold)
    )
    if (candidates.metrics["most"] or 0) > 2:
        weighted_members = _with_class_weights(
            candidates.rows.filter("size > 2"), sequences.rows, classes
        )
        if (unresolved := _unresolved_bucket_members(weighted_members)).count:
            rebucketed = _split_oversized_buckets(unresolved, sequences.rows, threshold)
            edges = _find_edges_in_tiles(rebucketed, sequences.rows, threshold)
            classes = assign_clusters(edges.union(classes))
    candidates.discard()
    sequences.discard()
    return classes


def _bucket_memberships(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        signatures = batch["signature"]
        is_list = pa.types.is_list(signatures.type)
        values, offsets = (
            from_lists(signatures) if is_list else from_bytes(signatures, np.int32)
        )
        buckets = mix(np.asarray(values), positions_in_sequence(offsets)).view(np.int64)
        yield np.column_stack(
            [buckets, np.repeat(batch["id"].to_numpy(), np.diff(offsets))]
        )


def _split_sequences(sequences: pa.ListArray) -> list[np.ndarray]:
    values, offsets = from_lists(sequences)
    elements = values.to_numpy()
    return [elements[start:stop] for start, stop in pairwise(offsets.tolist())]


def _edges_to_first_members(
    members: DataFrame, sequences: DataFrame, threshold: float
) -> DataFrame:
    def verify_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            pairs = zip(
                _split_sequences(batch["sequence"]),
                _split_sequences(batch["first_sequence"]),
            )
            is_match = [
                is_similar(member, representative, threshold)
                for member, representative in pairs
            ]
            yield {
                "src": batch["first"].filter(is_match),
                "dst": batch["id"].filter(is_match),
            }

    pairs = members.select("first", "id").distinct().join(sequences, "id")
    pairs = lookup(pairs, sequences.toDF("first", "first_sequence"), "first")
    return map_partitions(pairs, verify_pairs, "src long, dst long")


def _with_class_weights(
    members: DataFrame, sequences: DataFrame, classes: DataFrame
) -> DataFrame:
    weights = sequences.selectExpr(
        "id", f"greatest(size(sequence), {LEAST_WEIGHT}) AS weight"
    )
    weights = weights.join(classes, "id", "left").withColumn(
        "class", coalesce("class", "id")
    )
    return members.join(weights, "id").select(*_MEMBER)


def _unresolved_bucket_members(members: DataFrame) -> MaterializedFrame:
    """Return the members of buckets with several classes, deduplicating identical buckets.

    Each row also gets its bucket's heaviest class as `main`, and the total weight of the remaining
    classes as `other_weight`.
    """
    by_class = members.groupBy("bucket", "class").agg(
        F.sum("weight").alias("weight"), bit_xor(xxhash64("id")).alias("roster")
    )
    buckets = by_class.groupBy("bucket").agg(
        F.max(struct("weight", "class")).alias("main"),
        (F.sum("weight") - F.max("weight")).alias("other_weight"),
        bit_xor("roster").alias("roster"),
    )
    distinct_buckets = top_per_group(
        buckets.filter("other_weight > 0"), ["roster", "main"], ["bucket"]
    )
    return materialize(
        lookup(members, distinct_buckets.drop("roster"), "bucket"),
        most=F.max("other_weight"),
    )


def _split_oversized_buckets(
    unresolved: MaterializedFrame, sequences: DataFrame, threshold: float
) -> DataFrame:
    """Split oversized buckets into sub-buckets whose members share a rare element.

    Sub-buckets that are still oversized are merged back, so their members are compared only once.
    """
    max_weight = CROWDED_BLOCKS * BLOCK_WEIGHT
    if unresolved.metrics["most"] <= max_weight:
        return unresolved.rows
    is_oversized = col("other_weight") > max_weight
    oversized = unresolved.rows.filter(is_oversized).select(*_MEMBER)
    rare_elements = _rare_elements(
        sequences.join(oversized, "id", "left_semi"), threshold
    )
    split_columns = {"origin": col("bucket"), "bucket": xxhash64("bucket", "element")}
    sub_buckets = _unresolved_bucket_members(
        oversized.join(rare_elements, "id").withColumns(split_columns).drop("element")
    ).rows
    still_oversized = (
        sub_buckets.filter(is_oversized)
        .withColumn("bucket", col("origin"))
        .select(*_MEMBER)
    )
    within_limit = unresolved.rows.unionByName(sub_buckets.drop("origin")).filter(
        ~is_oversized
    )
    return within_limit.unionByName(
        _unresolved_bucket_members(still_oversized.distinct()).rows
    )


def _rare_elements(sequences: DataFrame, threshold: float) -> DataFrame:
    """Return each sequence's rarest elements, one more than it can lose and still be similar.

    This is a prefix filter: the rarest element that two similar sequences share is listed for both.
    """
    max_edits = floor((1 - threshold) * size("sequence") + ROUNDING).alias("spare")
    elements = sequences.select(
        "id", max_edits, array_distinct("sequence").alias("elements")
    )
    elements = elements.select("id", "spare", explode("elements").alias("element"))
    with_counts = lookup(elements, elements.groupBy("element").count(), "element")
    rank = row_number().over(Window.partitionBy("id").orderBy("count", "element"))
    rarest = with_counts.withColumn("place", rank).filter(
        "place <= spare + 1 AND count > 1"
    )
    return rarest.select("id", "element")


def _find_edges_in_tiles(
    members: DataFrame, sequences: DataFrame, threshold: float
) -> DataFrame:
    """Compare every pair of blocks in a bucket, unless both belong to its main class."""
    fits_one_tile = col("main.weight") + col("other_weight") <= 2 * BLOCK_WEIGHT
    other_blocks, main_blocks = (
        ceil(col(name) / BLOCK_WEIGHT) for name in ("other_weight", "main.weight")
    )
    in_main = col("class") == col("main.class")
    id_hash = xxhash64("id")
    block = when(in_main, other_blocks + pmod(id_hash, main_blocks)).otherwise(
        pmod(id_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        lit(0), when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    tiles = transform(
        array_remove(paired_blocks, block),
        lambda other: xxhash64("bucket", least(block, other), greatest(block, other)),
    )
    group = explode(when(fits_one_tile, array("bucket")).otherwise(tiles)).alias(
        "group"
    )
    tile_members = members.select("id", "class", group).join(sequences, "id")
    return map_groups(
        tile_members, partial(_search_tiles, threshold), "src long, dst long"
    )


def _search_tiles(threshold: float, tiles: Batches) -> Iterator[Columns]:
    for tile in tiles:
        sequences = _split_sequences(tile["sequence"])
        order = np.argsort([len(sequence) for sequence in sequences])
        classes = tile["class"].to_numpy()[order]
        ((main_class, main_size),) = Counter(classes.tolist()).most_common(1)
        in_main = (classes == main_class) & (main_size > _FEW)
        main_sequences, other_sequences = (
            [sequences[i] for i in order[mask]] for mask in (in_main, ~in_main)
        )
        classes = classes[~in_main]
        edges = list(
            _edges_to_main_class(
                classes, other_sequences, main_class, main_sequences, threshold
            )
        )
        if edges := [
            *edges,
            *_merge_similar_classes(classes, other_sequences, threshold),
        ]:
            yield dict(zip(("src", "dst"), np.array(edges).T))


def _bitmap_width(length: int) -> int:
    return max(256, 1 << (_BITS_PER_ELEMENT * length).bit_length())


def _parity_bitmaps(sequences: list[np.ndarray], width: int) -> np.ndarray:
    """Build a bitmap per sequence. Each element flips one bit, so an edit flips at most two."""
    starts = np.repeat(
        np.arange(len(sequences)) * width, [len(sequence) for sequence in sequences]
    )
    counts = np.zeros(len(sequences) * width, np.uint8)
    np.add.at(counts, starts | np.concatenate(sequences) & (width - 1), np.uint8(1))
    return np.packbits(counts & 1).view(np.uint64).reshape(len(sequences), -1)


def _rank_candidate_pairs(
    bitmap_diffs: np.ndarray, length_diffs: np.ndarray, max_edits: np.ndarray | int
) -> np.ndarray:
    """Return indices of pairs whose edit distance lower bound is within `max_edits`, best first."""
    min_edits = (
        np.bitwise_count(bitmap_diffs).sum(axis=1, dtype=np.int64) + length_diffs
    ) // 2
    candidates = np.flatnonzero(min_edits <= max_edits)
    return candidates[np.argsort(min_edits[candidates])]


def _edges_to_main_class(
    classes: np.ndarray,
    sequences: list[np.ndarray],
    main_class: int,
    main_sequences: list[np.ndarray],
    threshold: float,
) -> Iterator[tuple[int, int]]:
    """Like `_merge_similar_classes`, but compare against `main_sequences`, all in `main_class`."""
    lengths = np.array([len(sequence) for sequence in main_sequences])
    main_max_edits = np.array(
        [max_allowed_edits(len(sequence), threshold) for sequence in main_sequences]
    )
    min_match_lengths = lengths - main_max_edits
    bitmaps = np.empty(0)
    bitmap_start = 0
    width = 0
    for i, sequence in enumerate(sequences if main_sequences else ()):
        max_edits = max_allowed_edits(len(sequence), threshold)
        start = lengths.searchsorted(len(sequence) - max_edits)
        stop = min_match_lengths.searchsorted(len(sequence), "right")
        if classes[i] == main_class or start >= stop:
            continue
        if width < _bitmap_width(len(sequence)):
            bitmap_start = start
            width = _bitmap_width(len(sequence))
            bitmap_stop = min_match_lengths.searchsorted(
                width // _BITS_PER_ELEMENT, "right"
            )
            bitmaps = _parity_bitmaps(main_sequences[bitmap_start:bitmap_stop], width)
        bitmap_diffs = bitmaps[
            start - bitmap_start : stop - bitmap_start
        ] ^ _parity_bitmaps([sequence], width)
        pair_max_edits = np.maximum(main_max_edits[start:stop], max_edits)
        candidates = start + _rank_candidate_pairs(
            bitmap_diffs, abs(lengths[start:stop] - len(sequence)), pair_max_edits
        )
        for batch_bounds in pairwise(
            chain(
                [0], range(1, len(candidates), alignment_batch_size(sequence)), [None]
            )
        ):
            batch = [main_sequences[j] for j in candidates[slice(*batch_bounds)]]
            if any(is_similar_batch(sequence, batch, threshold)):
                yield main_class, classes[i]
                classes[classes == classes[i]] = main_class
                break


def _merge_similar_classes(
    classes: np.ndarray, sequences: list[np.ndarray], threshold: float
) -> Iterator[tuple[int, int]]:
    """Merge the classes of similar sequences, given sorted by length. Yield one edge per merge."""
    lengths = np.array([len(sequence) for sequence in sequences])
    bitmaps, bitmap_range = np.empty(0), range(0)
    for i, sequence in enumerate(sequences):
        max_edits = max_allowed_edits(len(sequence), threshold)
        start = np.searchsorted(lengths, len(sequence) - max_edits)
        candidates = start + np.flatnonzero(classes[start:i] != classes[i])
        if not len(candidates):
            continue
        if i not in bitmap_range:
            width = _bitmap_width(len(sequence))
            bitmap_range = range(
                start, np.searchsorted(lengths, width // _BITS_PER_ELEMENT)
            )
            bitmaps = _parity_bitmaps(
                sequences[bitmap_range.start : bitmap_range.stop], width
            )
        bitmap_diffs = (
            bitmaps[candidates - bitmap_range.start] ^ bitmaps[i - bitmap_range.start]
        )
        candidates = candidates[
            _rank_candidate_pairs(
                bitmap_diffs, len(sequence) - lengths[candidates], max_edits
            )
        ]
        batch_size = 1
        while len(candidates):
            batch, candidates = candidates[:batch_size], candidates[batch_size:]
            matches = batch[
                is_similar_batch(sequence, [sequences[j] for j in batch], threshold)
            ]
            for j in matches:
                if classes[j] != classes[i]:
                    yield classes[j], classes[i]
                    classes[classes == classes[i]] = classes[j]
            candidates = candidates[classes[candidates] != classes[i]]
            # A match lets us skip the rest of its class, so use a full batch only after a miss.
            batch_size = 1 if len(matches) else alignment_batch_size(sequence)
