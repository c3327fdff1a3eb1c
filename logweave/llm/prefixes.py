"""Candidate generation for similarity joins using prefix filtering (Xiao, Wang, Lin, 2008).

Bigrams are ordered globally, rarest first. A sequence's prefix is its bigrams, in that order, up to
the point where the number of non-overlapping ones exceeds the allowed number of edits. An edit
destroys at most one of these, so the prefixes of two similar sequences always share a bigram.

Most sequences that share a bigram are dissimilar, and the number of such pairs is quadratic in the
corpus size. They are therefore pruned in the task that generates them, using lower bounds on edit
distance. The strongest bound comes from a parity bitmap, in which an edit flips at most two bits;
longer sequences get wider bitmaps. If pruning would compare or retain too many pairs, all sequences
sharing the bigram are emitted as a single bucket instead.

Prefixes are computed once and materialized without duplicating the bitmap for each bigram. The much
larger shuffle records are built from them in passes (`turns`), each over a subset of the bigrams.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, when, xxhash64

from logweave.llm import arrays
from logweave.llm.alignment import ROUNDING
from logweave.llm.collisions import MAX_BUFFERED_RECORDS
from logweave.llm.tasks import (
    Batches,
    Columns,
    balanced_group_count,
    map_groups,
    map_partitions,
    materialize,
)
from logweave.operators.shaping import union_all
from logweave.sources.scratch import MaterializedFrame

# These three settings only affect performance; similar sequences always share a bucket.
CROWD_IN_POOL = 128
CROWD_IN_GROUP = 4096
PAIRS_PER_HOLDER = 8

_CELLS = 1 << 20
_STRETCHES = 64
# A bigram whose counter exceeds this multiple of the mean is frequent, even with rare elements.
_FREQUENT = 2
_HALVINGS = 3
# Each record is compared with this many subsequent records per step, or more when few remain.
_LEAST_PARTNERS = 2
# Sequences of at least this length get extended prefixes, so that matches share two bigrams.
_LONG = 32
_CLIPPED = np.iinfo(np.uint16).max
# Bitmap widths in 64-bit lanes for each length limit; a bitmap needs over one bit per element.
# The longest sequences have no bitmap, since it would be copied into each of their many records.
_LANES = np.array([1, 2, 4, 8, 16, 0])
_LANES_UP_TO = (32, 88, 208, 448, 1280)
# Bigrams are searched in passes to bound disk usage. Each pass keeps at most this many values on
# disk per record, averaged over the records of all passes and including the stored prefixes.
_NUMBERS_PER_TURN = 3
_NUMBERS_STORED = 1
# A record's address is its sort key: bigram hash (32 bits), sequence length (16), position (16).
_ADDRESS, _DIGEST, _PARITIES = 0, 1, 2
_UNFILTERED = -1
_SPREAD = -1

SequenceExtractor = Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]]
# Bucket keys and the corresponding matrix of records, one record per row.
_BucketedRecords = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PrefixFilter:
    """The global bigram ordering of a corpus and the partitioning used to search it."""

    commonness: np.ndarray
    threshold: float
    groups: int
    turns: int

    @classmethod
    def counted(
        cls, rows: DataFrame, spell: SequenceExtractor, threshold: float
    ) -> PrefixFilter:
        """Build a filter from the sequences in `rows`. See `build_prefix_buckets` for arguments."""
        log_frequencies, element_counts = _commonness(rows, spell)
        mean_width = (
            element_counts @ (_PARITIES + _LANES) / max(element_counts.sum(), 1)
        )
        turns = max(1, math.ceil(mean_width / (_NUMBERS_PER_TURN - _NUMBERS_STORED)))
        groups = balanced_group_count(
            rows, element_counts.sum() / 2 / turns / MAX_BUFFERED_RECORDS
        )
        return cls(log_frequencies, threshold, groups, turns)

    @property
    def schema(self) -> str:
        """The DDL schema of the rows returned by `packed`."""
        names = dict.fromkeys(
            name for turn in range(self.turns) for name in _columns_for_pass(turn)
        )
        return ", ".join(f"{name} binary" for name in names)

    def packed(
        self, hashes: np.ndarray, offsets: np.ndarray, digests: np.ndarray
    ) -> Columns:
        """Serialize the prefixes of a non-empty batch of sequences into a single row."""
        distinct = np.zeros(len(digests), bool)
        distinct[np.unique(digests, return_index=True)[1]] = True
        parts = defaultdict(list, digests=[digests])
        start = 0
        for chunk, chunk_offsets in arrays.pieces(hashes, offsets):
            for name, values in _encode_prefix_columns(
                self, chunk, chunk_offsets, distinct[start:][: len(chunk_offsets) - 1]
            ):
                parts[name].append(values)
            start += len(chunk_offsets) - 1
        columns = {name: np.concatenate(values) for name, values in parts.items()}
        return {
            name: [(np.packbits(values) if values.dtype == bool else values).tobytes()]
            for name, values in columns.items()
        }

    def buckets(self, prefixes: DataFrame) -> MaterializedFrame:
        """Compute the `build_prefix_buckets` result from materialized `packed` rows, skipping nulls.

        Materialized rows have a deterministic order, so a retried task produces the same blocks.
        """

        def run_pass(turn: int) -> MaterializedFrame:
            rows = prefixes.select(*_columns_for_pass(turn)).filter(
                "digests IS NOT NULL"
            )
            partition_records = partial(_partition_pass, self.groups, turn)
            blocks = map_partitions(
                rows, partition_records, "group long, lanes byte, records binary"
            )
            emit_pairs = partial(_emit_candidate_pairs, self.threshold)
            candidates = map_groups(
                blocks, emit_pairs, "one long, digest long, needed byte"
            )
            return materialize(candidates.groupBy("one", "digest", "needed").count())

        pass_results = [run_pass(turn) for turn in range(self.turns)]
        candidates = union_all(result.rows for result in pass_results).groupBy(
            "one", "digest", "needed"
        )
        candidates = candidates.agg(F.sum("count").alias("count")).filter(
            "count >= needed"
        )
        is_bucket = col("needed") == 0
        key = when(is_bucket, col("one")).otherwise(xxhash64("one", "digest"))
        members = when(is_bucket, array("digest")).otherwise(array("one", "digest"))
        buckets = materialize(
            candidates.select(key.alias("key"), explode(members).alias("digest"))
        )
        for result in pass_results:
            result.discard()
        return buckets


def build_prefix_buckets(
    rows: DataFrame, spell: SequenceExtractor, threshold: float
) -> MaterializedFrame:
    """Return distinct (`key`, `digest`) rows where similar, non-identical sequences share a key.

    `rows` must have a unique `doc_id`. `spell` extracts the element hashes and offsets of non-empty
    sequences from them. Sequences are identified by `arrays.digests`.

    Callers that already extract the sequences can avoid a scan by using `PrefixFilter` directly.
    """
    prefix_filter = PrefixFilter.counted(rows, spell, threshold)

    def encode_prefixes(batches: Batches) -> Iterator[Columns]:
        for hashes, offsets in spell(batches):
            if len(hashes):
                yield prefix_filter.packed(
                    hashes, offsets, arrays.digests(hashes, offsets)
                )

    prefixes = materialize(map_partitions(rows, encode_prefixes, prefix_filter.schema))
    buckets = prefix_filter.buckets(prefixes.rows)
    prefixes.discard()
    return buckets


def _columns_for_pass(turn: int) -> tuple[str, ...]:
    return (
        "digests",
        "lengths",
        "parities",
        "breakable",
        f"taken{turn}",
        f"bigrams{turn}",
    )


def _bigram_dtype(groups: int) -> np.dtype:
    return np.dtype([("group", np.min_scalar_type(groups)), ("gram", np.uint32)])


def _pad_sequences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Insert a zero before, between and after the sequences."""
    return np.insert(hashes, offsets, 0)


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_CELLS - 1)


def _commonness(
    rows: DataFrame, spell: SequenceExtractor
) -> tuple[np.ndarray, np.ndarray]:
    """Return log frequencies per hashed counter and element counts per `_LANES` length class.

    The first row of frequencies covers single elements. The second covers frequent bigrams, such as
    those of a widely quoted passage, and ranks them after all others.
    """

    def count_frequencies(batches: Batches) -> np.ndarray:
        counts = np.zeros(2 * _CELLS + len(_LANES), np.int64)
        unigrams, bigrams, element_counts = np.split(counts, [_CELLS, 2 * _CELLS])
        for hashes, offsets in (
            chunk for batch in spell(batches) for chunk in arrays.pieces(*batch)
        ):
            lengths = np.diff(offsets)
            padded = _pad_sequences(hashes, offsets)
            np.add.at(unigrams, _counter_indices(padded), 1)
            np.add.at(bigrams, _counter_indices(arrays.ngram_hashes(padded, 2)), 1)
            np.add.at(element_counts, np.searchsorted(_LANES_UP_TO, lengths), lengths)
        return counts

    unigrams, bigrams, element_counts = np.split(
        _sum_counters(rows, count_frequencies), [_CELLS, 2 * _CELLS]
    )
    log_frequencies = np.minimum(
        4 * np.log2(2 * np.stack([unigrams, bigrams]) + 1), 127
    )
    is_frequent = bigrams > _FREQUENT * bigrams.mean() + PAIRS_PER_HOLDER
    log_frequencies[1] = is_frequent * (log_frequencies[1] + 256)
    return log_frequencies.astype(np.uint16), element_counts


def _sum_counters(
    rows: DataFrame, count: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size counter arrays of all tasks, sharded by index range."""

    def serialize(shards: dict[int, np.ndarray]) -> Columns:
        downcast = [
            shard.astype(np.min_scalar_type(shard.max())) for shard in shards.values()
        ]
        return {
            "group": list(shards),
            "kind": [shard.dtype.str for shard in downcast],
            "counts": [shard.tobytes() for shard in downcast],
        }

    def deserialize(dtype: str, counts: bytes) -> np.ndarray:
        return np.frombuffer(counts, dtype).astype(np.int64)

    def count_and_shard(batches: Batches) -> Iterator[Columns]:
        yield serialize(dict(enumerate(np.array_split(count(batches), _STRETCHES))))

    def sum_shards(groups: Batches) -> Iterator[Columns]:
        totals = defaultdict(int)
        for batch in groups:
            for group, dtype, counts in zip(*batch.columns):
                totals[group.as_py()] += deserialize(dtype.as_py(), counts.as_py())
        yield serialize(totals)

    schema = "group long, kind string, counts binary"
    summed = materialize(
        map_partitions(
            map_partitions(rows, count_and_shard, schema).repartition("group"),
            sum_shards,
            schema,
        )
    )
    shards = [
        deserialize(dtype, counts) for _, dtype, counts in sorted(summed.rows.collect())
    ]
    summed.discard()
    return np.concatenate(shards) if shards else count([])


def _count_disjoint_bigrams(selected: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each sequence's non-overlapping selected bigrams, taking every other one in a run."""
    is_boundary = np.diff(selected, prepend=False, append=False)
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    disjoint_counts = (np.diff(run_offsets) + 1 >> 1) * selected[run_offsets[:-1]]
    return np.add.reduceat(disjoint_counts, np.searchsorted(run_offsets, offsets[:-1]))


def _select_prefixes(
    ranks: np.ndarray, offsets: np.ndarray, min_disjoint: np.ndarray
) -> np.ndarray:
    """Select each sequence's bigrams up to a rank where `min_disjoint` are disjoint, or else all."""
    sizes = np.diff(offsets)
    sorted_ranks = np.repeat(np.arange(len(sizes)) << 32, sizes) | ranks
    sorted_ranks.sort()

    def prefix_mask(counts: np.ndarray) -> np.ndarray:
        return ranks <= np.repeat(
            sorted_ranks[offsets[:-1] + counts - 1].astype(np.uint32), sizes
        )

    low = np.minimum(min_disjoint, sizes) - 1
    high = np.minimum(2 * min_disjoint - 1, sizes)
    for _ in range(_HALVINGS):
        mid = (low + high + 1) // 2
        is_sufficient = (
            _count_disjoint_bigrams(prefix_mask(mid), offsets) >= min_disjoint
        )
        low = np.where(is_sufficient, low, mid)
        high = np.where(is_sufficient, mid, high)
    return prefix_mask(high)


def _parity_bitmaps(
    hashes: np.ndarray, lengths: np.ndarray, lanes: np.ndarray
) -> np.ndarray:
    """Return the sequences' concatenated bitmaps. Each element flips one bit in one of `lanes`."""
    bit_offsets = arrays.lengths_to_offsets(64 * lanes)
    masks = np.repeat(64 * lanes - 1, lengths)
    flip_counts = np.zeros(bit_offsets[-1], np.uint8)
    np.add.at(
        flip_counts,
        np.repeat(bit_offsets[:-1], lengths) + (hashes.view(np.int64) & masks),
        np.uint8(1),
    )
    return np.packbits(flip_counts & 1).view(np.int64)


def _encode_prefix_columns(
    prefix_filter: PrefixFilter,
    hashes: np.ndarray,
    offsets: np.ndarray,
    distinct: np.ndarray,
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield (column, values) for sequence metadata and each distinct sequence's prefix bigrams."""
    log_frequencies = prefix_filter.commonness
    threshold = prefix_filter.threshold
    lengths = np.diff(offsets)
    padded = _pad_sequences(hashes, offsets)
    grams = arrays.ngram_hashes(padded, 2)
    gram_offsets = arrays.lengths_to_offsets(lengths + 1)
    unigram_freqs = log_frequencies[0].take(_counter_indices(padded))
    bigram_freqs = np.maximum(
        unigram_freqs[:-1] + unigram_freqs[1:],
        log_frequencies[1].take(_counter_indices(grams)),
    )
    ranks = bigram_freqs.astype(np.uint32) << 23 | (grams >> 41).astype(np.uint32)
    # The longest possible match determines the maximum number of edits.
    max_edits = (
        ((1 - threshold) * lengths + ROUNDING) / max(threshold, ROUNDING)
    ).astype(np.int64)
    min_disjoint = np.maximum(max_edits, 0) + 1 + (lengths >= _LONG)
    in_prefix = _select_prefixes(ranks, gram_offsets, min_disjoint)
    is_searchable = distinct & (max_edits > 0)
    yield "lengths", lengths.astype(np.int32)
    yield "parities", _parity_bitmaps(
        hashes, lengths, np.maximum(_lane_counts(lengths), 1)
    )
    yield "breakable", is_searchable & (lengths // 2 + 1 < min_disjoint)

    in_prefix &= np.repeat(is_searchable, lengths + 1)
    pass_ids = (grams.astype(np.uint32) >> 16) * prefix_filter.turns >> 16
    for turn in range(prefix_filter.turns):
        in_pass = in_prefix & (pass_ids == turn)
        pass_grams = grams.compress(in_pass)
        bigrams = np.empty(len(pass_grams), _bigram_dtype(prefix_filter.groups))
        bigrams["group"], bigrams["gram"] = (pass_grams >> 32).astype(
            np.uint32
        ) % prefix_filter.groups, pass_grams
        yield f"taken{turn}", in_pass
        yield f"bigrams{turn}", bigrams.view(np.uint8)


def _lane_counts(lengths: np.ndarray) -> np.ndarray:
    return _LANES[np.searchsorted(_LANES_UP_TO, lengths)]


def _set_bit_indices(bitmap: pa.Buffer) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool))


def _records(
    prefix_row: dict[str, pa.Buffer], groups: int, turn: int
) -> Iterator[_BucketedRecords]:
    """Expand a stored prefix row into one record per bigram in this pass, grouped by width."""
    digests, parities = (
        np.frombuffer(prefix_row[name], np.int64) for name in ("digests", "parities")
    )
    lengths = np.frombuffer(prefix_row["lengths"], np.int32).astype(np.int64)
    bigrams = np.frombuffer(prefix_row[f"bigrams{turn}"], _bigram_dtype(groups))
    gram_indices = _set_bit_indices(prefix_row[f"taken{turn}"])
    gram_offsets = arrays.lengths_to_offsets(lengths + 1)
    gram_counts = np.diff(np.searchsorted(gram_indices, gram_offsets))
    buckets = bigrams["group"].astype(np.int64) << 32 | bigrams["gram"]
    addresses = buckets << 32 | np.minimum(
        gram_indices - np.repeat(gram_offsets[:-1], gram_counts), _CLIPPED
    )
    lanes = _lane_counts(lengths)
    length_bits = np.minimum(lengths, _CLIPPED) << 16
    bitmap_offsets = arrays.lengths_to_offsets(np.maximum(lanes, 1))
    for num_lanes in np.unique(lanes):
        seq_indices = np.flatnonzero(lanes == num_lanes)
        gram_mask = np.repeat(lanes == num_lanes, gram_counts)
        bitmaps = parities[bitmap_offsets[seq_indices, None] + np.arange(num_lanes)]
        records = np.column_stack(
            [length_bits[seq_indices], digests[seq_indices], bitmaps]
        )
        records = records.repeat(gram_counts[seq_indices], axis=0)
        records[:, _ADDRESS] |= addresses[gram_mask]
        yield buckets[gram_mask], records

    # At a low threshold, edits can destroy every bigram. Such sequences share a fallback bucket.
    if turn == 0:
        fallback_digests = digests[_set_bit_indices(prefix_row["breakable"])]
        fallback_keys = np.full(len(fallback_digests), _UNFILTERED)
        yield fallback_keys, np.column_stack([fallback_keys, fallback_digests])


def _partition_pass(groups: int, turn: int, batches: Batches) -> Iterator[Columns]:
    buffers, num_buffered = defaultdict(list), 0
    for row in (row for batch in batches for row in zip(*batch.columns)):
        prefix_row = {
            name: value.as_buffer() for name, value in zip(_columns_for_pass(turn), row)
        }
        for buckets, records in _records(prefix_row, groups, turn):
            buffers[records.shape[1]].append((buckets, records))
            num_buffered += len(records)
        if num_buffered >= MAX_BUFFERED_RECORDS:
            yield from _partition_buffers(buffers.values(), groups)
            buffers, num_buffered = defaultdict(list), 0
    yield from _partition_buffers(buffers.values(), groups)


def _partition_buffers(
    buffers: Iterable[list[_BucketedRecords]], groups: int
) -> Iterator[Columns]:
    for parts in buffers:
        buckets, records = map(np.concatenate, zip(*parts))
        if len(records):
            yield from _partition_records(buckets, records, groups)


def _partition_records(
    buckets: np.ndarray, records: np.ndarray, groups: int
) -> Iterator[Columns]:
    """Route records to their bigram's group, spreading hot buckets across groups to avoid skew.

    A marker record of length 0 tells a hot bucket's group to emit its other members unfiltered too.
    """
    row_indices = np.argsort(buckets)
    buckets = buckets[row_indices]
    offsets = arrays.run_offsets(buckets)
    starts, sizes = offsets[:-1], np.diff(offsets)
    is_routed = np.repeat(sizes <= CROWD_IN_POOL, sizes) & (buckets != _UNFILTERED)

    if not is_routed.all():
        members = np.unique(
            np.column_stack(
                [buckets[~is_routed], records[row_indices[~is_routed], _DIGEST]]
            ),
            axis=0,
        )
        salted_groups = (arrays.mix(*members.T) % groups).astype(np.int64)
        order = np.argsort(salted_groups)
        yield _pack_blocks(members[order], salted_groups[order], _SPREAD)

        markers = starts[(sizes > CROWD_IN_POOL) & (buckets[starts] != _UNFILTERED)]
        records[row_indices[markers], _ADDRESS] = buckets[markers] << 32
        is_routed[markers] = True
        row_indices = row_indices[is_routed]
        buckets = buckets[is_routed]
    yield _pack_blocks(
        records.take(row_indices, axis=0), buckets >> 32, records.shape[1] - _PARITIES
    )


def _pack_blocks(records: np.ndarray, groups: np.ndarray, lanes: int) -> Columns:
    offsets = arrays.run_offsets(groups)
    return {
        "group": groups[offsets[:-1]],
        "lanes": np.full(len(offsets) - 1, lanes, np.int8),
        "records": arrays.to_bytes(records.ravel(), offsets * records.shape[1]),
    }


def _emit_candidate_pairs(threshold: float, groups: Batches) -> Iterator[Columns]:
    """Yield digest pairs with the number of shared bigrams `needed`; if 0, `one` is a bucket key."""
    for group in groups:
        salted_members = _unpack_blocks(group, _SPREAD)
        parts = [
            _unpack_blocks(group, lanes).reshape(-1, _PARITIES + lanes)
            for lanes in _LANES
        ]
        records = _filter_shared_bigrams(parts, threshold)
        bitmaps = [part[:, _PARITIES:] for part in parts]
        shorter, longer, is_hot = _find_candidate_pairs(records, bitmaps, threshold)
        buckets = (
            group["group"][0].as_py() << 32
            | records[is_hot, _ADDRESS] >> 32 & 0xFFFFFFFF
        )
        for keys, digests in (
            salted_members.reshape(-1, 2).T,
            (buckets, records[is_hot, _DIGEST]),
        ):
            yield {
                "one": keys,
                "digest": digests,
                "needed": np.zeros(len(keys), np.int8),
            }
        pair_digests = records[shorter, _DIGEST], records[longer, _DIGEST]
        min_overlap = 1 + (records[shorter, _ADDRESS] >> 16 & _CLIPPED >= _LONG).astype(
            np.int8
        )
        yield {
            "one": np.minimum(*pair_digests),
            "digest": np.maximum(*pair_digests),
            "needed": min_overlap,
        }


def _unpack_blocks(group: pa.RecordBatch, lanes: int) -> np.ndarray:
    blocks = group["records"].filter(group["lanes"].to_numpy() == lanes)
    return arrays.from_bytes(blocks, np.int64)[0]


def _filter_shared_bigrams(parts: list[np.ndarray], threshold: float) -> np.ndarray:
    """Return the distinct records that share a bigram with another of compatible length.

    The length filter is skipped for bigrams with a hot-bucket marker. Records are sorted by
    address, and each has its row index within its part in place of its bitmap.
    """
    addresses, digests = (
        np.concatenate([part[:, column] for part in parts])
        for column in (_ADDRESS, _DIGEST)
    )
    order = np.argsort(addresses)
    sorted_addresses = addresses[order]
    grams = sorted_addresses >> 32
    lengths = sorted_addresses >> 16 & _CLIPPED
    shorter = np.flatnonzero(grams[:-1] == grams[1:])
    is_compatible = lengths[shorter + 1] <= _max_similar_length(
        lengths[shorter], threshold
    )
    shorter = shorter[is_compatible | np.isin(grams[shorter], grams[lengths == 0])]
    is_paired = np.zeros(len(order), bool)
    is_paired[shorter] = is_paired[shorter + 1] = True
    order = order[is_paired]
    part_offsets = arrays.lengths_to_offsets([len(part) for part in parts])
    row_indices = (
        order - part_offsets[np.searchsorted(part_offsets, order, "right") - 1]
    )
    records = np.column_stack([addresses[order], digests[order], row_indices])
    run_ids = arrays.sequence_indices(arrays.run_offsets(records[:, _ADDRESS]))
    records = records.take(
        np.argsort(run_ids << 32 | records[:, _DIGEST] & 0xFFFFFFFF), axis=0
    )
    return records.take(
        arrays.run_offsets(records[:, _ADDRESS], records[:, _DIGEST])[:-1], axis=0
    )


def _max_similar_length(lengths: np.ndarray, threshold: float) -> np.ndarray:
    """Return the maximum length of a similar sequence for each length, clipped as in records."""
    return np.minimum((lengths + 2 * ROUNDING) / max(threshold, ROUNDING), _CLIPPED)


def _fold_bitmaps(
    bitmaps: list[np.ndarray], length_classes: np.ndarray, rows: np.ndarray, lanes: int
) -> np.ndarray:
    """XOR-fold each `bitmaps[length_class][row]` to `lanes` lanes, returning one row per lane."""
    folded = np.zeros((lanes, len(rows)), np.int64)
    for length_class in np.unique(length_classes):
        indices = np.flatnonzero(length_classes == length_class)
        for lane, bits in enumerate(bitmaps[length_class][rows[indices]].T):
            folded[lane % lanes, indices] ^= bits
    return folded.view(np.uint64)


def _find_candidate_pairs(
    records: np.ndarray, bitmaps: list[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index pairs that pass all filters, and a mask of unpaired hot-bucket records."""
    addresses, digests, row_indices = np.ascontiguousarray(records.T)
    lengths, positions = (
        (addresses >> shift & _CLIPPED).astype(np.int32) for shift in (16, 0)
    )
    max_edits = ((1 - threshold) * lengths + ROUNDING).astype(np.int32)
    max_edits[lengths == _CLIPPED] = 2 * _CLIPPED
    offsets = arrays.run_offsets(addresses >> 32)
    buckets = arrays.sequence_indices(offsets)
    sizes = np.diff(offsets)
    max_lengths = _max_similar_length(lengths, threshold)
    max_addresses = (
        addresses >> 32 << 32 | max_lengths.astype(np.int64) << 16 | _CLIPPED
    )
    stops = np.searchsorted(addresses, max_addresses, "right")
    pair_budget = PAIRS_PER_HOLDER * sizes
    pair_budget[(sizes > CROWD_IN_GROUP) | (lengths[offsets[:-1]] == 0)] = -1

    length_classes = np.searchsorted(_LANES_UP_TO, lengths)
    candidates = [np.empty((2, 0), np.int64)]
    has_bitmap = _LANES[length_classes] > 0
    for length_class in np.unique(length_classes):
        probes = np.flatnonzero(length_classes == length_class)
        step = 1
        in_range = (
            (length_classes >= length_class)
            & (lengths <= max_lengths[probes].max())
            & (pair_budget[buckets] >= 0)
        )
        parities = _fold_bitmaps(
            bitmaps,
            length_classes[in_range],
            row_indices[in_range],
            _LANES[length_class],
        )
        columns = np.cumsum(in_range) - 1
        while len(probes):
            probes = probes[
                (probes + step < stops[probes]) & (pair_budget[buckets[probes]] >= 0)
            ]
            window_size = max(
                _LEAST_PARTNERS, arrays.CACHED_VALUES // max(len(probes), 1)
            )
            counts = np.minimum(stops[probes] - probes - step, window_size)
            shorter = np.repeat(probes, counts)
            longer = (
                shorter
                + step
                + arrays.positions_in_sequence(arrays.lengths_to_offsets(counts))
            )
            pair_columns = (columns[shorter], columns[longer])
            hamming = np.zeros(len(longer), np.int32)
            for lane in parities:
                hamming += np.bitwise_count(
                    lane[pair_columns[0]] ^ lane[pair_columns[1]]
                )
            length_diff = lengths[longer] - lengths[shorter]
            edit_limit = max_edits[longer]
            within_limit = np.flatnonzero(
                (hamming * has_bitmap[longer] + length_diff) // 2 <= edit_limit
            )
            shorter = shorter[within_limit]
            longer = longer[within_limit]
            length_diff = length_diff[within_limit]
            shift = positions[longer] - positions[shorter]
            is_aligned = (
                abs(shift) + abs(length_diff - shift) <= edit_limit[within_limit]
            )
            is_candidate = is_aligned & (digests[shorter] != digests[longer])
            np.subtract.at(pair_budget, buckets[shorter[is_candidate]], 1)
            candidates.append(np.stack([shorter[is_candidate], longer[is_candidate]]))
            step += window_size
    pairs = np.concatenate(candidates, axis=1)
    is_hot = pair_budget[buckets] < 0
    return *pairs[:, ~is_hot[pairs[0]]], is_hot
