"""An FM-index (Ferragina and Manzini, 2000) over one shard's passages, with vectorised search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from logweave.llm.arrays import lengths_to_offsets


def _huffman_lengths(counts: np.ndarray) -> np.ndarray:
    """Return Huffman code lengths, longest first, for two or more counts in ascending order."""
    weights = counts
    nodes = np.arange(len(counts))
    num_nodes = len(counts)
    merges = []
    while len(weights) > 1:
        # No new parent is lighter than the first, so all nodes up to its weight merge in one step.
        num_paired = np.searchsorted(weights, weights[0] + weights[1], "right") // 2 * 2
        parents = num_nodes + np.arange(num_paired // 2)
        merges.append((nodes[:num_paired], parents))
        weights = np.concatenate(
            [weights[num_paired:], weights[:num_paired:2] + weights[1:num_paired:2]]
        )
        order = np.argsort(weights, stable=True)
        weights = weights[order]
        nodes = np.concatenate([nodes[num_paired:], parents])[order]
        num_nodes += len(parents)
    depths = np.zeros(num_nodes, np.int8)
    for children, parents in reversed(merges):
        depths[children] = np.repeat(depths[parents], 2) + 1
    return np.sort(depths[: len(counts)])[::-1].copy()


def _level_codes(lengths: np.ndarray) -> np.ndarray:
    """Assign LSB-first prefix codes such that the codes ending at a level sort last in it."""
    internal = np.zeros(1, np.min_scalar_type(1 << int(lengths[0])))
    leaves = []
    for level, num_leaves in enumerate(np.bincount(lengths)[1:]):
        nodes = np.concatenate([internal, internal | 1 << level])
        internal, level_leaves = np.split(nodes, [len(nodes) - num_leaves])
        leaves.append(level_leaves)
    return np.concatenate(leaves[::-1])


class WaveletTree:
    """A Huffman-shaped wavelet tree in level-wise layout, within one bit per symbol of the entropy.

    Requires two or more distinct symbols, numbered from 0 by ascending frequency. Each level is
    stably partitioned by one bit of the codes, and codes that end at that level are truncated from
    its tail, which leaves the symbols sorted. Each block stores 32 bits and the number of set bits
    before them.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self._lengths = _huffman_lengths(counts)
        self._codes = _level_codes(self._lengths)
        self._levels: list[tuple[np.ndarray, int]] = []
        codes = self._codes.take(symbols)
        for level in range(self._lengths[0]):
            codes = codes[: counts[self._lengths > level].sum()]
            bits = np.zeros((len(codes) // 32 + 1) * 32, bool)
            is_set = np.not_equal(codes & (1 << level), 0, out=bits[: len(codes)])
            blocks = np.packbits(bits, bitorder="little").view("<u4")
            block_ranks = lengths_to_offsets(np.bitwise_count(blocks)).astype(np.uint64)
            self._levels.append(
                (block_ranks[:-1] << 32 | blocks, len(codes) - int(block_ranks[-1]))
            )
            codes = np.concatenate([codes.compress(~is_set), codes.compress(is_set)])

    @property
    def bits(self) -> int:
        """The size of the bit vectors in bits. Their rank counters use the same amount again."""
        return 32 * sum(len(blocks) for blocks, _ in self._levels)

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: all smaller symbols plus the equal ones before each position."""
        lengths = self._lengths.take(symbols)
        # Sort by code length so that each level processes a suffix of the previous level's queries.
        order = np.argsort(lengths, stable=True)
        num_finished = np.cumsum(np.bincount(lengths))
        codes = self._codes.take(symbols[order])
        mapped = positions.take(order, axis=-1)
        for level, ((blocks, num_zeros), start) in enumerate(
            zip(self._levels, num_finished)
        ):
            active = mapped[..., start:]
            block = blocks.take(active >> 5)
            lower_bits = block.astype(np.uint32) & (np.uint32(1) << (active & 31)) - 1
            num_ones = (block >> 32).astype(np.uint32) + np.bitwise_count(lower_bits)
            active -= num_ones
            active += (codes[start:] >> level & 1) * (num_ones + num_zeros - active)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return mapped.take(inverse_order, axis=-1)


class _RangeMinimum:
    """A segment tree for range minimum queries over an array, rooted at node 1."""

    def __init__(self, values: np.ndarray):
        self._leaves = 1 << (len(values) - 1).bit_length()
        levels = [np.pad(values, (0, self._leaves - len(values)), "edge")]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        self._nodes = np.concatenate([levels[-1], *reversed(levels)])

    def any_below(
        self, starts: np.ndarray, stops: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each range contains a value below its limit."""
        found = np.zeros(len(limits), bool)
        active = np.flatnonzero(starts < stops)
        left = starts[active] + self._leaves
        right = stops[active] + (self._leaves - 1)
        while len(active):
            is_below = (
                np.minimum(self._nodes.take(left), self._nodes.take(right))
                < limits[active]
            )
            found[active] = is_below
            left, right = (left + 1) >> 1, (right - 1) >> 1
            remaining = np.flatnonzero(~is_below & (left <= right))
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
        return found


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes by at least their first `depth` symbols, using prefix doubling."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = 63 // rank_bits
        keys = ranks.copy()
        for shift in range(prefix_length, ranks_per_key * prefix_length, prefix_length):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:]
        order = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = lengths_to_offsets(np.diff(keys[order]) != 0)


def _rank_symbols_by_frequency(text: np.ndarray) -> np.ndarray:
    """Rank symbols from 0 for the rarest. Absent symbols and a trailing sentinel get -1."""
    counts = np.bincount(text)
    present = np.flatnonzero(counts)
    ranks = np.full(len(counts) + 1, -1, np.int32)
    ranks[present[np.argsort(counts[present])]] = np.arange(len(present))
    return ranks


class FmIndex:
    """The compressed Burrows-Wheeler transform of passages, with the rank of each row's document.

    Passages are non-empty sequences of positive symbols. Matches never cross passage boundaries.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        text = np.insert(symbols.astype(np.uint32), offsets[1:], 0)
        self._rows = len(text)
        self._numbers = _rank_symbols_by_frequency(text)
        text = self._numbers.take(text)
        suffix_array = _build_suffix_array(text, np.diff(offsets).max())
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
        doc_ranks = doc_ranks.astype(np.min_scalar_type(len(self._ids)))
        self._documents = _RangeMinimum(
            np.repeat(doc_ranks, np.diff(offsets) + 1)[suffix_array]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest suffix of each `symbols[start:end]` that is indexed
        under a smaller document ID than its own, using backward search.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(starts < ends)
        ranges = np.repeat(
            np.array([[0], [self._rows]], np.uint32), len(active), axis=1
        )
        positions = ends[active] - 1
        doc_ranks = np.searchsorted(self._ids, doc_ids)
        while len(active):
            symbol_ranks = self._numbers.take(symbols[positions], mode="clip")
            ranges = self._preceding.sorted_places(symbol_ranks, ranges)
            found = self._documents.any_below(*ranges, doc_ranks[active]) & (
                symbol_ranks >= 0
            )
            lengths[active] += found
            remaining = np.flatnonzero(found & (positions > starts[active]))
            active = active[remaining]
            positions = positions[remaining] - 1
            ranges = ranges.take(remaining, axis=1)
        return lengths

    def long_matches(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        doc_ids: np.ndarray,
        min_length: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield intervals that together cover all matches of at least `min_length` symbols.

        Each result holds query passage indices and the start and end offsets within them. The
        search of a passage stops once a match reaches its start, since that match would contain
        all remaining ones.
        """
        passages = np.flatnonzero(ends - starts >= min_length)
        sizes = (ends - starts)[passages]
        while len(passages):
            query_starts = starts[passages]
            lengths = self.matching_statistics(
                symbols, query_starts, query_starts + sizes, doc_ids[passages]
            )
            is_long = lengths >= min_length
            yield passages[is_long], (sizes - lengths)[is_long], sizes[is_long]
            remaining = (lengths < sizes) & (sizes > min_length)
            passages = passages[remaining]
            sizes = sizes[remaining] - 1
