"""Exact and near-duplicate line removal using SimHash (Charikar, 2002) and a prefix filter.

A line's SimHash has eight 32-bit blocks. By the pigeonhole principle, two hashes within a Hamming
distance of seven share a whole block, as do many that are further apart. Blocks this wide avoid
collisions between unrelated lines even among billions, but also miss most pairs with several
changed words. An exact prefix filter finds those. All candidates are verified by edit similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from logweave.llm import arrays
from logweave.llm.linking import cluster_by_edit_similarity
from logweave.llm.prefixes import PrefixFilter
from logweave.llm.rows import (
    join_to_texts,
    evaluate_once,
    deduplicate_by_id,
    null_to_empty,
    packed,
    unpack_with_results,
)
from logweave.llm.tasks import (
    Batches,
    Columns,
    batches_of,
    map_text_slices,
    map_partitions,
    materialize,
    split_batches_by_size,
)
from logweave.llm.words import TokenizedTexts
from logweave.operators.skew import lookup, shuffled_lookup

BLOCKS = 8
_LEAST_VOTERS = 4
# Normalisation has a high per-slice overhead, while vote counting is fastest within the CPU cache.
_SLICE_BYTES = 1 << 21
_MATRIX_WORDS = 1 << 15
_LEAST_HEIGHT, _HEIGHT_RATIO = 8, 1.5


def simhash(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of 32-bit SimHash blocks for each non-empty sequence of word hashes.

    The projections are sparse: about half of the distinct words vote on a block, falling back to
    all of them if that is too few. Replacing a word then leaves a quarter of the blocks unchanged,
    even in a short line.
    """
    vocabulary, codes, offsets = arrays.dictionary_encode_sets(hashes >> 32, offsets)
    word_votes = _WordVotes(vocabulary)
    lengths = np.diff(offsets)
    # Batch lines of similar length as the columns of one matrix, to vectorise the sum over rows.
    length_bins = np.log(np.maximum(lengths, _LEAST_HEIGHT)) // np.log(_HEIGHT_RATIO)
    blocks = np.empty((len(lengths), BLOCKS), np.uint32)
    for length_bin in np.unique(length_bins):
        bin_lines = np.flatnonzero(length_bins == length_bin)
        positions = np.arange(lengths[bin_lines].max())[:, None]
        width = max(1, _MATRIX_WORDS // len(positions))
        for lines in np.split(bin_lines, range(width, len(bin_lines), width)):
            matrix = codes.take(offsets[lines] + positions, mode="clip")
            np.copyto(matrix, len(vocabulary), where=positions >= lengths[lines])
            blocks[lines] = word_votes.majorities(matrix, lengths[lines])
    return blocks.view(np.int32)


class _WordVotes:
    """Each distinct word's SimHash votes per block. The last row is all zeros, for padding."""

    def __init__(self, words: np.ndarray):
        self.bits = np.zeros((len(words) + 1, BLOCKS), np.uint32)
        self.votes = np.zeros(self.bits.shape, bool)
        for block in range(BLOCKS):
            hashes = arrays.mix(words, block)
            self.bits[:-1, block], self.votes[:-1, block] = (
                hashes,
                hashes.view(np.int64) < 0,
            )
        self.cast = self.bits * self.votes

    def majorities(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each line's blocks by majority vote, from word codes shaped (position, line)."""
        vote_bits = self.cast.take(codes, axis=0)
        count_dtype = np.min_scalar_type(len(codes))
        num_voters = (
            self.votes.view(np.uint8).take(codes, axis=0).sum(axis=0, dtype=count_dtype)
        )
        lines, blocks = np.nonzero(num_voters < _LEAST_VOTERS)
        vote_bits[:, lines, blocks] = self.bits[codes[:, lines], blocks]
        num_voters[lines, blocks] = lengths[lines]
        # Bit-sliced test of count > half: the most significant differing bit decides the result.
        halves = (num_voters // 2).astype(np.uint32)
        majority = np.zeros(num_voters.shape, np.uint32)
        for shift, bit_plane in enumerate(_bit_counts(vote_bits)):
            majority ^= (majority ^ bit_plane) & (bit_plane ^ -(halves >> shift & 1))
        return majority


def _bit_counts(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Count set bits along the first axis, yielding the counts as bit planes, lowest first.

    A carry-save adder reduces every three rows to a sum row and a carry row. Overwrites `rows`.
    """
    while len(rows):
        carries = np.empty_like(rows[: len(rows) // 2])
        num_carries = 0
        while third := len(rows) // 3:
            sums = rows[:third]
            middle = rows[-2 * third : -third]
            tail = rows[-third:]
            carry = np.bitwise_and(
                sums, middle, out=carries[num_carries : num_carries + third]
            )
            sums ^= middle
            carry |= np.bitwise_and(sums, tail, out=middle)
            sums ^= tail
            rows = rows[: -2 * third]
            num_carries = num_carries + third
        if len(rows) == 2:
            carries[-1] = rows[0] & rows[1]
            rows[0] ^= rows[1]
        yield rows[0]
        rows = carries


def _split_lines(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return arrays.from_lists(pc.split_pattern(batch["text"], "\n"))


def _hash_nonempty_lines(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in split_batches_by_size(batches, _SLICE_BYTES):
        words = TokenizedTexts.normalised(_split_lines(batch)[0])
        yield words.hashes(), words.bounds[arrays.run_offsets(words.bounds)[:-1]]


def _compute_line_signatures(
    prefixes: PrefixFilter, batches: Batches
) -> Iterator[Columns]:
    """Yield a signature row per line that has words, plus one row of packed prefixes per slice."""
    for batch in split_batches_by_size(batches, _SLICE_BYTES):
        lines, line_offsets = _split_lines(batch)
        words = TokenizedTexts.normalised(lines)
        hashes = words.hashes()
        has_words = np.diff(words.bounds) > 0
        if not len(hashes):
            continue
        offsets = np.append(words.bounds[:-1][has_words], len(hashes))
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(line_offsets))[
            has_words
        ]
        line_numbers = arrays.positions_in_sequence(line_offsets)[has_words]
        digests = arrays.digests(hashes, offsets)
        unique_lines = np.unique_all(arrays.mix(digests, doc_ids))
        signature_columns = {
            "doc_id": doc_ids,
            "line": line_numbers,
            "first_in_document": line_numbers[
                unique_lines.indices[unique_lines.inverse_indices]
            ],
            "digest": digests,
            "signature": arrays.rows_to_bytes(simhash(hashes, offsets)),
        }
        prefix_columns = prefixes.packed(hashes, offsets, digests)
        yield {
            **signature_columns,
            **dict.fromkeys(prefix_columns, pa.nulls(len(digests), pa.binary())),
        }
        yield {**dict.fromkeys(signature_columns, [None]), **prefix_columns}


def _extract_line_sequences(batch: pa.RecordBatch) -> Columns:
    lines, line_offsets = _split_lines(batch)
    requested, offsets = arrays.from_lists(batch["wanted"])
    line_indices = (
        np.repeat(line_offsets[:-1], np.diff(offsets))
        + requested.field("line").to_numpy()
    )
    words = TokenizedTexts.normalised(lines.take(line_indices))
    sequences = arrays.to_lists(words.hashes().view(np.int64), words.bounds)
    return {"id": requested.field("id"), "sequence": sequences}


def _repeated_lines(texts: DataFrame, threshold: float) -> DataFrame:
    """Return, per `doc_id`, the `numbers` of the lines that are not the first in their cluster."""
    prefixes = PrefixFilter.counted(texts, _hash_nonempty_lines, threshold)
    schema = (
        "doc_id long, line int, first_in_document int, digest long, signature binary"
    )
    signatures = map_partitions(
        texts,
        partial(_compute_line_signatures, prefixes),
        f"{schema}, {prefixes.schema}",
    )
    signatures = materialize(signatures.withColumn("check", xxhash64("signature")))
    # This step has the largest shuffle, so run it while disk usage is still low.
    candidates = prefixes.buckets(signatures.rows)
    occurrences = signatures.rows.filter("digest IS NOT NULL")
    dedup_keys = ["digest", "check"]
    position = struct("doc_id", "line")
    # Fixed-width aggregates allow hash aggregation, whereas min over a struct would sort all lines.
    first_line = min_by("first_in_document", "doc_id").alias("line")
    distinct_lines = occurrences.groupBy("digest", "signature").agg(
        xxhash64("signature").alias("check"),
        struct(F.min("doc_id").alias("doc_id"), first_line).alias("first"),
        count("*").alias("copies"),
    )
    items = materialize(distinct_lines.withColumn("id", monotonically_increasing_id()))

    def load_sequences(ids: DataFrame) -> DataFrame:
        requested = items.rows.join(ids, "id", "left_semi").select("id", "first.*")
        requested = requested.groupBy("doc_id").agg(
            array_agg(struct("id", "line")).alias("wanted")
        )
        joined = join_to_texts(texts, requested, "doc_id")
        return map_text_slices(
            joined,
            _extract_line_sequences,
            "id long, sequence array<long>",
            _SLICE_BYTES,
        )

    buckets = lookup(candidates.rows, items.rows.select("digest", "id"), "digest").drop(
        "digest"
    )
    clusters = cluster_by_edit_similarity(
        items.rows, items.count * BLOCKS, load_sequences, threshold, buckets
    )
    candidates.discard()
    clustered = items.rows.join(clusters, "id", "left").filter(
        "copies > 1 OR class IS NOT NULL"
    )
    clustered = materialize(
        clustered.selectExpr(*dedup_keys, "first", "coalesce(class, id) AS class")
    ).rows
    canonical = lookup(
        clustered,
        clustered.groupBy("class").agg(F.min("first").alias("keeper")),
        "class",
    )
    with_canonical = shuffled_lookup(
        occurrences, canonical.select(*dedup_keys, "keeper"), dedup_keys
    )
    by_document = with_canonical.filter(position != col("keeper")).groupBy("doc_id")
    duplicates = materialize(
        by_document.agg(sort_array(array_agg("line")).alias("numbers"))
    )
    signatures.discard()
    items.discard()
    return duplicates.rows


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda i: lines[i]), "\n")

    return evaluate_once(split(text, "\n"), join_remaining_lines)


def remove_similar_lines(
    documents: DataFrame, threshold: float = 0.8, report: str = "removed_lines"
) -> DataFrame:
    """Remove near-duplicate lines from `text` and list their line numbers in column `report`.

    Lines are split on line feeds, numbered from 0, and compared as word sequences, ignoring case
    and punctuation. Two lines are linked if their edit similarity is at least `threshold`. Only the
    first occurrence in each connected component is kept, ordered by `doc_id` and then line number,
    so duplicates within a single document are removed too.

    Lines without words are always kept, so null and empty texts are unchanged. Lines are never
    truncated. IDs are handled as in `deduplicate_by_id`. Other columns pass through, but an
    existing column with the name given in `report` is overwritten.
    """
    documents = deduplicate_by_id(documents)
    doc_id = col("doc_id").cast("long")
    texts = documents.select(doc_id, null_to_empty("text").alias("text"))
    with batches_of(documents.sparkSession, _SLICE_BYTES):
        duplicates = _repeated_lines(texts, threshold)
    joined = join_to_texts(packed(documents, doc_id), duplicates, "doc_id", "left")
    text = col("row.text")
    line_numbers = col("numbers")
    cleaned = when(line_numbers.isNull(), text).otherwise(
        _drop_lines(text, line_numbers)
    )
    return unpack_with_results(
        joined, {"text": cleaned, report: coalesce(line_numbers, array())}
    )
