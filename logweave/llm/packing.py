"""Sequence packing with the Sum-of-Squares bin packing algorithm (Csirik et al., 2006).

Each chunk is placed to minimize the sum, over all gap sizes, of the squared number of open
sequences with that gap. This keeps many gap sizes available, so most later chunks fit exactly.
Each task packs the documents it reads, so tokens are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, count, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from logweave.llm.rows import null_to_empty
from logweave.llm.tasks import Batches, Columns, map_partitions, split_batches_by_size
from logweave.llm.tokens import ID_TYPE, encoder_for

# Each task wastes a sequence or two, so partitions with fewer documents than this are coalesced.
DOCUMENTS_PER_TASK = 8192
POOL_TOKENS = 1 << 24
POOL_PIECES = 1 << 16
_ENCODED_BYTES = 4 << 20
_SEQUENCES_PER_BATCH = 512
_PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class _Chunk(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


def pack_sum_of_squares(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items longest first and return the bins as lists of indices into `lengths`.

    Ties go to the tightest fit. Once the bin count reaches the lower bound implied by the total
    length, a new bin is opened only for an item that fits in no existing bin.
    """
    bins: list[list[int]] = []
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    gap_counts = np.zeros(capacity + 1, np.int32)
    min_bins = math.ceil(sum(lengths) / capacity)
    infeasible_cost = np.iinfo(np.int32).max
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        # Change in the sum of squares, indexed by the remaining gap. Full bins are not counted.
        available = gap_counts[length:]
        costs = 2 * (gap_counts[: len(available)] - available + 1)
        costs[0] -= 1
        costs[available == 0] = infeasible_cost
        gap = int(costs.argmin())
        new_bin_cost = 2 * gap_counts[capacity - length] + 1
        if available[gap] and (costs[gap] <= new_bin_cost or len(bins) >= min_bins):
            gap_counts[gap + length] -= 1
            bin_index = bins_by_gap[gap + length].pop()
        else:
            bin_index, gap = len(bins), capacity - length
            bins.append([])
        bins[bin_index].append(item)
        if gap:
            gap_counts[gap] += 1
            bins_by_gap[gap].append(bin_index)
    return bins


def _pack_stream(chunks: Iterable[_Chunk], capacity: int) -> Iterator[list[_Chunk]]:
    """Pack chunks in bounded buffers, carrying the emptiest 10% of sequences over to the next."""

    def pack_and_sort(buffer: list[_Chunk]) -> list[list[_Chunk]]:
        bins = pack_sum_of_squares([chunk.length for chunk in buffer], capacity)
        sequences = ([buffer[item] for item in items] for items in bins)
        return sorted(
            sequences, key=lambda sequence: -sum(chunk.length for chunk in sequence)
        )

    buffer, num_tokens = [], 0
    for chunk in chunks:
        if chunk.length == capacity:
            yield [chunk]
            continue
        buffer.append(chunk)
        num_tokens += chunk.length
        if num_tokens >= POOL_TOKENS or len(buffer) >= POOL_PIECES:
            sequences = pack_and_sort(buffer)
            num_to_emit = len(sequences) - len(sequences) // 10
            yield from sequences[:num_to_emit]
            buffer = [
                chunk for sequence in sequences[num_to_emit:] for chunk in sequence
            ]
            num_tokens = sum(chunk.length for chunk in buffer)
    yield from pack_and_sort(buffer)


def _rows(sequences: Iterator[list[_Chunk]]) -> Iterator[Columns]:
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    while batch := list(islice(sequences, _SEQUENCES_PER_BATCH)):
        rows = [
            (*chunk, sequence_id, end - chunk.length)
            for sequence, sequence_id in zip(batch, sequence_ids)
            for chunk, end in zip(
                sequence, accumulate(chunk.length for chunk in sequence)
            )
        ]
        yield dict(zip((*_Chunk._fields, "sequence_id", "offset"), zip(*rows)))


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per chunk, with its token `ids` and its `offset` in sequence `sequence_id`.

    Each document is tokenized and terminated with `eos_token_id`. Only documents longer than
    `capacity` are split, into full chunks and a remainder. `piece` is the 0-based chunk index,
    `start` is the chunk's token offset in the document, and `ids` holds `length` little-endian
    32-bit integers. Set `by_word` if the tokenizer discards whitespace.

    Every row is packed, including duplicates and rows with a null `doc_id`. Null or empty text
    produces only `eos_token_id`. Other columns are ignored. Input that is sorted by length packs
    better after a `repartition`.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize

    def tokenize_and_chunk(batches: Batches) -> Iterator[_Chunk]:
        encoder = encoder_for(tokenizer_json.value)
        encode = encoder.by_word if by_word else encoder.whole
        for batch in split_batches_by_size(batches, _ENCODED_BYTES):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                ids += eos_bytes
                for chunk_index, start in enumerate(
                    range(0, len(ids) // id_size, capacity)
                ):
                    chunk_ids = ids[start * id_size : (start + capacity) * id_size]
                    yield _Chunk(
                        doc_id, chunk_index, start, len(chunk_ids) // id_size, chunk_ids
                    )

    texts = documents.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    texts = texts.coalesce(max(1, math.ceil(texts.count() / DOCUMENTS_PER_TASK)))
    # Sort deterministically so that a retried task packs the same sequences.
    sorted_texts = texts.sortWithinPartitions(xxhash64("doc_id", "text"))
    return map_partitions(
        sorted_texts,
        lambda batches: _rows(_pack_stream(tokenize_and_chunk(batches), capacity)),
        _PIECES,
    )
