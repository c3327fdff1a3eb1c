"""Cross-document substring deduplication, using one FM-index per shard.

Searching every shard for every document would be quadratic, so the data is sharded by content. The
anchor (minimizer) of a window is its word n-gram with the smallest hash, and consecutive windows
with the same anchor form a passage. Identical windows have identical anchors, so each passage is
indexed and searched only in its anchor's shard. A passage whose anchor appears in no other document
cannot match and is not shuffled. Hashes are used only for partitioning: within a shard, words are
compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from logweave.llm import arrays
from logweave.llm.collisions import find_key_collisions
from logweave.llm.fm_index import FmIndex
from logweave.llm.rows import select_id_and_text
from logweave.llm.tasks import (
    Batches,
    Columns,
    balanced_group_count,
    map_groups,
    map_text_slices,
    materialize,
    split_batches_by_size,
)
from logweave.llm.words import TokenizedTexts
from logweave.operators.skew import lookup
from logweave.sources.scratch import MaterializedFrame

SHARD_WORDS = 1 << 19
# Maximum number of passages per anchor before it is treated as a hot key and salted.
HOT_PASSAGES = 4096
_BYTES_PER_WORD = 6
_CLEANED = (
    "doc_id long, text string, n_words long, n_removed long,"
    " removed array<struct<start: long, stop: long>>"
)


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Returns one row per document: `doc_id`, the remaining `text`, `n_words`, `n_removed`, and the
    `removed` intervals as zero-based word positions with an exclusive `stop`. Words are split on
    ASCII whitespace and removed along with their trailing whitespace. Windows are matched against
    the original input, and repeats within a document are kept. Null text is treated as empty, texts
    are never truncated, ids are handled as in `deduplicate_by_id`, and other columns are ignored.
    """
    texts = select_id_and_text(documents)
    passages = _find_shared_passages(texts, window)
    num_shards = balanced_group_count(
        texts, (passages.metrics["words"] or 0) / SHARD_WORDS
    )
    sharded = _assign_shard_keys(passages.rows).withColumn(
        "group", pmod(xxhash64("key"), lit(num_shards))
    )
    matches = map_groups(
        sharded.drop("key"),
        partial(_search_shards, window),
        "id long, start long, stop long",
    )
    spans = matches.groupBy("id").agg(array_agg(struct("start", "stop")).alias("spans"))
    spans = materialize(spans).rows
    passages.discard()
    return map_text_slices(texts.join(spans, "id", "left"), _remove_spans, _CLEANED)


def _anchor_candidate_count(window: int) -> int:
    """Return the number of n-grams in a window, where n is half the window length."""
    return window - max(1, window // 2) + 1


def _anchored_passages(window: int, batches: Batches) -> Iterator[np.ndarray]:
    """Yield the anchor, document id, start position and word count of each passage."""
    num_candidates = _anchor_candidate_count(window)
    for batch in split_batches_by_size(batches):
        words = TokenizedTexts(batch["text"])
        min_hashes = arrays.ngram_hashes(
            words.hashes(), window - num_candidates + 1
        ).view(np.int64)
        for _ in range(num_candidates - 1):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        starts, offsets = arrays.ngram_starts(words.bounds, window)
        anchors = min_hashes[starts]
        doc_indices = arrays.sequence_indices(offsets)
        # Cap the passage length, since repetitive text can keep the same anchor indefinitely.
        first_windows = np.flatnonzero(
            arrays.positions_in_sequence(arrays.run_offsets(anchors, doc_indices))
            % num_candidates
            == 0
        )
        lengths = np.diff(first_windows, append=len(anchors)) + window - 1
        doc_indices = doc_indices[first_windows]
        ids = batch["id"].to_numpy()[doc_indices]
        positions = starts[first_windows] - words.bounds[doc_indices]
        yield np.column_stack([anchors[first_windows], ids, positions, lengths])


def _find_shared_passages(texts: DataFrame, window: int) -> MaterializedFrame:
    """Return the passages whose anchor `key` appears in more than one document.

    Passages with a hot anchor (`salts` > 1) are split into individual windows.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_passages = (
        total_bytes / _BYTES_PER_WORD * 2 / (_anchor_candidate_count(window) + 1)
    )
    extract_anchors = partial(_anchored_passages, window)
    collisions = materialize(
        find_key_collisions(
            texts, extract_anchors, estimated_passages, ["start", "length"]
        )
    )
    key_counts = collisions.rows.groupBy("key").count()
    hot_keys = materialize(key_counts.filter(col("count") > HOT_PASSAGES))
    num_salts = ceil(coalesce("count", lit(1)) / HOT_PASSAGES).alias("salts")
    location = struct("key", "start", "length", num_salts)
    with_counts = lookup(collisions.rows, hot_keys.rows, "key", "left")
    locations_by_doc = with_counts.groupBy("id").agg(
        array_agg(location).alias("wanted")
    )
    passages = map_text_slices(
        texts.join(locations_by_doc, "id"),
        partial(_extract_passages, window),
        "key long, id long, start long, length long, salts long, passage binary",
    )
    materialized = materialize(passages, words=F.sum("length"))
    collisions.discard()
    hot_keys.discard()
    return materialized


def _extract_passages(window: int, batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(batch["text"])
    locations, offsets = arrays.from_lists(batch["wanted"])
    keys, starts, lengths, num_salts = (
        field.to_numpy() for field in locations.flatten()
    )
    doc_indices = arrays.sequence_indices(offsets)
    is_hot = num_salts > 1
    # Adjacent passages overlap, so sorting by text position improves compression.
    order = np.argsort(words.bounds[doc_indices] + starts)
    split_offsets = arrays.lengths_to_offsets(
        np.where(is_hot, lengths - window + 1, 1)[order]
    )
    source_indices = order[arrays.sequence_indices(split_offsets)]
    starts = starts[source_indices] + arrays.positions_in_sequence(split_offsets)
    doc_indices = doc_indices[source_indices]
    is_hot = is_hot[source_indices]
    lengths = np.where(is_hot, window, lengths[source_indices])
    first_words = words.bounds[doc_indices] + starts
    passages = words.spans(first_words, first_words + lengths)
    for i in np.flatnonzero(is_hot).tolist():
        passages[i] = b" ".join(passages[i].split())
    return {
        "key": keys[source_indices],
        "id": batch["id"].to_numpy()[doc_indices],
        "start": starts,
        "length": lengths,
        "salts": num_salts[source_indices],
        "passage": passages,
    }


def _assign_shard_keys(passages: DataFrame) -> DataFrame:
    """Assign each passage the `key` that determines its shard.

    Windows with a hot anchor are keyed by their full text and a salt to reduce skew. The earliest
    occurrence is replicated to each salt in use, since later occurrences only need to match it.
    """
    salted = passages.withColumn("salt", expr("pmod(xxhash64(id, start), salts)"))
    earliest_per_salt = (
        salted.filter("salts > 1")
        .groupBy("passage", "salt")
        .agg(F.min("id").alias("id"))
    )
    replicas = earliest_per_salt.withColumn(
        "earliest", expr("min(id) OVER (PARTITION BY passage)")
    )
    salted_key = "xxhash64(passage, salt)"
    replicas = replicas.filter("id > earliest").selectExpr(
        salted_key, "earliest", "0L", "passage"
    )
    originals = salted.selectExpr(
        f"IF(salts > 1, {salted_key}, key) AS key", "id", "start", "passage"
    )
    return originals.union(replicas)


def _search_shards(window: int, shards: Batches) -> Iterator[Columns]:
    """Index each shard's distinct passages and yield the spans that match an earlier document."""
    for shard in shards:
        ids = shard["id"].to_numpy()
        encoded = shard["passage"].dictionary_encode()
        passage_indices = encoded.indices.to_numpy()
        earliest_ids = np.full(len(encoded.dictionary), ids.max())
        np.minimum.at(earliest_ids, passage_indices, ids)
        texts = encoded.dictionary.cast(pa.string(), safe=False)
        words, offsets = arrays.from_lists(pc.ascii_split_whitespace(texts))
        symbols = words.dictionary_encode().indices.to_numpy() + 1
        index = FmIndex(symbols, offsets, earliest_ids)

        # Deduplicate queries: all later documents with the same passage get the same matches.
        _, query_rows, row_to_query = np.unique(
            2 * passage_indices + (ids > earliest_ids[passage_indices]),
            return_index=True,
            return_inverse=True,
        )
        query_starts = offsets[passage_indices[query_rows]]
        query_stops = offsets[passage_indices[query_rows] + 1]
        # A passage is shorter than two windows, so its matches merge into a single interval.
        starts = query_stops - query_starts
        stops = np.zeros(len(query_rows), np.int64)
        for hits, start, stop in index.long_matches(
            symbols, query_starts, query_stops, ids[query_rows], window
        ):
            starts[hits] = np.minimum(starts[hits], start)
            stops[hits] = np.maximum(stops[hits], stop)

        matched_rows = np.flatnonzero(stops[row_to_query])
        positions = shard["start"].to_numpy()[matched_rows]
        query_indices = row_to_query[matched_rows]
        yield {
            "id": ids[matched_rows],
            "start": positions + starts[query_indices],
            "stop": positions + stops[query_indices],
        }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(batch["text"])
    spans, offsets = arrays.from_lists(batch["spans"])
    first_words = np.repeat(words.bounds[:-1], np.diff(offsets))
    size = len(words.starts) + 1
    start_counts, stop_counts = (
        np.bincount(first_words + endpoints.to_numpy(), minlength=size)
        for endpoints in spans.flatten()
    )
    is_covered = np.cumsum(start_counts - stop_counts)[:-1] > 0
    doc_indices = arrays.sequence_indices(words.bounds)
    runs = arrays.run_offsets(is_covered, doc_indices)
    is_removed = is_covered[runs[:-1]]
    starts = runs[:-1][is_removed]
    stops = runs[1:][is_removed]
    doc_indices = doc_indices[starts]
    removed_offsets = np.searchsorted(starts, words.bounds)

    next_word_starts = np.append(words.starts, len(words.data))[stops]
    byte_starts = words.starts[starts].tolist()
    byte_stops = np.minimum(next_word_starts, words.text_stops[doc_indices]).tolist()
    cleaned_texts = []
    for (first_span, end_span), text_start, text_stop in zip(
        pairwise(removed_offsets), words.text_starts, words.text_stops
    ):
        retained_ranges = zip(
            [text_start, *byte_stops[first_span:end_span]],
            [*byte_starts[first_span:end_span], text_stop],
        )
        cleaned_texts.append(
            b"".join(words.data[start:stop] for start, stop in retained_ranges)
        )
    removed_spans = [
        starts - words.bounds[doc_indices],
        stops - words.bounds[doc_indices],
    ]
    return {
        "doc_id": batch["id"],
        "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "n_words": np.diff(words.bounds),
        "n_removed": arrays.sums(stops - starts, removed_offsets),
        "removed": arrays.to_lists(
            pa.StructArray.from_arrays(removed_spans, ["start", "stop"]),
            removed_offsets,
        ),
    }
