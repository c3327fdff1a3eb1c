"""Near-duplicate detection by Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

A document is represented as its sequence of word shingles. Each hash function samples a few
shingles and preserves their order in the text, so two documents collide only if they contain the
same passages in the same order. Collisions on any function are verified by banded alignment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, xxhash64

from logweave.llm import arrays
from logweave.llm.linking import cluster_by_edit_similarity
from logweave.llm.rows import join_to_texts, select_id_and_text
from logweave.llm.tasks import Columns, map_text_slices, materialize
from logweave.llm.words import TokenizedTexts, lowercase_texts
from logweave.operators.skew import lookup

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class OrderMinHash:
    """`functions` hash functions that each sample `minima` shingles of `shingle_words` words.

    With the defaults, documents with a similarity of 0.8 collide on a given function with
    probability 0.3, and the false negative rate is about 1 in 75,000. At 0.9 it is 1 in 10^11.
    """

    shingle_words: int = 5
    minima: int = 3
    functions: int = 32
    seed: int = 0

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the lower-cased shingles in text order, and their offsets per text.

        A text with too few words, or none, is padded to a single shingle.
        """
        words = TokenizedTexts(lowercase_texts(texts))
        pad_lengths = np.maximum(self.shingle_words - np.diff(words.bounds), 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0)
        starts, offsets = arrays.ngram_starts(
            words.bounds + arrays.lengths_to_offsets(pad_lengths), self.shingle_words
        )
        return arrays.ngram_hashes(padded, self.shingle_words)[starts], offsets

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per text, with a hash of each function's sampled shingles."""
        occurrence_hashes = arrays.mix(shingles, _occurrence_indices(shingles, offsets))
        positions = np.arange(len(shingles), dtype=np.uint64)
        sampled = np.empty((len(offsets) - 1, self.functions, self.minima), np.int64)
        for function, multiplier in enumerate(
            arrays.mix(np.arange(self.functions), self.seed) | 1
        ):
            # Pack the position into the low 32 bits so that the minimum also gives the argmin.
            keys = occurrence_hashes * multiplier
            keys &= ~_POSITION_MASK
            keys |= positions
            for rank in range(self.minima):
                sampled[:, function, rank] = (
                    np.minimum.reduceat(keys, offsets[:-1]) & _POSITION_MASK
                )
                keys[sampled[:, function, rank]] |= ~_POSITION_MASK
        in_text_order = shingles[np.sort(sampled)]
        return (
            arrays.mix(in_text_order, np.arange(self.minima)).sum(axis=2).view(np.int64)
        )


def _occurrence_indices(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each shingle within its own text."""
    keys = arrays.mix(shingles, arrays.sequence_indices(offsets))
    order = np.argsort(keys)
    counts = np.diff(arrays.run_offsets(keys[order]))
    duplicates = np.sort(order[np.repeat(counts > 1, counts)])
    duplicates = duplicates[np.argsort(keys[duplicates], stable=True)]
    indices = np.zeros(len(keys), np.int64)
    indices[duplicates] = arrays.positions_in_sequence(
        arrays.run_offsets(keys[duplicates])
    )
    return indices


def cluster_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster near duplicates, returning each `doc_id` with `class_id`, `class_size` and `kept`.

    Two documents are linked if the edit similarity of their shingle sequences is at least
    `threshold`. A class is a connected component, identified by its smallest `doc_id`, which is the
    document kept. Case and whitespace are ignored. Null, empty and blank texts form one class, and
    a text shorter than a shingle matches only exact duplicates. Texts are never truncated. IDs are
    handled as in `deduplicate_by_id`, and other columns are ignored.
    """

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = hasher.shingles(batch["text"])
        return {
            "doc_id": batch["id"],
            "digest": arrays.digests(shingles, offsets),
            "signature": arrays.rows_to_lists(hasher.signatures(shingles, offsets)),
        }

    def extract_sequences(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = hasher.shingles(batch["text"])
        return {
            "id": batch["id"],
            "sequence": arrays.to_lists(shingles.view(np.int64), offsets),
        }

    def load_sequences(ids: DataFrame) -> DataFrame:
        requested = join_to_texts(texts, ids, "id", "left_semi")
        return map_text_slices(
            requested, extract_sequences, "id long, sequence array<long>"
        )

    texts = select_id_and_text(documents)
    signatures = map_text_slices(
        texts, compute_signatures, "doc_id long, digest long, signature array<long>"
    )
    signatures = materialize(signatures.withColumn("check", xxhash64("signature"))).rows
    # Collapse identical sequences into one item so that exact duplicates cannot skew a bucket.
    dedup_keys = ["digest", "check"]
    distinct_docs = signatures.groupBy(*dedup_keys, "signature").agg(
        F.min("doc_id").alias("id"), count("*").alias("copies")
    )
    items = materialize(distinct_docs)
    clusters = cluster_by_edit_similarity(
        items.rows, items.count * hasher.functions, load_sequences, threshold
    )

    clustered = items.rows.join(clusters, "id", "left").withColumn(
        "class", coalesce("class", "id")
    )
    class_stats = clustered.groupBy("class").agg(
        F.min("id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    assignments = materialize(
        lookup(clustered.select(*dedup_keys, "class"), class_stats, "class")
    )
    items.discard()
    members = lookup(signatures, assignments.rows, dedup_keys)
    return members.selectExpr(
        "doc_id", "class_id", "class_size", "doc_id = class_id AS kept"
    )
