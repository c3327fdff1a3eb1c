"""Similarity kernels that rank one block of small sets against another within a single task."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

TILE_OVERLAP_SCHEMA = "asker long, other long, shared long"
_QUERY_BATCH_SIZE = 256
# Words that occur in more than 1/N of the labels are faster to accumulate as dense vectors.
_DENSE_THRESHOLD = 8


def make_top_overlap_kernel(top_k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a kernel that finds the `top_k` candidates for each `owner` by set overlap.

    Overlap is the intersection size of the query's `tail` and the candidate's `held`, computed as
    a product of indicator matrices. Ties go to the smaller `other`. The kernel is self-contained,
    so executors do not need this library installed.
    """

    def to_indicator_matrix(sets: pa.ListArray, vocabulary: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(sets), len(vocabulary)), np.float32)
        matrix[
            sets.value_parent_indices(), np.searchsorted(vocabulary, sets.flatten())
        ] = 1
        return matrix

    def rank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates, k = candidates.sort_by("other"), min(top_k, len(candidates))
        top_keys = np.empty((len(queries), k), np.int64)
        if top_keys.size:
            query_sets = queries["tail"].combine_chunks()
            candidate_sets = candidates["held"].combine_chunks()
            vocabulary = np.union1d(query_sets.flatten(), candidate_sets.flatten())
            query_matrix = to_indicator_matrix(query_sets, vocabulary)
            candidate_matrix = to_indicator_matrix(candidate_sets, vocabulary).T
            for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
                batch = slice(start, start + _QUERY_BATCH_SIZE)
                # Pack descending overlap and ascending position into a single sort key.
                sort_keys = np.arange(len(candidates)) - (
                    query_matrix[batch] @ candidate_matrix
                ).astype(int) * len(candidates)
                top_keys[batch] = np.partition(sort_keys, k - 1)[:, :k]
        neg_overlaps, candidate_indices = np.divmod(top_keys.ravel(), len(candidates))
        return pa.table(
            {
                "asker": np.repeat(queries["owner"].to_numpy(), k).astype(np.int64),
                "other": candidates["other"]
                .to_numpy()[candidate_indices]
                .astype(np.int64),
                "shared": -neg_overlaps,
            }
        )

    return rank


def make_best_label_kernel() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a kernel that finds the top-scoring `label` for each `asker` with a matching word.

    Both inputs have `words`, a sparse vector of `word` and `weight`, and `score` is the dot
    product. Weights must be non-negative integers. Ties go to the smaller label. Only one query's
    scores are in memory at a time. As with `make_top_overlap_kernel`, the kernel is self-contained.
    """

    def rank(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("label")
        query_vectors, label_vectors = (
            table["words"].combine_chunks() for table in (queries, candidates)
        )
        label_terms = label_vectors.flatten()
        query_terms = query_vectors.flatten()
        encoded = pa.concat_arrays(
            [label_terms.field("word"), query_terms.field("word")]
        ).dictionary_encode()
        label_word_ids, query_word_ids = np.split(
            encoded.indices.to_numpy(), [len(label_terms)]
        )
        order = np.argsort(label_word_ids, stable=True)
        offsets = np.searchsorted(
            label_word_ids[order], np.arange(len(encoded.dictionary) + 1)
        ).tolist()
        postings = label_vectors.value_parent_indices().to_numpy()[order]
        label_weights = label_terms.field("weight").to_numpy()[order]
        query_weights = query_terms.field("weight")
        dense = {}
        for word_id in np.flatnonzero(
            np.diff(offsets) * _DENSE_THRESHOLD > len(candidates)
        ).tolist():
            span = slice(offsets[word_id], offsets[word_id + 1])
            dense[word_id] = np.zeros(len(candidates), np.int64)
            dense[word_id][postings[span]] = label_weights[span]

        matches = []
        query_offsets = [
            0,
            *np.cumsum(query_vectors.value_lengths().to_numpy()).tolist(),
        ]
        for query_index, (start, stop) in enumerate(pairwise(query_offsets)):
            scores, word_ids = (
                np.zeros(len(candidates), np.int64),
                query_word_ids[start:stop].tolist(),
            )
            for word_id, weight in zip(
                word_ids, query_weights[start:stop].to_numpy().tolist()
            ):
                if word_id in dense:
                    scores += dense[word_id] if weight == 1 else weight * dense[word_id]
                else:
                    span = slice(offsets[word_id], offsets[word_id + 1])
                    scores[postings[span]] += weight * label_weights[span]
            if posting_starts := [
                offsets[word_id]
                for word_id in word_ids
                if offsets[word_id] < offsets[word_id + 1]
            ]:
                best = scores.argmax()
                matches.append(
                    (
                        query_index,
                        best if scores[best] else postings[posting_starts].min(),
                        scores[best],
                    )
                )
        query_indices, label_indices, best = (
            np.array(matches, np.int64).reshape(-1, 3).T
        )
        columns = [
            queries["asker"].take(query_indices),
            candidates["label"].take(label_indices),
            best,
        ]
        return pa.table(columns, ["asker", "label", "score"])

    return rank
