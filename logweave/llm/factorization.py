"""A factorization machine (Rendle, 2010) over sets of hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a set contributes the
dot product of their vectors. The pairwise sum is computed in time linear in the size of the set.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from logweave.llm.arrays import lengths_to_offsets, positions_in_sequence, sums

TERM_BITS = 23


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins.astype(np.float64) / 2)


def _margins(
    parameters: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's margin (excluding bias) and parameter sums, given one column per term."""
    totals = sums(parameters, offsets)
    squared_norms = sums(np.einsum("ij,ij->j", parameters[1:], parameters[1:]), offsets)
    return totals[0] + (np.square(totals[1:]).sum(axis=0) - squared_norms) / 2, totals


def _term_counts(terms: np.ndarray) -> np.ndarray:
    """Count occurrences of each term, in chunks because NumPy copies the index array."""
    counts = np.zeros(1 << TERM_BITS, np.int32)
    for chunk in np.array_split(terms, 16):
        np.add.at(counts, chunk, np.int32(1))
    return counts


def _term_column_indices(terms: np.ndarray) -> np.ndarray:
    columns = np.full(1 << TERM_BITS, -1, np.int32)
    columns[terms] = np.arange(len(terms))
    return columns


def _known(
    term_to_column: np.ndarray, terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map term sets to model column indices and offsets, dropping out-of-vocabulary terms."""
    columns = term_to_column[terms]
    in_vocab = columns >= 0
    return columns[in_vocab], lengths_to_offsets(
        sums(in_vocab.astype(np.int32), offsets)
    )


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. `parameters` has one column per term: its weight, then its latent vector."""

    bias: float
    terms: np.ndarray
    parameters: np.ndarray

    @cached_property
    def _columns(self) -> np.ndarray:
        return _term_column_indices(self.terms)

    def chances(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each set of terms."""
        columns, offsets = _known(self._columns, terms, offsets)
        return _sigmoid(
            self.bias + _margins(self.parameters.take(columns, axis=1), offsets)[0]
        )


@dataclass(frozen=True)
class FactorizationMachineTrainer:
    """AdaGrad trainer with logistic loss. With `rank` 0 the model is linear.

    Each term's learning rate is scaled by the strength of its association with a label; otherwise
    the model would overfit on the thousands of incidental words in a long text. The scale is at
    least `least_pace`, so terms that only matter in interactions can still be learned. The
    vocabulary is the top `max_terms` terms by association, then frequency, among those that occur
    in at least two examples.
    """

    rank: int = 4
    steps: int = 1000
    batch_size: int = 64
    learning_rate: float = 0.2
    ridge: float = 0.01
    least_pace: float = 0.1
    max_terms: int = 1 << 18
    seed: int = 0

    def fit(
        self, terms: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> FactorizationMachine:
        """Train on term sets with boolean labels. Empty input gives a model that predicts 1/3."""
        bias = math.log((labels.sum() + 1) / ((~labels).sum() + 2))
        vocab, lr_scales = self._paced_terms(terms, offsets, labels)
        term_to_column = _term_column_indices(vocab)
        rng = np.random.default_rng(self.seed)
        parameters = rng.normal(0, 0.01, (1 + self.rank, len(vocab))).astype(np.float32)
        parameters[0] = 0
        grad_sq_sums = np.full(parameters.shape, 1e-3, np.float32)
        slots = np.zeros(len(vocab), np.int64)
        lengths = np.diff(offsets)

        for step in range(self.steps if len(vocab) else 0):
            batch = rng.integers(len(labels), size=self.batch_size)
            batch_offsets = lengths_to_offsets(lengths[batch])
            batch_terms = terms[
                np.repeat(offsets[batch], lengths[batch])
                + positions_in_sequence(batch_offsets)
            ]
            columns, batch_offsets = _known(term_to_column, batch_terms, batch_offsets)
            batch_params = parameters.take(columns, axis=1)
            margins, totals = _margins(batch_params, batch_offsets)
            errors = (_sigmoid(bias + margins) - labels[batch]).astype(np.float32)
            bias -= errors.mean() / math.sqrt(1 + step / 100)

            term_grads = (
                np.repeat(totals, np.diff(batch_offsets), axis=1) - batch_params
            )
            term_grads[0] = 1
            term_grads *= np.repeat(errors, np.diff(batch_offsets))
            slots[columns] = np.arange(len(columns))
            unique_cols = columns[slots[columns] == np.arange(len(columns))]
            slots[unique_cols] = np.arange(len(unique_cols))
            inverse, current_params = slots[columns], parameters.take(
                unique_cols, axis=1
            )
            gradients = np.array(
                [np.bincount(inverse, row) for row in term_grads], np.float32
            )
            gradients += self.ridge * current_params / np.square(lr_scales[unique_cols])
            grad_sq_sums[:, unique_cols] = accumulated = grad_sq_sums.take(
                unique_cols, axis=1
            ) + np.square(gradients)
            updates = (
                self.learning_rate
                * lr_scales[unique_cols]
                * gradients
                / np.sqrt(accumulated)
            )
            parameters[:, unique_cols] = current_params - updates
        return FactorizationMachine(float(bias), vocab, parameters)

    def _paced_terms(
        self, terms: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary and each term's learning rate scale.

        The scale is the absolute log ratio of the term's frequency between labels, minus two
        standard errors, with a floor of `least_pace`.
        """
        candidates = np.flatnonzero(_term_counts(terms) > 1)
        total_counts = _term_counts(terms)[candidates]
        pos_counts = _term_counts(terms[np.repeat(labels, np.diff(offsets))])[
            candidates
        ]
        prior = (labels.sum() + 1) / (len(labels) + 2)
        smoothed_pos = pos_counts + prior
        smoothed_neg = total_counts - pos_counts + 1 - prior
        log_ratio = np.log(smoothed_pos / prior) - np.log(smoothed_neg / (1 - prior))
        std_error = np.sqrt(1 / smoothed_pos + 1 / smoothed_neg)
        lr_scales = np.maximum(
            np.abs(log_ratio) - 2 * std_error, self.least_pace
        ).astype(np.float32)
        top_indices = np.sort(np.lexsort((-total_counts, -lr_scales))[: self.max_terms])
        return candidates[top_indices], lr_scales[top_indices]
