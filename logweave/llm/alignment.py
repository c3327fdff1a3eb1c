"""Bounded edit distance checks between hash sequences, using banded alignment."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from logweave.llm.arrays import lengths_to_offsets

STRIP_ROWS = 1024
# Above this length, banded alignment of each pair is cheaper than batched full-column alignment.
_LONGEST_STACKED = 768
_STACKED = 48
# Floating-point tolerance, so that a product such as (1 - 0.8) * 5 floors to the intended integer.
ROUNDING = 1e-9


def max_allowed_edits(length: int, threshold: float) -> int:
    """Return the largest number of edits for which `1 - edits / length >= threshold`."""
    return math.floor((1 - threshold) * length + ROUNDING)


def is_similar(first: np.ndarray, second: np.ndarray, threshold: float) -> bool:
    """Return whether the edit similarity, `1 - distance / max_length`, meets the threshold."""
    return within_edits(
        first, second, max_allowed_edits(max(len(first), len(second)), threshold)
    )


def alignment_batch_size(sequence: np.ndarray) -> int:
    """Return the recommended number of candidates per `is_similar_batch` call for a sequence."""
    return _STACKED if len(sequence) <= _LONGEST_STACKED else 1


def is_similar_batch(
    sequence: np.ndarray, candidates: Sequence[np.ndarray], threshold: float
) -> list[bool]:
    """Evaluate `is_similar` for each candidate, in one batched alignment if all are short."""
    if (
        len(candidates) < 2
        or max(map(len, [sequence, *candidates])) > 2 * _LONGEST_STACKED
    ):
        return [is_similar(candidate, sequence, threshold) for candidate in candidates]
    limits = [
        max_allowed_edits(max(len(candidate), len(sequence)), threshold)
        for candidate in candidates
    ]
    return (_batch_edit_distances(sequence, candidates) <= limits).tolist()


def within_edits(first: np.ndarray, second: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between the sequences is at most `limit`."""
    short, long = sorted((first, second), key=len)
    if len(long) - len(short) > limit:
        return False
    for _ in ("common start", "common end"):
        mismatches = (short != long[: len(short)]).nonzero()[0]
        if len(mismatches) + len(long) - len(short) <= limit:
            return True
        short = short[mismatches[0] :][::-1]
        long = long[mismatches[0] :][::-1]
    short, long = short.tolist(), long.tolist()
    lower_bound = len(set(long).difference(short))
    if lower_bound > limit:
        return False
    # The diagonal search is quadratic in the edit count; banded alignment scales with the length.
    diagonal_limit = min(limit, 2 * math.isqrt(len(long)))
    if lower_bound <= diagonal_limit and _within_edit_distance(
        short, long, diagonal_limit
    ):
        return True
    return diagonal_limit < limit and _banded_distance(short, long, limit) <= limit


def _within_edit_distance(short: list[int], long: list[int], limit: int) -> bool:
    """Check if `limit` edits suffice by tracking the furthest row per diagonal (Ukkonen, 1985)."""
    num_rows, num_columns = len(short), len(long)
    start_diag = limit + 1
    end_diag = limit + 1 + num_columns - num_rows
    furthest = [-2] * (2 * limit + 3)
    furthest[start_diag] = -1
    for edits in range(limit + 1):
        previous = furthest.copy()
        remaining = limit - edits
        for diag in range(
            max(start_diag - edits, end_diag - remaining),
            min(start_diag + edits, end_diag + remaining) + 1,
        ):
            row = max(previous[diag] + 1, previous[diag + 1] + 1, previous[diag - 1])
            shift = diag - start_diag
            end_row = num_rows if diag <= end_diag else num_columns - shift
            while row < end_row and short[row] == long[row + shift]:
                row += 1
            if row >= end_row:
                return True
            furthest[diag] = row
    return False


def _banded_distance(short: list[int], long: list[int], limit: int) -> int:
    """Return the edit distance if it is at most `limit`, otherwise some value above `limit`.

    Applies the bit-vector recurrence of Myers (1999) to blocks of rows. Each block visits only the
    columns that an alignment within the limit can pass through.
    """
    length_diff = len(long) - len(short)
    band_margin = (limit - length_diff) // 2
    # Horizontal deltas: the distance change between adjacent columns in the last completed row.
    deltas = [1] * len(long)
    for start_row in range(0, len(short), STRIP_ROWS):
        block = short[start_row : start_row + STRIP_ROWS]
        match_masks: dict[int, int] = {}
        for row, element in enumerate(block):
            match_masks[element] = match_masks.get(element, 0) | 1 << row
        row_mask = (1 << len(block)) - 1
        last_row = len(block) - 1
        vert_pos, vert_neg = row_mask, 0
        for column in range(
            max(0, start_row - band_margin),
            min(len(long), start_row + len(block) + length_diff + band_margin),
        ):
            carry_pos = deltas[column] > 0
            carry_neg = deltas[column] < 0
            match_mask = match_masks.get(long[column], 0) | carry_neg
            diag_zero = (
                ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
            )
            horiz_pos = vert_neg | ~(diag_zero | vert_pos) & row_mask
            horiz_neg = vert_pos & diag_zero
            deltas[column] = (horiz_pos >> last_row) - (horiz_neg >> last_row)
            horiz_pos = horiz_pos << 1 | carry_pos
            vert_pos = (
                horiz_neg << 1 | carry_neg | ~(diag_zero | horiz_pos)
            ) & row_mask
            vert_neg = horiz_pos & diag_zero & row_mask
    return len(short) + sum(deltas)


def _batch_edit_distances(
    sequence: np.ndarray, candidates: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the edit distance to every candidate in a single pass of Myers' recurrence.

    All rows are packed into the bits of one integer. A padding row after each candidate keeps its
    carries from propagating into the next.
    """
    offsets = lengths_to_offsets([len(candidate) + 1 for candidate in candidates])
    padding = np.zeros(1, sequence.dtype)
    rows = np.concatenate(
        [part for candidate in candidates for part in (candidate, padding)]
    )
    padding_mask = sum(1 << end - 1 for end in offsets[1:].tolist())
    row_mask = (1 << len(rows)) - 1 ^ padding_mask
    first_row_mask = padding_mask << 1 | 1
    vert_pos, vert_neg = row_mask, 0
    for matches in np.packbits(sequence[:, None] == rows, axis=1, bitorder="little"):
        match_mask = int.from_bytes(matches.tobytes(), "little")
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | row_mask ^ (diag_zero | vert_pos)) << 1 | first_row_mask
        vert_pos = (
            (vert_pos & diag_zero) << 1 | row_mask ^ (diag_zero | horiz_pos)
        ) & row_mask
        vert_neg = horiz_pos & diag_zero & row_mask

    def count_set_bits(bits: int) -> np.ndarray:
        packed = np.frombuffer(bits.to_bytes(len(rows) // 8 + 1, "little"), np.uint8)
        return np.add.reduceat(
            np.unpackbits(packed, bitorder="little"), offsets[:-1], dtype=int
        )

    return len(sequence) + count_set_bits(vert_pos) - count_set_bits(vert_neg)
