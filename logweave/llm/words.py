"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import string
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from logweave.llm.arrays import CACHED_VALUES, from_bytes, mix, to_bytes

_PADDING = 16
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_NON_ASCII_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\x00-\x7F]"
_MIN_UTF8_LEAD_BYTE = 0xC0
_NON_SPACE_TABLE = bytes(chr(code) not in string.whitespace for code in range(256))
_ALNUM_TABLE = bytes(code > 127 or chr(code).isalnum() for code in range(256))


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.binary()).to_pylist()
        texts = pa.array([text.decode(errors="replace") for text in raw])
    return texts


def lowercase_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts, substituting the replacement character for invalid UTF-8 bytes."""
    return pc.utf8_lower(_sanitize_utf8(texts))


def _normalize_with_regex(texts: pa.Array) -> pa.Array:
    """Apply `lowercase_texts` and replace non-ASCII punctuation and symbols with spaces."""
    return pc.replace_substring_regex(
        lowercase_texts(texts), _NON_ASCII_PUNCTUATION, " "
    )


@cache
def _build_two_byte_table() -> np.ndarray:
    """Build a lookup from a character's first two bytes to its two-byte normalized form, or 0."""
    characters = list(map(chr, range(0x80, 0x800)))
    table = np.zeros(1 << 16, "<u2")
    for character, normalized in zip(
        characters, _normalize_with_regex(pa.array(characters)).to_pylist()
    ):
        original = character.encode()
        replacement = normalized.replace(" ", "  ").encode()
        if len(replacement) == 2:
            table[int.from_bytes(original, "little")] = int.from_bytes(
                replacement, "little"
            )
    return table


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize by table lookup, falling back to the slower `_normalize_with_regex` where needed.

    Both paths produce the same words.
    """
    texts = _sanitize_utf8(texts.cast(pa.string()))
    data, offsets = from_bytes(pc.ascii_lower(texts), np.uint8)
    data, lead_positions = data.copy(), np.flatnonzero(data >= _MIN_UTF8_LEAD_BYTE)
    byte_pairs = np.ndarray(max(0, len(data) - 1), "<u2", data, strides=1)
    originals = byte_pairs[lead_positions]
    replacements = _build_two_byte_table().take(originals)
    changed = np.flatnonzero((replacements != originals) & (replacements > 0))
    byte_pairs[lead_positions[changed]] = replacements[changed]
    normalized = to_bytes(data, offsets).view(pa.string())
    needs_regex = (
        np.diff(np.searchsorted(lead_positions[replacements == 0], offsets)) > 0
    )
    if not needs_regex.any():
        return normalized
    return pc.replace_with_mask(
        normalized, needs_regex, _normalize_with_regex(texts.filter(needs_regex))
    )


class TokenizedTexts:
    """A batch of texts split into words, stored as offsets into a single byte buffer.

    Word `i` is `data[starts[i]:stops[i]]`, and text `t` contains words `bounds[t]:bounds[t + 1]`.
    Words are split on ASCII whitespace by default. Texts must not be null.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = _NON_SPACE_TABLE):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()), " " * _PADDING, ""
        )
        _, offsets, data = padded.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(padded) + 1)
        self.data: bytes = data[: offsets[-1]].to_pybytes()
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2]
        self.stops = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.text_starts = offsets[:-1]
        self.text_stops = offsets[1:] - _PADDING

    @classmethod
    def normalised(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize the texts into lowercase alphanumeric words."""
        return cls(_normalize_texts(texts), _ALNUM_TABLE)

    def _bytes_at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a single uint64."""
        strided_view = np.ndarray(
            max(0, len(self.data) - 7), "<u8", self.data, strides=1
        )
        return strided_view[starts] & _PREFIX_MASKS.take(lengths, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        word_lengths = self.stops - self.starts
        hashes = np.empty(len(self.starts), np.uint64)
        for chunk_start in range(0, len(hashes), CACHED_VALUES):
            chunk = slice(chunk_start, chunk_start + CACHED_VALUES)
            starts = self.starts[chunk]
            lengths = word_lengths[chunk]
            partial_hashes = mix(self._bytes_at(starts, lengths), lengths)
            multi_block_indices = np.nonzero(lengths > 8)
            partial_hashes[multi_block_indices] ^= self._bytes_at(
                starts[multi_block_indices] + 8, lengths[multi_block_indices] - 8
            )
            hashes[chunk] = mix(partial_hashes)
        long_indices = np.flatnonzero(word_lengths > _PADDING)
        hashes[long_indices] = np.fromiter(
            map(xxh3_64_intdigest, self.spans(long_indices, long_indices + 1)),
            np.uint64,
        )
        return hashes

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash the first `prefix_length` bytes (at most eight) of each word."""
        return mix(
            self._bytes_at(
                self.starts, np.minimum(self.stops - self.starts, prefix_length)
            )
        )

    def spans(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> list[bytes]:
        """Return the text of each word range, from `start_indices` to exclusive `stop_indices`."""
        byte_ranges = zip(
            self.starts[start_indices].tolist(), self.stops[stop_indices - 1].tolist()
        )
        return [self.data[start:stop] for start, stop in byte_ranges]
