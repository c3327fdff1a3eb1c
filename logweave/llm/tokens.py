"""Encode batches of texts as token ids, using a serialized `tokenizers` tokenizer."""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logweave.llm.arrays import from_lists, to_lists

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 1 << 20
_WORDS_PER_CALL = 2048


class TokenEncoder:
    """Encodes each text as little-endian 32-bit token ids, without special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

    def whole(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def by_word(self, texts: pa.Array) -> list[bytes]:
        """Return the same ids as `whole`, several times faster, using a per-word cache.

        Only valid for tokenizers that drop all whitespace, so that no token spans two words.
        """
        words, offsets = from_lists(pc.ascii_split_whitespace(texts))
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, unique_words))
        cache_misses = [
            index for index, token_ids in enumerate(ids) if token_ids is None
        ]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for index, token_ids in zip(
                indices, self._encode_words([unique_words[i] for i in indices])
            ):
                ids[index] = self._known[unique_words[index]] = token_ids
        # Evict the newest entries first, since words first seen late tend to be the rarest.
        while len(self._known) > WORD_CACHE_SIZE:
            self._known.popitem()
        ids_per_word = pa.array(ids, pa.binary()).take(dict_encoded.indices)
        return pc.binary_join(to_lists(ids_per_word, offsets), b"").to_pylist()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        return [ids[start:stop] for start, stop in pairwise(offsets.tolist())]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return TokenEncoder(definition)
