"""Tokenize texts word by word with a cache, so that a repeated word costs only a lookup."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnlens.llm.batches import build_token_id_lists, concat_text_bytes, slices

CACHE_BYTES = 32 << 20

_NEW_WORD_BYTES = 1 << 17
# Possible first bytes of a UTF-8 whitespace character, plus the control characters.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and each text's offset into it.

    Texts are split only where the standard byte-level patterns are guaranteed to split: before the
    last space preceding a word, after a single line feed, and at the unambiguous end of a run of
    ASCII letters.
    """
    data, offsets = concat_text_bytes(texts)
    positions = np.flatnonzero(data[1:-1] < ord("A"))
    prev_byte = data[positions]
    byte = data[1:][positions]
    next_byte = data[2:][positions]
    precedes_word = ~_MAY_BE_SPACE.take(next_byte)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:][positions] = (byte == ord(" ")) & precedes_word | _IS_LETTER.take(
        prev_byte
    )
    is_boundary[2:][
        positions[(byte == ord("\n")) & precedes_word & ~_MAY_BE_SPACE.take(prev_byte)]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


class WordCache:
    """Caches token ids by word. When full, evicts the newest half, as those words tend to be rarer."""

    def __init__(self, capacity: int = CACHE_BYTES) -> None:
        self._capacity = capacity
        self._words = pa.chunked_array([], pa.large_string())
        self._ids = pa.chunked_array([], pa.list_(pa.int32()))

    def encode(
        self, texts: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return each text's token ids, calling ``encode_words`` only for cache misses."""
        words, offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary, encode_words).take(
            dict_encoded.indices
        )
        return build_token_id_lists(
            ids_per_word.offsets.to_numpy()[offsets], ids_per_word.values
        )

    def _ids_of(
        self, distinct_words: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        positions = pc.index_in(self._words, value_set=distinct_words)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(distinct_words)), hit_idx)
        new_words = distinct_words.take(miss_idx)
        row_slices = slices(pc.binary_length(new_words), _NEW_WORD_BYTES)
        new_ids = [encode_words(new_words[row_slice]) for row_slice in row_slices]
        id_chunks = [*self._ids.filter(positions.is_valid()).chunks, *new_ids]

        if new_ids:
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, pa.concat_arrays(new_ids)])
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._capacity
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_order = np.argsort(np.concatenate([hit_idx, miss_idx]))
        return (
            pa.chunked_array(id_chunks, self._ids.type)
            .combine_chunks()
            .take(input_order)
        )
