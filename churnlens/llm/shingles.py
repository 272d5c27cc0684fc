"""Word shingle hashing shared by MinHash and SimHash."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import xxhash

SEED = 42

_WHITE_SPACE = re.compile(rb"\s")
_CHUNK_BYTES = 1 << 18


def _iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _CHUNK_BYTES)
        stop = separator.end() if separator else len(text)
        yield text[start:stop].lower().split()
        start = stop


def shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hash of every word shingle, including duplicates, in bounded-size arrays.

    Words are split on ASCII whitespace, lowercased (A-Z only) and joined with a single space. A
    text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    words, has_full_shingle = [], False
    for chunk in _iter_word_chunks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk
        if len(words) >= shingle_words:
            has_full_shingle = True
            shingles = map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            yield np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
            )
    if words and not has_full_shingle:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
