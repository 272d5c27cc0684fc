"""MinHash signatures of full texts, with estimated and exact Jaccard similarity."""

import math
from dataclasses import dataclass
from functools import cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError
from churnlens.llm.batches import concat_text_bytes, map_texts, sanitize_text
from churnlens.llm.shingles import shingle_hashes

# Signatures store the low 16 bits of each minimum, so two minima collide with probability 1/65,536.
_SIGNATURE_DTYPE = np.dtype(">u2")
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for computing and comparing MinHash signatures.

    With the defaults, the false negative rate for pairs at the threshold is below 1 in 10,000.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 128
    band_rows: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if self.permutations % 64 or not 1 <= self.band_rows <= self.permutations:
            raise InvalidInputError(
                "Permutations must be a multiple of 64 and fill a band."
            )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise InvalidInputError(
                "Shingles need a word, and the threshold must be in (0, 1]."
            )


def _compute_minhash(
    text: bytes, shingle_words: int, multipliers: np.ndarray, addends: np.ndarray
) -> bytes:
    """Minimise each universal hash ``(a * x + b) mod 2**32``, a permutation when ``a`` is odd."""
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for hashes in shingle_hashes(text, shingle_words):
        keys = hashes.astype(np.uint32)
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            permuted = multipliers * keys[start : start + _SHINGLES_PER_BATCH]
            permuted += addends
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return min_hashes.astype(_SIGNATURE_DTYPE).tobytes()


def minhash_signatures(
    *texts: Column | str, settings: MinHashSettings = MinHashSettings()
) -> Column:
    """Return an array with one binary MinHash signature per text column.

    Identical texts have identical signatures, computed once per batch. All texts that are null or
    have no words share one signature.
    """
    rng = np.random.default_rng(settings.seed)
    multipliers, addends = rng.integers(
        0, 2**32, (2, settings.permutations, 1), np.uint32
    )
    multipliers |= 1

    @F.arrow_udf("array<binary>")
    def compute_signatures(rows: pa.Array) -> pa.Array:
        signature_cache = {}

        def get_signature(text: bytes) -> bytes:
            key = xxhash.xxh128_digest(text)
            if key not in signature_cache:
                signature_cache[key] = _compute_minhash(
                    text, settings.shingle_words, multipliers, addends
                )
            return signature_cache[key]

        return pa.array(
            [list(map(get_signature, row.as_py())) for row in rows],
            pa.list_(pa.binary()),
        )

    return compute_signatures.asNondeterministic()(
        F.array(*(sanitize_text(text).cast("binary") for text in texts))
    )


def _signatures_to_matrix(
    signatures: pa.Array, settings: MinHashSettings
) -> np.ndarray:
    return (
        concat_text_bytes(signatures)[0]
        .view(_SIGNATURE_DTYPE)
        .reshape(-1, settings.permutations)
    )


def estimate_jaccard(
    left: Column | str,
    right: Column | str,
    settings: MinHashSettings = MinHashSettings(),
) -> Column:
    """Estimate Jaccard similarity as the fraction of matching positions in two signatures."""

    @F.arrow_udf("double")
    def compute_match_rate(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            (
                _signatures_to_matrix(left_batch, settings)
                == _signatures_to_matrix(right_batch, settings)
            ).mean(axis=1)
        )

    return compute_match_rate(left, right)


def _distinct_shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    hashes = np.sort(
        np.concatenate([np.empty(0, np.uint64), *shingle_hashes(text, shingle_words)])
    )
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1])).view(np.int64)


def shingle_set(
    text: Column | str, settings: MinHashSettings = MinHashSettings()
) -> Column:
    """Return the 64-bit hashes of a text's distinct shingles."""

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        shingle_sets = [
            _distinct_shingle_hashes(text_bytes, settings.shingle_words)
            for text_bytes in encoded
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    return map_texts(text, build_shingle_sets, "array<bigint>")


def jaccard(
    left: Column | str,
    right: Column | str,
    settings: MinHashSettings = MinHashSettings(),
) -> Column:
    """Return the exact Jaccard similarity of two texts' shingle sets, or 1 if both are empty."""

    @F.arrow_udf("double")
    def compute_jaccard(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        get_shingles = cache(
            lambda text: _distinct_shingle_hashes(text, settings.shingle_words)
        )

        def score_pair(*pair: pa.Scalar) -> float:
            left_shingles, right_shingles = (
                get_shingles(text.as_py()) for text in pair
            )
            intersection = len(
                np.intersect1d(left_shingles, right_shingles, assume_unique=True)
            )
            union = len(left_shingles) + len(right_shingles) - intersection
            return intersection / union if union else 1.0

        return pa.array(map(score_pair, left_batch, right_batch), pa.float64())

    return compute_jaccard.asNondeterministic()(
        *(sanitize_text(text).cast("binary") for text in (left, right))
    )


def band_keys(
    signature: Column | str, settings: MinHashSettings = MinHashSettings()
) -> Column:
    """Return an array with one hash per LSH band of a signature."""
    width = settings.band_rows * _SIGNATURE_DTYPE.itemsize
    starts = range(1, settings.permutations // settings.band_rows * width, width)
    return F.array(
        *(F.xxhash64(F.lit(pos), F.substring(signature, pos, width)) for pos in starts)
    )


def sketch(
    signature: Column | str, settings: MinHashSettings = MinHashSettings()
) -> Column:
    """Pack the two lowest bits of each signature value into longs for use in a join condition."""

    @F.arrow_udf("array<bigint>")
    def pack_bit_planes(signatures: pa.Array) -> pa.Array:
        values = _signatures_to_matrix(signatures, settings)
        planes = np.packbits(np.hstack([values & 1, values & 2]) > 0, axis=1).view(
            np.int64
        )
        return pa.array(list(planes), pa.list_(pa.int64()))

    return pack_bit_planes(signature)


def is_candidate_pair(
    left: Column, right: Column, settings: MinHashSettings = MinHashSettings()
) -> Column:
    """Check whether two sketches are similar enough to be a candidate pair.

    A pair is rejected if its mismatch count is more than 4.5 standard deviations above the count
    expected at the similarity threshold.
    """
    longs_per_plane = settings.permutations // 64
    diff_bits = [left[i].bitwiseXOR(right[i]) for i in range(2 * longs_per_plane)]
    mismatches = (
        F.bit_count(low.bitwiseOR(high))
        for low, high in zip(diff_bits, diff_bits[longs_per_plane:])
    )
    mismatch_prob = 0.75 * (1 - settings.threshold)
    expected = settings.permutations * mismatch_prob
    return reduce(add, mismatches) <= expected + 4.5 * math.sqrt(
        expected * (1 - mismatch_prob)
    )
