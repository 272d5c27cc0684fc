"""Near-duplicate detection with SimHash: block to find candidates, then filter by Hamming distance.

Fingerprints are deduplicated before any join, and oversized buckets are split recursively using the
same pigeonhole blocking. This bounds the bucket size without missing any matching pair.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError
from churnlens.functions.literals import collection_literal
from churnlens.llm.batches import map_texts
from churnlens.llm.components import connected_components
from churnlens.llm.shingles import shingle_hashes
from churnlens.operators.skew import lookup_join
from churnlens.session import checkpoint_frame

_FINGERPRINT_BITS = 64
_BUCKET_KEYS = ["mask", "bits"]


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words, maximum Hamming distance for a match, and blocking parameters.

    Fingerprints are split into ``max_distance + shared_blocks`` blocks, so a matching pair agrees
    on at least ``shared_blocks`` of them. ``shared_blocks`` and ``bucket_size`` only affect
    performance, not results.
    """

    shingle_words: int = 3
    max_distance: int = 2
    shared_blocks: int = 2
    bucket_size: int = 256

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.shared_blocks) < 1 or self.max_distance < 0:
            raise InvalidInputError(
                "Lengths must be positive, and the distance not negative."
            )
        if self.bucket_size < 2 ** (self.max_distance + self.shared_blocks):
            raise InvalidInputError(
                "The bucket size leaves less than one bit for each block."
            )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for hashes in shingle_hashes(text, shingle_words):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Return the 64-bit SimHash of a text as a long.

    A bit is set if it is set in more than half of the shingle hashes. Null texts and texts with no
    words have fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_simhash(value, settings.shingle_words) for value in encoded],
            "int64",
        )

    return map_texts(text, fingerprint_batch, "bigint")


def _extend_mask(mask: int, settings: SimHashSettings) -> list[int]:
    """Return extended masks. A close pair that agrees on ``mask`` agrees on at least one of them."""
    free_bits = [bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1]
    num_blocks = settings.max_distance + settings.shared_blocks
    blocks = [
        np.left_shift(np.int64(1), free_bits[i::num_blocks]).sum()
        for i in range(num_blocks)
    ]
    return [
        mask | int(sum(shared))
        for shared in combinations(blocks, settings.shared_blocks)
    ]


def _split_buckets(
    entries: DataFrame, masks: list[int], settings: SimHashSettings
) -> DataFrame:
    """Explode each entry into one sub-bucket per extension of its mask."""
    extensions = collection_literal(
        [_extend_mask(mask, settings) for mask in masks], "array<array<bigint>>"
    )
    extensions_by_mask = F.map_from_arrays(
        collection_literal(masks, "array<bigint>"), extensions
    )
    exploded = entries.select(
        "fingerprint", F.explode(extensions_by_mask[F.col("mask")]).alias("mask")
    )
    return exploded.withColumn("bits", F.col("mask").bitwiseAND(F.col("fingerprint")))


def find_close_pairs(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return all pairs within ``max_distance``, with ``fingerprint < other``. Pairs may repeat.

    ``fingerprints`` must be deduplicated and should be cheap to re-read. Only the masks are
    collected to the driver, and their number depends only on the settings.
    """
    entries = fingerprints.select("fingerprint", F.lit(0).alias("mask"))
    masks = [0]
    levels = []
    while masks:
        entries = _split_buckets(entries, masks, settings)
        if levels:
            entries = checkpoint_frame(entries.distinct())
        oversized = checkpoint_frame(
            entries.groupBy(_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > settings.bucket_size)
        )
        masks = [row["mask"] for row in oversized.select("mask").distinct().collect()]
        levels.append(
            entries.join(oversized, _BUCKET_KEYS, "left_anti") if masks else entries
        )
        entries = entries.join(oversized, _BUCKET_KEYS, "left_semi")

    bucketed = reduce(DataFrame.unionByName, levels)
    left, right = F.col("fingerprint"), F.col("other")
    return (
        bucketed.join(bucketed.withColumnRenamed("fingerprint", "other"), _BUCKET_KEYS)
        .filter(
            (left < right)
            & (F.bit_count(left.bitwiseXOR(right)) <= settings.max_distance)
        )
        .select(left, right)
    )


def _document_sort_key() -> Column:
    """Return a sort key that orders by id, nulls last, and breaks ties by text hash."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _compute_components(
    documents: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each distinct fingerprint's ``root`` and ``first`` row."""
    fingerprinted = checkpoint_frame(
        documents.select(
            _document_sort_key().alias("identity"),
            fingerprint("text", settings).alias("fingerprint"),
        )
    )
    distinct = checkpoint_frame(
        fingerprinted.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    roots = connected_components(find_close_pairs(distinct, settings)).toDF(
        "fingerprint", "root"
    )
    components = distinct.join(roots, "fingerprint", "left")
    return fingerprinted, components.withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def near_duplicate_components(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component. Null texts and texts with
    no words share fingerprint zero, which is matched like any other. Duplicate rows are preserved.
    Rows with a null id are matched too, and a component with only such rows has a null id. Empty
    input gives an empty result.
    """
    fingerprinted, components = _compute_components(documents, settings)
    components = checkpoint_frame(components)
    component_ids = components.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    component_lookup = lookup_join(components, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprinted, component_lookup, ["fingerprint"]).select(
        "identity.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with all its columns.

    A row with a null id is kept only if all ids in its component are null. Duplicate rows are
    kept at most once.
    """
    _, components = _compute_components(documents, settings)
    canonical_keys = components.groupBy("root").agg(F.min("first").alias("identity"))
    keyed = documents.select(
        _document_sort_key().alias("identity"), F.struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("identity").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        keyed.withColumn("repeat", F.row_number().over(dedup_window))
        .filter(F.col("repeat") == 1)
        .join(canonical_keys, "identity", "left_semi")
        .select("row.*")
    )
