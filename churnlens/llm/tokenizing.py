"""Tokenize whole documents using a ``tokenizers`` file, for token files and sequence packing."""

import json
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm.batches import (
    WorkerResource,
    build_token_id_lists,
    lengths_to_offsets,
    slices,
    sanitize_text,
)
from churnlens.llm.word_cache import WordCache

# A byte-level vocabulary maps visible bytes to themselves, and the rest to U+0100 and up.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")
LINE_FEED = chr(_BYTE_TO_UNICODE[ord("\n")])

DOCUMENT_ORDER = ["doc_id", "text_hash"]

_UNCACHED_BYTES = 1 << 18

_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizer and pre-tokenizer pipelines where per-word and whole-text encoding give the same ids.
_WORD_LEVEL_PIPELINES = [
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
]

# Latin or Cyrillic letters with an optional leading space. The first pipeline leaves such a word
# unchanged, and the second only strips and lowercases it.
_PLAIN_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"


def _supports_word_cache(config: dict) -> bool:
    steps = []
    for component, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := config.get(component):
            steps += step.get(sequence_key, [step])
    return steps in _WORD_LEVEL_PIPELINES and all(
        token["special"] for token in config["added_tokens"]
    )


class DocumentEncoder:
    """Encodes whole texts without truncation. Special tokens are neither added nor recognised."""

    def __init__(self, tokenizer_json: str, end_id: int, use_word_cache: bool) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._cache = WordCache() if use_word_cache else None

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        ids = []
        for row_slice in slices(pc.binary_length(texts), _UNCACHED_BYTES):
            batch = texts[row_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, passing plain ones directly to the model (4x as fast as a full encode)."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_text = "\n".join([*words.filter(is_plain).to_pylist(), ""])
        if self._tokenizer.normalizer:
            plain_text = plain_text.replace(" ", "").lower()
        byte_level_text = str(
            _BYTE_TO_UNICODE[np.frombuffer(plain_text.encode(), np.uint8)].data,
            "utf-16-le",
        )
        ids, offsets = [], [0]
        for tokens in map(
            self._tokenizer.model.tokenize, byte_level_text.split(LINE_FEED)[:-1]
        ):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        combined = pa.concat_arrays(
            [build_token_id_lists(offsets, ids), self._encode(words.filter(~is_plain))]
        )
        return combined.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text with ``end_id`` appended."""
        ids = (
            self._cache.encode(texts, self._encode_words)
            if self._cache
            else self._encode(texts)
        )
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], self._end_id)
        return build_token_id_lists(offsets + np.arange(len(offsets)), terminated_ids)


def broadcast_document_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> WorkerResource[DocumentEncoder]:
    """Read a tokenizer from a local path and broadcast it to the workers."""
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    use_word_cache = _supports_word_cache(json.loads(tokenizer_json))
    return WorkerResource(
        spark, DocumentEncoder, tokenizer_json, end_id, use_word_cache
    )


def select_texts_with_sort_keys(documents: DataFrame) -> DataFrame:
    """Select ``text`` and the ``DOCUMENT_ORDER`` columns; the hash orders duplicate or null ids."""
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return texts.withColumn("text_hash", F.xxhash64("text"))


def checksums(sequences: pa.Array) -> pa.Array:
    """Return the CRC-32 of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    ids = sequences.flatten().to_numpy().astype("<i4", copy=False)
    offsets = lengths_to_offsets(pc.list_value_length(sequences)).tolist()
    return pa.array(
        [zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets)], pa.int64()
    )
