"""Byte-level BPE encoding and decoding, implemented as embedded DuckDB queries in each task.

No shuffle is needed. Each worker holds the vocabulary, one slice of its partition and a bounded
word cache. Token ids match those of ``tiktoken`` for the same ranks without special tokens.
"""

import base64
import heapq
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError
from churnlens.llm.batches import (
    WorkerResource,
    build_token_id_lists,
    map_texts,
    lengths_to_offsets,
    slices,
)
from churnlens.llm.word_cache import WordCache

# Standard byte-level BPE pre-tokenization: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, the version whose character classes tiktoken splits on.
_POST_UNICODE_16_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_PATTERN = re.compile(
    "["
    + re.sub(
        r"\s*(\w+)\s*",
        lambda match: chr(int(match[1], 16)),
        _POST_UNICODE_16_CODE_POINTS,
    )
    + "]"
)
_NONCHARACTER = "\uffff"

# The recursive query is quadratic in word length, so longer words use an equivalent heap merge.
MAX_RECURSIVE_WORD_LENGTH = 256

_MERGE_PAIRS_SQL = Path(__file__).with_name("merge_pairs.sql").read_text("utf-8")
_JOIN_TOKENS_SQL = Path(__file__).with_name("join_tokens.sql").read_text("utf-8")
_DECODE_BATCH_SIZE = 1 << 18


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one base64-encoded token and its rank per line."""
    fields = content.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InvalidInputError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    return ranks


def split_texts(texts: list[str], pattern: str) -> list[list[str]]:
    """Return each text's regex matches, treating characters newer than Unicode 16 as unassigned."""
    find_matches = regex.compile(pattern).finditer

    def split(text: str) -> list[str]:
        masked = (
            text
            if text.isascii()
            else _POST_UNICODE_16_PATTERN.sub(_NONCHARACTER, text)
        )
        return [text[match.start() : match.end()] for match in find_matches(masked)]

    return list(map(split, texts))


def _database(table_name: str, table: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open a private in-memory database with one table, single-threaded for the task's one core."""
    connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    connection.from_arrow(table).create(table_name)
    return connection


def _build_merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """List every token pair that merges into another token, with the merged token's rank."""
    merges = (
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    )
    columns = np.fromiter(merges, np.dtype((np.int32, 3))).T
    return pa.table(list(columns), names=["token", "next_token", "merged"])


def _merge_on_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the leftmost lowest-rank pair until no merges remain, in O(n log n)."""
    size = len(word)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = []

    def push_pair(start: int) -> None:
        if start >= 0 and next_start[start] < size:
            stop = next_start[next_start[start]]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = next_start[start]
        if middle and next_start[middle] == stop:
            next_start[start], next_start[middle], prev_start[stop] = stop, None, start
            push_pair(prev_start[start])
            push_pair(start)
    return [
        ranks[word[start:stop]] for start, stop in enumerate(next_start[:size]) if stop
    ]


class _Encoder:
    def __init__(self, content: bytes, pattern: str) -> None:
        self._ranks = read_ranks(content)
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = pattern
        self._database = _database("merges", _build_merge_table(self._ranks))
        self._cache = WordCache() if pattern == SPLIT_PATTERN else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._cache.encode(texts, self._encode)
            if self._cache
            else self._encode(texts)
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        matches = split_texts(texts.to_pylist(), self._pattern)
        words = pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ).dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary.to_pylist()).take(
            words.indices
        )
        offsets = lengths_to_offsets([len(text_matches) for text_matches in matches])
        return build_token_id_lists(
            ids_per_word.offsets.to_numpy()[offsets], ids_per_word.values
        )

    def _encode_words(self, words: list[bytes]) -> pa.ListArray:
        """Encode words. An in-vocabulary word is one token, even if merges would not produce it."""
        direct_ids, pending_words = {}, {}
        for index, word in enumerate(words):
            if word in self._ranks:
                direct_ids[index] = [self._ranks[word]]
            elif len(word) > MAX_RECURSIVE_WORD_LENGTH:
                direct_ids[index] = _merge_on_heap(word, self._ranks)
            else:
                pending_words[index] = word
        merged = self._merge_recursively(list(pending_words.values()))
        ids = pa.concat_arrays([pa.array(direct_ids.values(), merged.type), merged])
        return ids.take(np.argsort([*direct_ids, *pending_words]))

    def _merge_recursively(self, words: list[bytes]) -> pa.ListArray:
        offsets = lengths_to_offsets([len(word) for word in words])
        word_index = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        start = (np.arange(len(word_index)) - offsets[word_index]).astype(np.int32)
        token = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        next_token = pa.array(np.roll(token, -1), mask=np.roll(start, -1) == 0)
        table = pa.table(
            {
                "word": word_index,
                "start": start,
                "token": token,
                "next_token": next_token,
            }
        )
        merged = (
            self._database.register("single_bytes", table)
            .execute(_MERGE_PAIRS_SQL)
            .fetchnumpy()
        )
        lengths = np.bincount(merged["word"], minlength=len(words))
        return build_token_id_lists(lengths_to_offsets(lengths), merged["token"])


class _Decoder:
    def __init__(self, content: bytes) -> None:
        ranks = read_ranks(content)
        ids = pa.array(ranks.values(), pa.int32())
        hex_tokens = [token.hex() for token in ranks]
        self._database = _database(
            "vocabulary", pa.table({"token": ids, "digits": hex_tokens})
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        lengths = pc.list_value_length(sequences).fill_null(0)
        sequence_ids = np.repeat(np.arange(len(sequences), dtype=np.int32), lengths)
        positions = np.arange(len(sequence_ids), dtype=np.int32)
        table = pa.table(
            {"sequence": sequence_ids, "place": positions, "token": sequences.flatten()}
        )
        sequence_chunks = [[] for _ in range(len(sequences))]
        for start in range(0, len(table), _DECODE_BATCH_SIZE):
            self._database.register(
                "placed_tokens", table.slice(start, _DECODE_BATCH_SIZE)
            )
            for sequence_id, chunk in self._database.execute(
                _JOIN_TOKENS_SQL
            ).fetchall():
                sequence_chunks[sequence_id].append(chunk)
        decoded = pa.array(
            [b"".join(chunks) for chunks in sequence_chunks], pa.binary()
        )
        return pc.if_else(sequences.is_valid(), decoded, None)


class BytePairCodec:
    """Column functions for BPE encoding and decoding using a local rank file."""

    def __init__(
        self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        content = Path(rank_file).read_bytes()
        self.vocabulary_size = len(read_ranks(content))
        self._encoder = WorkerResource(spark, _Encoder, content, pattern)
        self._decoder = WorkerResource(spark, _Decoder, content)

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids, each pattern match separately. Null yields an empty array."""
        encoder = self._encoder
        return map_texts(text, lambda texts: encoder.get().encode(texts), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array stays null; null or unknown ids become U+FFFD."""
        decoder = self._decoder

        @F.arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for sequences in batches:
                lengths = pc.list_value_length(sequences).fill_null(0)
                for row_slice in slices(lengths, 4 * _DECODE_BATCH_SIZE):
                    yield decoder.get().decode(sequences[row_slice])

        return decode_batches.asNondeterministic()(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one worker, returning its ``ids`` and ``decoded`` bytes."""
        encoder, decoder = self._encoder, self._decoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.get().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder.get().decode(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text, encode_and_decode, "struct<ids array<int>, decoded binary>"
        )
