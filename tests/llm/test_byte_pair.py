"""Tests for byte-level BPE against tiktoken, and for the word cache against uncached encoding."""

import base64
import hashlib
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError
from churnlens.llm.byte_pair import (
    MAX_RECURSIVE_WORD_LENGTH,
    SPLIT_PATTERN,
    BytePairCodec,
    read_ranks,
    split_texts,
)
from churnlens.llm.corpus import tokenizer_path
from churnlens.llm.queries import byte_pair_round_trip
from churnlens.llm.word_cache import WordCache
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, read_documents
from tests.support import assert_rows, make_df, get_physical_plan


@pytest.fixture(scope="module")
def rank_file() -> str:
    return tokenizer_path("byte_bpe_multi_50k.tiktoken")


def load_reference_encoding(
    rank_file: str, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = read_ranks(Path(rank_file).read_bytes())
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def assert_round_trip(
    spark, rank_file: str, texts: list, pattern: str = SPLIT_PATTERN
) -> None:
    codec = BytePairCodec(spark, rank_file, pattern)
    encoding = load_reference_encoding(rank_file, pattern)
    encoded_df = make_corpus_df(spark, enumerate(texts)).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    result = encoded_df.withColumn("decoded", codec.decode("ids"))
    assert "Exchange" not in get_physical_plan(result)
    docs = enumerate(text or "" for text in texts)
    assert_rows(
        result,
        [
            (doc_id, encoding.encode_ordinary(text), text.encode())
            for doc_id, text in docs
        ],
    )


def test_edge_case_and_duplicate_texts_match_tiktoken(spark, rank_file):
    all_chars_text = " ".join(f"a{chr(code)} {chr(code)}b" for code in range(0x800))
    assert_round_trip(
        spark, rank_file, [*EDGE_CASE_TEXTS, "one", all_chars_text, " " * 50_000]
    )


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(rank_file, pattern):
    text = "".join(chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    encoding = load_reference_encoding(rank_file, pattern)
    expected = encoding.decode(encoding.encode_ordinary(text))
    assert set(split_texts([text], pattern)[0]) ^ set(expected) == set()


def test_letters_and_digits_newer_than_unicode_16_split_as_symbols(spark, rank_file):
    newer_chars = "\u088f\U00011de0\U000323b0"
    assert_round_trip(
        spark, rank_file, [f"a{char}'s 1{char}2 {char}'ll" for char in newer_chars]
    )


def test_overlapping_pairs_and_shuffled_ranks_merge_leftmost_first(spark, tmp_path):
    rng = random.Random(1)
    multibyte_tokens = [
        bytes(word) for size in range(2, 6) for word in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 40)
    lines = (
        f"{base64.b64encode(token).decode()} {rank}\n"
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_text("".join(lines))
    lengths = [
        *range(1, 30),
        MAX_RECURSIVE_WORD_LENGTH,
        MAX_RECURSIVE_WORD_LENGTH + 1,
        900,
    ] * 8
    words = ["".join(rng.choices("aab", k=length)) for length in lengths]
    assert_round_trip(spark, str(tmp_path / "ranks"), words)


def test_custom_split_pattern_is_applied_to_full_texts(spark, rank_file):
    assert_round_trip(spark, rank_file, EDGE_CASE_TEXTS[:9], r"\S+\s?|\s")


def test_handles_null_and_unknown_ids_invalid_utf8_and_empty_input(spark, rank_file):
    codec, (token_id,) = BytePairCodec(spark, rank_file), load_reference_encoding(
        rank_file
    ).encode_ordinary("a")
    ids_df = make_df(
        spark, "ids array<int>", [(None,), ([],), ([token_id, 10**6, None],)]
    )
    assert_rows(
        ids_df.select(codec.decode("ids")), [(None,), (b"",), ("a��".encode(),)]
    )
    # The second byte is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        codec.encode(F.unhex(F.lit("61ff")).cast("string")).alias("ids")
    )
    assert_rows(invalid_df.select(codec.decode("ids")), [("a�".encode(),)])
    assert_round_trip(spark, rank_file, [])


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(InvalidInputError):
        read_ranks(b"YQ== 0\n")


def test_word_cache_matches_uncached_encoding_despite_overflow(rank_file):
    encoding = load_reference_encoding(rank_file)
    cache = WordCache(capacity=500)

    def encode(words: pa.Array) -> pa.ListArray:
        return pa.array(
            map(encoding.encode_ordinary, words.to_pylist()), pa.list_(pa.int32())
        )

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(st.text("st'1.,!é語  \n  \x1c", max_size=20), min_size=1))
    def assert_matches_uncached(texts: list[str]) -> None:
        assert cache.encode(pa.array(texts), encode) == encode(pa.array(texts))

    assert_matches_uncached()


def test_round_trip_query_hashes_ids_and_decoded_bytes(spark, tiny_data_dir, rank_file):
    encoding = load_reference_encoding(rank_file)
    expected = []
    for doc_id, text in read_documents(tiny_data_dir).items():
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(part.encode()) for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert_rows(byte_pair_round_trip(spark, tiny_data_dir), expected)
