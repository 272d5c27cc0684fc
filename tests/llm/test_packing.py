"""Tests for sequence packing: optimal cuts against brute force, and token preservation."""

import random
from collections import Counter
from itertools import chain, combinations, groupby, pairwise

import numpy as np
import pytest

from churnlens.llm.corpus import tokenizer_path
from churnlens.llm.packing import (
    PackingSettings,
    find_optimal_cuts,
    find_cut_candidates,
    pack_documents,
)
from churnlens.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    END_ID,
    make_corpus_df,
    crc_of,
    encode_with_reference_tokenizer,
    generate_text,
    read_documents,
)
from tests.support import collect_sorted_rows


def pack(documents_df, settings: PackingSettings):
    return pack_documents(
        documents_df, tokenizer_path(PACKING_TOKENIZER), END_ID, settings
    )


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return each sequence's token count, asserting its pieces are contiguous and non-empty."""
    lengths = []
    for _, sequence_pieces in groupby(pieces, key=lambda piece: piece.sequence_id):
        lengths.append(0)
        for piece in sequence_pieces:
            assert piece.offset == lengths[-1] and piece.length > 0
            lengths[-1] += piece.length
    return lengths


def test_optimal_cuts_match_brute_force_minimum_cost():
    rng, max_length = random.Random(1), 12

    def compute_cost(cuts: list[int], penalties: dict[int, int]) -> float:
        if any(stop - start > max_length for start, stop in pairwise(cuts)):
            return np.inf
        return sum(
            max_length - (stop - start) + penalties[stop]
            for start, stop in pairwise(cuts)
        )

    for _ in range(200):
        positions = np.cumsum([0, *rng.choices(range(1, 9), k=9)])
        penalties = {position: rng.choice([0, 2, 15]) for position in positions}
        interior_cut_sets = chain.from_iterable(
            combinations(positions[1:-1], count) for count in range(9)
        )
        min_cost = min(
            compute_cost([0, *cuts, positions[-1]], penalties)
            for cuts in interior_cut_sets
        )
        actual_cuts = find_optimal_cuts(
            positions, np.array(list(penalties.values())), max_length
        )
        assert (
            actual_cuts[0],
            actual_cuts[-1],
            compute_cost(actual_cuts, penalties),
        ) == (0, positions[-1], min_cost)


def test_mid_sentence_cuts_are_allowed_only_in_long_sentences():
    settings = PackingSettings(length=4, sentence_penalty=1, mid_sentence_penalty=9)
    positions, penalties = find_cut_candidates(
        np.array([0, 3, 10]), np.array([2, 3, 8]), settings
    )
    assert dict(zip(positions, penalties)) == {
        0: 0,
        2: 1,
        3: 0,
        4: 9,
        5: 9,
        6: 9,
        7: 9,
        8: 1,
        10: 0,
    }


@pytest.mark.parametrize("penalty, lengths", [(1, [10, 11]), (99, [7, 7, 7])])
def test_splits_document_only_when_padding_saved_exceeds_penalty(
    spark, penalty, lengths
):
    documents_df = make_corpus_df(
        spark, [(doc_id, "a b . c d .") for doc_id in range(3)]
    )
    pieces = (
        pack(documents_df, PackingSettings(11, penalty))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert get_sequence_lengths(pieces) == lengths


def test_preserves_edge_case_tokens_in_order_regardless_of_partitioning(
    spark, as_if_large
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, seed) for seed in range(150))]
    rows = [(None, "no id"), (-5, "Twice."), (-5, "Twice."), *enumerate(texts)]
    settings = PackingSettings(length=128, block_bytes=20_000)
    packed_df = pack(make_corpus_df(spark, rows[::-1]), settings)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    token_ids = encode_with_reference_tokenizer(
        PACKING_TOKENIZER, [text for _, text in rows]
    )
    assert [*chain.from_iterable(piece.token_ids for piece in pieces)] == [
        *chain(*token_ids)
    ]
    assert max(get_sequence_lengths(pieces)) <= 128
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 3
    assert collect_sorted_rows(
        pack(make_corpus_df(spark, rows).repartition(7), settings)
    ) == collect_sorted_rows(packed_df)


def test_null_id_rows_are_distributed_across_blocks(spark):
    null_id_df = make_corpus_df(
        spark, [(None, generate_text(seed, 100)) for seed in range(200)]
    )
    pieces = (
        pack(null_id_df, PackingSettings(block_bytes=10_000))
        .filter("start = 0")
        .collect()
    )
    assert (
        len(pieces) == 200 and len({piece.sequence_id >> 32 for piece in pieces}) > 10
    )


@pytest.mark.parametrize("doc_id", [None, 5])
def test_duplicate_rows_are_distributed_across_blocks(spark, as_if_large, doc_id):
    rows = [*[(doc_id, "Nineteen characters")] * 5000, (6, "After."), (7, "Last.")]
    packed_df = pack(make_corpus_df(spark, rows), PackingSettings(block_bytes=10_000))
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    token_ids = encode_with_reference_tokenizer(
        PACKING_TOKENIZER, [text for _, text in rows]
    )
    assert [*chain.from_iterable(piece.token_ids for piece in pieces)] == [
        *chain(*token_ids)
    ]
    docs_per_block = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.start == 0
    )
    assert len(docs_per_block) == 10 and max(docs_per_block.values()) < 520


def test_empty_input_returns_no_pieces(spark):
    assert pack(make_corpus_df(spark, []), PackingSettings()).count() == 0


def test_packed_pieces_covers_every_token_once_with_little_padding(spark, data_dir):
    texts = read_documents(data_dir)
    tokens_by_doc = dict(
        zip(texts, encode_with_reference_tokenizer(PACKING_TOKENIZER, texts.values()))
    )
    pieces = packed_pieces(spark, data_dir).orderBy("sequence_id", "offset").collect()
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == crc_of(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 4096 and np.mean(lengths) > 0.98 * 4096
