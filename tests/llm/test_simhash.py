"""Tests for SimHash fingerprints, the block join and connected components against brute force."""

import random
from itertools import combinations

import pytest
import xxhash

from churnlens.errors import InvalidInputError
from churnlens.llm.components import connected_components
from churnlens.llm.queries import simhash_components
from churnlens.llm.simhash import (
    SimHashSettings,
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    COLLIDING_COLUMNS,
    make_corpus_df,
    find_connected_components,
    generate_text,
    make_shingles,
    read_documents,
)
from tests.support import assert_rows, make_df, collect_sorted_rows


def slow_fingerprint(text: str | None) -> int:
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42)
        for shingle in make_shingles(text, 3)
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_edge_case_fingerprints_match_reference_implementation(spark):
    components_df = near_duplicate_components(
        make_corpus_df(spark, enumerate(EDGE_CASE_TEXTS))
    )
    fingerprints = {
        row.doc_id: row.fingerprint % 2**64 for row in components_df.collect()
    }
    assert fingerprints == dict(enumerate(map(slow_fingerprint, EDGE_CASE_TEXTS)))
    assert collect_sorted_rows(components_df.filter("component_id = 0"), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_simhash_components_match_brute_force(spark, tiny_data_dir):
    fingerprints = {
        doc_id: slow_fingerprint(text)
        for doc_id, text in read_documents(tiny_data_dir).items()
    }
    component_ids = find_connected_components(
        fingerprints, lambda left, right: hamming_distance(left, right) <= 2
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert len(set(component_ids.values())) < len(component_ids)
    assert_rows(simhash_components(spark, tiny_data_dir), expected)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(bucket_size=16),
        SimHashSettings(max_distance=3, shared_blocks=1, bucket_size=40),
    ],
)
def test_splitting_oversized_buckets_preserves_all_pairs(spark, as_if_large, settings):
    rng = random.Random(1)
    flippable_bits = [63, *rng.sample(range(63), 13)]
    fingerprints = set()
    for base_fingerprint in (0, rng.getrandbits(64)):
        for _ in range(400):
            flip_mask = sum(
                1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 5))
            )
            fingerprints.add((base_fingerprint ^ flip_mask) - 2**63)
    expected_pairs = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= settings.max_distance
    }
    pairs_df = find_close_pairs(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), settings
    )
    assert set(collect_sorted_rows(pairs_df)) == expected_pairs


def test_connected_components_handles_long_path_star_graphs_and_self_loop(
    spark, as_if_large
):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        *((-7, leaf) for leaf in range(600, 700)),
        *[(1000, 1000), (1001, 1002), (1002, 1001), (1003, None)],
    ]
    expected = [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in [*range(201, 400), 500]),
        *((node, -7) for node in range(600, 700)),
        (1002, 1001),
    ]
    assert_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, as_if_large):
    text = generate_text(1, 20_000)
    unrelated_text = generate_text(2, 50)
    rows = [
        (9, text + " more"),
        (4, text),
        (4, text),
        (None, text),
        (4, "same id, other text"),
    ]
    rows += [(None, unrelated_text), (None, unrelated_text), (7, None), (8, "")]
    rows += [(doc_id, "one of very many copies") for doc_id in range(100, 4000)]
    expected = [rows[1], rows[4], rows[5], (7, None), (100, "one of very many copies")]
    documents_df = make_corpus_df(spark, rows)
    assert_rows(
        drop_near_duplicates(documents_df),
        [(*row, *COLLIDING_COLUMNS) for row in expected],
    )
    component_sizes_df = (
        near_duplicate_components(documents_df).groupBy("component_id").count()
    )
    assert_rows(component_sizes_df, [(4, 5), (None, 2), (7, 2), (100, 3900)])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(make_corpus_df(spark, [])).count() == 0
    assert drop_near_duplicates(make_corpus_df(spark, [])).count() == 0


def test_rejects_bucket_size_too_small_to_split():
    with pytest.raises(InvalidInputError):
        SimHashSettings(bucket_size=8)
