"""Tests for threshold-based top-k inner product search against brute force."""

import math
import random
from pathlib import Path

import duckdb
import pytest

from churnlens.llm import queries
from churnlens.llm.top_k import SearchSettings, quantize, top_inner_products
from tests.support import assert_rows, make_df


def make_vectors_df(spark, rows):
    return make_df(
        spark, "id bigint, vector array<bigint>, cutoff string, score string", rows
    )


def brute_force_top_k(query_rows: list, candidate_rows: list, k: int) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), row_id)
            for row_id, vector in candidate_rows
            if row_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        results += [
            (query_id, rank, row_id, -neg_score) for rank, (neg_score, row_id) in top_k
        ]
    return results


@pytest.mark.parametrize(
    "search, largest",
    [
        (SearchSettings(), 100),
        (SearchSettings(k=3, lists=3, block_rows=16), 1),
        (SearchSettings(k=7, lists=9, block_rows=40), 3),
        (SearchSettings(k=2, lists=1, block_rows=100), 2**29),
    ],
)
def test_results_are_exact_with_ties_duplicates_and_large_scores(
    spark, search, largest
):
    rng = random.Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(7)] for _ in range(200)]
    rows = list(zip(rng.sample(range(-500, 500), 300), vectors + vectors[:1] * 100))
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::7]), make_vectors_df(spark, rows), search
    )
    assert_rows(result_df, brute_force_top_k(rows[::7], rows, search.k))


def test_threshold_search_finds_best_match_not_ranked_first_in_any_list(spark):
    skewed_rows = [(n, [10, -9]) for n in range(1, 5)] + [
        (n, [-9, 10]) for n in range(5, 9)
    ]
    candidates_df = make_vectors_df(spark, [*skewed_rows, (9, [4, 4])])
    query_df = make_vectors_df(spark, [(0, [1, 1])])
    assert_rows(
        top_inner_products(query_df, candidates_df, SearchSettings(k=1)), [(0, 1, 9, 8)]
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [2, 3]), (2, [-1]), (3, []), (4, [1, 1, 5])]
    vectors_df = make_vectors_df(
        spark,
        [*valid_rows, valid_rows[0], (4, [0]), (None, [9]), (5, None), (6, [9, None])],
    )
    assert_rows(
        top_inner_products(vectors_df, vectors_df),
        brute_force_top_k(valid_rows, valid_rows, 5),
    )
    assert top_inner_products(vectors_df, make_vectors_df(spark, [])).count() == 0
    assert top_inner_products(make_vectors_df(spark, []), vectors_df).count() == 0


def test_only_finite_vectors_are_quantized(spark):
    rows = [[0.5, -0.001], [math.nan], [math.inf], [-math.inf], [1.0, None], None]
    result_df = make_df(spark, "embedding array<float>", zip(rows)).select(
        quantize("embedding", 256)
    )
    assert [vector for (vector,) in result_df.collect()] == [[128, -1], *[None] * 5]


def test_nearest_embeddings_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
        reference_sql = (
            Path(queries.__file__).with_name("nearest_embeddings.sql").read_text()
        )
        assert_rows(
            queries.nearest_embeddings(spark, data_dir),
            conn.sql(reference_sql).fetchall(),
        )
