"""Tests for sharding: sampling distributions, exact shard sizes and a plan without Python UDFs."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm.queries import document_shards
from churnlens.llm.sharding import (
    sample_communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, read_documents
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows


def expected_shard_positions(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return [(index % num_shards, index // num_shards) for index in range(num_rows)]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    counts = Counter(sample_hypergeometric(rng, 7, 20, 15) for _ in range(20_000))
    for successes in range(8):
        probability = (
            math.comb(7, successes) * math.comb(13, 15 - successes) / math.comb(20, 15)
        )
        assert abs(counts[successes] - 20_000 * probability) <= 4 * math.sqrt(
            20_000 * probability
        )


def test_samples_from_large_population_have_expected_mean_and_std():
    rng = np.random.default_rng(2)
    samples = [
        sample_hypergeometric(rng, 10**12 // 4, 10**12, 4 * 10**6) for _ in range(1000)
    ]
    expected_std = math.sqrt(10**6 * 0.75)
    assert abs(np.mean(samples) - 10**6) < 4 * expected_std / math.sqrt(1000)
    assert np.std(samples) == pytest.approx(expected_std, rel=0.1)


def test_communication_matrix_has_exact_marginals_and_matches_uniform_shuffle():
    matrix = np.array(sample_communication_matrix([1000, 0, 3, 500], 4, seed=1))
    assert matrix.sum(axis=1).tolist() == [1000, 0, 3, 500]
    assert matrix.sum(axis=0).tolist() == [376, 376, 376, 375]
    last_cell_counts = Counter(
        sample_communication_matrix([2, 2, 2], 3, seed)[2][2] for seed in range(6000)
    )
    assert [last_cell_counts[n] / 6000 for n in range(3)] == pytest.approx(
        [6 / 15, 8 / 15, 1 / 15], abs=0.02
    )


@pytest.mark.parametrize("copies, shards", [(0, 3), (1, 16), (9, 7)])
def test_every_row_gets_exactly_one_slot(spark, as_if_large, copies, shards):
    input_df = make_corpus_df(
        spark, [(None, "no id"), *enumerate(EDGE_CASE_TEXTS)] * copies
    )
    sharded_df = shuffle_into_shards(
        input_df.withColumn("slot", F.lit("replaced")), shards
    )
    assert_rows(
        sharded_df.select("shard", "slot"),
        expected_shard_positions(input_df.count(), shards),
    )
    assert collect_sorted_rows(sharded_df, *input_df.columns) == collect_sorted_rows(
        input_df
    )


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input_order(spark):
    input_df = spark.range(8000, numPartitions=3)
    sharded_df = shuffle_into_shards(input_df, 4, seed=1)
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        shuffle_into_shards(input_df, 4, seed=1)
    )
    assert collect_sorted_rows(sharded_df) != collect_sorted_rows(
        shuffle_into_shards(input_df, 4, seed=2)
    )
    ids, shards, slots = np.array(sorted(collect_sorted_rows(sharded_df))).T
    for x, y in [(ids, shards), (ids, slots), (shards[1:], shards[:-1])]:
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.05


def test_document_shards_fills_sixteen_shards_without_python_udfs(spark, tiny_data_dir):
    result_df = document_shards(spark, tiny_data_dir)
    texts = read_documents(tiny_data_dir)
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition", get_physical_plan(result_df)
    )
    assert_rows(
        result_df.select("shard", "slot"), expected_shard_positions(len(texts), 16)
    )
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded_texts.items()
    ]
    assert_rows(result_df.drop("shard", "slot"), expected)
