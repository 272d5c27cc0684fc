"""Tests for MinHash signatures and near-duplicate clustering against exact all-pairs Jaccard."""

import random

import pytest
from pyspark.sql import functions as F

from churnlens import session
from churnlens.llm import minhash_classes
from churnlens.llm.minhash import (
    MinHashSettings,
    jaccard,
    estimate_jaccard,
    minhash_signatures,
)
from churnlens.llm.minhash_classes import near_duplicate_classes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    find_connected_components,
    generate_text,
    make_shingles,
)
from tests.support import assert_rows, make_df, collect_sorted_rows


def jaccard_similarity(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    shingle_sets = {
        doc_id: set(make_shingles(text, 5)) for doc_id, text in texts.items()
    }
    return find_connected_components(
        shingle_sets, lambda left, right: jaccard_similarity(left, right) >= 0.8
    )


def mutate_text(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_minhash_estimate_approximates_exact_jaccard(spark):
    rng = random.Random(1)
    text = generate_text(1, 400)
    long_text = EDGE_CASE_TEXTS[-1]
    pairs = [
        (text, mutate_text(text, num_edits, rng))
        for num_edits in (0, 3, 10, 30, 100, 400)
    ]
    pairs += [
        (None, " "),
        (None, "word"),
        ("A  b", "a b"),
        (long_text, f"{long_text} {generate_text(2, 500)}"),
    ]
    similarity_df = (
        make_df(spark, "one string, other string", pairs)
        .withColumn("signed", minhash_signatures("one", "other"))
        .withColumn(
            "estimate", estimate_jaccard(F.col("signed")[0], F.col("signed")[1])
        )
        .withColumn("exact", jaccard("one", "other"))
    )
    for row in similarity_df.collect():
        expected = jaccard_similarity(
            set(make_shingles(row.one, 5)), set(make_shingles(row.other, 5))
        )
        assert row.exact == expected
        assert (
            abs(row.estimate - expected) <= 4 * (expected * (1 - expected) / 128) ** 0.5
        )


@pytest.mark.parametrize("broadcast_rows, crowd", [(10**6, 1000), (10**6, 16), (-1, 1)])
def test_clusters_match_brute_force(
    spark, as_if_large, monkeypatch, broadcast_rows, crowd
):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(minhash_classes, "CROWDED_BUCKET", crowd)
    monkeypatch.setattr(minhash_classes, "_SLICE_ROWS", 20)
    rng = random.Random(2)
    texts = list(EDGE_CASE_TEXTS)
    texts += [
        mutate_text(generate_text(1, 200), rng.randint(0, 7), rng) for _ in range(150)
    ]
    texts += [
        f"{generate_text(2, 100)} {generate_text(100 + seed, rng.randint(2, 40))}"
        for seed in range(80)
    ]
    texts.append(generate_text(3, 200))
    for _ in range(20):
        texts.append(mutate_text(texts[-1], 3, rng))
    rng.shuffle(texts)
    clusters_df = near_duplicate_classes(make_corpus_df(spark, enumerate(texts)))
    assert dict(
        collect_sorted_rows(clusters_df, "doc_id", "class_id")
    ) == brute_force_clusters(dict(enumerate(texts)))


def test_many_near_duplicates_need_few_verifications_per_document(spark, monkeypatch):
    pair_counts = []
    original_verify = minhash_classes._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(minhash_classes, "_verified", verify_spy)
    rng = random.Random(3)
    base_text = generate_text(1, 150)
    texts = [mutate_text(base_text, rng.randint(0, 8), rng) for _ in range(1500)]
    clusters_df = near_duplicate_classes(make_corpus_df(spark, enumerate(texts)))
    assert dict(
        collect_sorted_rows(clusters_df, "doc_id", "class_id")
    ) == brute_force_clusters(dict(enumerate(texts)))
    assert sum(pair_counts) < 10 * len(texts)


def test_matching_pair_is_verified_once_despite_duplicate_rows(spark, monkeypatch):
    edge_dfs = []
    original_verify = minhash_classes._verified

    def verify_spy(*args):
        edge_dfs.append(original_verify(*args))
        return edge_dfs[-1]

    monkeypatch.setattr(minhash_classes, "_verified", verify_spy)
    text = generate_text(6, 100)
    clusters_df = near_duplicate_classes(
        make_corpus_df(spark, [(1, text), (2, f"{text} more")] * 200)
    )
    assert_rows(
        clusters_df.groupBy("doc_id", "class_id").count(), [(1, 1, 200), (2, 1, 200)]
    )
    assert sum(df.count() for df in edge_dfs) == 1


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(4, 104).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    clusters_df = near_duplicate_classes(
        make_corpus_df(spark, rows), MinHashSettings(band_rows=2)
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "class_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = generate_text(5, 60)
    rows = [(3, text), (3, text), (None, text), (2, text), (5, None), (6, "")]
    clusters_df = near_duplicate_classes(make_corpus_df(spark, rows)).select(
        "doc_id", "class_id"
    )
    assert_rows(clusters_df, [(3, 2), (3, 2), (None, None), (2, 2), (5, 5), (6, 5)])
    assert near_duplicate_classes(make_corpus_df(spark, [])).count() == 0
