"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

A score is the sum of a few partial scores, one per slice of the dimensions. Each slice ranks the
corpus rows in its own list.

1. Gather the top entries of every local list. The k-th best of their scores is a safe cutoff.
2. Send the cutoff to every block. A row that reaches it must score at least ``cutoff / lists`` in
   some list, so only entries that meet this uniform threshold are candidates.
3. Look up the candidates' remaining partial scores and rank by exact score.

Corpus rows and queries are hash-partitioned into blocks of bounded size, and each query block is
paired with each row block. A block's lists stay in one task, so only k entries per query and block
are shuffled, regardless of ties.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.errors import InvalidInputError
from churnlens.session import checkpoint_frame

_MIN_SCORE = np.iinfo(np.int64).min
_SCORES_PER_BATCH = 1 << 20
_BLOCK_PAIR_KEYS = ["query_block", "row_block"]

CandidateSelector = Callable[[list[np.ndarray], np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SearchSettings:
    """``k`` is the number of neighbours. ``lists`` and ``block_rows`` only affect performance."""

    k: int = 5
    lists: int = 2
    block_rows: int = 8192

    def __post_init__(self) -> None:
        if min(self.k, self.lists, self.block_rows) < 1:
            raise InvalidInputError("All settings of a search must be positive.")


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    all_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _vectors_to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _cast_for_exact_matmul(queries: pa.Table, corpus: pa.Table) -> list[np.ndarray]:
    """Return both matrices as float64 for speed, or as int64 if float64 could lose precision."""
    columns = [queries["vector"], corpus["vector"]]
    width = max(pc.max(pc.list_value_length(column)).as_py() for column in columns)
    int_matrices = [_vectors_to_matrix(column, width) for column in columns]
    float_matrices = [matrix.astype(float) for matrix in int_matrices]
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max() for matrix in float_matrices
    )
    if score_bound >= 2**62:
        raise InvalidInputError("These vectors are too long for scores of 64 bits.")
    return float_matrices if score_bound < 2**52 else int_matrices


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the k highest scores in each row, breaking ties by lowest index."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    return is_above | is_tied & (
        is_tied.cumsum(axis=1) <= k - is_above.sum(axis=1, keepdims=True)
    )


def _search_block_pair(
    queries: pa.Table,
    corpus: pa.Table,
    selector: CandidateSelector,
    settings: SearchSettings,
) -> pa.Table:
    """Compute exact scores for the candidates from ``selector`` and keep the top k per query."""
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(corpus):
        corpus = corpus.sort_by("id")
        query_matrix, corpus_matrix = _cast_for_exact_matmul(queries, corpus)
        submatrices = [
            np.ascontiguousarray(corpus_matrix[:, i :: settings.lists].T)
            for i in range(settings.lists)
        ]
        row_ids = corpus["id"].to_numpy()
        batch_size = max(_SCORES_PER_BATCH // len(corpus), 1)
        for start in range(0, len(queries), batch_size):
            batch, vectors = (
                queries.slice(start, batch_size),
                query_matrix[start : start + batch_size],
            )
            query_ids = batch["id"].to_numpy()
            cutoffs = batch["cutoff"].to_numpy()
            partial_scores = [
                (vectors[:, i :: settings.lists].copy() @ submatrix).astype(np.int64)
                for i, submatrix in enumerate(submatrices)
            ]
            query_idx, row_idx = np.nonzero(
                selector(partial_scores, cutoffs) & (query_ids[:, None] != row_ids)
            )
            candidates = np.stack(
                [
                    query_idx,
                    row_ids[row_idx],
                    sum(scores[query_idx, row_idx] for scores in partial_scores),
                ]
            )
            candidates = candidates[:, candidates[2] >= cutoffs[query_idx]]
            query_idx, *ranked = candidates[
                :, np.lexsort((-candidates[2], candidates[0]))
            ]
            rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            results.append(
                np.stack([query_ids[query_idx], *ranked])[:, rank < settings.k]
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    valid = vectors.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    deduplicated = checkpoint_frame(
        valid.groupBy("id").agg(F.max("vector")).toDF("id", "vector")
    )
    num_blocks = max(math.ceil(deduplicated.count() / block_rows), 1)
    return (
        deduplicated.withColumn(
            block_col, F.pmod(F.xxhash64("id"), num_blocks).cast("int")
        ),
        num_blocks,
    )


def top_inner_products(
    queries: DataFrame, corpus: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``id`` and ``score`` for up to k best matches per query.

    Both DataFrames need ``id`` and an integer ``vector``. A query never matches its own id, and
    ties go to the smaller id. Rows with a null id, vector or component are dropped. Duplicate ids
    keep their greatest vector, and shorter vectors are zero-padded. The result is empty if either
    input is empty. The search fails if scores could exceed 62 bits.
    """
    queries, num_query_blocks = _assign_blocks(
        queries, "query_block", settings.block_rows
    )
    corpus, num_row_blocks = _assign_blocks(corpus, "row_block", settings.block_rows)

    def replicate_to_blocks(
        block_col: str, num_blocks: int, df: DataFrame
    ) -> DataFrame:
        return df.withColumn(
            block_col, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )

    def search_blocks(queries_df: DataFrame, selector: CandidateSelector) -> DataFrame:
        block_pairs = (
            replicate_to_blocks("row_block", num_row_blocks, queries_df)
            .groupBy(_BLOCK_PAIR_KEYS)
            .cogroup(
                replicate_to_blocks("query_block", num_query_blocks, corpus).groupBy(
                    _BLOCK_PAIR_KEYS
                )
            )
        )
        candidates = block_pairs.applyInArrow(
            lambda query_block, row_block: _search_block_pair(
                query_block, row_block, selector, settings
            ),
            "query_id bigint, id bigint, score bigint",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "id", "score")
        return ranked.filter(F.col("rank") <= settings.k)

    def select_local_top_k(
        partial_scores: list[np.ndarray], _: np.ndarray
    ) -> np.ndarray:
        return np.any(
            [_top_k_mask(scores, settings.k + 1) for scores in partial_scores], axis=0
        )

    def select_above_threshold(
        partial_scores: list[np.ndarray], cutoffs: np.ndarray
    ) -> np.ndarray:
        return np.any(
            [
                scores >= cutoffs[:, None] // len(partial_scores)
                for scores in partial_scores
            ],
            axis=0,
        )

    no_cutoff = F.lit(_MIN_SCORE)
    kth_best = search_blocks(
        queries.withColumn("cutoff", no_cutoff), select_local_top_k
    ).filter(f"rank = {settings.k}")
    cutoffs = kth_best.select(F.col("query_id").alias("id"), "score")
    queries_with_cutoffs = queries.join(cutoffs, "id", "left")
    return search_blocks(
        queries_with_cutoffs.withColumn("cutoff", F.coalesce("score", no_cutoff)),
        select_above_threshold,
    )
