"""Order-preserving sequence packing, with cut points chosen by dynamic programming.

The corpus is split into blocks of consecutive ids by cumulative text size, so the result does not
depend on file layout, partitioning or the cluster. Each block is packed optimally by one task.
Only duplicate rows that span several blocks are assigned round-robin within each partition.
"""

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.errors import InvalidInputError
from churnlens.llm.batches import build_token_id_lists, lengths_to_offsets, slices
from churnlens.llm.tokenizing import (
    DOCUMENT_ORDER,
    LINE_FEED,
    checksums,
    broadcast_document_encoder,
    select_texts_with_sort_keys,
)
from churnlens.operators.ordered import with_running_sums

MAX_BLOCKS = 1 << 20

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, token_ids array<int>"
)
_SENTENCE_END = re.compile(rf"""([.!?]["')\]]*(</w>)?|{LINE_FEED})$""")
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence length, cut penalties (in padding tokens) and block size.

    Cuts between documents have no penalty. The block size is increased if the block count would
    exceed ``MAX_BLOCKS``.
    """

    length: int = 4096
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 160
    block_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if min(self.length, self.block_bytes) < 1:
            raise InvalidInputError("Sequences and blocks must have a positive size.")


def find_cut_candidates(
    document_offsets: np.ndarray, sentence_ends: np.ndarray, settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's candidate cut positions in ascending order, and their penalties.

    A sentence that exceeds the sequence length, or could cost more in padding than the penalty
    for cutting it, also gets mid-sentence candidates every 1/256 of the sequence length.
    """
    cut_types = np.zeros(document_offsets[-1] + 1, np.uint8)
    cut_types[sentence_ends], cut_types[document_offsets] = 2, 1
    ends = np.flatnonzero(cut_types)
    step = max(settings.length // 256, 1)
    for i in np.flatnonzero(
        np.diff(ends) > min(settings.mid_sentence_penalty, settings.length)
    ):
        cut_types[ends[i] + step : ends[i + 1] : step] = 3
    positions = np.flatnonzero(cut_types)
    penalties = np.array(
        [0, 0, settings.sentence_penalty, settings.mid_sentence_penalty]
    )
    return positions, penalties[cut_types[positions]]


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, length: int
) -> np.ndarray:
    """Return the cut positions that minimise padding plus penalties, including both endpoints.

    A sequence from ``i`` to ``j`` needs ``length - (positions[j] - positions[i])`` padding tokens,
    so the best start for ``j`` minimises ``cost[i] + positions[i]`` within ``length`` tokens. A
    monotonic queue tracks this sliding-window minimum, so the search runs in linear time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, 0, 0)])
    for index, (position, penalty) in enumerate(
        zip(positions[1:].tolist(), penalties[1:].tolist()), 1
    ):
        while queue[0][1] < position - length:
            queue.popleft()
        min_key, _, predecessors[index] = queue[0]
        key = min_key + length + penalty
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return positions[cut_indices[::-1]]


def _build_sort_keys(doc_ids: pa.Array, text_hashes: pa.Array) -> np.ndarray:
    columns = (
        doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy(),
        text_hashes.to_numpy(),
    )
    return np.column_stack(columns).view("i8,i8").ravel()


def _compute_block_boundaries(texts: DataFrame, block_bytes: int) -> np.ndarray:
    """Return the start key of every block after the first, at most ``MAX_BLOCKS`` in total.

    A key is repeated once for each block that its rows extend into, capped at its row count.
    """
    key_sizes = texts.groupBy(DOCUMENT_ORDER).agg(
        F.sum(F.octet_length("text") + 1).alias("size"), F.count("*").alias("rows")
    )
    block_size = F.greatest(
        F.lit(block_bytes), F.ceil(F.col("total_size") / MAX_BLOCKS)
    )
    boundaries_crossed = F.ceil(
        (F.col("size") - F.col("running_size") % block_size) / block_size
    )
    start_keys = (
        with_running_sums(key_sizes, [], DOCUMENT_ORDER, ["size"])
        .filter(boundaries_crossed > 0)
        .select(*DOCUMENT_ORDER, F.least(boundaries_crossed, "rows").alias("blocks"))
    )
    *keys, block_counts = start_keys.toArrow().columns
    return np.sort(np.repeat(_build_sort_keys(*keys), block_counts.to_numpy()))


def _block_number(block_starts: Broadcast) -> Column:
    """Return each row's block number, using round-robin when its key starts several blocks.

    Such rows are identical, so a retried task produces the same output regardless of read order.
    """

    @F.arrow_udf("int")
    def assign_blocks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        round_robin_counters = defaultdict(
            lambda: count(TaskContext.get().partitionId())
        )
        for doc_ids, text_hashes in batches:
            keys = _build_sort_keys(doc_ids, text_hashes)
            blocks = np.searchsorted(block_starts.value, keys, "right")
            block_counts = blocks - np.searchsorted(block_starts.value, keys, "left")
            for row in np.flatnonzero(block_counts > 1):
                blocks[row] -= (
                    next(round_robin_counters[blocks[row]]) % block_counts[row]
                )
            yield pa.array(blocks, pa.int32())

    return assign_blocks(*DOCUMENT_ORDER)


def _iter_piece_batches(
    block: int,
    doc_ids: pa.Array,
    offsets: np.ndarray,
    ids: np.ndarray,
    cuts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Split a block's token ids at document offsets and cuts, and yield the pieces in batches."""
    all_bounds = np.union1d(offsets, cuts)
    for rows in slices(np.diff(all_bounds), _TOKENS_PER_BATCH):
        bounds = all_bounds[rows.start : rows.stop + 1]
        starts = all_bounds[rows]
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        sequence_indices = np.searchsorted(cuts, starts, "right") - 1
        token_ids = build_token_id_lists(
            bounds - bounds[0], ids[bounds[0] : bounds[-1]]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": starts - offsets[doc_indices],
                "length": np.diff(bounds),
                "ids_crc32": checksums(token_ids),
                "doc_tokens": offsets[doc_indices + 1] - offsets[doc_indices],
                "sequence_id": (block << 32) + sequence_indices,
                "offset": starts - cuts[sequence_indices],
                "token_ids": token_ids,
            }
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Return one row per document piece with its source position, target position and token ids.

    Ordered by ``sequence_id`` and ``offset``, the pieces reconstruct all documents by ascending id,
    each followed by ``eos_id``. A sequence's id is ``block * 2**32`` plus its index in the block.
    A null or empty text yields only the EOS token, and long texts span sequences. Duplicate rows
    are all packed, null ids sort first, and empty input returns no rows.
    """
    spark = documents.sparkSession
    texts = select_texts_with_sort_keys(documents)
    block_starts = spark.sparkContext.broadcast(
        _compute_block_boundaries(texts, settings.block_bytes)
    )
    encoder = broadcast_document_encoder(spark, tokenizer_file, eos_id)
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab()
    sentence_end_ids = [
        token_id
        for token, token_id in vocabulary.items()
        if _SENTENCE_END.search(token)
    ]

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, lengths, token_chunks = [], [], []
        for batch in batches:
            block = batch["block"][0].as_py()
            doc_ids += batch["doc_id"].to_pylist()
            for rows in slices(pc.binary_length(batch["text"])):
                encoded = encoder.get().encode(batch["text"][rows])
                lengths.append(pc.list_value_length(encoded))
                token_chunks.append(encoded.values)
        if doc_ids:
            offsets = lengths_to_offsets(np.concatenate(lengths))
            ids = np.concatenate(token_chunks)
            token_chunks.clear()
            sentence_ends = np.flatnonzero(np.isin(ids, sentence_end_ids)) + 1
            cuts = find_optimal_cuts(
                *find_cut_candidates(offsets, sentence_ends, settings), settings.length
            )
            yield from _iter_piece_batches(
                block, pa.array(doc_ids, pa.int64()), offsets, ids, cuts
            )

    return (
        texts.withColumn("block", _block_number(block_starts))
        .repartitionById(len(block_starts.value) + 1, "block")
        .sortWithinPartitions(*DOCUMENT_ORDER)
        .mapInArrow(pack_block, _PIECE_SCHEMA)
    )
