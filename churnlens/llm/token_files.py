"""Store token ids as ORC files sorted by document id, for sequential or random access in training.

ORC run-length encodes the ids in stripes that tasks read in parallel. Files are range-partitioned
by document id, so stripe and row-group statistics prune ranges, and Bloom filters prune absent ids.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.errors import MissingDataError
from churnlens.functions.literals import collection_literal
from churnlens.llm.batches import lengths_to_offsets, slices
from churnlens.llm.tokenizing import (
    DOCUMENT_ORDER,
    broadcast_document_encoder,
    select_texts_with_sort_keys,
)
from churnlens.sources.folders import Folder

_TOKEN_FILE_SCHEMA = "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, token_ids array<int>"
_MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class OrcLayout:
    """ORC stripe size, documents per row index entry, and Bloom filter false positive rate."""

    stripe_bytes: int = 16 << 20
    index_stride: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, object]:
        """Return the options for Spark's ORC writer."""
        return {
            "compression": "zstd",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_stride,
            "orc.row.index.stride": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> int:
    """Write each document's token ids plus ``end_id`` to a new folder, and return the token count.

    A null or empty text is encoded as just ``end_id``. Duplicate rows are preserved, null ids sort
    first, and ties on id are broken by text hash. Empty input produces an empty, readable folder.
    The manifest, which stores one start offset per file, is written last.
    """
    spark = documents.sparkSession
    encoder = broadcast_document_encoder(spark, tokenizer_file, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
        token_offset = 0
        for batch in batches:
            for row_slice in slices(pc.binary_length(batch["text"])):
                token_ids = encoder.get().encode(batch["text"][row_slice])
                lengths = pc.list_value_length(token_ids).cast(pa.int64())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "part": pa.repeat(partition_id, len(token_ids)),
                        "start_in_part": token_offset
                        + lengths_to_offsets(lengths)[:-1],
                        "n_tokens": lengths,
                        "token_ids": token_ids,
                    }
                )
                token_offset += len(token_ids.values)

    # Salt with the source partition id so that a heavily duplicated row can be split across files.
    (
        select_texts_with_sort_keys(documents)
        .withColumn("source", F.spark_partition_id())
        .repartitionByRange(*DOCUMENT_ORDER, "source")
        .sortWithinPartitions(*DOCUMENT_ORDER)
        .mapInArrow(encode_partition, _TOKEN_FILE_SCHEMA)
        .write.options(**layout.options())
        .orc(path)
    )
    tokens_df = spark.read.schema(_TOKEN_FILE_SCHEMA).orc(path)
    token_counts = dict(tokens_df.groupBy("part").agg(F.sum("n_tokens")).collect())
    part_starts = lengths_to_offsets(
        [token_counts.get(part, 0) for part in range(max(token_counts, default=0))]
    ).tolist()
    manifest = {
        "end_id": end_id,
        "tokens": sum(token_counts.values()),
        "part_starts": part_starts,
    }
    Folder(spark, path).create_text(_MANIFEST, json.dumps(manifest))
    return manifest["tokens"]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``token_ids``.

    No shuffle is needed, and filters on ``doc_id`` are pushed down to the ORC indexes. Raises
    ``MissingDataError`` if there is no manifest, which marks a completed write.
    """
    folder = Folder(spark, path)
    if not folder.holds(_MANIFEST):
        raise MissingDataError(f"{path} holds no finished token files.")
    part_starts = collection_literal(
        json.loads(folder.read_text(_MANIFEST))["part_starts"], "array<bigint>"
    )
    global_offset = F.get(part_starts, F.col("part")) + F.col("start_in_part")
    tokens_df = spark.read.schema(_TOKEN_FILE_SCHEMA).orc(path)
    return tokens_df.select(
        "doc_id", global_offset.alias("start"), "n_tokens", "token_ids"
    )
