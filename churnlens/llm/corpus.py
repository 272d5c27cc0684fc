"""Read corpus tables and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from churnlens.errors import InvalidInputError
from churnlens.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings`` or ``conversations`` without enforcing a schema."""
    return spark.read.parquet(get_table_path(data_dir, name))


def repartition_small_input(documents: DataFrame) -> DataFrame:
    """Range-partition documents by ``doc_id`` if there are too few partitions to use all cores."""
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() >= parallelism:
        return documents
    return documents.repartitionByRange(parallelism, "doc_id")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InvalidInputError(
            "Name the folder of the tokenizers, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)
