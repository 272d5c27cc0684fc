"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
scratch folder and read back, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm.corpus import (
    read_corpus_table,
    repartition_small_input,
    tokenizer_path,
)
from churnlens.llm.language import identify_language, train_language_model
from churnlens.llm.packing import pack_documents
from churnlens.llm.queries import EOS_TOKEN_ID, PACKING_TOKENIZER
from churnlens.llm.secret_scan import redact_secrets
from churnlens.llm.simhash import drop_near_duplicates
from churnlens.session import new_scratch_path


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents, and drop any document it rejects.

    Null texts and texts without letters are dropped. Labels are optional and duplicates are kept.
    """
    prediction = identify_language(spark, train_language_model(docs), "text")
    return repartition_small_input(docs).filter(~prediction["rejected"])


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash near-duplicate cluster and deduplicate repeated rows."""
    return drop_near_duplicates(repartition_small_input(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping all rows. Rows without secrets are unchanged."""
    return redact_secrets(repartition_small_input(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of 4,096-token sequences with their IDs, treating null text as empty."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the stored segments (no rows for empty input)."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
