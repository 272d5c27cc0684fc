"""Predefined queries that each run one operator over a full table and summarise its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.byte_pair import BytePairCodec
from churnlens.llm.corpus import (
    read_corpus_table,
    repartition_small_input,
    tokenizer_path,
)
from churnlens.llm.language import identify_language, train_language_model
from churnlens.llm.packing import pack_documents
from churnlens.llm.sharding import shuffle_into_shards
from churnlens.llm.simhash import near_duplicate_components
from churnlens.llm.token_files import read_token_files, write_token_files
from churnlens.llm.tokenizing import checksums
from churnlens.llm.top_k import quantize, top_inner_products
from churnlens.session import new_scratch_path

EOS_TOKEN_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning hashes of the token ids and decoded bytes."""
    codec = BytePairCodec(
        spark, tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    documents = repartition_small_input(read_corpus_table(spark, data_dir, "documents"))
    token_ids = F.col("coded.ids")
    return documents.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", token_ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_dir = output_dir or new_scratch_path(spark)
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        documents,
        output_dir,
        tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        EOS_TOKEN_ID,
    )
    checksum = F.arrow_udf(checksums, "bigint")("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Shuffle all documents into shards whose row counts differ by at most one."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(documents, num_shards).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    model = train_language_model(documents.filter(~is_held_out))
    prediction = identify_language(spark, model, "text").alias("found")
    return (
        repartition_small_input(documents)
        .select("doc_id", is_held_out.alias("held_out"), prediction)
        .select("doc_id", "held_out", "found.*")
        .withColumnRenamed("lang", "lang_pred")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = 50
) -> DataFrame:
    """Find the top five neighbours by inner product for each id divisible by ``query_stride``.

    Embeddings are quantized in steps of 1/256.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("bigint").alias("id"),
        quantize("embedding", 256).alias("vector"),
    )
    queries = vectors.filter(F.col("id") % query_stride == 0)
    return top_inner_products(queries, vectors).withColumnRenamed("id", "vec_id")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    documents = repartition_small_input(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_components(documents).withColumn(
        "fingerprint", fingerprint_hex
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each piece."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        documents, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    return pieces.drop("token_ids")
