"""Tests for token files: lossless round trips, ORC file layout and the document encoder."""

import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from churnlens.errors import MissingDataError
from churnlens.llm.corpus import tokenizer_path
from churnlens.llm.queries import stored_token_ids
from churnlens.llm.token_files import OrcLayout, read_token_files, write_token_files
from churnlens.llm.tokenizing import broadcast_document_encoder
from churnlens.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    END_ID,
    make_corpus_df,
    crc_of,
    encode_with_reference_tokenizer,
    generate_text,
    read_documents,
)
from tests.support import assert_rows, get_physical_plan

TOKENIZER = "byte_bpe_50k.json"


def count_scanned_rows(df: DataFrame) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(1)
    alphabet = "sTt'1.,!éΣ語̸́<   \n  \x1c"
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(alphabet, k=30)) for _ in range(5000)),
    ]
    texts += [
        f"{chr(codepoint)}a {chr(codepoint)}\nA{chr(codepoint)}"
        for codepoint in range(0x500)
    ]
    encoder = broadcast_document_encoder(spark, tokenizer_path(name), END_ID).get()
    assert encoder.encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(name, texts)


def test_unknown_tokenizer_config_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    texts = EDGE_CASE_TEXTS[1:8]
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    expected = [tokenizer.encode(text).ids + [END_ID] for text in texts]
    tokenizer.enable_truncation(3)
    tokenizer.save(str(tmp_path / "other.json"))
    encoder = broadcast_document_encoder(
        spark, str(tmp_path / "other.json"), END_ID
    ).get()
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_duplicate_rows_are_distributed_across_files(spark, as_if_large, tmp_path):
    output_dir, (token_ids,) = tmp_path / "tokens", encode_with_reference_tokenizer(
        TOKENIZER, ["again and again"]
    )
    duplicates_df = make_corpus_df(spark, [(5, "again and again")] * 4000).repartition(
        8
    )
    write_token_files(duplicates_df, str(output_dir), tokenizer_path(TOKENIZER), END_ID)
    expected = [
        (5, index * len(token_ids), len(token_ids), token_ids) for index in range(4000)
    ]
    assert_rows(read_token_files(spark, str(output_dir)), expected)
    assert max(orc.ORCFile(path).nrows for path in output_dir.glob("*.orc")) <= 1500


def test_edge_case_rows_round_trip_in_doc_id_order(spark, as_if_large, tmp_path):
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    output_dir = str(tmp_path / "tokens")
    token_ids = encode_with_reference_tokenizer(TOKENIZER, [text for _, text in rows])
    total_tokens = write_token_files(
        make_corpus_df(spark, rows[::-1]), output_dir, tokenizer_path(TOKENIZER), END_ID
    )
    offsets = list(accumulate(map(len, token_ids), initial=0))
    stored_df = read_token_files(spark, output_dir)
    assert total_tokens == offsets[-1] and "Exchange" not in get_physical_plan(
        stored_df
    )
    assert_rows(
        stored_df,
        [
            (row[0], offset, len(ids), ids)
            for row, offset, ids in zip(rows, offsets, token_ids)
        ],
    )


def test_stripes_are_read_in_parallel_and_indexes_prune_row_groups(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    layout = OrcLayout(1 << 15, 1000, 0.001)
    documents_df = make_corpus_df(
        spark, [(2 * index, generate_text(index, 10)) for index in range(8000)]
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            documents_df, output_dir, tokenizer_path(TOKENIZER), END_ID, layout
        )
    (orc_path,) = Path(output_dir).glob("*.orc")
    assert orc.ORCFile(orc_path).nstripes > 2

    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        partition_ids_df = (
            read_token_files(spark, output_dir)
            .select(F.spark_partition_id())
            .distinct()
        )
        assert partition_ids_df.count() > 2
    stored_df = read_token_files(spark, output_dir)
    assert 0 < count_scanned_rows(stored_df.filter("doc_id = 5000")) <= 1024
    # This odd ID is absent but within a row group's min/max, so only the Bloom filter can prune it.
    assert count_scanned_rows(stored_df.filter("doc_id = 5001")) == 0


def test_empty_output_is_readable_and_incomplete_output_raises(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    assert (
        write_token_files(
            make_corpus_df(spark, []), output_dir, tokenizer_path(TOKENIZER), END_ID
        )
        == 0
    )
    assert read_token_files(spark, output_dir).count() == 0
    with pytest.raises(MissingDataError):
        read_token_files(spark, str(tmp_path))


def test_stored_token_ids_reports_offset_length_and_checksum_per_document(
    spark, tiny_data_dir
):
    doc_ids, texts = zip(*sorted(read_documents(tiny_data_dir).items()))
    token_ids = encode_with_reference_tokenizer(TOKENIZER, texts)
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(doc_ids, offsets, map(len, token_ids), map(crc_of, token_ids))
    assert_rows(stored_token_ids(spark, tiny_data_dir), expected)
