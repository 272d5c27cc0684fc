"""Per-stage and end-to-end tests of the pipeline on a corpus with injected edge cases."""

from itertools import chain

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlens.llm.queries import PACKING_TOKENIZER
from tests.llm.corpora import (
    make_corpus_df,
    encode_with_reference_tokenizer,
    generate_text,
)
from tests.llm.test_language import generate_labelled_texts
from tests.support import make_df, collect_sorted_rows

CLEAN_DOCUMENTS = dict(enumerate(generate_labelled_texts(0, 30, 200)))
LONG_TEXT = generate_text(99, 30_000)
# The password is a dummy value for testing.
SECRET_TEXT_TEMPLATE = generate_text(98, 100) + " password={}"
EDGE_CASE_ROWS = [
    (100, None),
    (101, "1234 5678"),
    (102, "これは全く別の文字で書かれた文です"),
    (103, CLEAN_DOCUMENTS[0][0]),
    (104, LONG_TEXT),
    (104, LONG_TEXT),
    (105, LONG_TEXT.upper() + " ko"),
    (106, SECRET_TEXT_TEMPLATE.format("made_up_1")),
]
ROWS = [
    *((doc_id, text) for doc_id, (text, _) in CLEAN_DOCUMENTS.items()),
    *EDGE_CASE_ROWS,
]
EXPECTED_ROWS = [
    *ROWS[: len(CLEAN_DOCUMENTS)],
    (104, LONG_TEXT),
    (106, SECRET_TEXT_TEMPLATE.format("[REDACTED]")),
]


def make_documents_df(spark, rows):
    labels = make_df(
        spark,
        "doc_id bigint, lang string",
        [(doc_id, CLEAN_DOCUMENTS[doc_id][1]) for doc_id in CLEAN_DOCUMENTS],
    )
    labelled_df = make_corpus_df(spark, rows).join(labels, "doc_id", "left")
    return labelled_df.withColumn("n_chars", F.length("text").cast("bigint"))


def test_each_stage_handles_its_edge_cases_and_preserves_schema(spark):
    docs = make_documents_df(spark, ROWS)
    remaining_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "").checkpoint()
        assert result.dtypes == docs.dtypes
        remaining_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    result.filter("doc_id >= 100"), "doc_id"
                )
            ]
        )
        docs = result
    assert remaining_ids == [[103, 104, 104, 105, 106], [104, 106], [104, 106]]
    assert sorted(collect_sorted_rows(docs, "doc_id", "text")) == EXPECTED_ROWS


@pytest.mark.parametrize(
    "rows, survivors", [(ROWS, EXPECTED_ROWS), ([], []), ([(None, None)], [])]
)
def test_pipeline_packs_exactly_the_retained_documents(
    spark, tmp_path, rows, survivors
):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    segments = (
        corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    expected = encode_with_reference_tokenizer(
        PACKING_TOKENIZER, [text for _, text in survivors]
    )
    assert [*chain.from_iterable(segment.token_ids for segment in segments)] == [
        *chain(*expected)
    ]
