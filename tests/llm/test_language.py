"""Tests for language identification: held-out accuracy, calibration, rejection and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm.corpus import read_corpus_table
from churnlens.llm.language import Training, identify_language, train_language_model
from churnlens.llm.queries import document_languages
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, generate_text
from tests.support import make_df, collect_sorted_rows

# Synthetic languages. The first two share most of their syllables.
SYLLABLES = {
    "north": "ba ko mi tu ler san".split(),
    "south": "ba ko mi tu ril von".split(),
    "east": "жа ри мо ду".split(),
}


def make_labelled_df(spark, rows):
    return make_df(spark, "text string, lang string", rows)


def generate_labelled_texts(
    first_seed: int, count: int, num_words: int
) -> list[tuple[str, str]]:
    seeds = range(first_seed, first_seed + count)
    return [
        (generate_text(seed, num_words, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for seed in seeds
    ]


def predict(spark, model, texts) -> list:
    prediction_col = identify_language(spark, model, "text")
    predictions_df = make_corpus_df(spark, enumerate(texts)).select(
        "doc_id", prediction_col
    )
    return [pred for _, pred in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "north"), ("123", "digits"), ("no label", None)]
    return train_language_model(
        make_labelled_df(spark, generate_labelled_texts(0, 200, 60) + invalid_rows)
    )


def test_identifies_unseen_documents_using_their_full_text(spark, model):
    mostly_south = f"{generate_text(1, 9000, SYLLABLES['north'])} {generate_text(2, 40_000, SYLLABLES['south'])}"
    texts, languages = zip(
        *generate_labelled_texts(1000, 50, 30), (mostly_south, "south")
    )
    predictions = predict(spark, model, texts)
    assert model.languages == sorted(SYLLABLES)
    assert tuple(pred.lang for pred in predictions) == languages
    assert not any(pred.rejected for pred in predictions)


def test_scores_are_calibrated_on_short_texts(spark, model):
    texts, languages = zip(*generate_labelled_texts(2000, 1000, 2))
    predictions = predict(spark, model, texts)
    accuracy = np.mean(
        [pred.lang == lang for pred, lang in zip(predictions, languages)]
    )
    assert accuracy < 0.99
    assert np.mean([pred.score for pred in predictions]) == pytest.approx(
        accuracy, abs=0.04
    )


def test_label_noise_does_not_cause_false_rejections(spark):
    mislabelled = [
        (text, "south" if lang == "east" else "east")
        for text, lang in generate_labelled_texts(500, 60, 60)
    ]
    model = train_language_model(
        make_labelled_df(spark, generate_labelled_texts(0, 300, 60) + mislabelled)
    )
    texts, languages = zip(*generate_labelled_texts(1000, 50, 60))
    predictions = predict(spark, model, texts)
    assert [(pred.lang, pred.rejected) for pred in predictions] == [
        (lang, False) for lang in languages
    ]


def test_letterless_texts_are_undetermined_and_unseen_script_is_rejected(spark, model):
    letterless = [None, "", " 12 + 3 = 15 🙂 ́"]
    *undetermined, unseen_script = predict(
        spark, model, [*letterless, "これは全く別の文字で書かれた文です"]
    )
    assert undetermined == [("und", 0.0, True)] * 3
    assert unseen_script.lang in SYLLABLES and unseen_script.rejected
    assert all(
        0 < pred.score <= 1 for pred in predict(spark, model, EDGE_CASE_TEXTS[3:])
    )
    assert predict(spark, model, []) == []


def test_bounded_training_sample_keeps_rare_language_and_ignores_row_order(spark):
    rows = [(generate_text(seed, 20), "north") for seed in range(2000)] + [
        ("жари моду", "east")
    ] * 900
    settings = Training(max_examples=40, steps=100)
    baseline_model = train_language_model(make_labelled_df(spark, rows), settings)
    reordered_model = train_language_model(
        make_labelled_df(spark, rows[::-1]).repartition(5), settings
    )
    assert baseline_model.languages == ["east", "north"]
    assert np.array_equal(baseline_model.embeddings, reordered_model.embeddings)


@pytest.mark.parametrize(
    "rows, answer", [([], ("und", 0, False)), ([("a", "x")], ("x", 1, False))]
)
def test_model_with_fewer_than_two_languages_rejects_only_letterless_texts(
    spark, rows, answer
):
    model = train_language_model(make_labelled_df(spark, rows), Training(steps=5))
    assert predict(spark, model, ["words", None]) == [answer, ("und", 0, True)]


def test_document_languages_is_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    documents_df = read_corpus_table(spark, data_dir, "documents")
    result_df = document_languages(spark, data_dir)
    rows = result_df.join(documents_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    relabelled_df = documents_df.withColumn(
        "lang", F.when(is_held_out, "wrong").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    rerun_df = document_languages(spark, str(tmp_path))
    assert collect_sorted_rows(rerun_df, "doc_id", "lang_pred") == collect_sorted_rows(
        result_df, "doc_id", "lang_pred"
    )
