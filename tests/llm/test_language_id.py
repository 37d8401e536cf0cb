"""Test language identification on synthetic languages and held-out documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from tillworks.llm import language_id, queries


def make_labelled_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "lang string, text string", rows), "draw last n"
    )


@pytest.fixture(scope="module")
def model(spark) -> language_id.LanguageModel:
    """Train on data where language ``two`` spans two scripts and two ``en`` labels are wrong."""
    label_sources = [("en", "en"), ("de", "de"), ("two", "fr"), ("two", "ru")]
    rows = [
        (label, generate_text(seed, 10 + seed, lang))
        for label, lang in label_sources
        for seed in range(120)
    ]
    rows += [("en", generate_text(seed, 80, "de")) for seed in (500, 501)] + [
        ("en", generate_text(1, 40))
    ] * 200
    rows += [(None, generate_text(1, 50)), ("xx", None), ("xx", "12345")]
    return language_id.train(make_labelled_df(spark, rows), max_examples=150)


def test_ngrams_ignore_case_and_word_separators():
    clean, noisy, empty = language_id.ngram_counts(
        pa.array(["ab ab", " AB,\n42 aB!", "42 \u0301"])
    )
    assert sorted(clean[1]) == [1, *[2] * 7] and not len(empty[0])
    assert np.array_equal(clean, noisy)


def test_language_can_have_multiple_unit_norm_centroids(model):
    assert (
        set(model.languages) == {"de", "en", "two"} and model.languages.count("two") > 1
    )
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_identifies_and_accepts_unseen_texts_of_any_length(spark, model):
    label_sources = [("en", "en"), ("de", "de"), ("two", "fr"), ("two", "ru")]
    rows = [
        (label, generate_text(900, num_words, lang))
        for label, lang in label_sources
        for num_words in (4, 40, 100_000)
    ]
    predictions_df = language_id.identify(make_labelled_df(spark, rows), model)
    assert_rows_equal(
        predictions_df.select("lang", "lang_pred", "rejected"),
        [(x, x, False) for x, _ in rows],
    )


def test_out_of_distribution_texts_are_rejected_but_still_get_a_prediction(
    spark, model
):
    rows = [
        (1, "これは学習していない言語の文章です。" * 5),
        (2, "qjx vkq xxj zqj kkq jjx " * 30),
    ]
    df = make_documents_df(
        spark, [*rows, (3, generate_text(901, 30))], "verdict rejected"
    )
    for row in language_id.identify(df, model).collect():
        assert row.lang_pred in model.languages and row.rejected == (row.doc_id < 3)
    assert_rows_equal(language_id.filter_identified(df, model), df.filter("doc_id = 3"))


def test_handles_edge_case_rows(spark, model):
    df = make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "12 !? 🙂")], "score row")
    predictions_df = language_id.identify(df, model)
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "row",
        "with.dot",
        "lang_pred",
        "score",
        "rejected",
    ]
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == df.count()
    undetermined_df = predictions_df.filter("lang_pred = 'und'").select(
        "doc_id", "score", "rejected"
    )
    assert_rows_equal(
        undetermined_df, [(doc_id, 0.0, True) for doc_id in (1, 9001, 9002, 9003)]
    )


@pytest.mark.parametrize(
    ("examples", "lang"), [([], "und"), ([("zz", "words"), ("aa", "words")], "aa")]
)
def test_model_with_minimal_training_data_accepts_text_with_letters(
    spark, examples, lang
):
    model = language_id.train(make_labelled_df(spark, examples))
    predictions_df = language_id.identify(
        make_documents_df(spark, [(1, "other words"), (2, None)]), model
    )
    assert_rows_equal(
        predictions_df.select("lang_pred", "rejected"), [(lang, False), ("und", True)]
    )
    assert language_id.identify(make_documents_df(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, year):
    labels_df = spark.read.parquet(f"{year}/documents.parquet").select("doc_id", "lang")
    predictions_df = (
        queries.document_languages(spark, year)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    metric_exprs = [
        avg(expr(f"int({condition})")) for condition in ("lang_pred = lang", "rejected")
    ]
    accuracy, rejection_rate = predictions_df.agg(*metric_exprs).first()
    assert accuracy >= 0.98 and rejection_rate <= 0.02
