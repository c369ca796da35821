"""Tests for language identification, evaluated by held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from larder.llm.corpus import in_fold, read_table
from larder.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_models,
)
from tests.comparing import values
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_corpus


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "documents")


@pytest.fixture(scope="module")
def models(docs):
    return train_language_models(docs.where(~in_fold(2, 4)))


def test_held_out_accuracy_is_high_and_rejection_rate_is_low(docs, models):
    predictions_df = identify_languages(docs.where(in_fold(2, 4)), models).join(
        docs, "doc_id"
    )
    accuracy, rejection_rate = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.97
    assert rejection_rate < 0.05


def test_text_without_letters_is_undetermined_and_unseen_script_is_rejected(
    spark, models
):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (1, "12 + 34 🙂"),
        (2, "совсем другой язык " * 20_000),
    ]
    predictions = identify_languages(
        make_corpus(spark, documents).withColumn("score", F.lit("mine")), models
    ).collect()
    assert len(predictions) == len(documents)
    assert {row.doc_id for row in predictions if row.lang_pred == UNDETERMINED} == {
        -1,
        -2,
        -3,
        1,
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    assert [row.rejected for row in predictions if row.doc_id == 2] == [True]


def test_ties_are_broken_alphabetically_by_language(spark):
    train_df = spark.createDataFrame(
        [("b", "abc"), ("a", "abc"), (None, "abc"), ("c", None)],
        "lang string, text string",
    )
    predictions_df = identify_languages(
        make_corpus(spark, [(1, "abc")]), train_language_models(train_df)
    )
    assert values(predictions_df, "lang_pred", "score") == [("a", 0.5)]


def test_handles_empty_training_set_and_empty_corpus(spark, docs, models):
    empty_models = train_language_models(docs.limit(0))
    assert values(
        identify_languages(make_corpus(spark, [(1, "abc")]), empty_models), "lang_pred"
    ) == [UNDETERMINED]
    assert identify_languages(make_corpus(spark, []), models).count() == 0
