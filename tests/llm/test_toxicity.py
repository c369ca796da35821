"""Tests for the grammar-based toxicity model and its training. The insults and threats are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from larder.llm import queries
from larder.llm.corpus import read_table
from larder.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from larder.llm.toxicity_training import train_toxicity_model
from tests.comparing import assert_matches, values
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_corpus, random_words


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("what an idiot", [1.0]),
        ("You are an IDIOT!", [2.0]),
        ("you are not an idiot", [0.4]),
        ("no, idiot", [1.0]),
        ("they said you are an idiot", [0.5]),
        ('the sign read "idiot"', [0.25]),
        ("They said so. You idiot. Moron", [2.0, 1.0]),
        ("I will hurt you", [3.0]),
        ("I will not hurt you", [0.6]),
        ("kill the process and read the idiom", []),
    ],
)
def test_clause_weights_reflect_target_negation_and_reported_speech(text, weights):
    assert [weight for _, weight in ToxicityModel().clauses(text)] == pytest.approx(
        weights
    )


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("toxic").avg("predicted").collect()
    )
    # Some sample texts are labelled toxic but contain no insult, so perfect recall is not expected.
    assert positive_rate_by_label[1] > 0.9
    assert positive_rate_by_label[0] < 0.01


def test_keeps_edge_case_rows_and_detects_abuse_at_end_of_long_text(spark):
    abusive_text = " ".join(random_words(0, 50_000)) + ". I will hurt you, you idiot."
    docs_df = make_corpus(spark, [*EDGE_CASE_DOCUMENTS, (1, abusive_text)]).withColumns(
        {"score": F.lit("mine"), "other": F.lit(1)}
    )
    assert_matches(
        drop_toxic(docs_df, ToxicityModel()), docs_df.where("NOT doc_id <=> 1")
    )
    assert all(
        0 < score < 1
        for score in values(score_toxicity(docs_df, ToxicityModel()), "score")
    )


def test_training_without_usable_labels_returns_default_model(spark):
    labels_df = spark.createDataFrame(
        [(-1, 1), (-2, None), (None, 0)], "doc_id long, toxic int"
    )
    for documents in (EDGE_CASE_DOCUMENTS, []):
        assert (
            train_toxicity_model(make_corpus(spark, documents), labels_df)
            == ToxicityModel()
        )
