"""End-to-end tests for the corpus pipeline, with one case per stage. The abusive text is synthetic test data."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm.tokenizing import Vocabulary
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_corpus, random_words


def write_inputs(spark, input_dir, documents, benchmark_items):
    make_corpus(spark, documents).withColumn("length", F.lit("mine")).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    make_corpus(spark, benchmark_items).toDF("item_id", "text").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    make_corpus(spark, []).selectExpr("doc_id", "0 AS toxic").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean, duplicated, shared, first, second, benchmark_text = (
        " ".join(random_words(seed, 60)) for seed in range(6)
    )
    documents = [
        (1, clean),
        (2, "I will hurt you, you idiot."),
        (3, duplicated),
        (4, f"{duplicated} and more"),
        (5, f"{first} {shared}"),
        (6, f"{shared} {second}"),
        (7, f"see {benchmark_text} here"),
    ]
    pieces_df = corpus_pipeline.run(
        spark,
        write_inputs(
            spark, tmp_path, documents + EDGE_CASE_DOCUMENTS, [(0, benchmark_text)]
        ),
    )
    decode = Tokenizer.from_str(Vocabulary.load(spark).definition.value).decode
    ids_by_doc = defaultdict(bytes)
    for piece in pieces_df.orderBy("start").collect():
        ids_by_doc[piece.doc_id] += piece.ids
    assert {
        doc_id: decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in ids_by_doc.items()
    } == {
        1: clean,
        3: duplicated,
        5: first,
        6: second,
        **{doc_id: text or "" for doc_id, text in EDGE_CASE_DOCUMENTS},
    }


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).count() == 0
    )
