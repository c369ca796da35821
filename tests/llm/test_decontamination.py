"""Tests for benchmark contamination detection and the underlying SimHash fingerprints."""

import random

import pytest
from pyspark.sql import functions as F

from larder.llm.decontamination import (
    WINDOW_SIZES,
    drop_contaminated,
    find_contamination,
)
from larder.llm.simhash import BLOCK_BITS, block_flip_masks, with_fingerprints
from tests.comparing import values
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_corpus, random_words


def make_benchmark(spark, items):
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def test_fingerprint_is_bitwise_majority_even_when_filtered(spark):
    rng = random.Random(0)
    features = [rng.getrandbits(63) for _ in range(50)]
    windows_df = spark.range(4).select(
        F.col("id").cast("int").alias("start"), F.lit(features).alias("features")
    )

    def bitwise_majority(hashes):
        return sum(
            1 << bit
            for bit in range(63)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )

    fingerprints_df = with_fingerprints(windows_df, WINDOW_SIZES).where(
        "fingerprint <> 0"
    )
    assert values(fingerprints_df, "start", "table", "fingerprint") == [
        (start, table, bitwise_majority(features[start : start + size]))
        for start in range(4)
        for table, size in enumerate(WINDOW_SIZES)
    ]


@pytest.mark.parametrize("radius", [0, 4, 5, 9, 12])
def test_flip_masks_cover_errors_within_radius_in_at_least_one_block(radius):
    rng = random.Random(radius)
    masks_by_block = block_flip_masks(radius)
    for _ in range(500):
        error_mask = sum(1 << bit for bit in rng.sample(range(64), radius))
        block_errors = [
            error_mask >> sum(BLOCK_BITS[:block]) & (1 << bits) - 1
            for block, bits in enumerate(BLOCK_BITS)
        ]
        assert any(
            block_error in masks
            for block_error, masks in zip(block_errors, masks_by_block)
        )


def test_detects_copies_and_long_excerpts_at_any_offset(spark):
    item = random_words(1, 54)
    short_item = random_words(2, 5)
    small_vocab_item = random_words(3, 30, vocabulary=100)
    words_by_doc_id = {
        **{
            doc_id: random_words(10, doc_id) + item[:44] + random_words(11, 9)
            for doc_id in range(4)
        },
        **{
            doc_id: random_words(12, doc_id) + small_vocab_item + random_words(13, 3)
            for doc_id in range(4, 8)
        },
        8: random_words(14, 30_000) + [f"{word.upper()}," for word in item],
        9: item[:50] + ["edited"] + item[51:],
        10: short_item,
        11: item[:43],
        12: sorted(item),
    }
    documents = [(doc_id, " ".join(words)) for doc_id, words in words_by_doc_id.items()]
    items = [
        *enumerate(map(" ".join, (item, short_item, small_vocab_item))),
        (3, None),
        (4, "a repeated row"),
    ]
    matches_df = find_contamination(
        make_corpus(spark, documents + documents[:1] + EDGE_CASE_DOCUMENTS),
        make_benchmark(spark, items),
    )
    assert values(matches_df.select("doc_id", "item_id", F.round("similarity", 6))) == [
        *((doc_id, 0, 0.8) for doc_id in range(4)),
        *((doc_id, 2, 1.0) for doc_id in range(4, 8)),
        (8, 0, 1.0),
        (9, 0, 0.92),
        (10, 1, 1.0),
    ]


def test_drop_contaminated_preserves_clean_rows_and_input_columns(spark):
    item = " ".join(random_words(1, 12))
    docs_df = make_corpus(
        spark, [(1, item), (1, "same id"), (None, item), (2, None)]
    ).withColumn("text_hash", F.lit("mine"))
    assert values(drop_contaminated(docs_df, make_benchmark(spark, [(0, item)]))) == [
        (1, "same id", "mine"),
        (2, None, "mine"),
    ]


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert (
        find_contamination(
            make_corpus(spark, EDGE_CASE_DOCUMENTS), make_benchmark(spark, [])
        ).count()
        == 0
    )
    assert (
        find_contamination(
            make_corpus(spark, []), make_benchmark(spark, EDGE_CASE_DOCUMENTS)
        ).count()
        == 0
    )
