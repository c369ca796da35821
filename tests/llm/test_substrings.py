"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.llm import queries
from larder.llm.substrings import (
    deduplicate_substrings,
    find_longest_repeats,
    remove_repeated_spans,
)
from tests.comparing import values
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    random_words,
    split_words,
)

PASSAGE = random_words(0, 80)
TEXTS = [
    " ".join(random_words(1, 20) + PASSAGE + random_words(2, 20)),
    "\n".join(PASSAGE[:35] + random_words(3, 5)),
    " \t".join(random_words(4, 5) + PASSAGE[40:74]),
    " ".join(random_words(5, 40) * 2),
    " ".join(["same"] * 36),
    " ".join(["once"] * 35),
    " ".join(random_words(6, 100_000) + PASSAGE[-50:]),
    *(" ".join(random_words(seed, 200, vocabulary=2)) for seed in range(10)),
]
DOCUMENTS = [
    *enumerate(TEXTS),
    *EDGE_CASE_DOCUMENTS,
    *[(99, " ".join(random_words(7, 35)))] * 2,
]


def reference_dedup_substrings(window):
    doc_words = [split_words(text) for _, text in DOCUMENTS]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(DOCUMENTS, doc_words, doc_ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize("window", [3, 16])
def test_span_removal_matches_brute_force(spark, window):
    rows = remove_repeated_spans(make_corpus(spark, DOCUMENTS), window).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in rows
    )
    assert actual == Counter(reference_dedup_substrings(window))


def test_digest_is_sha256_of_remaining_words(spark, tmp_path):
    make_corpus(spark, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in reference_dedup_substrings(35)
    ]
    assert Counter(values(queries.substring_dedup(spark, str(tmp_path)))) == Counter(
        expected
    )


def test_deduplication_preserves_other_columns_and_recomputes_n_chars(spark):
    docs_df = make_corpus(spark, [(1, "a b c"), (2, "own\na b c"), (3, None)])
    docs_df = docs_df.withColumns(
        {"spans": F.lit("mine"), "n_chars": F.length("text"), "text_hash": F.lit(7)}
    )
    assert values(deduplicate_substrings(docs_df, window=3)) == [
        (2, "own", "mine", 3, 7),
        (3, None, "mine", None, 7),
    ]


def test_longest_repeat_search_doubles_window_until_no_repeats_remain(spark):
    assert values(find_longest_repeats(make_corpus(spark, DOCUMENTS[:2]))) == [
        (0, 32),
        (1, 32),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_spans(make_corpus(spark, [])).count() == 0
