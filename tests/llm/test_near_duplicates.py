"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.minhash import SignatureScheme
from larder.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tests.comparing import values
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    random_words,
    split_words,
)


def reference_shingles(text, shingle_size):
    words = split_words(text, lower=True)
    return (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def reference_components(documents, shingle_size, min_jaccard_pct):
    shingle_sets, labels = [
        reference_shingles(text, shingle_size) for _, text in documents
    ], list(range(len(documents)))
    for a, b in combinations(range(len(documents)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= min_jaccard_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, label in zip(documents, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, other_label in zip(documents, labels)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), doc_id == min(
            member_ids, default=None
        )


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("larder.llm.linking.BLOCK_MEMBERS", 8)
    chain = [
        random_words(1, 400)[start : start + 100]
        for start in (0, 7, 14, 21, 28, 36, 43)
    ]
    at_threshold = [
        random_words(2, 102),
        random_words(2, 87),
        random_words(3, 102),
        random_words(3, 86),
    ]
    cluster = [
        random_words(4, 60)[:i] + [f"edit{i}"] + random_words(4, 60)[i + 1 :]
        for i in range(60)
    ]
    long_docs = [
        random_words(5, 50_000),
        random_words(5, 49_000),
        random_words(5, 25_000) + random_words(6, 25_000),
    ]
    texts = [
        *map(" ".join, chain + at_threshold + cluster + long_docs),
        "Two words",
        "two\tWORDS",
        "É",
        "é",
    ]
    documents = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    components_df = find_near_duplicate_components(
        make_corpus(spark, documents), shingle_words=3, similarity=0.85
    )
    assert Counter(values(components_df.drop("text_hash"))) == Counter(
        reference_components(documents, 3, 85)
    )


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_signatures_within_radius_always_share_a_key(similarity):
    scheme = SignatureScheme.for_similarity(similarity, 1e-5)
    rng = np.random.default_rng(0)
    for single_error_chunk in range(scheme.chunks):
        original = rng.integers(
            256, size=(scheme.chunks, scheme.chunk_length), dtype=np.uint8
        )
        perturbed = original.copy()
        for chunk, symbols in enumerate(perturbed):
            symbols[
                rng.permutation(scheme.chunk_length)[
                    : 1 if chunk == single_error_chunk else 2
                ]
            ] ^= 1
        assert (original != perturbed).sum() == scheme.radius
        assert (
            len(
                np.intersect1d(
                    *scheme.keys(np.stack([original.ravel(), perturbed.ravel()]))
                )
            )
            == 1
        )


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = make_corpus(
        spark, [(1, "a b"), (1, "a b"), (2, "A B"), (3, None), (4, "")]
    )
    docs_df = docs_df.withColumns({"count": F.lit("mine"), "text_hash": F.lit(7)})
    assert values(drop_near_duplicates(docs_df)) == [
        (1, "a b", "mine", 7),
        (3, None, "mine", 7),
        (4, "", "mine", 7),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicate_components(make_corpus(spark, [])).count() == 0
