"""Tests for the word n-gram model against a pure-Python Kneser-Ney reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from larder.llm.kneser_ney import FALLBACK_DISCOUNTS
from larder.llm.perplexity import WordModel, score_documents, train_word_model
from tests.comparing import values
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_corpus, split_words


def extract_ngrams(text, order):
    """Return the longest n-gram ending at each token, up to length ``order``."""
    tokens = [" begin", *split_words(text, lower=True), " end"]
    return [tuple(tokens[max(i - order + 1, 0) : i + 1]) for i in range(1, len(tokens))]


def compute_discounts(counts):
    count_of_counts = Counter(counts)
    if all(count_of_counts[count] for count in (1, 2, 3, 4)):
        ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimates = [
            count
            - (count + 1) * ratio * count_of_counts[count + 1] / count_of_counts[count]
            for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return [0, *estimates]
    return [0, *FALLBACK_DISCOUNTS]


def fit_kneser_ney(texts, order):
    counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    for length in range(order, 1, -1):
        counts.update([ngram[1:] for ngram in counts if len(ngram) == length])
    discounts = {
        n: compute_discounts(c for ngram, c in counts.items() if len(ngram) == n)
        for n in range(1, order + 1)
    }
    totals = Counter()
    backoff_mass = defaultdict(float)
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discounts[len(ngram)][min(count, 3)]
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in counts) + 1)

    def probability(ngram):
        backoff_prob = probability(ngram[1:]) if len(ngram) > 1 else uniform_prob
        discounted_count = counts[ngram] - discounts[len(ngram)][min(counts[ngram], 3)]
        return (
            (discounted_count + backoff_mass[ngram[:-1]] * backoff_prob)
            / totals[ngram[:-1]]
            if totals[ngram[:-1]]
            else backoff_prob
        )

    return probability


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model(spark, tmp_path, order):
    rng = random.Random(0)
    lengths = [20_000, *(rng.randrange(60) for _ in range(120))]
    texts = [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(length))
        for length in lengths
    ]
    documents = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    train_documents = documents[:-20]
    train_word_model(make_corpus(spark, train_documents), order, str(tmp_path))
    docs_df = make_corpus(spark, documents).withColumn("score", F.lit("mine"))
    scored_rows = score_documents(
        docs_df, WordModel.load(spark, str(tmp_path))
    ).collect()

    probability = fit_kneser_ney([text for _, text in train_documents], order)
    unigram_counts = Counter(
        ngram for _, text in train_documents for ngram in extract_ngrams(text, 1)
    )
    smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
    assert len(scored_rows) == len(documents)
    for row in scored_rows:
        text = dict(documents)[row.doc_id]
        counts = [unigram_counts[ngram] for ngram in extract_ngrams(text, 1)]
        assert (row.n_tokens, row.n_known) == (
            len(counts),
            sum(count > 0 for count in counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in counts)
        )
        assert row.score == pytest.approx(
            sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text, order))
        )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_word_model(make_corpus(spark, []))
    assert values(score_documents(make_corpus(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert score_documents(make_corpus(spark, []), model).count() == 0
