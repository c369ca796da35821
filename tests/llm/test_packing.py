"""Tests for sequence packing, verified by an exact round trip against the tokenizers library."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.cutting_stock import solve_cutting_stock
from larder.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from larder.llm.tokenizing import DEFAULT_TOKENIZER_FILE, Vocabulary
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_corpus, random_words


def test_packed_sequences_round_trip_all_tokens(spark):
    texts = [" ".join(random_words(seed, seed * 7 % 150)) for seed in range(150)]
    documents = [
        *enumerate([*texts, "a <|endoftext|> b", " ".join(random_words(0, 20_000))]),
        *EDGE_CASE_DOCUMENTS,
    ]
    pieces_df = split_into_pieces(
        make_corpus(spark, documents).withColumn("start", F.lit("mine")),
        Vocabulary.load(spark),
        256,
    )
    assigned_df = assign_pieces_to_sequences(
        pieces_df.withColumn("offset", F.lit("replaced")), 256
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(assigned_df, 256).collect()
    }

    actual, tokens_per_sequence = Counter(), Counter()
    for row in assigned_df.orderBy("offset").collect():
        assert row.offset == tokens_per_sequence[row.sequence_id]
        tokens_per_sequence[row.sequence_id] += row.length
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        actual[row.doc_id, row.start, row.doc_tokens, tuple(ids.tolist())] += 1

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    expected = Counter()
    for doc_id, text in documents:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 256])
            for start in range(0, len(ids), 256)
        )
    assert actual == expected
    assert sorted(sequences) == list(range(len(sequences)))
    assert set(map(len, sequences.values())) == {256}
    assert tokens_per_sequence.total() > 0.98 * 256 * len(sequences)


@pytest.mark.parametrize("seed", range(4))
def test_cutting_stock_meets_demand_exactly_with_low_waste(seed):
    rng = random.Random(seed)
    demand = {
        size: rng.randrange(1, 10 ** (2 * seed + 2))
        for size in rng.sample(range(1, 60), 30)
    }
    patterns = solve_cutting_stock(demand, 128)
    packed = Counter()
    for pattern, num_bins in patterns.items():
        assert sum(pattern) <= 128
        packed.update(
            {size: count * num_bins for size, count in Counter(pattern).items()}
        )
    assert packed == demand
    assert (
        sum(patterns.values())
        <= 1.01 * sum(size * count for size, count in demand.items()) / 128 + 2
    )


def test_empty_corpus_returns_no_pieces(spark):
    assert (
        assign_pieces_to_sequences(
            split_into_pieces(make_corpus(spark, []), Vocabulary.load(spark), 256), 256
        ).count()
        == 0
    )
