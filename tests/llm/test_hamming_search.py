"""Tests for Hamming nearest-neighbour search, checked against a brute-force scan."""

import random

import pytest
from pyspark.sql import functions as F

from larder.llm.hamming_search import find_nearest_neighbours, binary_quantize
from tests.comparing import values

CODES_SCHEMA = "id long, code binary"


@pytest.mark.parametrize("width", [1, 8])
def test_neighbours_match_brute_force_when_a_third_of_codes_are_identical(spark, width):
    rng = random.Random(width)
    codes = {
        row_id: rng.getrandbits(8 * width) if row_id % 3 else 5 for row_id in range(900)
    }
    codes_df = spark.createDataFrame(
        [(row_id, code.to_bytes(width, "big")) for row_id, code in codes.items()],
        CODES_SCHEMA,
    )
    expected = []
    for query_id in range(0, 900, 50):
        nearest = sorted(
            ((code ^ codes[query_id]).bit_count(), row_id)
            for row_id, code in codes.items()
        )[:7]
        expected += [
            (query_id, rank, row_id, distance)
            for rank, (distance, row_id) in enumerate(nearest, start=1)
        ]
    assert (
        values(
            find_nearest_neighbours(
                codes_df.where("id % 50 = 0"), codes_df, k=7, queries_per_block=5
            )
        )
        == expected
    )


def test_ignores_invalid_rows_and_handles_fewer_than_k_candidates(spark):
    codes = [
        (1, b"a"),
        (1, b"a"),
        (2, b"c"),
        (3, None),
        (4, b""),
        (None, b"a"),
        (5, b"aa"),
    ]
    codes_df = spark.createDataFrame(codes, CODES_SCHEMA)
    assert values(
        find_nearest_neighbours(codes_df.where("id <> 2"), codes_df, k=3)
    ) == [(1, 1, 1, 0), (1, 2, 2, 1), (5, 1, 5, 0)]
    assert find_nearest_neighbours(codes_df, codes_df.limit(0), k=3).count() == 0


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [
        (0, [1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 3.0]),
        (1, []),
        (2, None),
    ]
    quantized_df = spark.createDataFrame(
        vectors, "id long, vector array<float>"
    ).select("id", binary_quantize(F.col("vector")))
    assert values(quantized_df) == [
        (0, bytes([0b10000100, 0b10000000])),
        (1, None),
        (2, None),
    ]
