"""Tests that pre-filtering rows with a fixed-size key filter never changes results, even when the filter is saturated."""

import pytest

from larder.operators import sieve
from larder.operators.dedup import dedup_by_key, dedup_exact
from tests.comparing import values


@pytest.mark.parametrize("words", [1, sieve.FILTER_WORDS])
def test_filter_has_no_false_negatives_for_keys_or_duplicates(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    df = spark.range(600).selectExpr(
        "id", "nullif(id % 550, 7) AS key", "if(id < 300, 0D, -0D) AS day"
    )
    candidates_df, remaining_df = sieve.split_by_keys(df, df.where("id < 20"), ["key"])
    assert {*range(20), *range(550, 570)} <= set(values(candidates_df, "id"))
    assert values(candidates_df.union(remaining_df), "id") == list(range(600))
    assert values(dedup_by_key(df, ["key"], ["id"], in_place_by="day"), "id") == list(
        range(550)
    )
    assert values(dedup_exact(df.drop("id"), in_place_by="day")) == values(
        df.drop("id").distinct()
    )
