"""Tests for the invariants of sharding by rendezvous hashing."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.llm.sharding import assign_shards, find_shard_moves, write_shards
from tests.comparing import assert_matches, values
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_corpus


@pytest.fixture
def records(spark):
    return spark.range(12_000).toDF("doc_id")


def test_shard_sizes_match_weights_and_slots_are_contiguous(records):
    assignments = values(assign_shards(records, [1, 0, 3]), "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert dict(shard_sizes) == pytest.approx({0: 3000, 2: 9000}, rel=0.05)
    assert assignments == [
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    ]


def test_resharding_only_moves_records_to_or_from_changed_shard(records):
    target_shards = values(find_shard_moves(records, [1] * 16, [1] * 17), "to_shard")
    assert set(target_shards) == {16}
    assert len(target_shards) == pytest.approx(12_000 / 17, rel=0.15)
    assert set(
        values(find_shard_moves(records, [1, 1, 1], [1, 0, 1]), "from_shard")
    ) == {1}


def test_sharded_write_preserves_edge_case_rows(spark, tmp_path):
    docs_df = make_corpus(spark, EDGE_CASE_DOCUMENTS).withColumns(
        {"bin": F.lit("mine"), "row": F.lit(1)}
    )
    write_shards(
        assign_shards(docs_df.withColumn("slot", F.lit("replaced")), [1, 1]),
        str(tmp_path / "shards"),
    )
    assert_matches(
        spark.read.parquet(str(tmp_path / "shards")).drop("shard", "slot"), docs_df
    )
    assert assign_shards(make_corpus(spark, []), [1]).count() == 0


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_rejects_invalid_weights(records, weights):
    with pytest.raises(ValueError, match="Weights"):
        assign_shards(records, weights)
