"""Sharding by weighted rendezvous hashing, implemented entirely with DataFrame expressions.

Each shard is scored with a hash of the record's key and the shard id, and the record goes to the highest-scoring
shard (Thaler and Ravishankar 1998; weighting from Schindelhauer and Schomaker 2005). A shard's score is
independent of the others, so adding, retiring or reweighting a shard only moves records into or out of it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.numbering import add_group_index

_RANDOM_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for each ``key``, where shard ``i`` receives a share of keys proportional to ``weights[i]``.

    Keys are hashed as strings, so an id keeps its shard when its integer type changes. Null is treated like any
    other key. A weight of zero retires a shard without renumbering the others.
    """
    if not any(weight > 0 for weight in weights) or min(weights) < 0:
        raise ValueError(
            "Weights must not be negative, and at least one must be positive"
        )
    candidates = F.array(
        *(
            F.struct(F.lit(shard).alias("shard"), F.lit(float(weight)).alias("weight"))
            for shard, weight in enumerate(weights)
            if weight > 0
        )
    )

    def score_shard(candidate: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key.cast("string"), candidate["shard"]), 64 - _RANDOM_BITS
        )
        uniform = (hash_bits + 0.5) / float(1 << _RANDOM_BITS)
        return F.struct(
            (F.log(uniform) / candidate["weight"]).alias("bid"),
            candidate["shard"].alias("shard"),
        )

    return F.array_max(F.transform(candidates, score_shard))["shard"]


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a record's contiguous zero-based index within its shard.

    Slots follow a deterministic pseudorandom order of the keys. Records with the same key, including null, get
    the same shard and consecutive slots. Other columns do not affect the assignment. Empty input returns no rows.
    """
    return add_group_index(
        records.withColumn("shard", rendezvous_shard(F.col(key), weights)),
        "slot",
        "shard",
        [key],
    )


def find_shard_moves(
    records: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return ``key``, ``from_shard`` and ``to_shard`` for each record that a change of weights or shards would move."""
    return records.select(
        key,
        rendezvous_shard(F.col(key), old_weights).alias("from_shard"),
        rendezvous_shard(F.col(key), new_weights).alias("to_shard"),
    ).where(F.col("from_shard") != F.col("to_shard"))


def write_shards(
    sharded_records: DataFrame, folder: str, records_per_task: int = 100_000
) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet directory, partitioned as ``shard=N``.

    Large shards are split across tasks, each of which writes its slot ranges in sorted order.
    """
    slot_range = F.floor(F.col("slot") / records_per_task)
    sorted_records = sharded_records.repartition(
        "shard", slot_range
    ).sortWithinPartitions("shard", "slot")
    sorted_records.write.partitionBy("shard").parquet(folder)
