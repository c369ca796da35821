"""Exact k-nearest-neighbour search on binary codes using multi-index hashing (Norouzi, Punjani and Fleet 2012).

Each code is split into m segments, with one hash table per segment. Two codes within Hamming distance ``m * r + j``
differ by at most r bits in one of the first ``j + 1`` segments or by fewer than r in another. Each additional table
probed at radius r therefore extends the fully searched distance by one, and a query terminates once that distance
covers its k-th nearest candidate.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. For each tile (a shard and
block pair), a task indexes the shard and returns only the top k rows per query. Spark merges the partial results.
"""

from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.arrays import (
    from_binary,
    offsets_of,
    find_run_boundaries,
    expand_ranges,
)
from larder.llm.tasks import ship_library
from larder.llm.workspace import materialize_result

_MAX_SEGMENT_BITS = 16
_CANDIDATE_BATCH_SIZE = 1 << 22
_PARTITIONS_PER_TILE = 3


def binary_quantize(vector: Column) -> Column:
    """Quantize a vector to one bit per component: 1 if positive, otherwise 0 (including null and NaN)."""

    def encode_byte(index: Column) -> Column:
        components = (
            F.nanvl(F.get(vector, index * 8 + bit), F.lit(0.0)) for bit in range(8)
        )
        value = sum(
            F.when(component > 0, 128 >> bit).otherwise(0)
            for bit, component in enumerate(components)
        )
        return F.lpad(F.hex(value), 2, "0")

    byte_indexes = F.sequence(F.lit(0), F.shiftright(F.size(vector) - 1, 3))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(byte_indexes, encode_byte), "")),
    )


def find_nearest_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    rows_per_shard: int = 1 << 20,
    queries_per_block: int = 1 << 16,
) -> DataFrame:
    """Return the ``k`` nearest rows per query as ``query_id``, 1-based ``rank``, ``neighbour_id`` and ``distance``.

    Both inputs need an integer ``id`` and a binary ``code``. Ties are broken by the smaller id, and self-matches
    are included. Rows and queries with a null id or a null or empty code are dropped, and the rest are
    deduplicated by id, keeping the smallest code. Only codes of equal length are compared, so a query returns
    fewer than ``k`` rows if too few have its length.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = rows.sparkSession
    queries = _prepare_codes(queries)
    rows = _prepare_codes(rows)
    num_shards = max(
        -(-rows.count() // rows_per_shard), spark.sparkContext.defaultParallelism
    )
    num_blocks = max(-(-queries.count() // queries_per_block), 1)
    tile_cols = ("shard", "block", "width")

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        replicas: int,
    ) -> DataFrame:
        tiled_df = df.withColumns(
            {
                bucket_col: F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int"),
                replica_col: F.explode(F.sequence(F.lit(0), F.lit(replicas - 1))),
                "width": F.octet_length("code"),
            }
        )
        # Tiles are small but CPU-heavy. Set the partition count so Spark does not coalesce many into one task.
        return tiled_df.repartition(
            _PARTITIONS_PER_TILE * num_shards * num_blocks, *tile_cols
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    ship_library(spark)
    candidates = (
        assign_tiles(queries, "block", num_blocks, "shard", num_shards)
        .groupBy(*tile_cols)
        .cogroup(
            assign_tiles(rows, "shard", num_shards, "block", num_blocks).groupBy(
                *tile_cols
            )
        )
        .applyInArrow(search_tile, "query_id long, neighbour_id long, distance long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "neighbour_id", "distance"
    ).where(F.col("rank") <= k)


class MultiIndex:
    """Multi-index hash tables for one shard. Segments are about log2(number of codes) bits long."""

    def __init__(self, codes: np.ndarray) -> None:
        num_bits = codes.shape[1] * 8
        num_tables = -(-num_bits // min(len(codes).bit_length(), _MAX_SEGMENT_BITS))
        self.cuts = np.arange(num_tables + 1) * num_bits // num_tables
        self.segments = self._split(codes)
        self.members = np.argsort(self.segments, axis=1, kind="stable")
        sizes = (
            np.bincount(keys, minlength=1 << bits)
            for keys, bits in zip(self.segments, np.diff(self.cuts))
        )
        self.starts = list(map(offsets_of, sizes))

    def search(self, codes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and indices of each code's ``k`` nearest rows. Requires at least ``k`` indexed rows."""
        num_tables, num_rows = self.segments.shape
        query_segments = self._split(codes)
        active = np.arange(len(codes))
        top_k = np.full((len(codes), k), np.iinfo(np.int64).max)
        for covered_distance in count():
            if not len(active):
                break
            radius, table = divmod(covered_distance, num_tables)
            query_idx, row_idx = self._probe(
                table, radius, query_segments[table, active]
            )
            query_idx = active[query_idx]
            distances = np.bitwise_count(
                query_segments[:, query_idx] ^ self.segments[:, row_idx]
            )
            sort_keys = distances.sum(axis=0, dtype=np.int64) * num_rows + row_idx
            is_new = (distances[:table] > radius).all(axis=0) & (
                distances[table:] >= radius
            ).all(axis=0)
            is_better = is_new & (sort_keys < top_k[query_idx, -1])
            query_idx = np.concatenate([np.repeat(active, k), query_idx[is_better]])
            sort_keys = np.concatenate([top_k[active].ravel(), sort_keys[is_better]])
            order = np.lexsort((sort_keys, query_idx))
            top_k[active] = sort_keys[order][
                find_run_boundaries(query_idx[order])[:-1, None] + np.arange(k)
            ]
            active = active[top_k[active, -1] // num_rows > covered_distance]
        return np.divmod(top_k, num_rows)

    def _probe(
        self, table: int, radius: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (key index, row index) pairs where the row's segment is exactly ``radius`` bits from the key."""
        starts = self.starts[table]
        buckets = keys[:, None] ^ _bit_flip_masks(len(starts) - 1, radius)
        sizes = starts[buckets + 1] - starts[buckets]
        rows = self.members[
            table, expand_ranges(starts[buckets].ravel(), sizes.ravel())
        ]
        return np.repeat(np.arange(len(keys)), sizes.sum(axis=1)), rows

    def _split(self, codes: np.ndarray) -> np.ndarray:
        segments = np.split(np.unpackbits(codes, axis=1), self.cuts[1:-1], axis=1)
        return np.stack(
            [
                bits @ (1 << np.arange(bits.shape[1], dtype=np.uint16))
                for bits in segments
            ]
        )


def _prepare_codes(df: DataFrame) -> DataFrame:
    valid_df = df.select(F.col("id").cast("long"), "code").where(
        F.col("id").isNotNull() & (F.octet_length("code") > 0)
    )
    return materialize_result(valid_df.groupBy("id").agg(F.min("code").alias("code")))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        codes = from_binary(shard["code"])[0].reshape(len(shard), -1)
        # Among rows with the same code, only the k smallest ids can appear in a result, so index only those.
        code_ids = shard["code"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(code_ids, kind="stable")
        bounds = find_run_boundaries(code_ids[order])
        eligible = np.sort(
            order[expand_ranges(bounds[:-1], np.minimum(np.diff(bounds), k))]
        )
        index = MultiIndex(codes[eligible])
        k = min(k, len(eligible))
        for batch in block.to_batches(max(_CANDIDATE_BATCH_SIZE // len(eligible), 1)):
            distances, rows = index.search(
                from_binary(batch["code"])[0].reshape(-1, codes.shape[1]), k
            )
            results.append(
                [
                    np.repeat(batch["id"].to_numpy(), k),
                    ids[eligible[rows.ravel()]],
                    distances.ravel(),
                ]
            )
    return pa.table(list(np.hstack(results)), ["query_id", "neighbour_id", "distance"])


@cache
def _bit_flip_masks(cells: int, radius: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(cells)) == radius)
