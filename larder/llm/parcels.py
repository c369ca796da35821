"""Shuffling of billions of small hashed records as packed blocks: one row per input chunk and hash bucket.

One Spark row per n-gram or window would take several times the record's size and be far slower to process.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import (
    from_binary,
    offsets_of,
    find_run_boundaries,
    expand_ranges,
    to_binary,
)
from larder.llm.tasks import Batches, map_batches

PACKED_BLOCK_SCHEMA = "bucket int, keys binary, values binary"

RECORDS_PER_BUCKET = 1 << 20
_MIN_BITS = 3
_NO_POSITION = -1
_CODEC = "zstd"


@dataclass(frozen=True)
class Buckets:
    """A partitioning of 64-bit hashes into equal ranges, numbered by their leading ``bits``."""

    bits: int

    @classmethod
    def for_records(cls, n_records: int) -> "Buckets":
        """Choose enough buckets for each one to fit in a task's memory."""
        return cls(max((n_records // RECORDS_PER_BUCKET).bit_length(), _MIN_BITS))

    def __len__(self) -> int:
        return 1 << self.bits

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bucket id of each hash."""
        return (hashes >> (64 - self.bits)).astype(np.int32)

    def reduce(
        self, blocks: DataFrame, reducer: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Repartition ``blocks`` by bucket and apply ``reducer`` to each bucket's blocks, one task per bucket."""

        def reduce_partition(batches: Batches) -> Batches:
            if bucket_batches := list(batches):
                yield from reducer(pa.Table.from_batches(bucket_batches)).to_batches()

        return map_batches(
            blocks.repartitionById(len(self), F.col("bucket")), reduce_partition, schema
        )


def pack_records(
    bucket_ids: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack records sorted by bucket into blocks. Rows of ``values`` are repetitive, so they are compressed."""
    bounds = find_run_boundaries(bucket_ids)
    compressed = [
        pa.compress(blob.as_buffer(), _CODEC, asbytes=True)
        for blob in to_binary(values, bounds)
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[bounds[:-1]],
            "keys": to_binary(keys, bounds),
            "values": pa.array(compressed, pa.binary()),
        }
    )


def unpack_records(
    blocks: pa.Table, dtype: type, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack blocks created by :func:`pack_records` into keys and rows of ``width`` values."""
    keys, bounds = from_binary(blocks["keys"], np.uint64)
    sizes = (np.diff(bounds) * width * np.dtype(dtype).itemsize).tolist()
    data = b"".join(
        pa.decompress(blob.as_buffer(), size, _CODEC)
        for blob, size in zip(blocks["values"], sizes)
    )
    return keys, np.frombuffer(data, dtype).reshape(-1, width)


def pack_for_matching(
    buckets: Buckets,
    partition_hashes: np.ndarray,
    keys: np.ndarray,
    positions: np.ndarray,
) -> pa.RecordBatch:
    """Pack records so that :func:`find_duplicate_records` can find the ``positions`` of duplicate keys.

    Positions must be ascending and non-negative. ``partition_hashes`` select the bucket and must be equal for
    equal keys. To avoid skew, a key that is already duplicated within this chunk sends only one sentinel record,
    with no position, to its bucket; its actual records go to a bucket salted per chunk. However frequent a key
    is, its own bucket therefore receives one record for it per chunk.
    """
    is_duplicate, sentinel_indices = _find_duplicate_keys(keys)
    bucket_ids = buckets.of(
        np.concatenate(
            [
                partition_hashes[sentinel_indices],
                np.where(is_duplicate, partition_hashes ^ keys.sum(), partition_hashes),
            ]
        )
    )
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(len(buckets))), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    bounds = find_run_boundaries(bucket_ids)
    keys = np.concatenate([keys[sentinel_indices], keys])[order]
    positions = np.concatenate(
        [np.full(len(sentinel_indices), _NO_POSITION), positions]
    )[order]
    return pa.record_batch(
        {
            "bucket": bucket_ids[bounds[:-1]],
            "keys": to_binary(keys, bounds),
            "values": encode_positions(positions, bounds),
        }
    )


def find_duplicate_records(
    blocks: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the keys and positions of a bucket's records with duplicate keys, and each block's bounds in them."""
    keys, bounds = from_binary(blocks["keys"], np.uint64)
    positions = decode_positions(blocks["values"])
    mask = _find_duplicate_keys(keys)[0] & (positions != _NO_POSITION)
    return keys[mask], positions[mask], offsets_of(mask)[bounds]


def encode_positions(positions: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each ascending run of positions as varints: seven data bits and a continuation bit per byte."""
    deltas = np.diff(positions, prepend=_NO_POSITION)
    run_starts = bounds[:-1][np.diff(bounds) > 0]
    deltas[run_starts] = positions[run_starts] - _NO_POSITION
    sizes = np.ones(len(deltas), np.uint8)
    for bits in range(7, int(deltas.max(initial=0)).bit_length(), 7):
        sizes += deltas >= 1 << bits
    offsets = offsets_of(sizes)
    data = np.empty(offsets[-1], np.uint8)
    write_offsets = offsets[:-1]
    while len(deltas):
        has_more = deltas > 127
        data[write_offsets] = deltas.astype(np.uint8) | has_more.view(
            np.uint8
        ) * np.uint8(128)
        deltas = deltas.compress(has_more) >> 7
        write_offsets = write_offsets.compress(has_more) + 1
    return to_binary(data, offsets[bounds])


def decode_positions(column: pa.ChunkedArray) -> np.ndarray:
    """Decode rows created by :func:`encode_positions` into a flat array of positions."""
    data, byte_bounds = from_binary(column)
    offsets = np.concatenate([[0], np.flatnonzero(data < 128) + 1])
    deltas = (data[offsets[:-1]] & 127).astype(np.int64)
    sizes = np.diff(offsets)
    for byte in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > byte)
        deltas[pending] |= (data[offsets[pending] + byte] & 127).astype(
            np.int64
        ) << 7 * byte
    prefix_sums = offsets_of(deltas)
    bounds = np.searchsorted(offsets, byte_bounds)
    return (
        prefix_sums[1:]
        - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
        + _NO_POSITION
    )


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys that occur more than once, and the index of one occurrence of each."""
    order = np.argsort(keys)
    bounds = find_run_boundaries(keys[order])
    sizes = np.diff(bounds)
    starts = bounds[:-1][sizes > 1]
    sizes = sizes[sizes > 1]
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[expand_ranges(starts, sizes)]] = True
    return is_duplicate, order[starts]
