"""Read-only lookup tables from 64-bit hashes to numeric rows, stored as sorted arrays."""

import uuid
from dataclasses import dataclass, field

import numpy as np

from larder.llm.arrays import combine, find_run_boundaries
from larder.llm.files import memory_map, open_for_writing
from larder.llm.parcels import Buckets


@dataclass(frozen=True)
class HashArray:
    """A dictionary-encoded lookup table that uses eight bytes per key.

    Most keys share their values with other keys, so an entry's low bits store an index into the deduplicated
    ``rows``. Those bits are ignored when comparing keys. Row 0 is all zeros and is returned for missing keys.
    """

    entries: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a table that maps distinct ``keys`` to their rows of float64 ``values``."""
        row_hashes = np.zeros(len(keys), np.uint64)
        for column in values.T:
            row_hashes = combine(row_hashes, column.view(np.uint64))
        _, first_idx, row_idx = np.unique(
            row_hashes, return_index=True, return_inverse=True
        )
        rows = np.vstack([np.zeros(values.shape[1]), values[first_idx]])
        return cls(
            np.sort(keys & ~_row_mask(rows) | (row_idx + 1).astype(np.uint64)), rows
        )

    @classmethod
    def mapped(cls, directory: str, filename: str) -> "HashArray":
        """Memory-map a file created by :meth:`write`."""
        data = np.frombuffer(memory_map(directory, filename), np.uint64)
        num_entries, width = map(int, data[:2])
        return cls(
            data[2 : 2 + num_entries],
            data[2 + num_entries :].view(np.float64).reshape(-1, width),
        )

    def write(self, directory: str, prefix: str) -> str:
        """Write the array and return its filename, which is unique so that a task retry cannot overwrite it."""
        filename = f"{prefix}-{uuid.uuid4().hex[:12]}.bin"
        with open_for_writing(f"{directory}/{filename}") as stream:
            for part in (
                np.array([len(self.entries), self.rows.shape[1]], np.uint64),
                self.entries,
                self.rows,
            ):
                stream.write(part.tobytes())
        return filename

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the row for each key, or zeros if the key is missing."""
        if not len(self.entries):
            return np.zeros((len(keys), self.rows.shape[1]))
        mask = _row_mask(self.rows)
        masked_keys = keys & ~mask
        row_idx = (
            self.entries.take(np.searchsorted(self.entries, masked_keys), mode="clip")
            ^ masked_keys
        )
        return self.rows.take(
            np.where(row_idx <= mask, row_idx, 0).view(np.int64), axis=0
        )


@dataclass(frozen=True)
class ShardedHashArray:
    """A lookup table stored as one :class:`HashArray` file per bucket, each memory-mapped lazily.

    Keys within a shard are shifted left to drop the bucket prefix, which frees the low bits for row indices.
    """

    folder: str
    buckets: Buckets
    files: dict[int, str]
    width: int
    _shards: dict[int, HashArray] = field(
        default_factory=dict, compare=False, repr=False
    )

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the row for each key. Keys are deduplicated and sorted, so each shard is read in a single pass."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        rows = np.zeros((len(unique_keys), self.width))
        buckets = self.buckets.of(unique_keys)
        bounds = find_run_boundaries(buckets)
        for bucket, start, stop in zip(
            buckets[bounds[:-1]].tolist(), bounds, bounds[1:]
        ):
            if bucket in self.files:
                rows[start:stop] = self._shard(bucket).lookup(
                    unique_keys[start:stop] << self.buckets.bits
                )
        return rows.take(inverse, axis=0)

    def _shard(self, bucket: int) -> HashArray:
        if bucket not in self._shards:
            self._shards[bucket] = HashArray.mapped(self.folder, self.files[bucket])
        return self._shards[bucket]


def _row_mask(rows: np.ndarray) -> np.uint64:
    return np.uint64((1 << len(rows).bit_length()) - 1)
