"""Shingling, b-bit MinHash signatures, and index keys for finding all signatures within a Hamming radius."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from larder.llm.arrays import (
    GOLDEN_RATIO_64,
    combine,
    mix64,
    offsets_of,
    find_run_boundaries,
    rolling_hashes,
)
from larder.llm.words import Words

# Each symbol keeps b = 8 bits of a MinHash value (Li and König 2010), so a chunk of up to eight fits in 64 bits.
MAX_CHUNK_LENGTH = 8
MAX_SIGNATURE_LENGTH = 208

_SHINGLE_CACHE_SIZE = 1 << 15


@dataclass(frozen=True)
class SignatureScheme:
    """A MinHash signature layout with ``chunks`` chunks of ``chunk_length`` symbols each.

    By the pigeonhole principle, two signatures that differ in at most :attr:`radius` symbols have a chunk with at
    most one mismatch. Each chunk is therefore indexed once per position, with that position masked out.
    """

    chunks: int
    chunk_length: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "SignatureScheme":
        """Return the most selective scheme with a false negative rate of at most ``miss_rate`` at ``similarity``."""
        for chunk_length in range(MAX_CHUNK_LENGTH, 1, -1):
            for chunks in range(1, MAX_SIGNATURE_LENGTH // chunk_length + 1):
                if (scheme := cls(chunks, chunk_length)).miss_rate(
                    similarity
                ) <= miss_rate:
                    return scheme
        raise ValueError(
            f"{MAX_SIGNATURE_LENGTH} symbols cannot find a similarity as low as {similarity} so reliably"
        )

    @property
    def symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return 2 * self.chunks - 1

    def miss_rate(self, similarity: float) -> float:
        """Return an upper bound on the probability that a pair with this Jaccard similarity exceeds the radius."""
        return sum(
            math.comb(self.symbols, errors)
            * (1 - similarity) ** errors
            * similarity ** (self.symbols - errors)
            for errors in range(self.radius + 1, self.symbols + 1)
        )

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute one signature row per shingle set. Empty sets get all zeros."""
        min_hashes = np.zeros((self.symbols, len(bounds) - 1), np.uint64)
        multipliers = (
            mix64(
                np.arange(1, self.symbols + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).astype(np.uint32)
            | 1
        )
        non_empty = np.flatnonzero(np.diff(bounds))
        # Process sets in batches small enough to stay in the CPU cache across all permutations.
        batch_bounds = find_run_boundaries(bounds[non_empty] // _SHINGLE_CACHE_SIZE)
        for set_idx in (
            non_empty[start:stop] for start, stop in zip(batch_bounds, batch_bounds[1:])
        ):
            starts = bounds[set_idx] - bounds[set_idx[0]]
            values = shingles[bounds[set_idx[0]] : bounds[set_idx[-1] + 1]].astype(
                np.uint32
            )
            min_hashes[:, set_idx] = [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ]
        return mix64(min_hashes).astype(np.uint8).T

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's index keys: one per symbol, hashing its position and the rest of its chunk."""
        chunks = np.zeros((len(signatures), self.chunks, MAX_CHUNK_LENGTH), np.uint8)
        chunks[:, :, : self.chunk_length] = signatures.reshape(
            -1, self.chunks, self.chunk_length
        )
        masked = chunks.view("<u8") & ~(
            np.uint64(255) << np.arange(self.chunk_length, dtype=np.uint64) * 8
        )
        return combine(
            np.arange(self.symbols, dtype=np.uint64),
            mix64(masked.reshape(-1, self.symbols)),
        )


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated hashes of each text's word shingles, and the per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_size`` words produces a single shingle of
    all its words, and a text with no words produces none.
    """
    words = Words.of(texts, lower=True)
    word_hashes = words.hashes()
    shingle_hashes = rolling_hashes(word_hashes, shingle_size)
    shingle_sets = []
    for start, stop in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if stop - start >= shingle_size:
            sorted_hashes = np.sort(shingle_hashes[start : stop - shingle_size + 1])
            shingle_sets.append(sorted_hashes[find_run_boundaries(sorted_hashes)[:-1]])
        else:
            shingle_sets.append(
                rolling_hashes(word_hashes[start:stop], max(stop - start, 1))
            )
    return np.concatenate(shingle_sets), offsets_of(list(map(len, shingle_sets)))
