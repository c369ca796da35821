"""Vectorized word splitting and hashing for batches of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from larder.llm.arrays import GOLDEN_RATIO_64, combine, from_binary, mix64

# Approximate size of a word including its trailing space. Only suitable for sizing tasks.
BYTES_PER_WORD = 7

# Longer words are rare, and faster to hash individually than in vectorized 8-byte steps.
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges into the concatenated UTF-8 ``data``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts on ASCII whitespace. ``lower`` lowercases ASCII letters only. Null texts have no words."""
        data, bounds = from_binary(texts)
        if lower:
            data = data | (
                (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
            )
        return cls.where(
            data, bounds, (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
        )

    @classmethod
    def where(
        cls, data: np.ndarray, text_bounds: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Treat each run of bytes selected by ``word_mask`` as a word, splitting at text boundaries."""
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(word_mask[:-1], word_mask[1:], out=continues_word[1:-1])
        continues_word[text_bounds] = False
        return cls(
            data,
            text_bounds,
            np.flatnonzero(word_mask > continues_word[:-1]),
            np.flatnonzero(word_mask > continues_word[1:]) + 1,
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = combine(hashes[pending], chunk)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes
