"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman 1998) over hashed tokens.

Orders are counted from highest to lowest. Kneser-Ney needs counts of *distinct* higher-order n-grams, so each
occurrence of an n-gram with a known count ``c`` is weighted by ``1 / c``. Every statistic is then a sum over
token positions, keyed by the n-gram's own hash. The sums can be aggregated under any partitioning, and frequent
contexts cause no skew because n-grams are never grouped by context.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from larder.llm.arrays import combine, mix64, offsets_of, expand_ranges, sum_by_key
from larder.llm.hash_arrays import HashArray, ShardedHashArray

# Columns stored per n-gram: the raw count; the number of distinct preceding tokens (the raw count at the start of
# a text); and, with the n-gram as context, the total adjusted count and total discount of its continuations.
# The highest order stores only the raw count.
COUNT, ADJUSTED, CONTINUED, DISCOUNTED = range(4)

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

BEGIN, END = mix64(np.array([1 << 62, 1 << 63], np.uint64))


@dataclass(frozen=True)
class Sentences:
    """Hashed ``tokens`` of concatenated texts, each wrapped in BEGIN and END, with text offsets in ``bounds``."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, token_counts: np.ndarray) -> "Sentences":
        """Add BEGIN and END markers around each text, given the number of tokens per text."""
        bounds = offsets_of(token_counts + 2)
        padded = np.full(bounds[-1], END)
        padded[bounds[:-1]] = BEGIN
        padded[expand_ranges(bounds[:-1] + 1, token_counts)] = tokens
        return cls(padded, bounds)

    def grams(self) -> Iterator[np.ndarray]:
        """For n = 1, 2, ..., yield the hash of the n-gram ending at each token, or 0 if it would span two texts."""
        keys = self.tokens
        while True:
            yield keys
            context = np.roll(keys, 1)
            context[self.bounds[:-1]] = 0
            keys = combine(context, self.tokens) * (context != 0)


@dataclass(frozen=True)
class NgramTable:
    """Statistics for the n-grams of one order. ``spectrum`` is :func:`count_of_counts` summed over all of them."""

    table: HashArray | ShardedHashArray
    spectrum: tuple[int, ...]

    @property
    def distinct(self) -> int:
        """The number of distinct n-grams."""
        return sum(self.spectrum[:5])

    @property
    def occurrences(self) -> int:
        """The total number of n-gram occurrences."""
        return self.spectrum[5]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for adjusted counts of 0, 1, 2 and 3+."""
        if all(freqs := self.spectrum[:4]):
            ratio = freqs[0] / (freqs[0] + 2 * freqs[1])
            estimates = [
                count - (count + 1) * ratio * freqs[count] / freqs[count - 1]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])

    def discount(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each adjusted count."""
        return self.discounts[np.minimum(counts, 3).astype(np.intp)]

    def unigram_probability(self, rows: np.ndarray) -> np.ndarray:
        """Interpolate unigram probabilities with a uniform distribution over the vocabulary and an unknown token."""
        if not (total := self.spectrum[6]):
            return np.ones(len(rows))
        discount_mass = self.discount(np.arange(1, 6)) @ self.spectrum[:5]
        counts = adjusted_counts(rows)
        return (
            counts - self.discount(counts) + discount_mass / (self.distinct + 1)
        ) / total

    def probability(
        self, rows: np.ndarray, contexts: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Interpolate with ``lower_order_probs``, backing off to them entirely for unseen contexts."""
        counts = adjusted_counts(rows)
        totals = contexts[:, CONTINUED]
        mass = (
            counts - self.discount(counts) + contexts[:, DISCOUNTED] * lower_order_probs
        )
        return np.divide(mass, totals, out=lower_order_probs.copy(), where=totals > 0)


def adjusted_counts(rows: np.ndarray) -> np.ndarray:
    """Return the counts used to estimate probabilities: adjusted counts, or raw counts for the highest order."""
    return rows[:, ADJUSTED if rows.shape[1] > 1 else COUNT]


def count_ngrams(
    sentences: Sentences, order: int, higher_order: NgramTable | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-gram hashes in ``sentences`` and the partial sums of their statistics.

    ``higher_order`` is the finalized table for ``order + 1`` on the same corpus, or None for the highest order.
    """
    ngrams = sentences.grams()
    for _ in range(order):
        keys = next(ngrams)
    columns = [(sentences.tokens != BEGIN).astype(float)]
    if higher_order is not None:
        rows = higher_order.table.lookup(next(ngrams))
        is_observed = rows[:, COUNT] > 0
        weights = np.divide(
            1, rows[:, COUNT], out=np.zeros(len(rows)), where=is_observed
        )
        counts = adjusted_counts(rows)
        columns += [
            np.where(is_observed, weights, columns[COUNT]),
            np.roll(weights * counts, -1),
            np.roll(weights * higher_order.discount(counts), -1),
        ]
    keys, sums = sum_by_key(keys, np.stack(columns).T)
    return keys[keys != 0], sums[keys != 0]


def finalize_counts(sums: np.ndarray) -> np.ndarray:
    """Round ``sums`` in place to remove the floating-point error from adding fractional weights."""
    sums[:, :DISCOUNTED] = np.rint(sums[:, :DISCOUNTED])
    sums[:, DISCOUNTED:] = sums[:, DISCOUNTED:].astype(np.float32)
    return sums


def count_of_counts(rows: np.ndarray) -> list[int]:
    """Return the number of n-grams with adjusted counts of 1, 2, 3, 4 and 5+, then the raw and adjusted totals."""
    counts = adjusted_counts(rows)
    freqs = np.bincount(np.minimum(counts, 5).astype(np.intp), minlength=6)[1:]
    return [*freqs.tolist(), int(rows[:, COUNT].sum()), int(counts.sum())]
