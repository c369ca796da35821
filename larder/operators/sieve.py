"""Bloom filter pre-filtering, so rows unaffected by a join or deduplication can skip the shuffle.

The relevant keys are added to a size-bounded Bloom filter, which is broadcast. The filter can return false
positives, increasingly so beyond about ten million keys, but never false negatives. The exact operation that
follows therefore produces the same result, and in the worst case shuffles all rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter table. Each key sets three bits in one word.
FILTER_WORDS = 1 << 19


def split_by_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``keys`` may occur in ``lookup_df`` and those whose keys definitely do not.

    Rows with equal keys end up on the same side. Matching is null-safe; both DataFrames must have the same key types.
    """
    return _split(
        rows, F.xxhash64(*keys), lookup_df.select(F.xxhash64(*keys).alias("hash"))
    )


def split_by_key_frequency(
    rows: DataFrame, keys: Sequence[str], more_than: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key count may exceed ``more_than`` and the rest. Only hashes are shuffled."""
    hash_counts = rows.groupBy(F.xxhash64(*keys).alias("hash")).count()
    return _split(
        rows, F.xxhash64(*keys), hash_counts.where(F.col("count") > more_than)
    )


def _split(
    rows: DataFrame, key_hash: Column, filter_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def word_index(hash_col: str) -> Column:
        return F.expr(f"pmod(shiftright({hash_col}, 18), {FILTER_WORDS})")

    def bitmask_expr(hash_col: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )

    bloom_filter = filter_hashes.groupBy(word_index("hash").alias("_word")).agg(
        F.expr(f"bit_or({bitmask_expr('hash')}) AS _bits")
    )
    probed_df = rows.withColumn("_hash", key_hash).join(
        F.broadcast(bloom_filter), word_index("_hash") == F.col("_word"), "left"
    )
    is_candidate = F.expr(f"(({bitmask_expr('_hash')}) & ~coalesce(_bits, 0L)) = 0")
    return probed_df.where(is_candidate).select(*rows.columns), probed_df.where(
        ~is_candidate
    ).select(*rows.columns)
