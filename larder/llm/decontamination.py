"""Benchmark contamination detection, implemented entirely with DataFrame expressions.

Each item is assigned a window size just below the shortest excerpt that would count as contamination. Documents
are SimHash-fingerprinted in windows of those sizes every few words, and items at every word, so such an excerpt
always has a window at Hamming distance 0 and a lightly edited copy has windows at a small distance. Multi-index
hashing on fingerprint blocks finds all window pairs within the Hamming radius. The passage around each candidate
is then verified: it must contain enough of the item's shingles, which are IDF-weighted across items so that
shared templates contribute little.

Words are lowercased runs of letters and digits. The corpus is only scanned; only candidates are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.corpus import join_annotations, text_hash
from larder.llm.simhash import (
    block_flip_masks,
    fingerprint_block_keys,
    with_fingerprints,
    word_features,
)
from larder.llm.workspace import Workspace, materialize_result
from larder.operators.frames import union_by_name

# Odd sizes avoid ties in the SimHash majority vote. Longer items are indexed by all their windows of the largest size.
WINDOW_SIZES = (1, 3, 5, 9, 15, 23, 33, 43)
STRIDE = 4
# Maximum index rows per broadcast (about 40 MB). A larger benchmark is matched in several chunks.
INDEX_ROWS = 1_000_000

_EPSILON = 1e-9


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    radius: int = 9,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id`` and ``similarity`` for each document and item it contains.

    ``similarity`` is the weighted fraction of the item's shingles found in the best-matching passage. Documents
    and items with null text, and items shorter than a shingle, never match. Duplicate rows are reported once, null
    IDs are treated like any other, and texts that share an ``item_id`` are matched separately. An empty input
    returns no rows.
    """
    if shingle_size < 2:
        raise ValueError("A shingle needs at least two words")
    stride = min(STRIDE, shingle_size - 1)
    with Workspace() as workspace:
        items_df = workspace.save(
            _assign_window_sizes(benchmark_df, threshold, shingle_size, stride)
        )
        window_sizes = (
            sorted(row.size for row in items_df.select("size").distinct().collect())
            or WINDOW_SIZES[:1]
        )
        is_assigned_size = F.get(F.lit(list(window_sizes)), "table") == F.col("size")
        item_windows_df = _fingerprint_windows(items_df, window_sizes, 1).where(
            is_assigned_size
        )
        item_windows_df = item_windows_df.select(
            "item", "start", F.size("words"), "table", "fingerprint"
        )
        item_windows_df = workspace.save(
            item_windows_df.toDF(
                "item", "offset", "item_words", "table", "item_fingerprint"
            )
        )
        num_chunks = (
            item_windows_df.count()
            * sum(map(len, block_flip_masks(radius)))
            // INDEX_ROWS
            + 1
        )
        tokenized_df = docs_df.select(
            F.col("doc_id").cast("long"),
            text_hash(docs_df).alias("text_hash"),
            _tokenize_words().alias("words"),
        )
        doc_windows_df = _fingerprint_windows(tokenized_df, window_sizes, stride)
        chunk_id = F.pmod(F.xxhash64("item", "offset"), F.lit(num_chunks))
        passages_df = union_by_name(
            _find_candidate_passages(
                doc_windows_df, item_windows_df.where(chunk_id == n), radius, workspace
            )
            for n in range(num_chunks)
        )
        return materialize_result(
            _verify_candidates(
                passages_df,
                _idf_weighted_shingles(items_df, shingle_size),
                shingle_size,
                threshold,
            )
        )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving all other rows and all columns unchanged."""
    contaminated_df = find_contamination(docs_df, benchmark_df, threshold)
    return join_annotations(
        docs_df, contaminated_df.select("doc_id", "text_hash"), "left_anti"
    )


def _tokenize_words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.col("text").cast("string")), F.lit(r"[a-z\p{IsAlphabetic}\p{N}]++"), 0
    )


def _hash_shingles(words_column: str, shingle_size: int) -> Column:
    starts = F.sequence(
        F.lit(0), F.greatest(F.size(words_column) - shingle_size, F.lit(0))
    )
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice(words_column, start + 1, shingle_size))
    )


def _assign_window_sizes(
    benchmark_df: DataFrame, threshold: float, shingle_size: int, stride: int
) -> DataFrame:
    """Assign each distinct ``item`` the largest window ``size`` that fits its shortest match at any alignment."""
    items_df = (
        benchmark_df.select("item_id", _tokenize_words().alias("words"))
        .distinct()
        .where(F.size("words") >= shingle_size)
    )
    min_match_words = (
        F.ceil(threshold * (F.size("words") - shingle_size + 1) - _EPSILON)
        + shingle_size
        - 1
    )
    window_size = F.array_max(
        F.filter(
            F.lit(list(WINDOW_SIZES)), lambda size: size + stride <= min_match_words
        )
    )
    return items_df.withColumns(
        {"size": window_size, "item": F.monotonically_increasing_id()}
    )


def _fingerprint_windows(
    tokenized_df: DataFrame, window_sizes: list[int], stride: int
) -> DataFrame:
    """Return one row per complete window, with its ``start``, size index (``table``) and ``fingerprint``."""
    last_start = F.greatest(F.size("words") - window_sizes[0], F.lit(0))
    features_df = tokenized_df.withColumn("features", word_features("words"))
    starts_df = features_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
    )
    remaining_words = F.size("words") - F.col("start")
    return with_fingerprints(starts_df, window_sizes).where(
        F.get(F.lit(list(window_sizes)), "table") <= remaining_words
    )


def _find_candidate_passages(
    doc_windows_df: DataFrame,
    item_windows_df: DataFrame,
    radius: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the aligned passage for each window pair within ``radius``, padded by 25% of the item length per side."""
    # Keep index rows narrow and sorted by key, so a probe finds all its matches in one or two cache lines.
    index_df = (
        item_windows_df.select("item_fingerprint", "table")
        .distinct()
        .select(
            "*",
            F.posexplode(
                fingerprint_block_keys(F.col("item_fingerprint"), F.col("table"))
            ).alias("block", "exact"),
        )
        .withColumn("flips", F.explode(F.get(F.lit(block_flip_masks(radius)), "block")))
        .select("item_fingerprint", F.expr("exact ^ flips AS key"))
        .orderBy("key")
    )
    probes_df = doc_windows_df.withColumn(
        "key", F.explode(fingerprint_block_keys(F.col("fingerprint"), F.col("table")))
    )
    candidates_df = (
        probes_df.join(F.broadcast(workspace.save(index_df)), "key")
        .where(F.expr("bit_count(fingerprint ^ item_fingerprint)") <= radius)
        .join(F.broadcast(item_windows_df), ["item_fingerprint", "table"])
    )
    padding = F.shiftright("item_words", 2)
    passage_start = F.greatest(F.col("start") - F.col("offset") - padding, F.lit(0))
    passage = F.slice("words", passage_start + 1, F.col("item_words") + 2 * padding)
    return candidates_df.select("doc_id", "text_hash", "item", passage.alias("passage"))


def _idf_weighted_shingles(items_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return each item's distinct ``shingles``, with their IDF across items as ``weight``."""
    shingle = F.explode(F.array_distinct(_hash_shingles("words", shingle_size))).alias(
        "shingle"
    )
    item_shingles_df = items_df.select("item", "item_id", shingle)
    weights_df = item_shingles_df.groupBy("shingle").agg(
        F.log1p(items_df.count() / F.count("*")).alias("weight")
    )
    weighted_shingles = F.sort_array(
        F.collect_list(F.struct("shingle", "weight"))
    ).alias("shingles")
    return (
        item_shingles_df.join(weights_df, "shingle")
        .groupBy("item", "item_id")
        .agg(weighted_shingles)
    )


def _verify_candidates(
    passages_df: DataFrame, items_df: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    def sum_weights(shingles: Column) -> Column:
        return F.aggregate(
            shingles, F.lit(0.0), lambda acc, shingle: acc + shingle["weight"]
        )

    matched_shingles = F.filter(
        "shingles", lambda shingle: F.array_contains("present", shingle["shingle"])
    )
    return (
        passages_df.select(
            "doc_id",
            "text_hash",
            "item",
            _hash_shingles("passage", shingle_size).alias("present"),
        )
        .join(items_df.hint("shuffle_hash"), "item")
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(
            F.max(sum_weights(matched_shingles) / sum_weights(F.col("shingles"))).alias(
                "similarity"
            )
        )
        .where(F.col("similarity") >= threshold - _EPSILON)
    )
