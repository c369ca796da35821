"""Exact running totals and medians over groups that are too large to sort in one task.

Values are assigned to narrow logarithmic bins. A group's bin totals are small enough for a single window
partition, and each bin is then sorted independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.frames import null_safe_join

# Bins per factor of e: values in the same bin differ by at most about 0.1%.
BINS_PER_LOG_UNIT = 1024


def with_running_total(
    df: DataFrame, output_col: str, weight: str, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``output_col``, the inclusive cumulative sum of ``weight`` within each group, ordered by ``value_col``.

    Values must be non-null and unique within each group. Without ``keys``, Spark warns about an unpartitioned
    window, but that window only processes the bin totals.
    """
    df = df.withColumn("_bin", _log_bin(value_col))
    totals = _add_cumulative_weight(
        df, _compute_bin_offsets(df, weight, keys), weight, keys, value_col
    )
    return totals.select(*df.drop("_bin").columns, F.col("_through").alias(output_col))


def exact_median(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    value_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's median ``value_col`` as ``output_col``, averaging the middle two for an even count.

    ``weight`` is an optional frequency column. Nulls are ignored, so groups with no non-null values
    are omitted. Only the one or two bins that contain a group's median are sorted.
    """
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg((F.sum(weight) if weight else F.count("*")).alias("_rows"))
        .withColumn("_bin", _log_bin(value_col))
    )
    median_bins = _compute_bin_offsets(value_counts, "_rows", keys).where(
        _contains_median_rank(
            F.col("_before_bin"), F.col("_before_bin") + F.col("_in_bin")
        )
    )
    return (
        _add_cumulative_weight(value_counts, median_bins, "_rows", keys, value_col)
        .where(
            _contains_median_rank(F.col("_through") - F.col("_rows"), F.col("_through"))
        )
        .groupBy(*keys)
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias(output_col))
    )


def _log_bin(value_col: str) -> Column:
    return F.floor(F.signum(value_col) * F.log1p(F.abs(value_col)) * BINS_PER_LOG_UNIT)


def _compute_bin_offsets(df: DataFrame, weight: str, keys: Sequence[str]) -> DataFrame:
    """For each group and bin, compute the total weight of the bin, all preceding bins and the whole group."""
    group_window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, "_bin")
        .agg(F.sum(weight).alias("_in_bin"))
        .withColumns(
            {
                "_before_bin": F.sum("_in_bin").over(group_window.orderBy("_bin"))
                - F.col("_in_bin"),
                "_in_group": F.sum("_in_bin").over(group_window),
            }
        )
    )


def _add_cumulative_weight(
    df: DataFrame,
    bin_offsets: DataFrame,
    weight: str,
    keys: Sequence[str],
    value_col: str,
) -> DataFrame:
    bin_running_total = F.sum(weight).over(
        Window.partitionBy(*keys, "_bin").orderBy(value_col)
    )
    return null_safe_join(df, bin_offsets, [*keys, "_bin"]).withColumn(
        "_through", F.col("_before_bin") + bin_running_total
    )


def _contains_median_rank(lower_rank: Column, upper_rank: Column) -> Column:
    """Return whether the range ``(lower_rank, upper_rank]`` contains a median rank of the group."""
    return (lower_rank * 2 <= F.col("_in_group")) & (
        upper_rank * 2 >= F.col("_in_group")
    )
