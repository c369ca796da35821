"""Row numbering for groups that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS_PER_GROUP = 4096


def add_group_index(
    df: DataFrame, index_col: str, group_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Add or replace ``index_col``, a contiguous zero-based row index within each non-null ``group_col`` value.

    The order is pseudorandom and determined by ``key_cols``; rows with equal keys get consecutive indices.
    Each group is hash-partitioned into bins that are sorted independently, and only the bin counts are
    combined to compute each bin's offset.
    """
    binned = df.select(
        F.struct(*(df[f"`{column}`"] for column in df.drop(index_col).columns)).alias(
            "row"
        ),
        F.col(group_col).alias("group"),
        F.pmod(F.xxhash64(*key_cols), F.lit(BINS_PER_GROUP)).alias("bin"),
    )
    running_count = F.sum("count").over(Window.partitionBy("group").orderBy("bin"))
    bin_offsets = (
        binned.groupBy("group", "bin")
        .count()
        .select("group", "bin", (running_count - F.col("count")).alias("before"))
    )
    bin_window = Window.partitionBy("group", "bin").orderBy(
        *(F.col("row")[column] for column in key_cols)
    )
    return binned.join(bin_offsets.hint("shuffle_hash"), ["group", "bin"]).select(
        "row.*",
        (F.col("before") + F.row_number().over(bin_window) - 1).alias(index_col),
    )
