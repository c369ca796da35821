"""Skew-resistant lead and lag operators that avoid sorting all rows of a key in one task.

A standard window puts all rows of a key in one partition. These operators first work within each key
and day, then link the days using one or two boundary rows from each.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from larder.functions.times import to_calendar_date
from larder.operators.frames import union_by_name
from larder.operators.sieve import split_by_key_frequency

# Even a single key and timestamp may have too many rows for one task, so ties are split by sequence number.
TIE_BLOCK_SIZE = 1 << 16

# Keys with at most this many rows are small enough to process in one task.
SHORT_TIMELINE = 1 << 12


def with_lead(
    rows: DataFrame,
    name: str,
    value_col: str,
    keys: Sequence[str],
    time: str,
    seq: str | None = None,
    wide: bool = False,
) -> DataFrame:
    """Add column ``name`` with the ``lead`` of ``value_col`` per key, ordered by ``time`` and the integer ``seq``.

    Omit ``seq`` if timestamps are unique within each key.

    Set ``wide`` for rows that are cheaper to scan three times than to shuffle in every pass. Rows are then counted
    per key first, and only hot keys take more than one pass.
    """
    if wide:
        hot_keys_df, small_keys_df = split_by_key_frequency(
            rows, keys, more_than=SHORT_TIMELINE
        )
        window = Window.partitionBy(*keys).orderBy(time, *([seq] if seq else []))
        single_pass_df = small_keys_df.withColumn(name, F.lead(value_col).over(window))
        return single_pass_df.unionByName(
            with_lead(hot_keys_df, name, value_col, keys, time, seq)
        )
    return _with_adjacent_value(rows, name, value_col, keys, time, seq, F.lead)


def with_lag(
    rows: DataFrame, name: str, value_col: str, keys: Sequence[str], time: str, seq: str
) -> DataFrame:
    """Add column ``name`` with the ``lag`` of ``value_col`` per key, ordered by ``time`` and the integer ``seq``."""
    return _with_adjacent_value(rows, name, value_col, keys, time, seq, F.lag)


def with_previous_marked_time(
    rows: DataFrame, name: str, is_marked: Column, keys: Sequence[str], time: str
) -> DataFrame:
    """Add column ``name`` with the time of the key's latest preceding row where ``is_marked`` is true, if any.

    Timestamps in ``rows`` must be non-null and unique within each key.
    """
    rows = rows.withColumns(
        {"_day": to_calendar_date(time), "_marked_at": F.when(is_marked, F.col(time))}
    )

    def previous_marked_time(window: WindowSpec) -> Column:
        return F.max("_marked_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Start each day with a null-timestamp sentinel row that carries forward the latest marked time from earlier days.
    sentinel_rows = (
        rows.groupBy(*keys, "_day")
        .agg(F.max("_marked_at").alias("_marked_at"))
        .withColumn(
            "_marked_at",
            previous_marked_time(Window.partitionBy(*keys).orderBy("_day")),
        )
    )
    return (
        union_by_name([rows, sentinel_rows])
        .withColumn(
            name,
            previous_marked_time(
                Window.partitionBy(*keys, "_day").orderBy(F.asc_nulls_first(time))
            ),
        )
        .where(F.col(time).isNotNull())
        .drop("_day", "_marked_at")
    )


def _with_adjacent_value(
    rows: DataFrame,
    name: str,
    value_col: str,
    keys: Sequence[str],
    time: str,
    seq: str | None,
    offset_fn: Callable[[Column], Column],
) -> DataFrame:
    """Apply ``offset_fn`` (lead or lag) over progressively coarser window partitions, ending with the whole key.

    An interior row already has both neighbours in its partition, so it is salted (``_parked``) into a partition of
    its own. Only the first and last row of each partition are regrouped in the next pass.
    """
    partition_levels = [[to_calendar_date(time)], []]
    row_id = F.col(seq) if seq else F.xxhash64(time)
    if seq:
        partition_levels.insert(0, [F.col(time), F.floor(F.col(seq) / TIE_BLOCK_SIZE)])
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    adjacent_value = offset_fn(F.struct(value_col))
    has_previous = F.lag(F.lit(True))
    has_next = F.lead(F.lit(True))
    rows = rows.withColumns(
        {"_neighbour": F.lit(None), "_parked": F.lit(None).cast("long")}
    )
    for partition_cols in partition_levels:
        window = Window.partitionBy(*keys, "_parked", *partition_cols).orderBy(
            time, row_id
        )
        is_interior = has_previous.over(window) & has_next.over(window)
        rows = rows.withColumns(
            {
                "_neighbour": F.coalesce("_neighbour", adjacent_value.over(window)),
                "_parked": F.coalesce("_parked", F.when(is_interior, row_id)),
            }
        )
    return rows.withColumn(name, F.col("_neighbour")[value_col]).drop(
        "_neighbour", "_parked"
    )
