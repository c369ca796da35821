"""Point-in-time joins between facts and versioned (SCD Type 2) dimensions.

Joining on the key alone would compare every fact with every version of its key, so long histories are bucketed
by time. Buckets exist at several scales, each 64 times as wide as the previous one. A validity interval is assigned
to the buckets it overlaps at the finest scale whose bucket width is at least its duration. Intervals do not overlap,
so a bucket holds at most about 64 of them however densely they cluster; the exception is sub-second intervals, as
the finest bucket is one second wide. A fact probes one bucket per scale used by its key, up to a maximum of eight.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.frames import fits_broadcast
from larder.operators.timeline import with_lead
from larder.scratch import materialize

# At scale s, a bucket is 2**s seconds wide.
_SCALE_STEP = 6
_UNBOUNDED_SCALE = 63
SPANS_PER_CELL = 1 << _SCALE_STEP

FACTS_PER_TASK = 200_000


def point_in_time_join(
    facts: DataFrame, versions: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Enrich each fact with the attributes of its key's version where ``valid_from <= time_col < valid_to``.

    ``versions`` contains ``key``, ``valid_from``, ``valid_to`` (null if open-ended) and the attributes. A key's
    versions must not overlap. Each fact is returned exactly once, with null attributes if no version matches.

    The versions are broadcast if they are small enough; otherwise both sides are shuffled and Spark splits skewed
    partitions.
    """
    probes, buckets = prepare_range_join(facts, versions, key, time_col)
    return _join_on_buckets(
        probes,
        buckets,
        key,
        time_col,
        [*facts.columns, *_get_attribute_columns(versions, key)],
    )


def multi_point_in_time_join(
    facts: DataFrame,
    versions_by_key: Mapping[str, DataFrame],
    time_col: str,
    day: str,
    spread_by: str,
) -> DataFrame:
    """Apply :func:`point_in_time_join` to several dimensions, shuffling the wide facts only once.

    Facts are range-partitioned by ``day`` into evenly sized partitions, so the result can be written by ``day``
    without another shuffle. Large days are split across partitions by a hash of ``spread_by``. Each partition
    receives one copy of the versions its facts may need, however many facts share them. ``facts`` is scanned
    several times and should be materialized.
    """
    assigned_facts, num_partitions = _range_partition_by_day(facts, day, spread_by)
    time_ranges = assigned_facts.groupBy(F.col("_task").alias("_version_task")).agg(
        F.min(time_col).alias("_earliest"), F.max(time_col).alias("_latest")
    )
    # All join inputs below are co-partitioned by partition ID, so none needs another shuffle.
    enriched_df = assigned_facts.repartitionById(num_partitions, F.col("_task"))
    for key, versions in versions_by_key.items():
        long_histories, buckets = _bucket_intervals(versions, key)
        assigned_buckets = _assign_buckets_to_partitions(
            _explode_fact_buckets(assigned_facts, long_histories, [key], time_col),
            buckets,
            time_ranges,
            key,
        )
        scales = (
            assigned_facts.select(key, "_task").join(long_histories, key).distinct()
        )
        enriched_df = _join_on_buckets(
            _explode_fact_buckets(
                enriched_df,
                scales.repartitionById(num_partitions, F.col("_task")),
                [key, "_task"],
                time_col,
            ),
            assigned_buckets.repartitionById(num_partitions, F.col("_version_task")),
            key,
            time_col,
            [*enriched_df.columns, *_get_attribute_columns(versions, key)],
            within="_task = _version_task",
        )
    return enriched_df.drop("_task").sortWithinPartitions(day, spread_by)


def _assign_buckets_to_partitions(
    probes: DataFrame, buckets: DataFrame, time_ranges: DataFrame, key: str
) -> DataFrame:
    """For each partition (``_version_task``), return the intervals in its probed buckets that overlap its time range."""
    probed_buckets = probes.groupBy(
        F.col(key).alias("_version_key"), F.col("_cell").alias("_version_cell")
    ).agg(F.collect_set("_task").alias("_tasks"))
    return (
        probed_buckets.join(buckets, ["_version_key", "_version_cell"])
        .withColumn("_version_task", F.explode("_tasks"))
        .join(F.broadcast(time_ranges), "_version_task")
        .where("_starts <= _latest AND (_ends IS NULL OR _earliest < _ends)")
        .select("_version_task", *buckets.columns)
    )


def _range_partition_by_day(
    facts: DataFrame, day: str, spread_by: str
) -> tuple[DataFrame, int]:
    """Return the facts with a partition ID (``_task``) that increases with ``day``, and the partition count.

    Only the daily row counts are collected to the driver.
    """
    daily_counts = facts.groupBy(F.unix_date(day).alias("day")).count().collect()
    daily_counts.sort(key=lambda row: (row.day is not None, row.day))
    *offsets, total_rows = accumulate(
        (row_count for _, row_count in daily_counts), initial=0
    )
    num_partitions = max(
        total_rows // FACTS_PER_TASK + 1,
        min(len(daily_counts), facts.sparkSession.sparkContext.defaultParallelism),
    )
    rows_per_partition = total_rows // num_partitions + 1
    # Do not split a day that fits in one partition.
    day_ranges = [
        {
            "_day": epoch_day,
            "_start": offset,
            "_width": row_count if row_count > rows_per_partition else 1,
        }
        for (epoch_day, row_count), offset in zip(daily_counts, offsets, strict=True)
    ]
    parsed_ranges = F.from_json(
        F.lit(json.dumps(day_ranges)),
        "array<struct<_day: int, _start: long, _width: long>>",
    )
    day_ranges_df = F.broadcast(facts.sparkSession.tvf.inline(parsed_ranges))
    partition_id = F.expr(
        f"int((_start + pmod(xxhash64(`{spread_by}`), _width)) DIV {rows_per_partition}) AS _task"
    )
    assigned_facts = facts.join(
        day_ranges_df, F.unix_date(day).eqNullSafe(F.col("_day")), "left"
    ).select(*facts.columns, partition_id)
    # Use at least two partitions: Spark may reshuffle a single partition for a join, losing the clustering by day.
    return assigned_facts, max(num_partitions, 2)


def prepare_range_join(
    facts: DataFrame, versions: DataFrame, key: str, time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the range join.

    Facts are keyed by ``key`` and ``_cell``, and validity intervals by ``_version_key`` and ``_version_cell``.
    """
    long_histories, buckets = _bucket_intervals(versions, key)
    return _explode_fact_buckets(facts, long_histories, [key], time_col), buckets


def _explode_fact_buckets(
    facts: DataFrame, long_histories: DataFrame, join_keys: list[str], time_col: str
) -> DataFrame:
    """Explode each fact into one row per bucket (``_cell``) that may contain its matching interval."""
    return (
        facts.join(long_histories, join_keys, "left")
        .withColumn(
            "_scale",
            F.explode_outer(F.expr(f"if(`{time_col}` >= _origin, _scales, NULL)")),
        )
        .withColumn("_cell", F.expr(_bucket_id_expr(f"`{time_col}`")))
    )


def _join_on_buckets(
    probes: DataFrame,
    buckets: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    within: str = "true",
) -> DataFrame:
    """Join each fact to its interval, returning ``columns`` once per fact. ``within`` is an extra join predicate."""
    same_bucket = F.expr(
        f"`{key}` = _version_key AND _cell = _version_cell AND {within}"
    )
    is_valid = F.expr(
        f"_starts <= `{time_col}` AND (_ends IS NULL OR `{time_col}` < _ends)"
    )
    # Gaps are also represented as intervals, so exactly one of a fact's probes finds a match.
    return (
        probes.join(buckets, same_bucket & is_valid, "left")
        .where("_scale IS NULL OR _starts IS NOT NULL")
        .selectExpr(*(f"`{name}`" for name in columns))
    )


def _bucket_intervals(versions: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Assign validity intervals to time buckets.

    Returns the ``_origin`` and ``_scales`` of each long history, and all intervals keyed by ``_version_key`` and
    ``_version_cell``.
    """
    intervals = _build_intervals(versions, key)
    can_broadcast = fits_broadcast(versions)
    long_histories = (
        intervals.groupBy(key)
        .agg(
            F.expr("count(*) AS _length"),
            F.expr("min(_starts) AS _origin"),
            F.expr("collect_set(_scale) AS _scales"),
        )
        .where(f"_length > {SPANS_PER_CELL}")
    )
    long_histories = (
        F.broadcast(long_histories)
        if can_broadcast
        else _with_size_stats(long_histories)
    )
    bucket_ids_expr = f"sequence({_bucket_id_expr('_starts')}, {_bucket_id_expr('coalesce(_ends, _starts)')})"
    buckets = (
        intervals.join(long_histories, key, "left")
        .withColumn("_scale", F.expr("if(_origin IS NULL, NULL, _scale)"))
        .selectExpr(
            f"`{key}` AS _version_key",
            f"explode({bucket_ids_expr}) AS _version_cell",
            "_starts",
            "_ends",
            *(f"`{name}`" for name in _get_attribute_columns(versions, key)),
        )
    )
    return long_histories, F.broadcast(buckets) if can_broadcast else buckets


def _build_intervals(versions: DataFrame, key: str) -> DataFrame:
    """Build contiguous intervals from each key's first version onwards, filling gaps with null attributes."""
    valid_versions = versions.dropna(subset=[key, "valid_from"]).where(
        "valid_to IS NULL OR valid_from < valid_to"
    )
    level_expr = (
        f"int(ceil(log2(greatest(bigint(_ends - _starts), 1)) / {_SCALE_STEP}))"
    )
    return (
        with_lead(valid_versions, "_next_from", "valid_from", [key], "valid_from")
        .withColumn(
            "_is_gap",
            F.expr(
                "explode(if(valid_to <=> _next_from, array(false), array(false, true)))"
            ),
        )
        .selectExpr(
            f"`{key}`",
            "if(_is_gap, valid_to, valid_from) AS _starts",
            "if(_is_gap, _next_from, valid_to) AS _ends",
            *(
                f"if(_is_gap, NULL, `{name}`) AS `{name}`"
                for name in _get_attribute_columns(versions, key)
            ),
        )
        .withColumn(
            "_scale",
            F.expr(
                f"if(_ends IS NULL, {_UNBOUNDED_SCALE}, {level_expr} * {_SCALE_STEP})"
            ),
        )
    )


def _with_size_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so Spark has accurate size statistics and can avoid shuffling the other side of a join."""
    materialized_df = materialize(df)
    return materialized_df.limit(0) if materialized_df.isEmpty() else materialized_df


def _bucket_id_expr(time: str) -> str:
    """Return SQL for the bucket ID of ``time`` at the row's ``_scale``. Short histories have no scale and use -1."""
    seconds_expr = f"bigint({time} - TIMESTAMP_NTZ '0001-01-01 00:00:00')"
    return f"if(_scale IS NULL, -1L, shiftleft(bigint(_scale), 48) + shiftright({seconds_expr}, _scale))"


def _get_attribute_columns(versions: DataFrame, key: str) -> list[str]:
    return [
        name for name in versions.columns if name not in (key, "valid_from", "valid_to")
    ]
