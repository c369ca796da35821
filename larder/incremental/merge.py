"""Incremental merges into a table partitioned by date or by key bucket.

A merge detects the changed rows, appends them, and rewrites only the partitions from which an existing row
must be removed. The result depends only on the set of records seen, so merges are order-independent and
idempotent: replaying a batch writes nothing. The first merge after a full build repartitions the table.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.changelog import close_versions
from larder.operators.dedup import dedup_by_key
from larder.operators.frames import (
    collect_distinct_dates,
    null_safe_join,
    union_by_name,
)
from larder.operators.sieve import split_by_keys
from larder.scratch import saved_briefly
from larder.sources.days import repartition_by_day, is_clustered_by_day
from larder.sources.tables import Table

KEY_BUCKET = "_key_bucket"
HISTORY_BUCKETS = 64

# Load ID assigned to rows written by a full build.
BUILD_LOAD = 0
_LOAD_ID_COLUMNS = ("first_load", "kept_load")


def upsert_by_precedence(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[Column],
    partition_column: str,
    preserve_columns: Sequence[str] = (),
    ingest_column: str | None = None,
) -> None:
    """Upsert rows, keeping the first row per key in ascending ``precedence``. Ties keep the existing row.

    An updated row retains the existing values of ``preserve_columns``. To find matches, only the table's key and
    precedence columns are read, and only within the source's key ranges (see :func:`compute_key_ranges`). If IDs
    increase over time, Parquet statistics then prune all other history. Only rows that may have a match are joined.

    For a large batch of wide rows, pass the ingest date column as ``ingest_column``. If the batch is clustered by
    it, only late-arriving rows and rows with a duplicate or an existing match are shuffled.
    """
    deduped_df = dedup_by_key(source_df, keys, precedence, ingest_column)
    ingest_column = (
        ingest_column
        if ingest_column and is_clustered_by_day(source_df, ingest_column)
        else None
    )
    if not table.exists():
        table.amend(
            repartition_by_day(deduped_df, partition_column, ingest_column),
            partition_column,
            arranged=True,
        )
        return
    _prepare_merge_target(table, source_df, partition_column)
    keys, rank = list(keys), F.struct(
        *(sort_col.alias(f"_{i}") for i, sort_col in enumerate(precedence))
    )
    match_info = F.struct(
        (F.col("rank") < F.col("stored_rank")).alias("is_replaced"),
        partition_column,
        *preserve_columns,
    )
    with saved_briefly(deduped_df) as batch_df:
        in_range = reduce(
            or_,
            (
                F.col(keys[0]).between(*bounds)
                for bounds in compute_key_ranges(batch_df, keys[0])
            ),
            F.lit(False),
        )
        target_df = (
            table.stored()
            .where(in_range)
            .select(
                *keys, rank.alias("stored_rank"), partition_column, *preserve_columns
            )
        )
        target_df, _ = split_by_keys(target_df, batch_df, keys)
        joined_df = (
            batch_df.select(*keys, rank.alias("rank"))
            .join(target_df, keys)
            .select(*keys, match_info.alias("_stored"))
        )
        with saved_briefly(joined_df) as matches_df:
            candidates_df, inserts_df = split_by_keys(batch_df, matches_df, keys)
            upserts_df = (
                candidates_df.join(matches_df, keys, "left")
                .where(F.col("_stored").isNull() | F.col("_stored.is_replaced"))
                .withColumns(
                    {
                        name: F.coalesce(F.col("_stored")[name], name)
                        for name in preserve_columns
                    }
                )
            )
            superseded_df = matches_df.where("_stored.is_replaced").select(
                *keys, f"_stored.{partition_column}"
            )
            partitioned_df = repartition_by_day(
                inserts_df, partition_column, ingest_column
            )
            _replace_rows(
                table,
                superseded_df,
                upserts_df.drop("_stored"),
                keys,
                partition_column,
                arranged=partitioned_df,
            )


def compute_key_ranges(
    df: DataFrame, key: str, max_ranges: int = 64
) -> list[tuple[Any, Any]]:
    """Return up to approximately ``max_ranges`` sorted (min, max) ranges that cover every non-null ``key``.

    Keys are grouped by the longest prefix that stays within that limit. An old outlier key therefore gets its own
    range instead of widening the range of recent keys.
    """
    non_null_df = df.where(F.col(key).isNotNull())
    key_str = F.col(key).cast("string")
    lengths_df = non_null_df.select(
        key_str.alias("text"),
        F.explode(F.sequence(F.lit(0), F.length(key_str))).alias("length"),
    )
    prefix_counts_df = lengths_df.groupBy("length").agg(
        F.approx_count_distinct(F.left("text", "length")).alias("groups")
    )
    cutoff_length = (
        prefix_counts_df.where(F.col("groups") > max_ranges)
        .agg(F.min("length"))
        .first()[0]
    )
    prefix = (
        key_str if cutoff_length is None else F.left(key_str, F.lit(cutoff_length - 1))
    )
    return sorted(
        tuple(row[1:])
        for row in non_null_df.groupBy(prefix).agg(F.min(key), F.max(key)).collect()
    )


def merge_history(
    table: Table,
    source_df: DataFrame,
    key: str,
    metadata: Mapping[str, Any] | None = None,
    num_buckets: int = HISTORY_BUCKETS,
) -> None:
    """Merge new open-ended versions, including deletes, into an SCD Type 2 history table.

    Only the keys in ``source_df`` are replayed, and only their hash buckets are read or rewritten; the first
    merge fixes ``num_buckets``. A late-arriving version shortens the preceding version's validity and ends at the
    next record, even if that is a delete from an earlier merge. ``metadata`` is committed with the changes, if
    there are any.
    """
    version_keys = [key, "version_seq"]
    bucket_spec = {"buckets": table.version().marks.get("buckets", num_buckets)}
    metadata = {**(metadata or {}), **bucket_spec}
    bucket = F.pmod(F.xxhash64(key), F.lit(bucket_spec["buckets"])).cast("int")
    source_df = source_df.withColumn(KEY_BUCKET, bucket)
    if not table.exists():
        table.amend(
            close_versions(source_df.dropDuplicates(version_keys), key),
            KEY_BUCKET,
            marks=metadata,
        )
        return
    _prepare_merge_target(
        table, source_df, KEY_BUCKET, {KEY_BUCKET: bucket}, bucket_spec
    )
    target_df = table.stored(collect_distinct_dates(source_df, KEY_BUCKET))
    matched_df = null_safe_join(
        target_df, source_df.select(key).distinct(), [key], "left_semi"
    )
    existing_df = matched_df.withColumn("_stored", F.struct("valid_to"))
    versions_df = dedup_by_key(
        union_by_name([existing_df, source_df]),
        version_keys,
        [F.col("_stored").isNull()],
    )
    is_existing = F.col("_stored").isNotNull()
    is_unchanged = is_existing & F.col("valid_to").eqNullSafe(F.col("_stored.valid_to"))
    with saved_briefly(
        close_versions(versions_df, key).where(~is_unchanged)
    ) as changes_df:
        if changes_df.isEmpty():
            return
        superseded_df = changes_df.where(is_existing).select(*version_keys, KEY_BUCKET)
        _replace_rows(
            table,
            superseded_df,
            changes_df.drop("_stored"),
            version_keys,
            KEY_BUCKET,
            metadata,
        )


def insert_new_rows(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    partition_column: str,
    ingest_column: str | None = None,
) -> None:
    """Insert the source rows whose ``keys`` are not in the table yet (an insert-only merge for immutable rows).

    ``source_df`` must be unique on ``keys``, and the keys must determine the partition, so only the source's
    partitions are read. If the source is clustered by ``ingest_column``, only late-arriving rows and rows that may
    already exist are shuffled.
    """
    inserts_df = repartition_by_day(source_df, partition_column, ingest_column)
    if table.exists():
        _prepare_merge_target(table, source_df, partition_column)
        if (
            overlapping_days := collect_distinct_dates(source_df, partition_column)
            & table.days()
        ):
            target_df = table.stored(overlapping_days)
            candidates_df, new_df = split_by_keys(source_df, target_df, keys)
            target_candidates_df, _ = split_by_keys(target_df, candidates_df, keys)
            unmatched_df = null_safe_join(
                candidates_df, target_candidates_df, keys, "left_anti"
            )
            inserts_df = repartition_by_day(
                new_df, partition_column, ingest_column
            ).unionByName(repartition_by_day(unmatched_df, partition_column))
    table.amend(inserts_df, partition_column, arranged=True)


def _prepare_merge_target(
    table: Table,
    source_df: DataFrame,
    partition_column: str,
    extra_columns: Mapping[str, Column] | None = None,
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Repartition a table from a full build by ``partition_column``, and fail if ``source_df`` is incompatible."""
    current_version = table.version()
    if current_version.day_column is None:
        load_id_columns = {
            name: F.lit(BUILD_LOAD)
            for name in _LOAD_ID_COLUMNS
            if name in source_df.columns
        }
        target_df = table.stored().withColumns(
            {**load_id_columns, **(extra_columns or {})}
        )
        if set(target_df.columns) == set(source_df.columns):
            table.replace(
                target_df,
                partition_column,
                {**current_version.marks, **(metadata or {}), "load": BUILD_LOAD},
            )
    table.check_fits(source_df, partition_column)


def _replace_rows(
    table: Table,
    deletes_df: DataFrame,
    inserts_df: DataFrame,
    keys: list[str],
    partition_column: str,
    metadata: Mapping[str, Any] | None = None,
    arranged: DataFrame | None = None,
) -> None:
    """Delete the rows that match ``deletes_df`` by key and partition, and insert ``inserts_df``.

    ``arranged`` holds additional rows to insert that are already partitioned for writing.
    """
    partitions = collect_distinct_dates(deletes_df, partition_column)
    candidates_df, unchanged_df = split_by_keys(
        table.for_copying(partitions), deletes_df, keys
    )
    output_df = repartition_by_day(
        inserts_df.unionByName(candidates_df.join(deletes_df, keys, "left_anti")),
        partition_column,
    )
    if arranged is not None:
        output_df = output_df.unionByName(arranged)
    table.amend(
        output_df,
        partition_column,
        replace_days=partitions,
        marks=metadata,
        arranged=True,
        staying=unchanged_df,
    )
