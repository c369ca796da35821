"""Operators for replaying change data capture (CDC) logs.

A CDC record holds a key, a full row image and three metadata columns: ``__op`` (I, U or D),
``__op_ts`` (commit time as an ISO string) and ``__seq`` (capture order, unique within a key). The
extract that delivered a record does not affect the result.

Deletes are kept as tombstones flagged ``_deleted``, because later merges need them to apply
late-arriving records in the correct order. :func:`drop_soft_deleted` filters them out for readers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.times import parse_time
from larder.operators.dedup import dedup_by_key
from larder.operators.timeline import with_lead

DELETED_COLUMN = "_deleted"


def is_delete() -> Column:
    """Return a predicate that matches CDC delete records."""
    return F.col("__op") == "D"


def open_versions(cdc_log: DataFrame) -> DataFrame:
    """Convert each CDC record to an open-ended version that is valid from its commit time."""
    return cdc_log.withColumns(
        {
            "valid_from": parse_time("__op_ts"),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
            "is_current": F.lit(True),
            "version_seq": F.col("__seq"),
            DELETED_COLUMN: is_delete(),
        }
    ).drop("__op", "__op_ts", "__seq")


def close_versions(versions: DataFrame, key: str, wide: bool = False) -> DataFrame:
    """Set ``valid_to`` to the start of the key's next version. Tied timestamps produce zero-length versions.

    Set ``wide`` when writing all columns: keys with few versions are shuffled only once.
    """
    closed = with_lead(
        versions, "valid_to", "valid_from", [key], "valid_from", "version_seq", wide
    )
    return closed.withColumn("is_current", F.col("valid_to").isNull())


def build_scd2_history(cdc_log: DataFrame, key: str) -> DataFrame:
    """Build SCD Type 2 history: one row per version, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    A delete closes the previous version. A later record for the same key opens a new version, leaving a gap.
    """
    return drop_soft_deleted(close_versions(open_versions(cdc_log), key))


def get_latest_records(
    cdc_log: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``. That record may be a delete."""
    return dedup_by_key(cdc_log, [key], [F.desc(name) for name in order_by])


def drop_soft_deleted(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows and drop internal columns, whose names start with an underscore."""
    active_df = df.where(~F.col(DELETED_COLUMN)) if DELETED_COLUMN in df.columns else df
    return active_df.drop(*(name for name in df.columns if name.startswith("_")))
