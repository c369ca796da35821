"""Ingestion of partners' nightly POS deliveries (newline-delimited JSON) into the landing zone."""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import coalesce_renamed, is_on_days
from larder.operators.frames import collect_distinct_dates
from larder.scratch import materialize
from larder.sources.csv_files import write_csv
from larder.sources.raw import LandingZone
from larder.sources.schemas import MANIFEST, POS, SCHEMAS

_LOAD_METRIC_COLUMNS = ("file_count", "row_count", "byte_count")


def land_pos_deliveries(
    deliveries_dir: str, landing_zone: LandingZone, arrival_day: date | None = None
) -> DataFrame:
    """Convert deliveries to typed, day-partitioned Parquet, update the manifest, and return partition statistics.

    No values are changed and no rows are dropped: deduplication happens in staging. A record with no
    ``ingest_date`` defaults to ``arrival_day``; if that is not set, the job fails, as it does on malformed records.

    Existing files are never rewritten. For a day that has already been ingested, only the missing rows are
    appended, so rerunning a completed or interrupted load is idempotent. A delivery that modifies existing lines
    is rejected before anything is written; remove that day's files and manifest rows first.

    Returns one row per delivered day, with its manifest metrics and two control totals over the stored
    rows: ``quantity_total`` and ``promo_chars``.
    """
    spark = landing_zone.spark
    feed_location = landing_zone.location(POS)
    incoming_df = (
        spark.read.schema(SCHEMAS[POS])
        .option("mode", "FAILFAST")
        .json(deliveries_dir)
        .drop("source_path")
    )
    fallback_date = (
        F.lit(arrival_day)
        if arrival_day
        else F.raise_error("A line has no ingest_date; give an arrival day")
    )
    incoming_df = incoming_df.withColumn(
        "ingest_date", F.coalesce("ingest_date", fallback_date)
    )

    def read_landed() -> DataFrame:
        return spark.read.schema(incoming_df.schema).parquet(feed_location.path)

    # If the feed is empty, every partition will come from this delivery, so skip the extra pass over the JSON.
    partition_filter = F.lit(True)
    if feed_location.names():
        partition_filter = is_on_days(
            "ingest_date", collect_distinct_dates(incoming_df, "ingest_date")
        )
        existing_df = read_landed().where(partition_filter).select(*incoming_df.columns)
        if not existing_df.isEmpty():
            incoming_df = _find_new_rows(incoming_df, existing_df)
    landing_zone.append(POS, incoming_df)

    partition_stats_df = materialize(
        _summarize_partitions(read_landed().where(partition_filter))
    )
    _append_to_manifest(landing_zone, partition_stats_df)
    return partition_stats_df


def _find_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows that have not been ingested yet, raising if any of them modifies an existing line."""
    added_df = incoming_df.exceptAll(existing_df)
    removed_df = existing_df.exceptAll(incoming_df)
    corrections_df = added_df.join(
        removed_df, ["ingest_date", "txn_id", "txn_line_no"], "left_semi"
    )
    if days := collect_distinct_dates(corrections_df, "ingest_date"):
        raise ValueError(
            f"The delivery changes lines that have landed for {', '.join(map(str, sorted(days)))}"
        )
    return added_df


def _summarize_partitions(landed_df: DataFrame) -> DataFrame:
    file_stats_df = landed_df.groupBy(
        "ingest_date", "_metadata.file_path", "_metadata.file_size"
    ).agg(
        F.count("*").alias("rows"),
        F.sum(coalesce_renamed("qty", "quantity_units")).alias("quantity"),
        F.sum(F.length("promo_code")).alias("promo_chars"),
    )
    return file_stats_df.groupBy(
        F.lit(POS).alias("feed"),
        F.concat(F.lit("ingest_date="), F.col("ingest_date").cast("string")).alias(
            "partition_dir"
        ),
    ).agg(
        F.count("*").alias("file_count"),
        F.sum("rows").alias("row_count"),
        F.sum("file_size").alias("byte_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity_total"),
        F.coalesce(F.sum("promo_chars"), F.lit(0)).alias("promo_chars"),
    )


def _append_to_manifest(
    landing_zone: LandingZone, partition_stats_df: DataFrame
) -> None:
    """Append only the unrecorded delta, since a partition's expected totals are the sum of its manifest entries."""
    manifest = landing_zone.location(MANIFEST)
    key_columns = ["feed", "partition_dir"]
    delta_df = partition_stats_df.select(*key_columns, *_LOAD_METRIC_COLUMNS)
    if manifest.names():
        negated_df = landing_zone.read(MANIFEST).select(
            *key_columns,
            *((-F.col(metric)).alias(metric) for metric in _LOAD_METRIC_COLUMNS),
        )
        delta_df = (
            delta_df.unionByName(negated_df)
            .groupBy(*key_columns)
            .agg(*(F.sum(metric).alias(metric) for metric in _LOAD_METRIC_COLUMNS))
        )
    write_csv(
        delta_df.where(F.col("row_count") > 0),
        (manifest / f"{MANIFEST}-{uuid.uuid4().hex}.csv").path,
    )
