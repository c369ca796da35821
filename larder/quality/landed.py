"""File-level checks on the daily partitions of a landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import coalesce_renamed
from larder.quality.manifest import parse_partition_date, reconcile_partitions
from larder.sources.raw import LandingZone
from larder.sources.schemas import EVENT_FEEDS, MANIFEST, POS, TELEMETRY
from larder.sources.screening import validate_files

# POS columns that exist in only one of the two schema versions.
_LAYOUT_COLUMNS = ("qty", "quantity_units", "uom", "loyalty_id")


def audit_partitions(landing: LandingZone, verify_pages: bool = False) -> DataFrame:
    """Reconcile every event feed partition against the manifest, using row counts from file footers."""
    return reconcile_partitions(
        validate_files(landing, EVENT_FEEDS, verify_pages).files, landing.read(MANIFEST)
    )


def summarize_telemetry_partitions(
    landing: LandingZone, verify_pages: bool = False
) -> DataFrame:
    """Count readable rows, distinct devices and skipped files per telemetry partition."""
    file_validation = validate_files(landing, [TELEMETRY], verify_pages)
    partitions_df = file_validation.files.groupBy(
        parse_partition_date().alias("dt")
    ).agg(F.count("error").alias("files_skipped"))
    read_counts_df = (
        file_validation.raw.read(TELEMETRY)
        .groupBy("dt")
        .agg(
            F.count("*").alias("rows_read"),
            F.count_distinct("device_id").alias("devices"),
        )
    )
    return read_counts_df.join(partitions_df, "dt", "right").fillna(0)


def summarize_pos_layouts(landing: LandingZone) -> DataFrame:
    """Count non-null values in version-specific columns, and rows traced to its own files, for each POS partition."""
    aggregates = {
        "row_count": F.count("*"),
        **{f"with_{name}": F.count(name) for name in _LAYOUT_COLUMNS},
        "quantity_total": F.coalesce(
            F.sum(coalesce_renamed("qty", "quantity_units")), F.lit(0)
        ),
    }
    grouped_by_file = landing.read(POS).groupBy("ingest_date", "source_path")
    file_stats_df = grouped_by_file.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    partition_dir = F.concat(
        F.lit("/ingest_date="), F.col("ingest_date").cast("string"), F.lit("/")
    )
    return file_stats_df.groupBy("ingest_date").agg(
        *(F.sum(name).alias(name) for name in aggregates),
        F.sum(
            F.when(
                F.col("source_path").contains(partition_dir), F.col("row_count")
            ).otherwise(0)
        ).alias("traced_rows"),
        F.count("source_path").alias("file_count"),
    )
