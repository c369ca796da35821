"""Completeness checks that detect missing data without a list of known outages.

Each check first aggregates a feed to counts per day, or per gateway and day, and runs on those counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.frames import (
    create_df_from_values,
    union_by_name,
    union_with_label,
)
from larder.operators.gaps import entity_day_gaps, fill_missing_days
from larder.quality.manifest import parse_partition_date, get_expected_daily_counts
from larder.scratch import materialize
from larder.sources.raw import RawData
from larder.sources.schemas import (
    CHANGE_LOGS,
    PARTITION_COLUMNS,
    EVENT_FEEDS,
    FEEDS,
    MANIFEST,
    TELEMETRY,
)
from larder.sources.screening import validate_files

# A gateway's daily volume is low if it falls below this fraction of its median over the lookback window.
LOW_VOLUME_RATIO = 0.5
LOOKBACK_DAYS = 14


def count_daily_rows(raw: RawData, feeds: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``feed`` and arrival ``day``."""
    days_by_feed = {
        feed: raw.read(feed).select(F.col(PARTITION_COLUMNS[feed]).alias("day"))
        for feed in feeds
    }
    return (
        union_with_label("feed", days_by_feed)
        .groupBy("feed", "day")
        .agg(F.count("*").alias("rows"))
    )


def partition_presence(raw: RawData, feeds: Sequence[str] = CHANGE_LOGS) -> DataFrame:
    """Return each feed's partition count and date range, which is all that can be checked without a manifest."""
    return (
        count_daily_rows(raw, feeds)
        .groupBy("feed")
        .agg(
            F.count("*").alias("partitions"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .join(create_df_from_values(raw.spark, "feed", feeds), "feed", "right")
        .fillna({"partitions": 0})
    )


def build_completeness_report(raw: RawData) -> DataFrame:
    """Return one row per completeness finding across all six feeds.

    Event feeds report days that are 'MISSING', 'UNEXPECTED' or a 'MISMATCH' against the manifest. Telemetry
    reports each 'GATEWAY_GAP', and change logs report partition 'PRESENCE'. A day with a corrupt file is also
    reported as 'UNREADABLE', and the checks continue on the remaining files.
    """
    file_validation = validate_files(raw, FEEDS)
    gaps_df = entity_day_gaps(
        file_validation.raw.read(TELEMETRY), "gateway_id", "dt"
    ).withColumnRenamed("dt", "day")
    daily_findings_df = union_by_name(
        [
            _find_manifest_mismatches(
                count_daily_rows(file_validation.raw, EVENT_FEEDS), raw.read(MANIFEST)
            ),
            gaps_df.withColumns(
                {
                    "finding": F.lit("GATEWAY_GAP"),
                    "feed": F.lit(TELEMETRY),
                    "actual": F.lit(0),
                }
            ),
            _find_unreadable_days(file_validation.unreadable()),
        ]
    ).withColumns({"first_day": F.col("day"), "last_day": F.col("day")})
    presence_df = partition_presence(file_validation.raw).withColumnRenamed(
        "partitions", "actual"
    )
    findings_df = union_by_name(
        [daily_findings_df, presence_df.withColumn("finding", F.lit("PRESENCE"))]
    )
    return findings_df.select(
        "finding", "feed", "gateway_id", "first_day", "last_day", "expected", "actual"
    )


def find_missing_days(raw: RawData) -> DataFrame:
    """Return the days on which a feed has no rows, within the combined date range of all six feeds.

    Unlike manifest reconciliation, this also finds days on which the ingestion job never ran.
    """
    counts_df = materialize(count_daily_rows(raw, FEEDS))
    range_df = counts_df.agg(
        F.min("day").alias("first_day"),
        F.datediff(F.max("day"), F.min("day")).alias("length"),
    )
    date_spine_df = (
        range_df.withColumn("offset", F.explode(F.sequence(F.lit(0), "length")))
        .withColumn("feed", F.explode(F.lit(list(FEEDS))))
        .select("feed", F.date_add("first_day", "offset").alias("day"))
    )
    active_day = F.when(F.col("rows") > 0, F.col("day"))
    feed_window = Window.partitionBy("feed").orderBy("day")
    return (
        date_spine_df.join(counts_df, ["feed", "day"], "left")
        .withColumn("previous_day", F.max(active_day).over(feed_window))
        .withColumn(
            "next_day", F.min(active_day).over(feed_window.orderBy(F.desc("day")))
        )
        .where(F.col("rows").isNull())
        .join(get_expected_daily_counts(raw.read(MANIFEST)), ["feed", "day"], "left")
        .select(
            "feed",
            F.col("day").alias("missing_day"),
            "expected_rows",
            "previous_day",
            "next_day",
        )
    )


def count_gateway_daily_readings(telemetry_df: DataFrame) -> DataFrame:
    """Count raw ``readings`` per gateway and arrival day. Supports batch and streaming input."""
    return telemetry_df.groupBy("gateway_id", "dt").agg(F.count("*").alias("readings"))


def gateway_outages(daily_counts_df: DataFrame) -> DataFrame:
    """Return each run of consecutive days without readings between two active days of a gateway.

    ``feed_active_days`` counts the outage days on which other data arrived, so 0 means the whole feed was down.
    """
    return (
        fill_missing_days(daily_counts_df, "gateway_id", "dt", "readings")
        .where(F.col("readings") == 0)
        .groupBy(
            "gateway_id", F.date_add("last_active_day", 1).alias("first_silent_day")
        )
        .agg(
            F.max("dt").alias("last_silent_day"),
            F.count("*").alias("silent_days"),
            F.count_if("feed_active").alias("feed_active_days"),
        )
    )


def find_gateway_low_volume_days(
    daily_counts_df: DataFrame,
    look_back_days: int = LOOKBACK_DAYS,
    min_ratio: float = LOW_VOLUME_RATIO,
) -> DataFrame:
    """Find partial outages: days on which a gateway sent less than ``min_ratio`` times its trailing median.

    Days on which the whole feed was down are excluded from both the check and the baseline. A day is evaluated
    only if counts are available for at least half of its lookback window.
    """
    if look_back_days < 1:
        raise ValueError("The look-back must be at least one day")
    trailing_window = (
        Window.partitionBy("gateway_id")
        .orderBy(F.unix_date("dt"))
        .rangeBetween(-look_back_days, -1)
    )
    return (
        fill_missing_days(daily_counts_df, "gateway_id", "dt", "readings")
        .where("feed_active")
        .withColumn(
            "baseline_readings", F.percentile("readings", 0.5).over(trailing_window)
        )
        .withColumn("known", F.count("*").over(trailing_window))
        .where(
            (F.col("known") * 2 >= look_back_days)
            & (F.col("readings") < F.col("baseline_readings") * min_ratio)
        )
        .select("gateway_id", "dt", "readings", "baseline_readings")
    )


def _find_manifest_mismatches(
    daily_counts_df: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    expected = F.col("expected_rows")
    actual = F.coalesce("rows", F.lit(0))
    finding = (
        F.when(expected.isNull(), "UNEXPECTED")
        .when(actual == 0, "MISSING")
        .otherwise("MISMATCH")
    )
    return (
        daily_counts_df.join(
            get_expected_daily_counts(manifest_df), ["feed", "day"], "full"
        )
        .where(~expected.eqNullSafe(actual))
        .select(
            finding.alias("finding"),
            "feed",
            "day",
            expected.alias("expected"),
            actual.alias("actual"),
        )
    )


def _find_unreadable_days(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.lit("UNREADABLE").alias("finding"),
        "feed",
        parse_partition_date().alias("day"),
    ).distinct()
