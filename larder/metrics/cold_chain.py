"""Cold chain temperature metrics. ``readings`` must already be normalized to UTC and Celsius."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.conventions import BAND_HIGH_C
from larder.functions.amounts import percent
from larder.functions.times import HOUR, month_start, time_bucket_start
from larder.functions.units import band_flags
from larder.metrics.periods import timestamp_in_range
from larder.operators.runs import find_runs_above_threshold, sessionize

# A van in transit reports about four times an hour, so a gap longer than this ends a trip.
TRIP_GAP_THRESHOLD = timedelta(minutes=60)

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def cold_chain_excursion_rate(
    fact: DataFrame, start: date, end: date, whole_end_day: bool = False
) -> DataFrame:
    """Compute the percentage of readings above the temperature band per site name, vendor and UTC month.

    Sensor dropouts are excluded from both the numerator and the denominator.
    """
    reading_count = F.count("temp_c")
    excursion_count = F.count_if("above_band")
    return (
        fact.where(timestamp_in_range("reading_ts_utc", start, end, whole_end_day))
        .groupBy(
            "warehouse_name",
            "telemetry_vendor",
            month_start("reading_ts_utc").alias("month"),
        )
        .agg(
            reading_count.alias("readings"),
            excursion_count.alias("excursion_readings"),
            percent(excursion_count, reading_count, 2).alias("excursion_pct"),
            percent(F.count_if("below_band"), reading_count, 2).alias("below_band_pct"),
        )
    )


def trip_breach_rate(
    readings: DataFrame,
    pause: timedelta = TRIP_GAP_THRESHOLD,
    limit: float = BAND_HIGH_C,
) -> DataFrame:
    """Compute the percentage of trips with any reading above ``limit``, by trip start month.

    The feed has no trip ID, so readings are sessionized per device, and a gap longer than ``pause`` ends a trip.
    Sensor dropouts extend a trip, but trips with no temperature at all cannot be evaluated and are excluded.
    """
    trips = sessionize(readings, "device_id", "reading_ts_utc", "temp_c", pause).where(
        F.col("peak").isNotNull()
    )
    return (
        trips.groupBy(month_start("started_at").alias("month"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("peak") > limit).alias("breached_trips"),
        )
        .withColumn("breach_pct", percent("breached_trips", "trips"))
    )


def excursion_episodes(
    readings: DataFrame,
    pause: timedelta = TRIP_GAP_THRESHOLD,
    limit: float = BAND_HIGH_C,
) -> DataFrame:
    """Find consecutive readings above ``limit`` per device, to distinguish sustained faults from door openings."""
    episodes = find_runs_above_threshold(
        readings, "device_id", "reading_ts_utc", "temp_c", limit, pause
    )
    return episodes.select(
        "device_id", "started_at", "ended_at", "instants", F.col("peak").alias("peak_c")
    )


def hourly_cold_chain(readings: DataFrame) -> DataFrame:
    """Aggregate reading counts, excursion counts and peak temperature per site and UTC hour."""
    flags = band_flags("temp_c")
    return (
        filter_valid_readings(readings)
        .groupBy(
            "warehouse_code",
            time_bucket_start("reading_ts_utc", HOUR).alias("hour_start"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_if(flags["above_band"]).alias("excursion_readings"),
            F.count_if(flags["below_band"]).alias("below_band_readings"),
            F.max("temp_c").alias("peak_c"),
        )
    )


def temperature_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate temperature percentiles per site and UTC month, using one mergeable quantile sketch per group."""
    estimates = F.percentile_approx(
        "temp_c", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        filter_valid_readings(readings)
        .groupBy("warehouse_code", month_start("reading_ts_utc").alias("month"))
        .agg(
            F.count("*").alias("readings"),
            *(
                estimates[index].alias(f"p{percentile:02d}_c")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null timestamp and temperature."""
    return readings.where(
        F.col("reading_ts_utc").isNotNull() & F.col("temp_value").isNotNull()
    )
