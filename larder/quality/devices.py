"""Validate staging's clock skew and default temperature unit assumptions against the raw telemetry."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.conventions import CELSIUS, FAHRENHEIT
from larder.functions.times import (
    correct_clock_skew,
    to_epoch_seconds,
    start_of_day,
    parse_time,
)
from larder.functions.units import default_unit
from larder.operators.ranks import with_running_total
from larder.scratch import materialize


def firmware_clock_audit(telemetry_df: DataFrame) -> DataFrame:
    """Count readings timestamped after their arrival day, per vendor and firmware version.

    Only a device clock that runs fast can cause this. ``ahead_after_correction`` should always be zero;
    otherwise, a firmware version is missing from the known clock offsets or its offset is too small.
    """

    def get_seconds_ahead(timestamp: Column) -> Column:
        return to_epoch_seconds(timestamp) - to_epoch_seconds(
            start_of_day(F.date_add("dt", 1))
        )

    raw_seconds_ahead = get_seconds_ahead(F.col("reported_at"))
    corrected_seconds_ahead = get_seconds_ahead(
        correct_clock_skew("reported_at", "firmware_version")
    )
    return (
        telemetry_df.withColumn("reported_at", parse_time("reading_ts"))
        .groupBy("telemetry_vendor", "firmware_version")
        .agg(
            F.count("reported_at").alias("readings"),
            F.count_if(raw_seconds_ahead >= 0).alias("ahead_readings"),
            F.max(F.when(raw_seconds_ahead >= 0, raw_seconds_ahead)).alias(
                "max_ahead_seconds"
            ),
            F.count_if(corrected_seconds_ahead >= 0).alias("ahead_after_correction"),
        )
        .where(F.col("readings") > 0)
    )


def temp_unit_inference(telemetry_df: DataFrame) -> DataFrame:
    """Infer the unit for each vendor and temperature value, and compare it with the vendor's default.

    Values above a threshold are classified as Fahrenheit. The threshold maximizes accuracy on readings that have
    a unit. ``disputed_readings`` counts readings without a unit whose predicted and default units differ.
    """
    unit = F.col("temp_unit")
    unit_counts_df = materialize(
        telemetry_df.where(F.col("temp_value").isNotNull())
        .groupBy("telemetry_vendor", "temp_value")
        .agg(
            F.count_if(unit == CELSIUS).alias("labelled_c"),
            F.count_if(unit == FAHRENHEIT).alias("labelled_f"),
            F.count_if(unit.isNull()).alias("unlabelled"),
        )
    )
    predicted = F.when(
        F.col("temp_value") > _find_best_threshold(unit_counts_df).scalar(), FAHRENHEIT
    ).otherwise(CELSIUS)
    predictions_df = unit_counts_df.withColumns(
        {"default_unit": default_unit("telemetry_vendor"), "predicted_unit": predicted}
    )
    is_mismatch = F.col("predicted_unit") != F.col("default_unit")
    return predictions_df.withColumn(
        "disputed_readings", F.when(is_mismatch, F.col("unlabelled")).otherwise(0)
    )


def _find_best_threshold(unit_counts_df: DataFrame) -> DataFrame:
    """Find the threshold that classifies the most labelled readings correctly.

    Raising it past a value makes that value's Celsius readings correct and its Fahrenheit readings incorrect, so
    the optimum is where the running total of Celsius minus Fahrenheit counts peaks. Using the midpoint of the
    adjacent labelled values assigns unlabelled values between them to the nearest label.
    """
    net_counts_df = (
        unit_counts_df.where(F.col("labelled_c") + F.col("labelled_f") > 0)
        .groupBy("temp_value")
        .agg(F.sum(F.col("labelled_c") - F.col("labelled_f")).alias("balance"))
    )
    last_celsius = F.max(F.struct("gain", "temp_value"))
    first_fahrenheit = F.max(
        F.struct((F.col("gain") - F.col("balance")).alias("gain"), "temp_value")
    )
    low = last_celsius["temp_value"]
    high = first_fahrenheit["temp_value"]
    threshold = (
        F.when(last_celsius["gain"] < 0, -math.inf)
        .when(low < high, (low + high) / 2)
        .otherwise(math.inf)
    )
    return with_running_total(net_counts_df, "gain", "balance", [], "temp_value").agg(
        threshold
    )
