"""Diagnostic queries on the built warehouse that explain unexpected data quality findings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.conventions import BAND_HIGH_C, DISPATCH, RECEIVE
from larder.functions.amounts import to_decimal, percent, round_for_reporting
from larder.models.catalog import read_models
from larder.operators.frames import null_safe_join, union_by_name, union_with_label
from larder.quality.unmatched import count_misses_by_reason
from larder.sources.warehouse import Warehouse

INVESTIGATED_TABLES = (
    "stg_pos_transactions",
    "stg_reefer_telemetry",
    "stg_wms_scan_events",
    "dim_outlet",
    "dim_product",
)


def excursion_naive_vs_normalized(readings_df: DataFrame) -> DataFrame:
    """Return one row comparing the naive excursion rate (all values read as Celsius) with the normalized rate."""
    return readings_df.agg(*_excursion_rate_aggregates(places=2))


def excursion_by_vendor(readings_df: DataFrame) -> DataFrame:
    """Return naive and normalized excursion rates per vendor, tracing the difference to one vendor's unit."""
    return (
        readings_df.where(F.col("temp_value").isNotNull())
        .groupBy("telemetry_vendor")
        .agg(*_excursion_rate_aggregates(places=1))
    )


def event_linkage_check(
    scans_df: DataFrame,
    join_keys: Sequence[str] = ("warehouse_code", "pallet_id"),
    first_event: str = RECEIVE,
    second_event: str = DISPATCH,
) -> DataFrame:
    """Count ``second_event`` scans, and those that follow a ``first_event`` scan with the same ``join_keys``.

    Returns one row. Only each key's earliest ``first_event`` scan is used, so reused pallets do not fan out the join.
    """
    first_scans_df = scans_df.where(F.col("event_type") == first_event).dropna(
        subset=list(join_keys)
    )
    earliest_df = first_scans_df.groupBy(*join_keys).agg(
        F.min("event_ts_ist").alias("first_at")
    )
    return null_safe_join(
        scans_df.where(F.col("event_type") == second_event),
        earliest_df,
        join_keys,
        "left",
    ).agg(
        F.count("*").alias(f"{second_event.lower()}_events"),
        F.count_if(F.col("first_at") < F.col("event_ts_ist")).alias(
            f"with_prior_{first_event.lower()}"
        ),
    )


def get_top_discount_rates(sale_lines_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent discount rates (discount over price times quantity) among discounted lines.

    If lines sold by the case and by the each share a few round percentages, that confirms revenue is based on
    the quantity as sold.
    """
    rate = round_for_reporting(
        F.try_divide(
            to_decimal("discount_amount"), to_decimal("unit_price") * F.col("qty")
        ),
        3,
    )
    return (
        sale_lines_df.where(F.col("discount_amount") > 0)
        .groupBy(rate.alias("rate"))
        .agg(F.count("*").alias("lines"))
        .orderBy(F.desc("lines"), F.asc_nulls_last("rate"))
        .limit(k)
    )


def investigate_data_quality(warehouse: Warehouse) -> DataFrame:
    """Report dimension lookup misses, the impact of unconverted Fahrenheit, and dispatch-to-receive linkage.

    Returns one row per ``topic``, ``vendor`` and ``measure``. Does not modify the warehouse.
    """
    sale_lines_df, readings_df, scans_df, outlets_df, products_df = read_models(
        warehouse, INVESTIGATED_TABLES
    ).values()
    misses_df = count_misses_by_reason(
        sale_lines_df, outlet=outlets_df, product=products_df
    ).withColumnRenamed("master", "topic")
    measures_by_topic = {
        "cold_chain": _unpivot_measures(excursion_naive_vs_normalized(readings_df)),
        "vendor": _unpivot_measures(
            excursion_by_vendor(readings_df).withColumnRenamed(
                "telemetry_vendor", "vendor"
            ),
            "vendor",
        ),
        "scans": _unpivot_measures(event_linkage_check(scans_df)),
    }
    findings_df = union_by_name(
        [
            _unpivot_measures(misses_df, "topic"),
            union_with_label("topic", measures_by_topic),
        ]
    )
    return findings_df.select(
        "topic", "vendor", "measure", F.col("value").cast("double")
    )


def _excursion_rate_aggregates(places: int) -> list[Column]:
    reading_count = F.count("temp_value")
    return [
        reading_count.alias("readings"),
        percent(
            F.count_if(F.col("temp_value") > BAND_HIGH_C), reading_count, places
        ).alias("naive_pct"),
        percent(F.count_if(F.col("temp_c") > BAND_HIGH_C), reading_count, places).alias(
            "normalized_pct"
        ),
    ]


def _unpivot_measures(measures_df: DataFrame, *id_cols: str) -> DataFrame:
    return measures_df.unpivot(list(id_cols), None, "measure", "value")
