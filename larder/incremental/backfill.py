"""Backfill of the cold chain fact table after a missing file is redelivered."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import is_on_days
from larder.functions.times import DAY
from larder.models.catalog import MODELS, get_model_table
from larder.models.staging import stg_reefer_telemetry
from larder.operators.frames import collect_distinct_dates, null_safe_join
from larder.sources.raw import RawData
from larder.sources.schemas import SITES, TELEMETRY
from larder.sources.warehouse import Warehouse


def backfill_telemetry(
    raw: RawData, warehouse: Warehouse, days: Collection[date]
) -> DataFrame:
    """Rebuild the given ingest dates of the fact table from all their raw files, leaving other dates untouched.

    Duplicate readings always share an ingest date, so each date can be staged independently. Returns row and
    excursion counts per ingest date, before and after the backfill. If a requested date is in the table but has
    no raw data, or one of its files is still corrupt, the job fails without modifying the table.
    """
    model = MODELS["fact_cold_chain_reading"]
    fact_table = get_model_table(warehouse, model.name)
    counts_before = _daily_counts(fact_table.read(), "before")
    raw_telemetry = raw.read_arrivals(TELEMETRY, min(days), max(days) + DAY).where(
        is_on_days("dt", days)
    )
    if missing_days := (set(days) & fact_table.days()) - collect_distinct_dates(
        raw_telemetry, "dt"
    ):
        raise FileNotFoundError(
            f"{raw.root} has no telemetry for {', '.join(map(str, sorted(missing_days)))}"
        )
    readings = stg_reefer_telemetry(raw_telemetry)
    fact_table.amend(
        model.to_store(readings, raw.read(SITES)), model.day_column, replace_days=days
    )
    return (
        null_safe_join(
            _daily_counts(fact_table.read(), "after"),
            counts_before,
            ["source_dt"],
            "full",
        )
        .fillna(0)
        .select(
            "source_dt",
            "rows_before",
            "rows_after",
            "excursions_before",
            "excursions_after",
        )
    )


def _daily_counts(fact_df: DataFrame, suffix: str) -> DataFrame:
    return fact_df.groupBy("source_dt").agg(
        F.count("*").alias(f"rows_{suffix}"),
        F.count_if("above_band").alias(f"excursions_{suffix}"),
    )
