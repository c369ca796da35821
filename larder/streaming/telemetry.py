"""Streaming jobs for the reefer telemetry feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from larder.functions.times import to_calendar_date
from larder.incremental.derived import DerivedTable
from larder.incremental.merge import insert_new_rows
from larder.metrics.cold_chain import hourly_cold_chain, filter_valid_readings
from larder.models.staging import normalize_readings
from larder.quality.completeness import count_gateway_daily_readings, gateway_outages
from larder.sources.raw import RawData
from larder.sources.schemas import TELEMETRY
from larder.sources.warehouse import Warehouse
from larder.streaming.runner import start_stream

HOURLY_TABLE = "reports.cold_chain_hourly"
OUTAGES_TABLE = "reports.gateway_outages"

_COUNTED_READINGS_TABLE = "state.counted_readings"


def start_cold_chain_hourly(
    raw: RawData, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally maintain the reading count, excursion count and peak temperature per site and hour.

    Duplicates share the original's timestamp, so a micro-batch is deduplicated only against its own date partitions.
    """
    readings_table = warehouse.table(_COUNTED_READINGS_TABLE)
    hourly_table = DerivedTable(warehouse.table(HOURLY_TABLE), readings_table)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df = batch_df.distinct().withColumn(
            "reading_date", to_calendar_date("reading_ts_utc")
        )
        insert_new_rows(readings_table, incoming_df, batch_df.columns, "reading_date")
        stale_days = hourly_table.stale_days()
        if hourly_table.needs_refresh(stale_days):
            hourly_table.refresh_summary(
                hourly_cold_chain(readings_table.read(stale_days)),
                "hour_start",
                stale_days,
            )

    stream_df = filter_valid_readings(normalize_readings(raw.stream(TELEMETRY)))
    return start_stream("cold_chain_hourly", stream_df, warehouse, process_batch, every)


def start_gateway_outages(
    raw: RawData, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the gateway outages table. Late-arriving rows can shorten, split or remove an outage.

    The state is only one count per gateway and day, so it stays in Spark's state store (complete output mode).
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.table(OUTAGES_TABLE).replace(gateway_outages(batch_df))

    daily_counts_df = count_gateway_daily_readings(raw.stream(TELEMETRY))
    return start_stream(
        "gateway_outages",
        daily_counts_df,
        warehouse,
        process_batch,
        every,
        output_mode="complete",
    )
