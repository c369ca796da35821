"""Streaming jobs for warehouse scans. Scan IDs are unique, so each micro-batch is an idempotent append."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from larder.functions.times import DAY, to_calendar_date
from larder.metrics.handling import (
    MAX_DWELL,
    PALLET_LOAD_KEY,
    join_dispatches_to_receives,
    dock_scans,
)
from larder.models.catalog import get_model_table
from larder.models.marts import fact_wms_scan_event
from larder.models.staging import stg_wms_scan_events
from larder.operators.frames import collect_distinct_dates
from larder.sources.raw import RawData
from larder.sources.schemas import SCANS, SITES
from larder.sources.warehouse import Warehouse
from larder.streaming.runner import start_stream

PAIRS_TABLE = "reports.dispatch_pairs"

_DOCK_SCANS_TABLE = "state.dock_scans"


def start_scan_facts(
    raw: RawData, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each scan to ``fact_wms_scan_event`` exactly once, partitioned by event date."""
    table = get_model_table(warehouse, "fact_wms_scan_event")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_once(
            fact_wms_scan_event(batch_df, raw.read(SITES)), "event_date", batch_id
        )

    return start_stream(
        "scan_facts",
        stg_wms_scan_events(raw.stream(SCANS)),
        warehouse,
        process_batch,
        every,
    )


def start_dispatch_matching(
    raw: RawData,
    warehouse: Warehouse,
    every: str | None = None,
    max_dwell: timedelta = MAX_DWELL,
) -> StreamingQuery:
    """Join dispatch scans to earlier receive scans of the same pallet load, regardless of arrival order.

    A pair is emitted by the micro-batch that contains its second scan to arrive. Each micro-batch reads only
    the state table partitions within ``max_dwell`` of its own event dates.
    """
    state_table = warehouse.table(_DOCK_SCANS_TABLE)
    pairs_table = warehouse.table(PAIRS_TABLE)
    dwell_days = math.ceil(max_dwell / DAY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = batch_df.limit(0)
        if state_table.exists():
            days = collect_distinct_dates(batch_df, "event_date")
            stored_df = state_table.read(
                {
                    day + offset * DAY
                    for day in days
                    for offset in range(-dwell_days, dwell_days + 1)
                }
            )
        new_dispatch_pairs_df = join_dispatches_to_receives(
            batch_df, batch_df.unionByName(stored_df), max_dwell
        )
        late_receive_pairs_df = join_dispatches_to_receives(
            stored_df, batch_df, max_dwell
        )
        pairs_df = new_dispatch_pairs_df.unionByName(late_receive_pairs_df)
        # Write the pairs first so that a replayed batch cannot match against its own scans in the state table.
        pairs_table.append_once(
            pairs_df.withColumn("_dispatch_date", to_calendar_date("dispatched_at")),
            "_dispatch_date",
            batch_id,
        )
        state_table.append_once(batch_df, "event_date", batch_id)

    scans_df = dock_scans(stg_wms_scan_events(raw.stream(SCANS))).dropna(
        subset=PALLET_LOAD_KEY
    )
    scans_df = scans_df.select(
        "scan_id", *PALLET_LOAD_KEY, "event_type", "event_ts_ist", "event_date"
    )
    return start_stream("dispatch_matching", scans_df, warehouse, process_batch, every)
