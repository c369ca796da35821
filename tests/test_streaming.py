"""Tests for streaming queries with out-of-order rows arriving over several deliveries, with restarts in between."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from larder.models.catalog import get_model_table
from larder.sources.schemas import (
    ORDER_LOG,
    OUTLET_LOG,
    POS,
    PRODUCT_LOG,
    SCANS,
    SITES,
    TELEMETRY,
)
from larder.sources.storage import CommitLog
from larder.streaming import handling, queries
from tests.comparing import assert_matches, query_duckdb, values
from tests.records import (
    day,
    write_landing_files,
    outlet,
    make_reading,
    sale,
    make_scan,
    truncate,
)

# (streaming query, source feed, last table committed in each micro-batch, reference query for the final output)
STREAMING_CASES = [
    (queries.stream_pos_staging, POS, "stg_pos_transactions", "stg_pos_transactions"),
    (
        queries.stream_gross_sales_by_channel,
        POS,
        "live_daily_sales",
        "stream_gross_sales_by_channel",
    ),
    (
        queries.stream_cold_chain_hourly,
        TELEMETRY,
        "cold_chain_hourly",
        "stream_cold_chain_hourly",
    ),
    (
        queries.stream_gateway_outages,
        TELEMETRY,
        "gateway_outages",
        "stream_gateway_outages",
    ),
    (
        queries.stream_wms_scan_facts,
        SCANS,
        "fact_wms_scan_event",
        "fact_wms_scan_event",
    ),
    (queries.stream_dispatch_matching, SCANS, "dock_scans", "stream_dispatch_matching"),
    (queries.stream_orders_current, ORDER_LOG, "orders_current", "orders_current"),
    (queries.stream_dim_product, PRODUCT_LOG, "dim_product", "dim_product"),
]


def test_batch_committed_but_not_checkpointed_is_not_written_twice(
    spark, landing, warehouse, monkeypatch
):
    write_landing_files(
        landing, warehouse_master=[], wms_scan_events=[make_scan("PICK", "2025-08-01")]
    )
    original_add = CommitLog.add

    def add_then_fail(*args):
        original_add(*args)
        raise InterruptedError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(CommitLog, "add", add_then_fail)
        queries.stream_wms_scan_facts(spark, landing.root, warehouse.location.path)
    for _ in range(2):
        assert (
            queries.stream_wms_scan_facts(
                spark, landing.root, warehouse.location.path
            ).count()
            == 1
        )
    assert get_model_table(warehouse, "fact_wms_scan_event").version().number == 1


def test_stream_fails_on_corrupt_file_and_recovers_after_redelivery(
    spark, landing, warehouse
):
    (file,) = write_landing_files(
        landing, warehouse_master=[], wms_scan_events=[make_scan("PICK", "2025-08-01")]
    )
    content = file.read_bytes()
    truncate(file)
    with pytest.raises(StreamingQueryException, match=file.name):
        queries.stream_wms_scan_facts(spark, landing.root, warehouse.location.path)
    file.write_bytes(content)
    assert (
        queries.stream_wms_scan_facts(
            spark, landing.root, warehouse.location.path
        ).count()
        == 1
    )


def test_backlog_is_processed_in_bounded_micro_batches(landing, warehouse):
    write_landing_files(
        landing,
        warehouse_master=[],
        wms_scan_events=[make_scan("PICK", f"2025-08-0{date}") for date in (1, 2, 3)],
    )
    query = handling.start_scan_facts(replace(landing, batch_bytes=1), warehouse)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]


def test_late_rows_split_then_retract_outage(spark, landing, warehouse):
    def ingest_and_get_outages(*days):
        write_landing_files(
            landing,
            reefer_telemetry=[make_reading(f"2025-08-0{date}", 5.0) for date in days],
        )
        outages_df = queries.stream_gateway_outages(
            spark, landing.root, warehouse.location.path
        )
        return values(outages_df, "first_silent_day", "silent_days")

    assert ingest_and_get_outages(1, 5) == [(day("2025-08-02"), 3)]
    assert ingest_and_get_outages(3) == [(day("2025-08-02"), 1), (day("2025-08-04"), 1)]
    assert ingest_and_get_outages(2, 4) == []


def test_stream_can_start_before_first_file_arrives(landing, warehouse):
    write_landing_files(landing, warehouse_master=[], wms_scan_events=[])
    record = make_scan("PICK", "2025-08-01", "2025-08-02")
    incoming_zone = replace(landing, root=f"{landing.root}-incoming")
    (file,) = write_landing_files(incoming_zone, wms_scan_events=[record])

    query = handling.start_scan_facts(landing, warehouse, every="1 second")
    try:
        file.parent.rename(Path(landing.location(SCANS).path) / file.parent.name)
        # Call twice because the in-flight trigger may have listed the source before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    stored_df = get_model_table(warehouse, "fact_wms_scan_event").read()
    assert values(stored_df, "source_dt", "source_path") == [
        (record["dt"], record["source_path"])
    ]


def test_daily_sales_reflect_outlet_history_changes_between_runs(
    spark, landing, warehouse
):
    def run_and_get_channels():
        return values(
            queries.stream_gross_sales_by_channel(
                spark, landing.root, warehouse.location.path
            ),
            "channel",
        )

    write_landing_files(
        landing,
        outlet_master=[outlet("I", "2025-01-01", 1, "GT")],
        pos_transactions=[sale("T", "2025-08-01")],
    )
    assert run_and_get_channels() == ["GT"]
    write_landing_files(
        landing,
        outlet_master=[outlet("U", "2025-07-01", 2, "MT", arrived="2025-09-01")],
    )
    assert run_and_get_channels() == ["MT"]
