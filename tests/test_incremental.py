"""Test incremental loads for idempotency, out-of-order data, failure recovery and minimal partition rewrites."""

from functools import partial

import pytest

from larder.incremental import loads, sales
from larder.incremental.backfill import backfill_telemetry
from larder.incremental.merge import compute_key_ranges
from larder.incremental.queries import (
    daily_sales_restatements,
    fact_sales_incremental_refresh,
    warehouse_incremental_refresh,
)
from larder.incremental.refresh import refresh_warehouse
from larder.models.catalog import derive_model, materialize, get_model_table
from larder.plans.build import build_tables
from larder.sources.schemas import PARTITION_COLUMNS, TELEMETRY
from larder.sources.screening import validate_files
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches, query_duckdb, values
from tests.records import (
    day,
    write_landing_files,
    make_order_change,
    outlet,
    make_product_change,
    make_reading,
    sale,
    truncate,
)

FIRST, SECOND = loads.split_load_windows([day("2025-12-01")])


def test_stale_update_does_not_restore_order_deleted_in_full_build(tables, warehouse):
    initial_changes = [
        make_order_change("R1"),
        make_order_change("R1", "D", seq=3),
        make_order_change("R2"),
    ]
    materialize(
        tables(sales_order_header=initial_changes), warehouse, ["orders_current"]
    )
    late_changes = [
        make_order_change("R1", "U", seq=2, arrived="2025-12-05"),
        make_order_change("R3", arrived="2025-12-05"),
    ]
    loads.load_orders(tables(sales_order_header=late_changes), warehouse, SECOND)
    assert values(
        get_model_table(warehouse, "orders_current").read(), "order_number", "kept_load"
    ) == [("R2", 0), ("R3", 2)]


def test_changing_one_outlet_rewrites_only_its_bucket(tables, warehouse):
    inserts = [outlet("I", "2025-01-01", 1, outlet_code=f"O{i}") for i in range(640)]
    raw = tables(outlet_master=[*inserts, outlet("U", "2025-12-05", 2, "MT")])
    table = get_model_table(warehouse, "dim_outlet")
    for load_window in (FIRST, SECOND):
        loads.load_history(raw, warehouse, load_window, "dim_outlet")
    (bucket,) = table.days_changed_since(1)
    assert table.read([bucket]).count() < 30
    assert (table.read().count(), table.read().where("is_current").count()) == (
        641,
        640,
    )


def test_key_ranges_isolate_outlier_key(spark):
    ids_df = spark.range(900_000, 905_000).union(spark.range(17, 18))
    ranges = compute_key_ranges(
        ids_df.selectExpr("format_string('T%07d', id) AS txn_id"), "txn_id"
    )
    assert len(ranges) <= 64
    assert (ranges[0], ranges[1][0], ranges[-1][1]) == (
        ("T0000017", "T0000017"),
        "T0900000",
        "T0904999",
    )
    assert (
        compute_key_ranges(spark.sql("SELECT CAST(NULL AS string) AS txn_id"), "txn_id")
        == []
    )


def test_fact_refresh_rebuilds_only_affected_partitions_after_interruption(
    tables, warehouse, stop_before_publishing
):
    late_arrival = {"arrived": "2025-12-05"}
    raw = tables(
        pos_transactions=[
            *(sale(f"T{i}", f"2025-10-0{i} 10:00", uom="CS") for i in range(1, 8)),
            sale("T1", "2025-10-01 10:00", **late_arrival, uom="CS"),
            sale("T3", "2025-09-20 10:00", **late_arrival, uom="CS"),
        ],
        outlet_master=[
            outlet("I", "2025-01-01", 1),
            outlet("U", "2025-10-02", 2, **late_arrival, credit_limit=5.0),
            outlet("D", "2025-10-04", 3, **late_arrival),
            outlet("U", "2025-10-05", 4),
        ],
        product_master=[
            make_product_change("I", "2025-01-01", 1, 12),
            make_product_change("U", "2025-10-06", 2, 24, **late_arrival),
            make_product_change("D", "2025-10-07", 3, 12, **late_arrival),
        ],
    )
    fact_table = get_model_table(warehouse, "fact_sales")
    sales.refresh_fact_sales(raw, warehouse, FIRST)
    stop_before_publishing("fact_sales")
    with pytest.raises(InterruptedError):
        sales.refresh_fact_sales(raw, warehouse, SECOND)
    for _ in range(2):
        sales.refresh_fact_sales(raw, warehouse, SECOND)

    assert fact_table.version().number == 2
    affected_dates = {
        day(f"2025-{month_day}")
        for month_day in ("09-20", "10-03", "10-04", "10-06", "10-07")
    }
    assert fact_table.days_changed_since(1) == affected_dates
    assert_matches(fact_table.read(), derive_model(raw, "fact_sales"))


def test_restatements_are_logged_exactly_once_after_interruption(
    tables, warehouse, stop_before_publishing
):
    raw = tables(
        pos_transactions=[
            sale("A", "2025-10-01 10:00"),
            sale("B", "2025-10-03 10:00"),
            sale("late", "2025-10-01 11:00", "2025-12-05"),
        ],
        outlet_master=[
            outlet("I", "2025-01-01", 1, "GT"),
            outlet("U", "2025-10-02", 2, "MT", arrived="2025-12-05"),
        ],
    )
    sales.restate_daily_sales(raw, warehouse, FIRST)
    stop_before_publishing("published_daily_sales")
    with pytest.raises(InterruptedError):
        sales.restate_daily_sales(raw, warehouse, SECOND)
    for _ in range(2):
        sales.restate_daily_sales(raw, warehouse, SECOND)

    assert warehouse.table(sales.PUBLISHED_SALES_TABLE).version().number == 2
    assert values(
        warehouse.read(sales.PUBLISHED_SALES_TABLE), "channel", "line_count"
    ) == [("GT", 2), ("MT", 1)]
    assert values(warehouse.read(sales.RESTATEMENTS_TABLE)) == [
        (1, day("2025-10-01"), "GT", "INSERT", None, 10.0, None, 1),
        (1, day("2025-10-03"), "GT", "INSERT", None, 10.0, None, 1),
        (2, day("2025-10-01"), "GT", "UPDATE", 10.0, 20.0, 1, 2),
        (2, day("2025-10-03"), "GT", "DELETE", 10.0, None, 1, None),
        (2, day("2025-10-03"), "MT", "INSERT", None, 10.0, None, 1),
    ]


def test_backfill_overwrites_only_the_repaired_partition(landing, warehouse):
    write_landing_files(
        landing,
        warehouse_master=[],
        reefer_telemetry=[
            make_reading("2025-07-13", 9.0),
            make_reading("2025-07-14", 5.0),
        ],
    )
    (corrupt_file,) = write_landing_files(
        landing,
        reefer_telemetry=[make_reading("2025-07-12", 9.0, "2025-07-14", file="b")] * 2,
    )
    original_bytes = corrupt_file.read_bytes()
    truncate(corrupt_file)
    materialize(
        validate_files(landing, [TELEMETRY]).raw, warehouse, ["fact_cold_chain_reading"]
    )

    run_backfill = partial(backfill_telemetry, landing, warehouse, [day("2025-07-14")])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_backfill()

    corrupt_file.write_bytes(original_bytes)
    assert values(run_backfill()) == [
        (day("2025-07-13"), 1, 1, 1, 1),
        (day("2025-07-14"), 1, 2, 0, 1),
    ]
    assert values(run_backfill()) == [
        (day("2025-07-13"), 1, 1, 1, 1),
        (day("2025-07-14"), 2, 2, 1, 1),
    ]
    assert get_model_table(warehouse, "fact_cold_chain_reading").days_changed_since(
        1
    ) == {day("2025-07-14")}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (fact_sales_incremental_refresh, "fact_sales"),
        (daily_sales_restatements, "daily_sales_restatements"),
    ],
    ids=["fact", "figures"],
)
def test_backdated_master_data_triggers_restatement_without_late_sales(
    spark, tables, query, statement
):
    records = generate_edge_case_tables(seed=3)
    on_time_sales = [
        {**row, "txn_id": f"T{i}", "ingest_date": day(row["event_ts"][:10])}
        for i, row in enumerate(records["pos_transactions"])
        if (row["event_ts"] or "").startswith("20")
    ]
    raw = tables(**records | {"pos_transactions": on_time_sales[:60]})
    assert_matches(query(spark, raw.root), query_duckdb(raw.root, f"FROM {statement}"))


def test_backfill_raises_on_missing_source_partition(tables, warehouse):
    materialize(
        tables(reefer_telemetry=[make_reading("2025-07-14", 5.0)]),
        warehouse,
        ["fact_cold_chain_reading"],
    )
    with pytest.raises(FileNotFoundError, match="no telemetry for 2025-07-14"):
        backfill_telemetry(tables(), warehouse, [day("2025-07-14")])
    assert get_model_table(warehouse, "fact_cold_chain_reading").read().count() == 1


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (sales.refresh_fact_sales, "marts.fact_sales", "channel_master"),
        (sales.restate_daily_sales, sales.PUBLISHED_SALES_TABLE, "channel"),
    ],
    ids=["fact", "figures"],
)
def test_applies_backdated_change_already_merged_by_another_job(
    tables, warehouse, job, table, column
):
    raw = tables(
        pos_transactions=[sale("A", "2025-10-03 10:00")],
        outlet_master=[
            outlet("I", "2025-01-01", 1, "GT"),
            outlet("U", "2025-10-02", 2, "MT", arrived="2025-12-05"),
        ],
    )
    job(raw, warehouse, FIRST)
    loads.load_history(raw, warehouse, SECOND, "dim_outlet")
    job(raw, warehouse, loads.Load(3, SECOND.start))
    assert values(warehouse.read(table), column) == ["MT"]
