"""Tests for how often builds and incremental loads shuffle full rows when no history table can be broadcast."""

import pytest
from pyspark.sql import functions as F

from larder.incremental import loads, refresh, sales
from larder.metrics import queries as metrics
from larder.models import catalog
from larder.operators import point_in_time
from larder.plans import build
from larder.plans import queries as plans
from larder.sources import days
from tests import comparing
from tests.records import day
from tests.shuffles import (
    make_large_payload_readings,
    make_large_payload_sales,
    measure_shuffle_ratio,
)

FIRST, SECOND = loads.split_load_windows([day("2025-12-01")])


@pytest.fixture
def sold(tables, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return tables(**make_large_payload_sales())


def assert_table_matches_reference(raw, warehouse, table_name):
    comparing.assert_matches(
        catalog.get_model_table(warehouse, table_name).read(),
        comparing.query_duckdb(raw.root, f"FROM {table_name}"),
    )


def test_fact_sales_shuffles_sale_lines_once(spark, sold, warehouse):
    assert (
        0.9
        < measure_shuffle_ratio(
            spark, lambda: catalog.materialize(sold, warehouse, ["fact_sales"])
        )
        < 1.3
    )
    assert_table_matches_reference(sold, warehouse, "fact_sales")


def test_facts_with_identical_or_null_timestamps_do_not_skew_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(point_in_time, "FACTS_PER_TASK", 500)
    timestamp_literal = "TIMESTAMP_NTZ '2025-10-03 10:00:00'"
    facts_df = spark.range(8000).selectExpr(
        "id",
        "'k' key",
        f"if(id < 4000, {timestamp_literal}, NULL) time",
        "date(time) day",
    )
    versions_df = spark.sql(
        f"SELECT 'k' key, {timestamp_literal} valid_from, CAST(NULL AS timestamp_ntz) valid_to, 'v' label"
    )
    joined_df = point_in_time.multi_point_in_time_join(
        facts_df, {"key": versions_df}, "time", "day", spread_by="id"
    )
    assert comparing.values(joined_df.groupBy("label").count()) == [
        ("v", 4000),
        (None, 4000),
    ]
    assert (
        max(
            comparing.values(
                joined_df.groupBy(F.spark_partition_id(), "label").count(), "count"
            )
        )
        < 650
    )


def test_interleaved_days_are_not_considered_clustered(spark):
    df = spark.range(0, 4000, 1, 20).selectExpr(
        "id DIV 100 AS ordered", "id % 40 AS mixed"
    )
    assert days.is_clustered_by_day(df, "ordered")
    assert not days.is_clustered_by_day(df, "mixed")


def test_restating_a_line_does_not_shuffle_entire_day(spark, sold, warehouse):
    for load in (FIRST, SECOND):
        assert (
            measure_shuffle_ratio(
                spark,
                lambda load=load: sales.restate_daily_sales(sold, warehouse, load),
            )
            < 0.3
        )


def test_incremental_load_joins_only_changed_lines(spark, sold, warehouse):
    sales.refresh_fact_sales(sold, warehouse, FIRST)
    assert (
        measure_shuffle_ratio(
            spark, lambda: sales.refresh_fact_sales(sold, warehouse, SECOND)
        )
        < 0.3
    )
    assert_table_matches_reference(sold, warehouse, "fact_sales")


def test_incremental_load_does_not_shuffle_on_time_readings(spark, tables, warehouse):
    raw = tables(**make_large_payload_readings())
    assert (
        measure_shuffle_ratio(
            spark, lambda: refresh.refresh_warehouse(raw, warehouse, FIRST)
        )
        < 0.3
    )
    assert_table_matches_reference(raw, warehouse, "fact_cold_chain_reading")


def test_marts_layer_shuffles_sale_lines_once(spark, sold):
    assert (
        measure_shuffle_ratio(spark, lambda: plans.marts_layer_build(spark, sold.root))
        < 1.3
    )


def test_resumed_build_shuffles_sale_lines_once(
    spark, sold, warehouse, stop_before_publishing
):
    stop_before_publishing("fact_sales")
    with pytest.raises(InterruptedError):
        build.build_tables(sold, warehouse)
    assert (
        measure_shuffle_ratio(
            spark, lambda: build.build_tables(sold, warehouse, resume=True)
        )
        < 1.3
    )
    assert_table_matches_reference(sold, warehouse, "fact_sales")


def test_rows_clustered_by_day_are_appended_without_shuffle(spark, tables, landing):
    readings_df = tables(**make_large_payload_readings()).read("reefer_telemetry")
    assert (
        measure_shuffle_ratio(
            spark,
            lambda: landing.append("reefer_telemetry", readings_df, arranged=True),
        )
        == 0
    )
    comparing.assert_matches(
        landing.read("reefer_telemetry").select(*readings_df.columns), readings_df
    )


def test_kpi_catalogue_does_not_shuffle_full_reading_rows(spark, tables):
    raw = tables(**make_large_payload_readings())
    assert (
        measure_shuffle_ratio(
            spark, lambda: metrics.kpi_catalogue_run(spark, raw.root).collect()
        )
        < 0.3
    )


def test_adhoc_sql_query_shuffles_sale_lines_once(spark, sold):
    assert (
        measure_shuffle_ratio(
            spark, lambda: metrics.adhoc_sql_readonly(spark, sold.root)
        )
        < 1.3
    )
