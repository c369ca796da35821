"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from larder.finance import queries as finance
from larder.incremental.loads import Load
from larder.metrics import queries as metrics
from larder.metrics.handling import PALLET_LOAD_KEY, join_dispatches_to_receives
from larder.models.catalog import derive_model, materialize
from larder.operators.point_in_time import (
    SPANS_PER_CELL,
    point_in_time_join,
    prepare_range_join,
)
from larder.quality import queries as quality
from larder.quality.investigation import event_linkage_check
from larder.sources.raw import TableFolder, open_raw
from larder.sources.schemas import POS
from tests.records import parse_ts, day, write_landing_files, sale, truncate

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.mark.parametrize(
    "query",
    [
        metrics.units_last_month,
        metrics.sales_last_fiscal_quarter,
        metrics.service_level,
        metrics.outlet_monthly_snapshots,
        metrics.excursion_episodes,
        finance.finance_gap_bridge,
        quality.feed_missing_days,
        quality.gateway_low_volume_days,
        quality.unmatched_sale_lines,
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, awkward_dir, query):
    assert not re.search(
        "NestedLoop|Cartesian|Python|InPandas|InArrow",
        get_executed_plan(query(spark, awkward_dir)),
    )


def test_pos_lines_are_partially_deduplicated_before_the_only_shuffle(
    spark, awkward_dir
):
    _, before_shuffle = get_executed_plan(
        derive_model(TableFolder(spark, awkward_dir), "stg_pos_transactions")
    ).split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_metric_reads_only_required_feeds_and_columns(spark, awkward_dir):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*",
            get_executed_plan(metrics.gross_sales_by_channel(spark, awkward_dir)),
        )
    )
    assert "unit_price" in read_schemas
    assert not re.search("promo_code|basket_id|sku_code|outlet_name", read_schemas)


def test_scd2_history_is_broadcast_only_within_threshold(spark, awkward_dir, settings):
    def get_join_strategy():
        return re.search(
            r"(\w+Join) .*_version_key",
            get_executed_plan(metrics.gross_sales_by_channel(spark, awkward_dir)),
        )[1]

    assert get_join_strategy() == "BroadcastHashJoin"
    settings(NO_BROADCAST_CONF)
    assert get_join_strategy() == "SortMergeJoin"


def test_date_filter_prunes_partitions(spark, awkward_dir, warehouse):
    materialize(TableFolder(spark, awkward_dir), warehouse, ["fact_wms_scan_event"])
    result_df = metrics.warehouse_cycle_time_proxy(spark, warehouse.location.path)
    assert re.search(
        r"PartitionFilters: [^]]*event_date#\d+ >= 2025-07-01",
        get_executed_plan(result_df),
    )


def test_fiscal_quarter_lookup_uses_dynamic_partition_pruning(
    spark, awkward_dir, warehouse
):
    materialize(TableFolder(spark, awkward_dir), warehouse, ["fact_sales", "dim_date"])
    last_quarter_df = metrics.sales_last_fiscal_quarter(spark, warehouse.location.path)
    last_quarter_df.collect()
    final_plan = get_executed_plan(last_quarter_df).split("== Initial Plan ==")[0]
    assert re.search(
        r"PartitionFilters: [^]]*dynamicpruningexpression\(business_date", final_plan
    )


def test_date_filter_is_pushed_down_to_fact_partitioned_by_ingest_date(
    spark, awkward_dir, warehouse
):
    materialize(TableFolder(spark, awkward_dir), warehouse, ["fact_cold_chain_reading"])
    result_df = metrics.cold_chain_excursion_rate(spark, warehouse.location.path)
    assert "GreaterThanOrEqual(_event_date,2025-07-01)" in get_executed_plan(result_df)


def test_load_window_reads_only_its_own_partitions(spark, landing):
    earlier_file, in_window_file, _ = write_landing_files(
        landing, pos_transactions=[sale("T", f"2025-08-0{i}") for i in (1, 2, 3)]
    )
    truncate(earlier_file)
    raw = open_raw(spark, landing.root)
    (input_file,) = (
        Load(2, day("2025-08-02"), day("2025-08-03")).rows(raw, POS).inputFiles()
    )
    assert input_file.endswith(in_window_file.name)
    assert Load(9, day("2025-09-01")).rows(raw, POS).count() == 0
    assert Load(2, day("2025-08-02")).rows(raw, POS).count() == 2


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with one row per second and a third of the rows on key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    ts = F.lit(str(parse_ts("2025-08-01"))).cast("timestamp_ntz") + F.col("id").cast(
        "interval second"
    )
    return spark.range(0, 60_000, 1, 8).select("id", key.alias("key"), ts.alias("time"))


def test_range_join_bounds_comparisons_for_version_burst_after_old_insert(
    spark, skewed
):
    burst_df = skewed.select(
        "key",
        F.col("time").alias("valid_from"),
        (F.col("time") + timedelta(seconds=3)).alias("valid_to"),
        "id",
    )
    versions_df = burst_df.union(
        spark.createDataFrame(
            [(0, parse_ts("2015-01-01"), parse_ts("2025-08-01"), -1)], burst_df.schema
        )
    )
    probe_df, binned_versions_df = prepare_range_join(
        skewed.withColumnRenamed("id", "own_id"), versions_df, "key", "time"
    )
    comparison_counts_df = (
        probe_df.join(
            binned_versions_df, F.expr("key = _version_key AND _cell = _version_cell")
        )
        .groupBy("own_id")
        .count()
    )
    assert comparison_counts_df.agg(F.max("count")).first()[0] <= SPANS_PER_CELL
    joined_df = point_in_time_join(
        skewed.withColumnRenamed("id", "own_id"), versions_df, "key", "time"
    )
    assert joined_df.where("id = own_id").count() == joined_df.count() == 60_000


def test_aqe_splits_skewed_partition_of_shuffle_join(skewed, settings):
    settings(NO_BROADCAST_CONF | AGGRESSIVE_SKEW_JOIN_CONF)
    versions_df = skewed.where("id = key").selectExpr(
        "key", "time AS valid_from", "time + INTERVAL 1 DAY AS valid_to"
    )
    scans_df = skewed.selectExpr(
        "key",
        "time AS event_ts_ist",
        "if(id % 2 = 0, 'RECEIVE', 'DISPATCH') AS event_type",
    )
    for result_df in (
        point_in_time_join(skewed, versions_df, "key", "time"),
        event_linkage_check(scans_df, ["key"]),
    ):
        result_df.collect()
        assert "skew=true" in get_executed_plan(result_df)


def test_join_on_hot_pallet_load_key_is_spread_across_partitions(skewed, settings):
    settings(
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    scans_df = skewed.selectExpr(
        "string(id) AS scan_id",
        "time AS event_ts_ist",
        "if(id < 5, 'RECEIVE', 'DISPATCH') AS event_type",
        *(f"string(id DIV 1000000) AS {col_name}" for col_name in PALLET_LOAD_KEY),
    )
    rows_per_partition = [
        row["count"]
        for row in join_dispatches_to_receives(scans_df, scans_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(rows_per_partition) == 5 * 59_995
    assert max(rows_per_partition) < sum(rows_per_partition) / 4
