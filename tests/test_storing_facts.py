"""Tests that writing day-partitioned facts has a constant per-row cost, regardless of feed and history size."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from larder.operators import point_in_time
from larder.operators.changelog import build_scd2_history
from larder.scratch import materialize
from larder.sources import days
from tests.comparing import values
from tests.records import parse_ts
from tests.shuffles import ROWS, count_shuffled_rows
from tests.test_operators import CDC_LOG_SCHEMA, make_random_time_series


def test_dimension_version_is_shuffled_once_per_task(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    time_expr = "TIMESTAMP_NTZ '2025-10-03 10:00:00' + CAST(id AS interval second)"
    facts_df = spark.range(ROWS).selectExpr(
        "id", "'k' key", f"{time_expr} time", "date(time) day"
    )
    schema = (
        "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, label string"
    )
    versions_df = spark.createDataFrame(
        [("k", parse_ts("2025-01-01"), None, "v")], schema
    )

    def run_join():
        joined_df = point_in_time.multi_point_in_time_join(
            facts_df, {"key": versions_df}, "time", "day", spread_by="id"
        )
        assert sorted((row.id, row.label) for row in joined_df.collect()) == [
            (i, "v") for i in range(ROWS)
        ]

    assert count_shuffled_rows(spark, run_join) < 1.5 * ROWS


@pytest.mark.parametrize(
    ("broadcast_limit", "long_from"), [("10m", 64), ("-1", 64), ("-1", 0)]
)
def test_point_in_time_join_matches_correct_versions_across_tasks(
    spark, settings, monkeypatch, broadcast_limit, long_from
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr(point_in_time, "SPANS_PER_CELL", long_from)
    monkeypatch.setattr(point_in_time, "FACTS_PER_TASK", 50)
    changes = make_random_time_series(900, days=5, seed=1) + [
        ("tied", parse_ts("2025-11-02"), seq, 9.0) for seq in range(50)
    ]
    facts = [
        (key, time - timedelta(days=1), fact_id)
        for key, time, fact_id, _ in make_random_time_series(600, days=7, seed=2)
    ]
    facts += [
        ("hot", None, -1),
        (None, parse_ts("2025-11-02"), -2),
        ("tied", parse_ts("2025-11-02"), -3),
    ]
    facts += [("unknown", parse_ts("2025-11-02"), -4), *facts[:20]]
    cdc_log = [
        (key, "U" if value else "D", f"{time.isoformat()}Z", seq, f"v{seq}")
        for key, time, seq, value in changes
    ]

    def get_expected_label(key, time):
        prior_changes = [
            row for row in changes if time and row[0] == key and row[1] <= time
        ]
        return (
            f"v{prior_changes[-1][2]}"
            if prior_changes and prior_changes[-1][3]
            else None
        )

    facts_df = spark.createDataFrame(
        facts, "key string, time timestamp_ntz, id long"
    ).selectExpr("*", "date(time) day")
    history_df = materialize(
        build_scd2_history(spark.createDataFrame(cdc_log, CDC_LOG_SCHEMA), "key")
    )
    joined_df = point_in_time.multi_point_in_time_join(
        materialize(facts_df), {"key": history_df}, "time", "day", spread_by="id"
    )
    assert values(joined_df, "id", "label") == sorted(
        (fact_id, get_expected_label(key, time)) for key, time, fact_id in facts
    )


def test_large_partitions_are_considered_clustered_unless_skewed(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)

    def make_df(num_partitions):
        return spark.range(0, 6_000_000, 1, num_partitions).selectExpr(
            "id DIV 100000 AS day"
        )

    assert days.is_clustered_by_day(make_df(4), "day")
    assert not days.is_clustered_by_day(make_df(1), "day")


def test_large_parquet_file_is_split_into_bounded_row_groups(spark, warehouse):
    warehouse.store("staging.numbers", spark.range(0, 600_000, 1, 1))
    (file,) = Path(warehouse.location.path).rglob("*.parquet")
    metadata = pq.read_metadata(file)
    assert [metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)] == [
        250_000,
        250_000,
        100_000,
    ]
